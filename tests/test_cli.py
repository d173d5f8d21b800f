"""The command-line entry runs a job and shows or writes its rows."""

from __future__ import annotations

import pytest

from marketlens.__main__ import main


def test_cli_shows_and_writes(spark, sf0001, scratch, capsys):
    n = spark.read.parquet(f"{sf0001}/app_listings.parquet").count()
    main(["row_count", "--tables", sf0001, "--show"])
    assert f"|{n}" in capsys.readouterr().out.replace(" ", "")
    main(["positive_range", "--tables", sf0001, "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == 1


def test_cli_rejects_unknown_job(sf0001):
    with pytest.raises(SystemExit):
        main(["no_such_job", "--tables", sf0001])
