"""Isotonic fits cut into parts, and the monthly backtest, against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from marketlens.operators import backtest, clean


def plain_fit(rows):
    """``{x: fitted}`` by pooling neighbours in one list."""
    ys = {}
    for x, y in rows:
        ys.setdefault(x, []).append(y)
    blocks = []
    for x in sorted(ys):
        blocks.append([sum(ys[x]), len(ys[x]), [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + xs]
    return {x: total / n for total, n, xs in blocks for x in xs}


SHAPES = {
    "rising": lambda rng, x: x + rng.gauss(0, 40),
    "falling": lambda rng, x: -x + rng.gauss(0, 5),
    "waves": lambda rng, x: 50 * np.sin(x / 30) + x / 10,
    "few values": lambda rng, x: float(rng.randint(0, 3)),
    "constant": lambda rng, x: 2.5,
}


def expected_months(rows):
    months = sorted({r[0].date().replace(day=1) for r in rows})
    for month in months[1:]:
        train = [r[1:] for r in rows if r[0].date() < month]
        x, y = np.array([r[1:] for r in rows if r[0].date().replace(day=1) == month]).T
        tx, ty = np.array(train).T
        spread = tx.var() * (1 + 0.01 / ty.std()) if ty.std() > 0 else 0
        slope = np.cov(tx, ty, ddof=0)[0, 1] / spread if spread else 0.0
        fit = sorted(plain_fit(train).items())
        off = lambda p: float(np.sqrt(np.mean((y - p) ** 2)))
        yield (month, len(train), len(x), off(ty.mean() + slope * (x - tx.mean())), off(np.interp(x, *zip(*fit))), off(ty.mean()))


def test_backtest(spark):
    rng = random.Random(12)
    start = dt.datetime(2025, 1, 20, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(900):
        x = float(rng.choice([0, 1, rng.randint(0, 90), rng.randint(0, 90_000)]))
        rows.append((start + dt.timedelta(hours=rng.randint(0, 4000)), x, round(min(5.0, 3 + x / 50_000 + rng.random()), 1)))
    rows = [r for r in rows if r[0].month != 4]  # a month without rows
    found = lambda own: sorted(tuple(r) for r in backtest.rating_backtest(clean.coerce_numeric(spark.createDataFrame(
        [(t, str(x), str(y)) for t, x, y in own] + [(start, "n/a", "5")], "landed_at timestamp, reviews_count string, rating string"
    ))).collect())
    whole = found(rows)
    assert len(whole) == 5
    for got, expected in zip(whole, expected_months(rows)):
        assert got[:3] == expected[:3] and got[3:] == pytest.approx(expected[3:])
    # Later rows never change an earlier month.
    early = found([r for r in rows if r[0].month < 6])
    assert [r[:3] for r in early] == [r[:3] for r in whole[: len(early)]]
    assert np.array([r[3:] for r in early]) == pytest.approx(np.array([r[3:] for r in whole[: len(early)]]))
    assert found([]) == []
