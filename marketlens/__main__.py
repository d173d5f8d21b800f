"""Command line: run one job over a folder of stored tables.

    spark-submit --py-files marketlens.zip marketlens/__main__.py full_analysis --tables DIR --target DIR
    python -m marketlens profile --tables DIR --show

Jobs that return rows print them (``--show``) or write them as Parquet to
``--output``; ``full_analysis`` and the result sinks write to ``--target``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marketlens.plans import analysis, apps, landed, listings, models, timings

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (listings, [
            "coerce_numeric", "complete_cases", "positive_values", "non_empty_text", "row_count",
            "column_count", "type_mix", "positive_range", "file_profiles", "profile", "dataset_size",
            "developer_baskets", "pricing_baskets", "assemble_features", "distinct_listings",
            "latest_listings", "invalid_measures", "developer_name_variants", "rating_drift", "file_quality",
            "late_scrapes", "rating_steps",
            "biggest_rating_moves", "developer_portfolio", "pricing_model_mix",
            "review_velocity", "fastest_growing_apps", "file_overlap",
        ]),
        (apps, ["app_lifecycle", "app_catalogue", "word_ratings", "market_history"]),
        (models, [
            "linear_regression", "file_regressions", "isotonic_fit", "isotonic_predict", "isotonic_rmse",
            "file_isotonic_rmse", "cluster_centers", "kmeans", "frequent_itemsets", "top_itemsets",
            "frequent_itemsets_pricing", "first_itemset", "pattern_label", "developer_top_pattern",
            "file_top_patterns", "format_metrics",
        ]),
        (timings, [
            "trimmed_median", "approx_trimmed_median", "scaling_metrics", "scaling_report",
            "resolve_run_input", "fit_timing_test",
        ]),
    )
    for name in names
}
WRITERS = {
    "full_analysis": analysis.full_analysis,
    "analyse_file": landed.analyse_file,
    "search_index": apps.search_index,
    "undo_delivery": apps.undo_delivery,
    "write_results_table": analysis.write_results_table,
    "write_results_json": analysis.write_results_json,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS) + sorted(WRITERS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet; for analyse_file, the file")
    parser.add_argument("--target", help="folder for the results of the writing jobs")
    parser.add_argument("--output", help="write the job's rows as Parquet to this new folder")
    parser.add_argument("--show", action="store_true", help="print the job's rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marketlens {args.job}").getOrCreate()
    if args.job in WRITERS:
        result = WRITERS[args.job](spark, args.tables, target=args.target)
    else:
        result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
