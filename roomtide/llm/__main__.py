"""Run a predefined corpus query: ``python -m roomtide.llm QUERY DATA [--output FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roomtide.llm import plans
from roomtide.workspace import releasing_materialized

QUERIES = (
    plans.token_counts,
    plans.source_mixture,
    plans.repeated_passages,
    plans.token_export,
    plans.nearest_embeddings,
    plans.toxicity_scores,
    plans.license_scan,
    plans.simhash_groups,
    plans.benchmark_leaks,
    plans.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="roomtide.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "data", help="folder that holds each table as <table>.parquet"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; without it, show a few"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(
        f"roomtide {args.query.__name__}"
    ).getOrCreate()
    with releasing_materialized(spark):
        result_df = args.query(spark, args.data)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=60)


if __name__ == "__main__":
    main()
