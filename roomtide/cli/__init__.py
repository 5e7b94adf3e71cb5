"""Command-line interface: ``python -m roomtide <command> ...``.

The master, shared directory and all other cluster settings come from the Spark configuration.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roomtide.cli import batches, streams
from roomtide.cli.arguments import ARGUMENTS
from roomtide.plans.catalog import QUERIES
from roomtide.workspace import releasing_materialized

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roomtide", description="Chat and gift analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, (handler, arg_specs) in (streams.COMMANDS | batches.COMMANDS).items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, usage_error=subparser.error)
        for arg_spec in arg_specs:
            options = dict(ARGUMENTS[arg_spec.strip("-!")])
            if arg_spec.endswith("!"):
                options["required"] = True
            elif not arg_spec.startswith("--"):
                options["metavar"] = arg_spec
            subparser.add_argument(arg_spec.rstrip("!"), **options)
        if any(arg_spec.endswith("_table") for arg_spec in arg_specs):
            subparser.add_argument(
                "--hive", action="store_true", help="use the Hive metastore"
            )
    return parser


def _uses_in_memory_catalog(spark: SparkSession) -> bool:
    return (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        and spark.catalog.currentCatalog() == "spark_catalog"
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        print("\n".join(f"{name}: {query.purpose}" for name, query in QUERIES.items()))
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roomtide").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"roomtide {args.command}")
    spark = (
        builder.enableHiveSupport() if getattr(args, "hive", False) else builder
    ).getOrCreate()
    if "hive" in args and _uses_in_memory_catalog(spark):
        log.warning(
            "This catalog forgets its tables when the command ends; --hive keeps them."
        )
    with releasing_materialized(spark):
        result_df = args.run(spark, args)
        if result_df is not None:
            result_df.show(truncate=60)
