"""Jobs that load the daily user exports into the warehouse's user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.filesystem import FileSystemPath
from roomtide.functions.clock import parse_date
from roomtide.schemas import MEMBERS_SCHEMA, column_names
from roomtide.sources.user_exports import (
    USERS_SCHEMA,
    get_invalid_lines,
    good_lines,
    read_lines,
)
from roomtide.stores.batch_table import BatchTable
from roomtide.workspace import create_append_writer


def load_user_files(
    spark: SparkSession,
    folder: str,
    output: str,
    quarantine: str,
    line_end: str | None = None,
) -> DataFrame:
    """Write valid lines as Parquet, quarantine invalid lines as text, and return the loaded rows.

    Nothing is written if ``output`` already has data, or ``quarantine`` has data that differs from
    this load's invalid lines. This protects earlier loads and lets an interrupted load be retried.
    """
    lines = read_lines(spark, folder, line_end)
    invalid_df = get_invalid_lines(lines)
    if FileSystemPath(spark, output).has_data():
        raise FileExistsError(f"{output} holds data already.")
    if FileSystemPath(spark, quarantine).has_data():
        quarantined_df = read_lines(spark, quarantine, line_end)
        if (
            not quarantined_df.exceptAll(invalid_df)
            .union(invalid_df.exceptAll(quarantined_df))
            .isEmpty()
        ):
            raise FileExistsError(f"{quarantine} holds the lines of another load.")
    else:
        create_append_writer(invalid_df).text(quarantine, lineSep=line_end)
    create_append_writer(good_lines(lines).select(*column_names(USERS_SCHEMA))).parquet(
        output
    )
    return spark.read.schema(USERS_SCHEMA).parquet(output)


def find_duplicate_records(lines: DataFrame) -> DataFrame:
    """Return each duplicated user record with its occurrence count and first line ID."""
    grouped = good_lines(lines).groupBy(*column_names(USERS_SCHEMA))
    return grouped.agg(
        F.expr("count(*) AS copies"), F.expr("min(line_id) AS first_line_id")
    ).filter("copies > 1")


def reload_member_table(table: str, members: DataFrame, lines: DataFrame) -> DataFrame:
    """Overwrite an ORC table with ``members``, then append the exported users."""
    spark = members.sparkSession
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({MEMBERS_SCHEMA}) USING orc",
        {"table": table},
    )
    members.select(*column_names(MEMBERS_SCHEMA)).write.insertInto(
        table, overwrite=True
    )
    good_lines(lines).select("user_id", "username").write.insertInto(table)
    return spark.table(table)


class CurrentNameTable:
    """A persistent user table with one current name per user.

    Each row stores the date and line ID of its source record and is only replaced by a later
    record, so merging exports is idempotent and order-independent.
    """

    _SCHEMA = f"{MEMBERS_SCHEMA}, updated_on date, line_id bigint, was_member boolean"

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, self._SCHEMA, self._latest)

    def add_members(self, members: DataFrame) -> None:
        """Add existing members, keeping the lexicographically smallest name for each ID."""
        batch_df = members.filter("member_id IS NOT NULL").selectExpr(
            *column_names(MEMBERS_SCHEMA),
            "date(NULL) AS updated_on",
            "bigint(NULL) AS line_id",
            "true AS was_member",
        )
        self._table.add(self._table.last_batch() + 1, self._latest(batch_df))

    def merge_export(self, lines: DataFrame) -> None:
        """Upsert the valid lines that have a parseable date."""
        batch_df = (
            good_lines(lines)
            .withColumn("updated_on", parse_date("date_text"))
            .filter("updated_on IS NOT NULL")
            .selectExpr(
                "user_id AS member_id",
                "username AS member_name",
                "updated_on",
                "line_id",
                "false AS was_member",
            )
        )
        self._table.add(self._table.last_batch() + 1, self._latest(batch_df))

    def read(self) -> DataFrame:
        """Return ``(member_id, member_name, updated_on, change)`` for each user.

        ``change`` is 'inserted', 'updated' or 'kept'.
        """
        change_expr = """CASE WHEN NOT was_member THEN 'inserted'
            WHEN updated_on IS NULL THEN 'kept' ELSE 'updated' END AS change"""
        return self._table.read().selectExpr(
            "member_id", "member_name", "updated_on", change_expr
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        export_record_expr = (
            "if(updated_on IS NULL, NULL, struct(updated_on, line_id, member_name))"
        )
        return (
            df.groupBy("member_id")
            .agg(
                F.expr(f"max({export_record_expr}) AS latest"),
                F.expr("min(member_name) AS lowest_name"),
                F.expr("bool_or(was_member) AS was_member"),
            )
            .selectExpr(
                "member_id",
                "coalesce(latest.member_name, lowest_name) AS member_name",
                "latest.updated_on",
                "latest.line_id",
                "was_member",
            )
        )
