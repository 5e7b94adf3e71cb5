"""Incremental daily load of user exports into a persistent table, with a per-file report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import parse_date
from roomtide.operators.skew import broadcast_if_few
from roomtide.schemas import MEMBERS_SCHEMA, column_names
from roomtide.sources.user_exports import with_user_fields
from roomtide.workspace import materialize

OUTCOMES = ("inserted", "stale", "renamed", "confirmed")
_COUNT_COLUMNS = ("lines", "rejected", "superseded", *OUTCOMES, "members_after")
_REPORT_SCHEMA = ", ".join(
    ["file_name string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
)
_USERS_SCHEMA = f"{MEMBERS_SCHEMA}, updated_on date"


class UserSync:
    """Maintains two catalog tables: each user's current name, and a report of loaded files.

    Each run first writes a full snapshot to ``<users>_states``, alongside the previous snapshot.
    The report is written last, as a single file, and acts as the commit marker for the new
    snapshot. A run that fails at any point before that restarts from the same state.
    """

    def __init__(self, spark: SparkSession, users: str, report: str, quarantine: str):
        self._spark, self._quarantine = spark, quarantine
        self._users = users
        self._report = report
        self._states = f"{users}_states"
        for table, ddl in (
            (users, f"({_USERS_SCHEMA}) USING parquet"),
            (report, f"({_REPORT_SCHEMA}, run bigint) USING parquet"),
            (
                self._states,
                f"({_USERS_SCHEMA}, side int) USING parquet PARTITIONED BY (side)",
            ),
        ):
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) {ddl}", {"table": table}
            )

    def report(self) -> DataFrame:
        """Return line counts by outcome and the resulting user count for each loaded file."""
        return self._spark.table(self._report).drop("run")

    def load(self, lines: DataFrame, members: DataFrame) -> DataFrame:
        """Load files not yet in the report, in file name order, and return the updated report.

        ``members`` seeds the first run, using the lexicographically smallest name for each ID.
        """
        existing_report_df = self._spark.table(self._report)
        (run_id,) = existing_report_df.selectExpr("coalesce(max(run) + 1, 0)").first()
        lines = lines.join(
            broadcast_if_few(existing_report_df.select("file_name")),
            "file_name",
            "left_anti",
        )
        if run_id and lines.isEmpty():
            return self.report()

        updated_on = F.when(F.col("user_id").isNotNull(), parse_date("date_text"))
        parsed_df = with_user_fields(lines).withColumn("updated_on", updated_on)
        rejected_df = parsed_df.filter("updated_on IS NULL").selectExpr(
            *lines.columns, f"{run_id} AS run"
        )
        writer = rejected_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._quarantine, mode="overwrite", partitionBy="run")

        previous_state_df = (
            self._state(run_id - 1) if run_id else _deduplicate_members(members)
        )
        history_df = materialize(
            _with_outcomes(
                previous_state_df, parsed_df.filter("updated_on IS NOT NULL")
            )
        )
        latest_df = history_df.groupBy("member_id").agg(
            F.expr("max(struct(updated_on, file_name, member_name)) AS last")
        )
        self._spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION (side = {run_id % 2}) "
            "SELECT member_id, last.member_name, last.updated_on FROM {latest}",
            {"table": self._states},
            latest=latest_df,
        )
        self._state(run_id).write.insertInto(self._users, overwrite=True)
        report_df = _build_sync_report(parsed_df, history_df).selectExpr(
            *column_names(_REPORT_SCHEMA), f"{run_id}L AS run"
        )
        report_df.repartition(1).write.insertInto(self._report)
        return self.report()

    def _state(self, run_id: int) -> DataFrame:
        return (
            self._spark.table(self._states).filter(f"side = {run_id % 2}").drop("side")
        )


def _deduplicate_members(members: DataFrame) -> DataFrame:
    grouped = members.filter("member_id IS NOT NULL").groupBy("member_id")
    return grouped.agg(
        F.expr("min(member_name) AS member_name"), F.expr("date(NULL) AS updated_on")
    )


def _with_outcomes(previous_state_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Union the previous state with each file's latest record per user, labelled by outcome."""
    updates_df = (
        valid_df.groupBy("file_name", F.col("user_id").alias("member_id"))
        .agg(F.expr("max(struct(updated_on, line_id, username)) AS last"))
        .selectExpr(
            "file_name", "member_id", "last.username AS member_name", "last.updated_on"
        )
    )
    previous_record_expr = """max(struct(updated_on, file_name, member_name)) OVER (
        PARTITION BY member_id ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS held"""
    outcome_expr = """CASE
        WHEN file_name IS NULL THEN NULL
        WHEN held IS NULL THEN 'inserted'
        WHEN held.updated_on > updated_on THEN 'stale'
        WHEN held.member_name <=> member_name THEN 'confirmed'
        ELSE 'renamed'
    END AS outcome"""
    combined_df = updates_df.unionByName(previous_state_df, allowMissingColumns=True)
    return combined_df.selectExpr("*", previous_record_expr).selectExpr(
        *combined_df.columns, outcome_expr
    )


def _build_sync_report(parsed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    outcome_counts_df = history_df.groupBy("file_name").agg(
        *(F.expr(f"count_if(outcome = '{name}') AS {name}") for name in OUTCOMES)
    )
    initial_member_count = history_df.filter("file_name IS NULL").count()
    return (
        parsed_df.groupBy("file_name")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(updated_on IS NULL) AS rejected"),
        )
        .join(outcome_counts_df, "file_name", "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"lines - rejected - {' - '.join(OUTCOMES)} AS superseded",
            f"{initial_member_count} + sum(inserted) OVER (ORDER BY file_name) AS members_after",
        )
    )
