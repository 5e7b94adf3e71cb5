"""Date-partitioned chat and gift archives that support permanent erasure of user data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import from_millis_sql, utc_date
from roomtide.operators.skew import broadcast_if_few, skew_join
from roomtide.stores.daily_table import OVERWRITE_MODE, empty_partition
from roomtide.workspace import materialize, settings

DAY = "archive_day"


def chat_day() -> Column:
    return utc_date("sent_at")


def gift_day() -> Column:
    return utc_date(from_millis_sql("sent_ms"))


class DayArchive:
    """A catalog table with a ``uid`` column, partitioned by UTC day. Assumes a single writer."""

    def __init__(self, spark: SparkSession, table: str):
        self._spark = spark
        self._table = table
        self._journal = f"{table}_erasing"

    def create(self, df: DataFrame, day: Column) -> None:
        """Save ``df`` as a new table. Rows with a null day go to the default partition."""
        archive = df.withColumn(DAY, day).hint("rebalance", DAY)
        archive.write.saveAsTable(self._table, format="parquet", partitionBy=DAY)

    def erase(self, users: DataFrame) -> DataFrame:
        """Delete the users' rows by ``uid``. Return ``(day, rows_erased, rows_left, users_left)``.

        Only affected partitions are rewritten. Their retained rows are first staged in the journal
        table ``<table>_erasing``, which is dropped on completion. An existing journal is applied
        first, so rerun after an interruption, before anything else writes to the archive.
        """
        erased_counts = []
        if self._spark.catalog.tableExists(self._journal):
            erased_counts.append(self._apply_journal())
        self._write_journal(users)
        erased_counts.append(self._apply_journal())

        stats = (
            self._spark.table(self._table)
            .groupBy(DAY)
            .agg(
                F.expr("count(*) AS rows_left"),
                F.expr("count(DISTINCT nullif(uid, 0)) AS users_left"),
            )
        )
        for counts in erased_counts:
            stats = stats.unionByName(counts, allowMissingColumns=True)
        measures = ("rows_erased", "rows_left", "users_left")
        return stats.groupBy(DAY).agg(
            *(F.expr(f"coalesce(sum({m}), 0) AS {m}") for m in measures)
        )

    def _write_journal(self, users: DataFrame) -> None:
        """Stage the retained rows and the erased row count for each affected partition."""
        archive = self._spark.table(self._table)
        user_ids = materialize(
            users.selectExpr("bigint(uid) AS uid", "true AS is_listed").distinct()
        )
        user_counts = archive.groupBy(DAY, "uid").count().join(user_ids, "uid")
        day_counts = materialize(
            user_counts.groupBy(DAY).agg(F.sum("count").alias("rows_erased"))
        )
        # Safe to collect: at most one row per table partition.
        days = [day for (day,) in day_counts.select(F.unix_date(DAY)).collect()]
        day_filter = F.coalesce(
            F.unix_date(DAY).isin(days), F.col(DAY).isNull() & F.lit(None in days)
        )
        flagged = skew_join(
            archive.filter(day_filter), broadcast_if_few(user_ids), "uid", "left"
        )
        retained = flagged.filter("is_listed IS NULL").select(*archive.columns)
        journal = retained.unionByName(day_counts, allowMissingColumns=True)
        # The table is registered in the catalog only after the write completes.
        journal.write.saveAsTable(self._journal, format="parquet", mode="overwrite")

    def _apply_journal(self) -> DataFrame:
        spark = self._spark
        journal = self._spark.table(self._journal)
        retained = journal.filter("rows_erased IS NULL").select(
            *spark.table(self._table).columns
        )
        day_counts = materialize(
            journal.filter("rows_erased IS NOT NULL").select(DAY, "rows_erased")
        )
        with settings(spark, {OVERWRITE_MODE: "dynamic"}):
            retained.hint("rebalance", DAY).write.insertInto(
                self._table, overwrite=True
            )
        empty_days = (
            day_counts.select(DAY)
            .subtract(retained.select(DAY))
            .selectExpr(f"string({DAY})")
        )
        for (day,) in empty_days.collect():
            empty_partition(retained.drop(DAY), self._table, DAY, day)
        spark.sql("DROP TABLE IDENTIFIER(:table) PURGE", {"table": self._journal})
        return day_counts


def erase_users(chats: DayArchive, gifts: DayArchive, users: DataFrame) -> DataFrame:
    """Erase the users from both archives and return counts per archive and day."""
    users = materialize(users.select("uid"))
    chat_stats = chats.erase(users)
    gift_stats = gifts.erase(users)
    return chat_stats.selectExpr("'chat' AS archive", "*").union(
        gift_stats.selectExpr("'gift'", "*")
    )
