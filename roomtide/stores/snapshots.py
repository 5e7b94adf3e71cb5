"""A keyed store that serves rankings to dashboards as JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.filesystem import FileSystemPath
from roomtide.stores.batch_table import KeyedTable
from roomtide.stores.key_value import KeyValueServer
from roomtide.workspace import create_literal_df

DOCUMENTS_SCHEMA = "snapshot string, grp string, payload string"


class SnapshotStore(KeyedTable):
    """Stores the latest document for each snapshot and group.

    An empty ranking produces no document, so the last non-empty one is retained. Per-room and
    per-gift rankings use one document per group, since a single document would grow with the site.
    If ``server`` is given, every document is also written to it.
    """

    def __init__(
        self, spark: SparkSession, path: str, server: KeyValueServer | None = None
    ):
        super().__init__(spark, path, DOCUMENTS_SCHEMA, keys=["snapshot", "grp"])
        self._server = server

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> bool:
        if self._server:
            self._server.set_documents(df)
        return super().upsert(df, batch_id)

    def get(self, snapshot: str, group: str = "") -> str | None:
        """Return the document for a snapshot and group, or None if it was never published."""
        predicate = (F.col("snapshot") == snapshot) & (F.col("grp") == group)
        row = self.read(predicate).first()
        return row.payload if row else None

    def export(
        self, output_dir: str, snapshots: Sequence[str] | None = None
    ) -> DataFrame:
        """Export the documents of the given snapshots (all by default) and read them back.

        Each snapshot overwrites its ``snapshot=NAME`` partition with text files containing one
        document per line. Executors write the files; nothing is collected to the driver.
        """
        predicate = (
            F.lit(True)
            if snapshots is None
            else F.col("snapshot").isin(list(snapshots))
        )
        documents = self.read(predicate).select("snapshot", "payload")
        writer = documents.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("snapshot").text(output_dir)
        spark = documents.sparkSession
        if not FileSystemPath(spark, output_dir).has_data():
            return create_literal_df(spark, [], DOCUMENTS_SCHEMA)
        lines = spark.read.schema("payload string, snapshot string").text(output_dir)
        group_expr = "if(startswith(payload, '{'), from_json(payload, 'rid string').rid, '') AS grp"
        return lines.filter(predicate).selectExpr("snapshot", group_expr, "payload")
