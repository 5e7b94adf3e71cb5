"""Gift name lookup, stored in the key-value store as one JSON object mapping ID to name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.payloads import STRICT_JSON_OPTIONS
from roomtide.operators.skew import get_shuffle_partitions
from roomtide.workspace import materialize

CURRENT_VERSION = "gift_names"
NEXT_VERSION = "gift_names_next"
# Dashboard label ("unknown") for gifts that have no name in the dictionary.
UNKNOWN_GIFT = "未知"
MAX_BROADCAST_BYTES = 4 << 20
_MAX_SALTS = 256


def load_dictionary_rows(
    kv_store: DataFrame, version: str = CURRENT_VERSION
) -> DataFrame:
    """Load one version as ``(gid_text, gift_name)`` rows; empty if it is missing or malformed."""
    return _members(kv_store.filter(F.col("entry_name") == version))


def _members(entry_df: DataFrame) -> DataFrame:
    map_expr = f"from_json(entry_value, 'map<string,string>', {STRICT_JSON_OPTIONS})"
    return (
        entry_df.selectExpr(f"posexplode({map_expr}) AS (place, gid_text, gift_name)")
        .groupBy("gid_text")
        .agg(F.max_by("gift_name", "place").alias("gift_name"))
    )


class GiftDictionary:
    """A snapshot of one dictionary version, taken at construction.

    It is broadcast if its JSON fits within ``max_broadcast_bytes``. Otherwise it is materialized
    and joined on a salted key, with each name replicated per salt, to avoid skew on popular IDs.
    """

    def __init__(
        self,
        kv_store: DataFrame,
        version: str = CURRENT_VERSION,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        can_broadcast = F.octet_length("entry_value") <= max_broadcast_bytes
        entry_df = kv_store.filter(F.col("entry_name") == version)
        entry_row = entry_df.select(F.when(can_broadcast, F.col("entry_value"))).first()
        json_text = "{}" if entry_row is None else entry_row[0]
        if json_text is None:
            self._salts = min(get_shuffle_partitions(entry_df), _MAX_SALTS)
            salt_expr = f"explode(sequence(0, {self._salts - 1})) AS gid_salt"
            self._names = materialize(_members(entry_df)).selectExpr("*", salt_expr)
        else:
            self._salts = None
            single_row_df = kv_store.sparkSession.range(1, numPartitions=1)
            self._names = F.broadcast(
                _members(single_row_df.select(F.lit(json_text).alias("entry_value")))
            )

    def with_names(
        self, gifts: DataFrame, default: str | None = UNKNOWN_GIFT
    ) -> DataFrame:
        """Look up ``gift_name`` by ``gid``, overwriting any name supplied by the sender."""
        gifts = gifts.drop("gift_name")
        join_condition = F.expr("string(gid) = gid_text")
        if self._salts:
            join_condition &= F.pmod(
                F.hash(*gifts.columns), F.lit(self._salts)
            ) == F.col("gid_salt")
        return (
            gifts.join(self._names, join_condition, "left")
            .withColumn("gift_name", F.coalesce("gift_name", F.lit(default)))
            .drop("gid_text", "gid_salt")
        )
