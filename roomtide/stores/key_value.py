"""Redis integration for deployments that use it for dashboards and the gift dictionary."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession

from roomtide.schemas import KEY_VALUE_SCHEMA
from roomtide.workspace import create_literal_df

REDIS_SCHEMES = ("redis://", "rediss://")
_KEYS_PER_CALL = 500


@dataclass(frozen=True)
class KeyValueServer:
    """Reads from and writes to a key-value server, namespacing all keys with ``prefix``.

    ``connect`` is a factory for clients with ``get``, ``mset`` and ``close`` methods. It is called
    on both the driver and the executors.
    """

    connect: Callable[[], object]
    prefix: str = ""

    @classmethod
    def at(cls, url: str, prefix: str = "") -> KeyValueServer:
        """Create an instance from a Redis URL.

        Requires the optional ``redis`` package on both the driver and the executors.
        """
        try:
            import redis
        except ImportError as error:
            raise RuntimeError(
                "Install the redis package to use a key-value server."
            ) from error
        return cls(partial(redis.from_url, url, decode_responses=True), prefix)

    def read_entries(self, spark: SparkSession, *keys: str) -> DataFrame:
        """Return the current entries for ``keys``, omitting any that do not exist."""
        with closing(self.connect()) as client:
            values = {key: client.get(self.prefix + key) for key in keys}
        entries = [
            {"entry_name": k, "entry_value": v}
            for k, v in values.items()
            if v is not None
        ]
        return create_literal_df(spark, entries, KEY_VALUE_SCHEMA)

    def set_documents(self, documents: DataFrame) -> None:
        """Idempotently write each payload under the key ``snapshot`` or ``snapshot:grp``."""
        connect, prefix = self.connect, self.prefix

        def write_partition(rows: Iterator[Row]) -> None:
            with closing(connect()) as client:
                for chunk in batched(rows, _KEYS_PER_CALL):
                    client.mset({prefix + key: payload for key, payload in chunk})

        keyed_df = documents.selectExpr(
            "concat_ws(':', snapshot, nullif(grp, ''))", "payload"
        )
        keyed_df.foreachPartition(write_partition)
