"""Publish keyed messages to Kafka or to a file-based substitute with one directory per topic."""

from __future__ import annotations

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.sources.message_log import KAFKA_SCHEME, open_log

log = logging.getLogger(__name__)


def producer_options(brokers: str, topic: str) -> dict[str, str]:
    """Return options for an idempotent producer that requires acks from all in-sync replicas."""
    return {
        "kafka.bootstrap.servers": brokers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }


def publish(messages: DataFrame, target: str, topic: str) -> None:
    """Publish ``(msg_key, msg_value)`` rows, blocking until all are stored and raising on failure.

    ``target`` is ``kafka://host:port,...`` or a directory. Kafka delivery is at-least-once, since
    task retries can produce duplicates; directory output is committed once per task.
    """
    if target.startswith(KAFKA_SCHEME):
        options = producer_options(target.removeprefix(KAFKA_SCHEME), topic)
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.save(format="kafka", **options)
    else:
        messages.select("msg_key", "msg_value").write.parquet(
            _topic_path(target, topic), "append"
        )
    log.info("All messages are stored in topic %s.", topic)


def read_published(spark: SparkSession, target: str, topic: str) -> DataFrame:
    """Return ``(topic, msg_key, msg_value)`` for every message published to the topic."""
    if target.startswith(KAFKA_SCHEME):
        return (
            open_log(target)
            .read(spark, [topic])
            .select("topic", "msg_key", "msg_value")
        )
    df = spark.read.schema("msg_key string, msg_value string").parquet(
        _topic_path(target, topic)
    )
    return df.select(F.lit(topic).alias("topic"), "msg_key", "msg_value")


def _topic_path(target: str, topic: str) -> str:
    return f"{target}/topic={quote(topic, safe='')}"
