"""Shared CLI argument definitions, and helpers that open the sources and stores they specify."""

from __future__ import annotations

import argparse
import json
import os
from argparse import Namespace
from collections.abc import Callable
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from roomtide import schemas
from roomtide.analytics.boards import CHAT_LEADERBOARDS, GIFT_LEADERBOARDS
from roomtide.analytics.vehicles import RESET_TIME
from roomtide.plans.catalog import QUERIES
from roomtide.sources.database import Database
from roomtide.sources.gift_dictionary import (
    CURRENT_VERSION,
    NEXT_VERSION,
    GiftDictionary,
)
from roomtide.sources.lexicon import Lexicon
from roomtide.sources.message_log import MessageLog, Offsets, open_log
from roomtide.stores.key_value import REDIS_SCHEMES, KeyValueServer
from roomtide.stores.snapshots import SnapshotStore

PASSWORD_ENV_VAR = "ROOMTIDE_DB_PASSWORD"

LEADERBOARDS = {board.name: board for board in (*CHAT_LEADERBOARDS, *GIFT_LEADERBOARDS)}


def _parse_topics(text: str) -> list[str]:
    topics = [topic for topic in text.split(",") if topic]
    if not topics:
        raise argparse.ArgumentTypeError("name at least one topic")
    return topics


def _parse_start_offsets(text: str) -> Offsets:
    try:
        return {
            topic: {
                int(partition): int(offset) for partition, offset in partitions.items()
            }
            for topic, partitions in json.loads(text).items()
        }
    except (AttributeError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            "expected an offset per topic and partition"
        ) from error


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


_SETTING_ARG_OPTIONS = {
    "type": _parse_setting,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
ARGUMENTS = {
    "source": {"help": "kafka://host:port,... or a folder of Parquet files"},
    "topics": {"help": "comma-separated topics", "type": _parse_topics},
    "group": {"help": "consumer group"},
    "checkpoint": {"help": "shared folder from which the job resumes"},
    "board": {"help": "the ranking to keep", "choices": LEADERBOARDS},
    "statement": {"help": "SQL statement"},
    "folder": {"help": "input file or folder"},
    "data": {"help": "folder that holds each table as <table>.parquet"},
    "day": {
        "help": "only this UTC day",
        "type": date.fromisoformat,
        "action": "append",
    },
    "province": {"help": "the province to rebuild"},
    "external_table": {"help": "catalog table to declare over the output folder"},
    "output": {"help": "folder for the result"},
    "quarantine": {"help": "folder for the rows that are set aside"},
    "target": {"help": "kafka://host:port,... or a folder"},
    "topic": {"help": "name of the topic"},
    "url": {"help": f"JDBC URL; the password is read from ${PASSWORD_ENV_VAR}"},
    "table": {"help": "database table"},
    "member_table": {"help": "catalog table of members"},
    "target_table": {"help": "catalog table to write"},
    "snapshot": {"help": "name of a snapshot, such as wordsWindow"},
    "query": {"help": "one of the names that 'queries' lists", "choices": QUERIES},
    "lexicon": {"help": "Parquet table of dictionary words"},
    "kv-store": {
        "help": "Parquet table or redis:// URL that holds the gift dictionary"
    },
    "publish-to": {"help": "redis:// URL at which to set the snapshots as well"},
    "key-prefix": {"help": "prefix of all keys on a redis:// server", "default": ""},
    "snapshots": {
        "help": "folder of the snapshot store (for streams: within the checkpoint)"
    },
    "offsets": {"help": "folder of the offset store (default: within the checkpoint)"},
    "commits": {
        "help": "Parquet table of commits from which to start an unused offset store"
    },
    "history": {"help": "Parquet table of archived chats"},
    "chat-topic": {"help": "the topic that holds chats", "default": schemas.CHAT_TOPIC},
    "gift-topic": {"help": "the topic that holds gifts", "default": schemas.GIFT_TOPIC},
    "start": {
        "help": 'start offsets, such as {"chat": {"0": 1}}',
        "type": _parse_start_offsets,
    },
    "switch_at": {
        "help": "time of the change, UTC by default",
        "type": datetime.fromisoformat,
    },
    "reset-at": {
        "help": "UTC time of day",
        "type": time.fromisoformat,
        "default": RESET_TIME,
    },
    "of": {"help": "the room or gift, for snapshots that have groups", "default": ""},
    "parameter": {"help": "value for a :NAME marker", **_SETTING_ARG_OPTIONS},
    "property": {"help": "JDBC option, such as user=NAME", **_SETTING_ARG_OPTIONS},
    "source-option": {
        "help": "reader option, such as kafka.security.protocol=SSL",
        **_SETTING_ARG_OPTIONS,
    },
    "name": {"help": "only this snapshot; may be repeated", "action": "append"},
    "head": {"help": "show only so many records of each batch", "type": int},
    "exports": {
        "help": "folder of user text files, in place of the data folder's user_lines"
    },
    "members": {"help": "Parquet table of members"},
    "report_table": {"help": "catalog table that lists the files loaded"},
    "chat_table": {"help": "catalog table of archived chats"},
    "gift_table": {"help": "catalog table of archived gifts"},
    "users": {"help": "Parquet table with a column uid"},
    "replace": {"help": "replace the table if it exists", "action": "store_true"},
    "once": {
        "help": "take what is there now, show the result and stop",
        "action": "store_true",
    },
    "batch-size": {
        "help": "most records (Kafka) or files (folder) per batch",
        "type": int,
    },
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]


class CommandRegistry(dict[str, tuple[Command, list[str]]]):
    """Maps command names to handlers and argument specs. Returned DataFrames are displayed."""

    def add(self, name: str, arg_specs: str) -> Callable[[Command], Command]:
        """Register a command. Each argument is positional, ``--optional`` or ``--required!``."""

        def register(handler: Command) -> Command:
            self[name] = (handler, arg_specs.split())
            return handler

        return register


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def open_message_log(args: Namespace) -> MessageLog:
    consumer_group = getattr(args, "group", None)
    return open_log(
        args.source, args.batch_size, consumer_group, dict(args.source_option)
    )


def load_lexicon(spark: SparkSession, args: Namespace) -> Lexicon:
    return Lexicon(read_table(spark, args.lexicon, schemas.LEXICON_SCHEMA))


def read_kv_store(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kv_store.startswith(REDIS_SCHEMES):
        server = KeyValueServer.at(args.kv_store, args.key_prefix)
        return server.read_entries(spark, CURRENT_VERSION, NEXT_VERSION)
    return read_table(spark, args.kv_store, schemas.KEY_VALUE_SCHEMA)


def load_gift_dictionary(spark: SparkSession, args: Namespace) -> GiftDictionary:
    return GiftDictionary(read_kv_store(spark, args))


def open_snapshot_store(
    spark: SparkSession, path: str, args: Namespace
) -> SnapshotStore:
    server = (
        KeyValueServer.at(args.publish_to, args.key_prefix) if args.publish_to else None
    )
    return SnapshotStore(spark, path, server)


def open_database(spark: SparkSession, args: Namespace) -> Database:
    properties = dict(args.property)
    if PASSWORD_ENV_VAR in os.environ:
        properties["password"] = os.environ[PASSWORD_ENV_VAR]
    return Database(spark, args.url, properties)
