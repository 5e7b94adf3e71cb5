"""Tests for the message log and gift dictionary.

Hosts and messages are synthetic; no test connects to Kafka.
"""

import json
from collections import Counter

import pytest

from roomtide.plans.payloads import chat_decode
from roomtide.schemas import KEY_VALUE_SCHEMA, MESSAGES_SCHEMA
from roomtide.sources.gift_dictionary import (
    UNKNOWN_GIFT,
    GiftDictionary,
    load_dictionary_rows,
)
from roomtide.sources.message_log import (
    FileLog,
    KafkaLog,
    from_kafka_records,
    filter_from_offsets,
    from_station_records,
    open_log,
)
from roomtide.stores.topics import producer_options
from tests.comparison import collect_row_counts
from tests.made_up import START, create_df, make_message, write_data_dir


def test_kafka_options():
    log = open_log("kafka://one.example:9092,two.example:9092", batch_size=500)
    assert log.options(["chat", "gift"]) == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "chat,gift",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    start_offsets = log.options(["chat"], {"chat": {0: 7}})["startingOffsets"]
    assert json.loads(start_offsets) == {"chat": {"0": 7}}
    assert producer_options("one.example:9092", "chat")["kafka.acks"] == "all"
    assert open_log("/some/folder", 2) == FileLog("/some/folder", 2)


def test_converts_kafka_records_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = [
        ("七".encode(), b"a\xff", "chat", 2, 5, START),
        (None, None, "chat", 0, 6, START),
    ]
    messages_df = from_kafka_records(create_df(spark, records, schema))
    assert messages_df.dtypes == create_df(spark, [], MESSAGES_SCHEMA).dtypes
    assert collect_row_counts(messages_df) == Counter(
        [
            make_message(5, "a\ufffd", key="七", partition=2),
            make_message(6, None, key=None),
        ]
    )


def test_start_offsets_apply_only_to_specified_partitions(spark):
    expected = [
        make_message(3, ""),
        make_message(0, "", partition=1),
        make_message(0, "", "gift"),
    ]
    messages_df = create_df(spark, [make_message(2, ""), *expected], MESSAGES_SCHEMA)
    assert collect_row_counts(
        filter_from_offsets(messages_df, {"chat": {0: 3}})
    ) == Counter(expected)


def test_start_offsets_are_pushed_down_to_scan_and_resolved_for_kafka(
    spark, awkward_dir, monkeypatch
):
    start_offsets = {"chat": {0: 3, 1: 3}, "other": {0: 1}}
    messages_df = filter_from_offsets(
        FileLog(f"{awkward_dir}/messages.parquet").read(spark), start_offsets
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        messages_df._jdf.queryExecution(), "formatted"
    )
    assert "GreaterThanOrEqual(msg_offset,3)" in plan.partition("PushedFilters")[2]

    offset_ranges = [("chat", 0, 0, 9), ("chat", 1, 5, 9), ("gift", 0, 0, 9)]
    schema = (
        "topic string, partition_id bigint, from_offset bigint, until_offset bigint"
    )
    monkeypatch.setattr(
        KafkaLog, "bounds", lambda *_: create_df(spark, offset_ranges, schema)
    )
    resolved_offsets = KafkaLog("one.example:9092").complete_start(
        spark, ["chat", "gift"], start_offsets
    )
    assert resolved_offsets == {"chat": {0: 3, 1: -2}, "gift": {0: -2}}


def test_consumer_group_and_extra_options_are_passed_to_kafka():
    log = open_log(
        "kafka://one.example:9092", None, "tracker", {"kafka.security.protocol": "SSL"}
    )
    expected_options = {"kafka.group.id": "tracker", "kafka.security.protocol": "SSL"}
    assert expected_options.items() <= log.options(
        ["station"]
    ).items() and "SSL" not in repr(log)


def test_converts_station_records_to_readings(spark):
    records_df = spark.sql(
        """SELECT 't' topic, 1 `partition`, id `offset`, binary('5') key, binary('noon') value,
        if(id = 0, NULL, array(struct('vehicle' AS key, binary('bus') AS value))) headers
        FROM range(2)"""
    )
    readings = from_station_records(records_df).collect()
    assert readings == [("t", 1, 0, None, "5", "noon"), ("t", 1, 1, "bus", "5", "noon")]


def test_decoding_pushes_down_topic_filter_and_avoids_python_udfs(spark, awkward_dir):
    plan = (
        chat_decode(spark, awkward_dir)._jdf.queryExecution().executedPlan().toString()
    )
    assert "EqualTo(topic,chat)" in plan
    assert plan.count("from_json") == 1 and "Python" not in plan


def _names(spark, dictionary, *gids):
    enriched_df = dictionary.with_names(
        create_df(spark, [(gid,) for gid in gids], "gid bigint")
    )
    return [row.gift_name for row in sorted(enriched_df.collect())]


@pytest.mark.parametrize("text", [None, "", "[1]", "null", '{"1":"cut', "plain text"])
def test_missing_or_malformed_dictionary_falls_back_to_unknown_gift(spark, text):
    kv_store_df = create_df(
        spark, [] if text is None else [("gift_names", text)], KEY_VALUE_SCHEMA
    )
    assert load_dictionary_rows(kv_store_df).isEmpty()
    assert _names(spark, GiftDictionary(kv_store_df), 1) == [UNKNOWN_GIFT]


@pytest.mark.parametrize("max_bytes", [5, 1000])
def test_dictionary_ignores_source_updates_with_or_without_broadcast(
    spark, tmp_path, max_bytes
):
    write_data_dir(
        tmp_path, {"kv_store": [("gift_names", '{"1":"a","07":"b","2":"c","2":null}')]}
    )
    kv_store_df = spark.read.parquet(str(tmp_path / "kv_store.parquet"))
    dictionary = GiftDictionary(kv_store_df, max_broadcast_bytes=max_bytes)
    write_data_dir(tmp_path, {"kv_store": [("gift_names", '{"1":"changed"}')]})
    assert _names(spark, dictionary, 1, 2, 7) == ["a", UNKNOWN_GIFT, UNKNOWN_GIFT]
