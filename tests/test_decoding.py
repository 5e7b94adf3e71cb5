"""Tests for strict and permissive decoding. All payloads, including corrupt ones, are synthetic."""

import json
import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from roomtide.operators import decoding
from roomtide.plans.payloads import publish_messages
from roomtide.schemas import CHATS_SCHEMA, MESSAGES_SCHEMA
from tests.comparison import collect_row_counts
from tests.made_up import START, chat, create_df, gift, make_message, to_epoch_millis

EPOCH = datetime.fromtimestamp(0, timezone.utc)

VALID_PAYLOADS = {
    '{"uid":1,"snick":"a","rid":5}': (1, "a", None, None, 5),
    "{}": (0, None, None, None, 0),
    '{"uid":null}': (0, None, None, None, 0),
    '{"uid":"-007","rid":1.9}': (-7, None, None, None, 1),
    '{"uid":-2147483648.9,"rid":25e-1}': (-2147483648, None, None, None, 2),
    '\n {"uid" : 1} and "more': (1, None, None, None, 0),
    '{"uid":{"a":1,"a":2},"uid":3}': (3, None, None, None, 0),
    '{"\\u0075id":4}': (4, None, None, None, 0),
    '{"snick":1.50,"content":true}': (0, "1.50", "true", None, 0),
    '{"snick":"{\\"a\\":1}","content":"|1|"}': (0, '{"a":1}', "|1|", None, 0),
    '{"date":"2025-03-14T23:50:00.000Z"}': (0, None, None, START, 0),
    '{"date":-1}': (0, None, None, EPOCH - timedelta(milliseconds=1), 0),
    chat("null", "content", 1999999999): (1999999999, "content", "null", START, 1),
    chat("}, ", ""): (1, "", "}, ", START, 1),
    chat("长" * 200_000 + '"' * 50_000): (
        1,
        "amy",
        "长" * 200_000 + '"' * 50_000,
        START,
        1,
    ),
}
INVALID_PAYLOADS = {
    None: "empty",
    "": "empty",
    " ": "not_object",
    "null": "not_object",
    '[{"uid":1}]': "not_object",
    '{"uid":1': "not_object",
    '{"uid":01}': "not_object",
    "{1:2}": "not_object",
    "{'uid':1}": "not_object",
    '{"uid":NaN}': "not_object",
    '{"snick":"a\nb"}': "not_object",
    '{"snick":' + "[" * 5000: "not_object",
    '{"UID":1}': "unknown_field",
    '{"uid":"x","extra":null}': "unknown_field",
    '{"uid":"1.9"}': "bad_value",
    '{"uid":"+1"}': "bad_value",
    '{"uid":"1\\n"}': "bad_value",
    '{"uid":true}': "bad_value",
    '{"uid":1,"uid":[]}': "bad_value",
    '{"uid":1e999}': "bad_value",
    chat(uid=2**31): "bad_value",
    '{"snick":{"a":1}}': "bad_value",
    '{"date":"1700000000000"}': "bad_value",
    '{"date":1.5}': "bad_value",
    '{"date":9223372036854775807}': "bad_value",
    '{"date":"2025-02-30T00:00:00.000Z"}': "bad_value",
}


def _create_messages_df(spark, payloads, topic="chat"):
    return create_df(
        spark,
        [make_message(n, value, topic) for n, value in enumerate(payloads)],
        MESSAGES_SCHEMA,
    )


def _collect_by_offset(df, *columns):
    return {
        row[0]: row[1:] for row in collect_row_counts(df.select("msg_offset", *columns))
    }


def test_decodes_valid_chats(spark):
    decoded_df = decoding.decode_valid_chats(
        _create_messages_df(spark, [*VALID_PAYLOADS, *INVALID_PAYLOADS])
    )
    actual = _collect_by_offset(
        decoded_df, "uid", "snick", "chat_text", "sent_at", "rid"
    )
    assert actual == dict(enumerate(VALID_PAYLOADS.values()))


def test_rejected_messages_report_first_matching_reason(spark):
    rejected_df = decoding.get_rejected_messages(
        _create_messages_df(spark, [*INVALID_PAYLOADS, *VALID_PAYLOADS])
    )
    assert _collect_by_offset(rejected_df, "reason") == {
        n: (reason,) for n, reason in enumerate(INVALID_PAYLOADS.values())
    }


def test_gift_time_supports_full_int64_range(spark):
    time_payloads = [
        f'{{"time":{2**63 - 1}.9}}',
        f'{{"time":"{-(2**63)}"}}',
        "{}",
        f'{{"time":{2**63}}}',
    ]
    decoded_df = decoding.decode_valid_gifts(
        _create_messages_df(spark, [gift(), *time_payloads], "gift")
    )
    assert _collect_by_offset(decoded_df, "sent_ms", "gift_type") == {
        0: (to_epoch_millis(START), 3),
        1: (2**63 - 1, 0),
        2: (-(2**63), 0),
        3: (None, 0),
    }


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def _reject_json_constant(constant):
    raise ValueError(constant)


def _parse_leading_json(payload):
    decoder = json.JSONDecoder(
        parse_int=RawJsonNumber,
        parse_float=RawJsonNumber,
        parse_constant=_reject_json_constant,
    )
    try:
        return decoder.raw_decode(payload.lstrip(" \t\r\n"))[0]
    except ValueError:
        return None


def _convert_field(name, value):
    if name in ("snick", "content"):
        return json.dumps(value) if isinstance(value, bool) else _text_or_none(value)
    if not isinstance(value, str):
        return None
    if name != "date":
        is_numeric = isinstance(value, RawJsonNumber) or re.fullmatch("-?[0-9]+", value)
        return (
            int(Decimal(value))
            if is_numeric and -(2**31) - 1 < Decimal(value) < 2**31
            else None
        )
    try:
        if isinstance(value, RawJsonNumber):
            return EPOCH + timedelta(milliseconds=int(value))
        iso_match = re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", value)
        return datetime.fromisoformat(value) if iso_match else None
    except (ValueError, OverflowError):
        return None


def _text_or_none(value):
    return str(value) if isinstance(value, str) else None


def _reference_decode_chat(raw_fields):
    """Return the five chat fields and a validity flag for an object parsed by the ``json`` module."""
    fields = {
        n: _convert_field(n, raw_fields.get(n))
        for n in ("uid", "snick", "content", "date", "rid")
    }
    is_valid = all(
        n in fields and (v is None or fields[n] is not None)
        for n, v in raw_fields.items()
    )
    return (*fields.values(), is_valid)


def _generate_mutated_payloads(seeds, count):
    rng = random.Random(1)
    fragments = [
        *'{}[]":,\\|-.e0159 \n',
        "null",
        "true",
        '"uid":',
        '"date":',
        '""',
        "😂",
        "",
    ]
    for _ in range(count):
        payload = rng.choice(seeds)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(fragments)
                + payload[pos + rng.randrange(2) :]
            )
        yield payload


@pytest.fixture(scope="module")
def seeds():
    return [
        chat(),
        chat(None, None),
        *(p for p in [*VALID_PAYLOADS, *INVALID_PAYLOADS] if p and len(p) < 200),
    ]


def test_fuzzed_payloads_match_reference_decoder(spark, seeds):
    payloads = list(_generate_mutated_payloads(seeds + [chat()] * 10, 20_000))
    parsed_by_offset = {
        n: _parse_leading_json(payload) for n, payload in enumerate(payloads)
    }
    expected = {
        n: _reference_decode_chat(parsed)
        for n, parsed in parsed_by_offset.items()
        if isinstance(parsed, dict)
    }
    decoded_df = decoding.decode_chats_permissive(_create_messages_df(spark, payloads))
    actual = _collect_by_offset(
        decoded_df, "uid", "snick", "chat_text", "sent_at", "rid", "strict_ok"
    )
    assert [p for n, p in enumerate(payloads) if actual.get(n) != expected.get(n)] == []


def test_fuzzed_lists_are_exploded_only_if_all_elements_are_valid(spark, seeds):
    list_payloads = [f"[{chat()},{seed},{{}}]" for seed in seeds]
    payloads = list(_generate_mutated_payloads([*list_payloads, "[]", chat()], 10_000))
    expected = Counter()
    for offset, payload in enumerate(payloads):
        elements = _parse_leading_json(payload)
        if isinstance(elements, list) and all(isinstance(e, dict) for e in elements):
            chats = [_reference_decode_chat(element) for element in elements]
            if all(is_valid for *_, is_valid in chats):
                expected.update(
                    (offset, pos, c[0] or 0, c[2]) for pos, c in enumerate(chats)
                )
    exploded_df = decoding.explode_chat_lists(
        _create_messages_df(spark, payloads, "bulk")
    )
    actual = collect_row_counts(
        exploded_df.select("msg_offset", "pos", "uid", "chat_text")
    )
    assert {
        payloads[row[0]] for row in (actual - expected) + (expected - actual)
    } == set()


def test_chat_encoding_round_trips(spark, awkward_tables):
    chats_df = create_df(spark, awkward_tables["chat_history"], CHATS_SCHEMA)
    messages_df = decoding.encode_chats(chats_df).selectExpr("*", "'chat' AS topic")
    assert collect_row_counts(
        decoding.decode_valid_chats(messages_df).select(chats_df.columns)
    ) == collect_row_counts(chats_df)


def test_published_messages_decode_to_source_chats(spark, awkward_dir, awkward_tables):
    expected = Counter(
        ("chat", str(rid), uid, snick, text, sent_at and to_epoch_millis(sent_at), rid)
        for uid, snick, text, sent_at, rid in awkward_tables["chat_history"]
    )
    assert (
        collect_row_counts(publish_messages(spark, awkward_dir).drop("msg_value"))
        == expected
    )
