"""Boundary tests with hand-computed results for synthetic rows at and just past each threshold."""

from collections import Counter
from datetime import date

import pytest

from roomtide.plans.catalog import QUERIES
from tests.comparison import collect_row_counts
from tests.made_up import at, chat, gift, make_message, to_epoch_millis, write_data_dir

ONE_MICROSECOND = 1e-6
# ``at(0)`` is ten minutes before the end of DAY.
DAY = date(2025, 3, 14)
NEXT_DAY = date(2025, 3, 15)
MIDNIGHT = 600
# Epoch microseconds mistakenly sent as milliseconds, giving a timestamp in the year 57171.
FAR_FUTURE_MILLIS = 1_741_989_600_405_000


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, *columns, **tables):
        result_df = QUERIES[name].run(spark, write_data_dir(tmp_path / name, tables))
        return collect_row_counts(result_df.selectExpr(*columns or "*"))

    return run_query


def make_chat_row(seconds, uid=1, rid=1, text="hi", snick="amy"):
    return (uid, snick, text, None if seconds is None else at(seconds), rid)


def gave(sent_ms, uid=1, rid=1, gid=1, label=None):
    return (uid, gid, "amy", label, rid, None, 0, sent_ms, 3)


def test_burst_lookback_is_exactly_ten_minutes(answer):
    chats = [
        make_chat_row(0, rid=rid, text=text) for rid in (1, 2) for text in "ba" * 5
    ]
    chats += (
        [make_chat_row(-600, rid=1)] * 7
        + [make_chat_row(-300, rid=1)] * 7
        + [make_chat_row(-ONE_MICROSECOND, rid=1)] * 6
    )
    chats += (
        [make_chat_row(-600, rid=2)] * 7
        + [make_chat_row(-300, rid=2)] * 7
        + [make_chat_row(-ONE_MICROSECOND, rid=2)] * 7
    )
    chats += [
        make_chat_row(-600 - ONE_MICROSECOND, rid=1),
        *[make_chat_row(0, rid=3)] * 9,
        make_chat_row(60, rid=3),
    ]
    assert answer("chat_bursts", chat_history=chats) == Counter(
        [(1, at(0), 10, 20, "a")]
    )


def test_flood_window_excludes_chat_exactly_one_minute_old(answer):
    chats = [make_chat_row(seconds, uid=1) for seconds in (0, 1, 2, 3, 3, 60)]
    chats += [
        make_chat_row(seconds, uid=2) for seconds in (ONE_MICROSECOND, 1, 2, 3, 60)
    ]
    assert answer("flood_senders", chat_history=chats) == Counter(
        [(2, 1, "hi", 5, at(60))]
    )


def test_gap_of_exactly_ten_seconds_extends_gift_combo(answer):
    gifts = [gave(sent_ms) for sent_ms in (0, 10_000, 20_000, 30_001, 30_002, 30_002)]
    assert answer("gift_combos", gift_history=gifts) == Counter(
        [(1, 1, 1, 0, 20_000, 3, "未知")]
    )


def test_message_exactly_one_minute_behind_is_not_late(answer):
    messages = [
        make_message(n, "", seconds=seconds)
        for n, seconds in enumerate((60, 0, -ONE_MICROSECOND))
    ]
    late_messages = answer("late_messages", messages=messages)
    assert late_messages == Counter(
        [("chat", 0, 2, at(-ONE_MICROSECOND), at(60), 60_000)]
    )


def test_consumer_lag_uses_latest_commit_after_offset_rewind(answer):
    messages = [
        make_message(offset, "", seconds=offset) for offset in (62, 63, 64, 64, 200)
    ]
    topic_offsets = [("chat", 201), ("chat", 63), ("x", 5)]
    commits = [
        (n, "g", topic, 0, offset, at(0))
        for n, (topic, offset) in enumerate(topic_offsets)
    ]
    assert answer("consumer_lag", messages=messages, offset_commits=commits) == Counter(
        [("g", "chat", 0, 63, 201, 3, at(63)), ("g", "x", 0, 5, None, 0, None)]
    )


def test_reused_nickname_starts_new_version(answer):
    nickname_events = [
        (0, "a"),
        (1, "b"),
        (1, "B"),
        (2, ""),
        (3, "a"),
        (4, "a"),
        (None, "z"),
    ]
    chats = [make_chat_row(seconds, snick=snick) for seconds, snick in nickname_events]
    assert answer("nickname_history", chat_history=chats) == Counter(
        [(1, 1, "a", at(0), at(1)), (1, 2, "B", at(1), at(3)), (1, 3, "a", at(3), None)]
    )


def test_retention_cohorts_split_at_utc_midnight(answer):
    chats = [
        make_chat_row(MIDNIGHT - ONE_MICROSECOND),
        make_chat_row(MIDNIGHT),
        make_chat_row(0, uid=2),
        make_chat_row(MIDNIGHT, uid=3),
    ]
    assert answer("chatter_retention", chat_history=chats) == Counter(
        [(DAY, 0, 2, 2, 1.0), (DAY, 1, 1, 2, 0.5), (NEXT_DAY, 0, 1, 1, 1.0)]
    )


def test_gift_lookup_ignores_null_names_and_zero_padded_keys(answer):
    gift_names = [("gift_names", '{"1":"known","2":null,"03":"padded"}')]
    gifts = [gave(1), gave(None, gid=3)]
    gifts += [gave(5, gid=2, rid=0, label="b"), gave(4, gid=2, label="a")]
    gifts += [gave(None, gid=2, label="")] * 2
    assert answer("unknown_gifts", gift_history=gifts, kv_store=gift_names) == Counter(
        [(2, 4, 2, 4, 5, "a"), (3, 1, 1, None, None, None)]
    )


def test_viewer_profile_combines_chat_and_gift_history(answer):
    chats = [
        make_chat_row(MIDNIGHT - ONE_MICROSECOND, rid=9),
        make_chat_row(None, rid=0),
        make_chat_row(None, rid=0),
    ]
    gifts = [gave(to_epoch_millis(at(MIDNIGHT)), rid=4)]
    profiles = answer("viewer_profiles", chat_history=chats, gift_history=gifts)
    assert profiles == Counter(
        [(1, 3, 1, 2, 4, 2, at(MIDNIGHT - ONE_MICROSECOND), at(MIDNIGHT))]
    )


def test_gap_of_exactly_five_minutes_extends_session(answer):
    messages = [
        make_message(n, chat(), seconds=seconds)
        for n, seconds in enumerate((0, 300, 600 + ONE_MICROSECOND))
    ]
    assert answer("viewer_sessions", messages=messages) == Counter(
        [
            (1, 1, at(0), at(300), 2, 0),
            (1, 1, at(600 + ONE_MICROSECOND), at(600 + ONE_MICROSECOND), 1, 0),
        ]
    )


def test_thirty_second_reaction_windows_include_start_and_exclude_end(answer):
    times = (
        -30 - ONE_MICROSECOND,
        -30,
        -ONE_MICROSECOND,
        0,
        1,
        30 - ONE_MICROSECOND,
        30,
    )
    messages = [
        make_message(n, chat(), seconds=seconds) for n, seconds in enumerate(times)
    ]
    messages += [make_message(0, gift(kind=1), "gift")] * 2
    assert answer("chat_after_gift", messages=messages) == Counter(
        [(0, 0, 1, 1, at(0), 2, 3)]
    )


def test_presence_expires_after_exactly_five_minutes_and_spans_midnight(answer):
    chats = [
        make_chat_row(0),
        make_chat_row(0),
        make_chat_row(300, uid=2),
        make_chat_row(500.5, uid=3),
        make_chat_row(550, uid=3),
    ]
    chats.append(make_chat_row(300, rid=2))
    assert answer("room_peak_audience", chat_history=chats) == Counter(
        [
            (1, DAY, 2, at(500.5), 699),
            (1, NEXT_DAY, 1, at(MIDNIGHT), 250),
            (2, DAY, 1, at(300), 300),
        ]
    )


@pytest.mark.parametrize("name", ["chat_decode", "chat_archive_merge"])
def test_chat_is_valid_for_any_representable_timestamp(answer, name):
    messages = [
        make_message(sent_ms, f'{{"date":{sent_ms}}}')
        for sent_ms in (FAR_FUTURE_MILLIS, -FAR_FUTURE_MILLIS, 2**62)
    ]
    times = answer(name, "unix_millis(sent_at)", messages=messages)
    assert times == Counter([(FAR_FUTURE_MILLIS,), (-FAR_FUTURE_MILLIS,)])
