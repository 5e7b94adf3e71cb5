"""Tests that compare approximate queries with exact results, using synthetic chats."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from roomtide.analytics.rooms import chatter_sketches, estimate_chatters
from roomtide.plans.log import delivery_delay_quantiles
from roomtide.plans.rooms import unique_chatters_approx
from roomtide.plans.shared_sql import SHARED_CTES
from roomtide.plans.words import word_heavy_hitters
from roomtide.schemas import CHATS_SCHEMA
from roomtide.sources.lexicon import Lexicon
from roomtide.sources.message_log import FileLog
from roomtide.stores.daily_table import overwrite_day_partitions
from roomtide.streaming.totals import FrequentWords
from tests.comparison import to_sorted_tuples, data_dir, collect_row_counts, run_sql
from tests.made_up import (
    append_stream_file,
    at,
    chat,
    create_df,
    gift,
    make_message,
    write_data_dir,
)


def _assert_heavy_hitters(heavy_hitters, exact_counts, min_share):
    total = sum(exact_counts.values())
    assert {row.total_words for row in heavy_hitters} == {total}
    assert {row.word for row in heavy_hitters} >= {
        w for w, n in exact_counts.items() if n > min_share * total
    }
    for word, estimate, _ in heavy_hitters:
        assert exact_counts[word] >= min_share * total * 3 / 4
        assert 0 <= exact_counts[word] - estimate <= min_share * total / 4


def test_heavy_hitters_on_sample_tables(spark):
    input_dir = data_dir("sf0.01")
    sql = f"{SHARED_CTES} SELECT word, count(*) FROM log_words WHERE length(word) >= 3 GROUP BY ALL"
    exact_counts = dict(to_sorted_tuples(run_sql(sql, input_dir)))
    _assert_heavy_hitters(
        word_heavy_hitters(spark, input_dir).collect(), exact_counts, 0.001
    )


def test_heavy_hitter_state_is_bounded_across_batches_and_restarts(spark, tmp_path):
    lexicon = Lexicon(create_df(spark, [], "word string"))
    exact_counts = Counter()
    for batch_id in range(4):
        words = [f"rare{batch_id}x{n % 500}" for n in range(800)]
        words += ["steady"] * 55 + [f"burst{batch_id}"] * 90 * batch_id
        exact_counts.update(words)
        message_log = FileLog(
            append_stream_file(
                tmp_path / "log", [make_message(batch_id, chat(" ".join(words)))]
            )
        )
        job = FrequentWords(spark, str(tmp_path / "work"), lexicon, share=0.05)
        _assert_heavy_hitters(
            job.drain(message_log.stream(spark)).collect(), exact_counts, 0.05
        )
        assert job.summary.read().count() <= 81


def test_estimates_distinct_chatters_from_incrementally_stored_sketches(
    spark, tmp_path
):
    rng = random.Random(4)
    chats = [
        (
            rng.randrange(30_000),
            None,
            None,
            at(rng.randrange(200_000)),
            rng.choice([0, n % 50]),
        )
        for n in range(60_000)
    ] + [(0, None, None, at(0), 77), (5, None, None, None, 77)]
    for days in ({14, 15}, {15, 16, 17}):
        batch_df = create_df(
            spark,
            [row for row in chats if not row[3] or row[3].day in days],
            CHATS_SCHEMA,
        )
        sketches_df = overwrite_day_partitions(
            chatter_sketches(batch_df), str(tmp_path / "sketches"), "chat_day"
        )
    uids_by_room_day = defaultdict(list)
    for uid, _, _, sent_at, rid in chats:
        if uid and sent_at:
            uids_by_room_day[rid, sent_at.date()].append(uid)
            uids_by_room_day[rid, None].append(uid)
    incremental_estimates = estimate_chatters(sketches_df).collect()
    input_dir = write_data_dir(tmp_path / "data", {"chat_history": chats})
    full_scan_estimates = unique_chatters_approx(spark, input_dir).collect()
    assert (
        len(incremental_estimates) == len(full_scan_estimates) == len(uids_by_room_day)
    )
    for rid, day, count, estimate in incremental_estimates + full_scan_estimates:
        distinct_count = len(set(uids_by_room_day[rid, day]))
        assert count == len(uids_by_room_day[rid, day])
        assert abs(estimate - distinct_count) <= max(1, 0.04 * distinct_count)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    rng, delays = random.Random(6), defaultdict(list)
    rows = [make_message(-1, "{}"), make_message(-2, "junk")]
    for offset in range(30_001):
        topic = rng.choice(["chat", "gift"])
        seconds = offset // 25
        delay = int(rng.expovariate(1 / 5000)) - 100
        payload = (chat if topic == "chat" else gift)(sent=at(seconds - delay))
        rows.append(make_message(offset, payload, topic, seconds=seconds + 0.0009))
        delays[topic, at(seconds // 600 * 600)].append(delay * 1000)
    window_stats = collect_row_counts(
        delivery_delay_quantiles(spark, write_data_dir(tmp_path, {"messages": rows}))
    )
    assert len(window_stats) == len(delays)
    for topic, window_start, count, *quantiles in window_stats:
        sorted_delays = sorted(delays[topic, window_start])
        assert count == len(sorted_delays)
        for probability, delay in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(sorted_delays, delay) + 1
            max_rank = bisect_right(sorted_delays, delay)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
