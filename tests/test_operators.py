"""Tests for the generic operators against brute-force results on random data with hot keys."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest

from roomtide.operators import graph, overlap
from roomtide.operators.graph import connected_components, salt_sources
from roomtide.operators.ordered import (
    SkewAwareWindow,
    lead,
    preceding_max,
    lag,
    running_sum,
)
from roomtide.operators.overlap import find_similar_rooms
from roomtide.operators.ranking import running_top, sliding_top
from roomtide.operators.skew import broadcast_if_few, skew_join, join_lookup
from roomtide.plans.rooms import room_flow_rank
from roomtide.workspace import default_settings, materialize
from tests.comparison import collect_row_counts
from tests.made_up import at, create_df, write_data_dir

PANE_COUNTS_SCHEMA = "pane bigint, item string, cnt bigint"


def _rank_top_items(counts, limit):
    ranked = sorted(counts.items(), key=lambda e: (-e[1], e[0] is not None, e[0]))
    return [(rank, item, count) for rank, (item, count) in enumerate(ranked[:limit], 1)]


def _generate_pane_counts(panes):
    rng = random.Random(3)
    items = [None, "", *"abcdefgh"]
    return [
        (pane, item, rng.randint(1, 3))
        for pane in panes
        for item in rng.sample(items, 4)
    ]


def _sum_counts_between(rows, first_pane, last_pane):
    counts = Counter()
    for pane, item, count in rows:
        counts[item] += count * (first_pane <= pane <= last_pane)
    return +counts


def test_sliding_top(spark):
    rows = _generate_pane_counts([-7, -1, 0, 1, 2, 9])
    expected = [
        ((last_pane + 1) * 10, *entry)
        for last_pane in range(-9, 15)
        for entry in _rank_top_items(
            _sum_counts_between(rows, last_pane - 2, last_pane), 3
        )
    ]
    ranking_df = sliding_top(
        create_df(spark, rows, PANE_COUNTS_SCHEMA), 3, size=30, slide=10
    )
    actual_df = ranking_df.selectExpr("unix_seconds(window_end)", "rank", "item", "cnt")
    assert collect_row_counts(actual_df) == Counter(expected)


def test_window_size_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="whole number"):
        sliding_top(create_df(spark, [], PANE_COUNTS_SCHEMA), 3, size=30, slide=7)


def test_running_top_across_multiple_block_levels(spark):
    panes = [-5, *range(130), 5000, 5001, 300_000]
    rows = _generate_pane_counts(panes)
    expected = [
        ((last_pane + 1) * 5, *entry)
        for last_pane in panes
        for entry in _rank_top_items(_sum_counts_between(rows, -5, last_pane), 3)
    ]
    ranking_df = running_top(
        create_df(spark, rows, PANE_COUNTS_SCHEMA), 3, (panes[0], panes[-1])
    )
    actual_df = ranking_df.selectExpr("unix_seconds(as_of)", "rank", "item", "cnt")
    assert collect_row_counts(actual_df) == Counter(expected)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys, one null, where most rows share the same time."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice([None, "hot", f"cold{rng.randrange(300)}"]),
            rng.choice([7, 7, 7, rng.randrange(-(10**15), 10**15)]),
            row_id,
            rng.choice([None, rng.randrange(10**6)]),
        )
        for row_id in range(6000)
    ]
    return create_df(
        spark, rows, "name string, moment bigint, id bigint, amount bigint"
    )


@pytest.mark.parametrize("keys", [["name"], ["id"], []])
def test_skew_aware_window_matches_native_window(skewed, keys):
    window = (f"PARTITION BY {keys[0]} " if keys else "") + "ORDER BY moment, id"
    expected_df = skewed.selectExpr(
        "*",
        f"lag(amount) OVER ({window})",
        f"lead(amount) OVER ({window})",
        f"sum(id) OVER ({window})",
        f"max(amount) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    actual_df = SkewAwareWindow(skewed, keys, ["moment", "id"]).scan(
        skewed,
        before=lag("amount"),
        after=lead("amount"),
        total=running_sum("id"),
        highest=preceding_max("amount"),
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_hot_keys_are_split_into_slices_smaller_than_a_partition(skewed):
    window = SkewAwareWindow(skewed, ["name"], ["moment", "id"])
    slice_sizes = window.with_slices(skewed).groupBy("name", "_slice").count().collect()
    assert max(row["count"] for row in slice_sizes) < 6000 / 8
    assert {row.name for row in slice_sizes if row["_slice"] is not None} == {
        None,
        "hot",
    }


def test_skew_joins_match_native_joins(skewed):
    lookup_df = (
        skewed.selectExpr("name", "id % 2 AS parity")
        .distinct()
        .filter("name <> 'cold7'")
    )
    skew_joined_df = skew_join(skewed, lookup_df, "name", "left")
    assert collect_row_counts(skew_joined_df) == collect_row_counts(
        skewed.join(lookup_df, "name", "left")
    )
    fallback_joined_df = join_lookup(skewed, lookup_df, "name", max_rows=10)
    assert collect_row_counts(fallback_joined_df) == collect_row_counts(
        skewed.join(lookup_df, "name")
    )


def _visits(kind):
    rng = random.Random(11)
    visits = {(rng.randrange(150), rng.randrange(40)) for _ in range(150)}
    if kind == "bots":
        visits |= {(-bot, room) for bot in (1, 2) for room in range(40)}
        visits |= {
            (-bot, room) for bot in (3, 4, 5) for room in rng.sample(range(40), 25)
        }
    if kind == "crowd":
        visits |= {
            (-user, room) for user in range(1, 90) for room in rng.sample(range(40), 9)
        }
    if isinstance(kind, int):
        visits |= {
            (-1 - user, room)
            for user in range(kind)
            for room in rng.sample(range(60), 30)
        }
    return visits


@pytest.mark.parametrize(
    ("kind", "min_shared"),
    [("sparse", 1), ("bots", 1), ("bots", 2), ("crowd", 2), (62, 2), (200, 2)],
)
def test_similar_rooms_match_brute_force_jaccard(spark, kind, min_shared):
    users_by_room = defaultdict(set)
    for uid, rid in _visits(kind):
        users_by_room[rid].add(uid)
    similar_rooms = defaultdict(list)
    for (rid, users), (other_rid, other_users) in permutations(
        users_by_room.items(), 2
    ):
        shared_count = len(users & other_users)
        if shared_count >= min_shared:
            similar_rooms[rid].append(
                (other_rid, shared_count, shared_count / len(users | other_users))
            )
    expected = Counter(
        (rid, rank, *entry)
        for rid, entries in similar_rooms.items()
        for rank, entry in enumerate(
            sorted(entries, key=lambda e: (-e[2], e[0]))[:3], 1
        )
    )
    visits_df = create_df(spark, list(_visits(kind)), "uid bigint, rid bigint")
    assert (
        collect_row_counts(find_similar_rooms(visits_df, 3, min_shared, max_rooms=5))
        == expected
    )


def test_bots_in_every_room_do_not_generate_all_room_pairs(spark):
    # Generating every room pair would produce five billion rows.
    visits_df = spark.range(100_000).selectExpr(
        "explode(array(-1L, -2L, id)) AS uid", "id AS rid"
    )
    top_match_counts_df = (
        find_similar_rooms(visits_df, 1).groupBy("other_rid", "shared_users").count()
    )
    assert collect_row_counts(top_match_counts_df) == Counter(
        [(0, 2, 99_999), (1, 2, 1)]
    )


def test_shuffled_roamer_candidates_scale_linearly_with_room_count(spark, monkeypatch):
    original_roamer_candidates = overlap.roamer_candidates
    candidate_counts = []

    def candidates_spy(*args):
        candidate_counts.append(
            (candidates_df := materialize(original_roamer_candidates(*args))).count()
        )
        return candidates_df

    monkeypatch.setattr(overlap, "roamer_candidates", candidates_spy)
    for room_count in (500, 1000):
        all_visits_df = spark.range(200 * room_count).selectExpr(
            "id % 200 AS uid", "id DIV 200 AS rid"
        )
        find_similar_rooms(all_visits_df.filter("hash(uid, rid) > 0"), limit=5)
    # Expect the top five candidates per room from each of two blocks.
    assert candidate_counts == [500 * 5 * 2, 1000 * 5 * 2]


def test_salting_spreads_hub_edges_across_join_keys(spark):
    edges_df = salt_sources(
        spark.range(1, 20_000).selectExpr("0L AS node", "id AS target")
    )
    edge_counts = [
        row["count"] for row in edges_df.groupBy("node", "salt").count().collect()
    ]
    assert sum(edge_counts) == 19_999 and max(edge_counts) < 2 * graph.EDGES_PER_KEY


def test_giant_component_is_spread_across_partitions(spark):
    nodes_df = spark.range(2, 20_000, numPartitions=4)
    star_df = materialize(nodes_df.selectExpr("id AS node", "1L AS root"))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = collect_row_counts(
            graph._large_star(star_df).selectExpr("spark_partition_id()")
        )
    assert max(partition_sizes.values()) <= 5000


def test_connected_components_with_long_chain_and_hub(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-200, 200), 300)
    chain = nodes[:150]
    hub = nodes[150:297]
    pair = nodes[297:299]
    edges = [
        *pairwise(chain),
        *((max(hub), node) for node in hub),
        pair,
        (nodes[-1], nodes[-1]),
    ]
    rng.shuffle(edges)
    # Small Arrow batches leave nearly all the merging to the distributed iterations.
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        components_df = connected_components(
            create_df(spark, edges, "source bigint, target bigint")
        )
    expected = [
        (n, min(component))
        for component in (chain, hub, pair)
        for n in component
        if n != min(component)
    ]
    assert collect_row_counts(components_df) == Counter(expected)


def test_room_flow_rank(spark, awkward_dir, awkward_tables, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_KEY", 4)
    events = sorted(
        (u, t, r) for u, _, _, t, r in awkward_tables["chat_history"] if u and t and r
    )
    transitions = [
        (a[2], b[2]) for a, b in pairwise(events) if a[0] == b[0] and a[2] != b[2]
    ]
    _assert_page_rank(
        room_flow_rank(spark, awkward_dir), {r for *_, r in events}, transitions
    )


def test_room_flow_rank_with_dangling_and_isolated_nodes(spark, tmp_path):
    paths = {1: [1, 2, 1, 2, 3], 2: [4, 4], 3: [2, -5]}
    chats = [
        (u, None, None, at(n), r)
        for u, path in paths.items()
        for n, r in enumerate(path)
    ]
    transitions = [
        (a, b) for path in paths.values() for a, b in pairwise(path) if a != b
    ]
    result_df = room_flow_rank(spark, write_data_dir(tmp_path, {"chat_history": chats}))
    _assert_page_rank(result_df, {1, 2, 3, 4, -5}, transitions)


def _assert_page_rank(result_df, rooms, transitions):
    out_degree = Counter(a for a, _ in transitions)
    in_degree = Counter(b for _, b in transitions)
    scores = dict.fromkeys(rooms, 1 / len(rooms))
    for _ in range(20):
        dangling_mass = sum(scores[room] for room in rooms if not out_degree[room])
        contributions = dict.fromkeys(rooms, dangling_mass / len(rooms))
        for source, target in transitions:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            room: 0.15 / len(rooms) + 0.85 * contributions[room] for room in rooms
        }
    assert sorted(map(tuple, result_df.collect())) == [
        (
            room,
            in_degree[room],
            out_degree[room],
            pytest.approx(scores[room], abs=1e-12),
        )
        for room in sorted(rooms)
    ]


def test_broadcast_hint_is_added_only_within_row_limit(spark):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(broadcast_if_few(spark.range(5), max_rows=5))
    assert not has_broadcast_hint(broadcast_if_few(spark.range(6), max_rows=5))


def test_broadcast_check_skips_evaluation_when_count_is_provided(spark):
    df = spark.range(5).filter("raise_error('computed') IS NULL")
    assert broadcast_if_few(df, max_rows=5, count=5) is not df
    assert broadcast_if_few(df, max_rows=5, count=0) is not df
    assert broadcast_if_few(df, max_rows=5, count=6) is df
