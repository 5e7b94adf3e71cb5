"""Find each room's exact top-k neighbours by Jaccard similarity of their audiences.

Only rooms that share a user are compared. A *regular* (low-degree) user's visits are expanded into
room pairs. Those of a high-degree user, or *roamer*, such as a bot in every room, are not. Instead,
rooms are hash-partitioned into blocks, and each pair of blocks is processed in a task that counts
shared roamers and emits only each room's top candidates. Shuffle size therefore scales with the
number of rooms rather than the number of room pairs.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.operators.ranking import top_per_group
from roomtide.operators.skew import (
    broadcast_if_few,
    get_shuffle_partitions,
    repartition_by,
)
from roomtide.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ROOMS_OF_REGULAR = 128
_ROAMER_VISITS_PER_BLOCK = 1_000_000
_TILE = ("block", "other_block")


def find_similar_rooms(
    visits: DataFrame,
    limit: int,
    min_shared: int = 2,
    max_rooms: int = MAX_ROOMS_OF_REGULAR,
) -> DataFrame:
    """Return each room's top matches as ``(rid, rank, other_rid, shared_users, similarity)``.

    ``visits`` holds distinct ``(uid, rid)`` rows and is read several times, so materialize it
    first. ``max_rooms`` is the threshold above which a user is a roamer; it does not affect the
    result.
    """
    roamers = (
        visits.groupBy("uid")
        .agg(F.expr("count(*) AS rooms"))
        .where(f"rooms > {max_rooms}")
    )
    (roamer_visit_count,) = roamers.agg(F.sum("rooms")).first()
    rooms = visits.groupBy("rid").agg(F.expr("count(*) AS audience"))
    if not roamer_visit_count:
        return _best(
            _score_pairs(_count_shared_regular_users(visits), rooms, min_shared), limit
        )

    roamers = broadcast_if_few(roamers.select("uid"))
    pairs = materialize(
        _count_shared_regular_users(visits.join(roamers, "uid", "left_anti"))
    )
    # Excluding roamers can only reduce similarity, so a room's k-th score here is a lower bound.
    top_regular_pairs = materialize(
        _best(_score_pairs(pairs, rooms, min_shared), limit)
    )
    lower_bounds = top_regular_pairs.where(f"rank = {limit}").selectExpr(
        "rid", "similarity AS floor"
    )
    rooms_with_roamers = (
        visits.join(roamers, "uid", "left_semi")
        .groupBy("rid")
        .agg(F.expr("sort_array(collect_list(uid)) AS roamers"))
        .join(rooms, "rid")
        .join(lower_bounds, "rid", "left")
        .fillna({"floor": 0.0})
    )
    num_blocks = math.ceil(
        max(
            get_shuffle_partitions(visits) ** 0.5,
            roamer_visit_count / _ROAMER_VISITS_PER_BLOCK,
        )
    )
    candidates = (
        roamer_candidates(rooms_with_roamers, pairs, num_blocks, limit, min_shared)
        .unionByName(top_regular_pairs.drop("rank"))
        .groupBy("rid", "other_rid")
        .agg(
            F.expr("max(shared_users) AS shared_users"),
            F.expr("max(similarity) AS similarity"),
        )
    )
    return _best(candidates, limit)


def _count_shared_regular_users(visits: DataFrame) -> DataFrame:
    """Return ``(rid, other_rid, shared_users)`` with one row per unordered room pair."""
    return (
        visits.groupBy("uid")
        .agg(F.collect_list("rid").alias("visited"))
        .selectExpr("explode(visited) AS rid", "visited")
        .selectExpr("rid", "explode(visited) AS other_rid")
        .where("rid < other_rid")
        .groupBy("rid", "other_rid")
        .agg(F.expr("count(*) AS shared_users"))
    )


def _symmetrize_pairs(pairs: DataFrame, *values: str) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, rid, other_rid, other_rid, rid) AS (rid, other_rid)", *values
    )


def _score_pairs(pairs: DataFrame, rooms: DataFrame, min_shared: int) -> DataFrame:
    with_audiences = (
        pairs.where(f"shared_users >= {min_shared}")
        .join(rooms, "rid")
        .join(rooms.toDF("other_rid", "other_audience"), "other_rid")
    )
    similarity = (
        "shared_users / (audience + other_audience - shared_users) AS similarity"
    )
    return _symmetrize_pairs(with_audiences, "shared_users", similarity)


def _best(scored: DataFrame, limit: int) -> DataFrame:
    ranked = top_per_group(scored, ["rid"], ["similarity DESC", "other_rid"], limit)
    return ranked.select("rid", "rank", "other_rid", "shared_users", "similarity")


def roamer_candidates(
    roamed: DataFrame, pairs: DataFrame, blocks: int, limit: int, min_shared: int
) -> DataFrame:
    """Find the top ``limit`` matches per block for rooms with roamers, counting all shared users."""
    block_expr = f"pmod(hash(rid), {blocks})"
    all_blocks_expr = f"explode(sequence(0, {blocks - 1})) AS met"
    rooms = roamed.selectExpr("*", all_blocks_expr).selectExpr(
        *roamed.columns,
        f"stack(2, {block_expr}, met, true, met, {block_expr}, false) AS (block, other_block, asks)",
    )
    pairs = _symmetrize_pairs(pairs, "shared_users").selectExpr(
        "*", f"{block_expr} AS block", f"pmod(hash(other_rid), {blocks}) AS other_block"
    )

    def find_top_pairs(rooms: pa.Table, pairs: pa.Table) -> pa.Table:
        return _find_top_pairs_in_tile(
            rooms.to_pandas(), pairs.to_pandas(), limit, min_shared
        )

    return (
        repartition_by(rooms, *_TILE)
        .groupBy(*_TILE)
        .cogroup(repartition_by(pairs, *_TILE).groupBy(*_TILE))
        .applyInArrow(
            find_top_pairs,
            "rid bigint, other_rid bigint, shared_users bigint, similarity double",
        )
    )


def _find_top_pairs_in_tile(
    rooms: pd.DataFrame, pairs: pd.DataFrame, limit: int, min_shared: int
) -> pa.Table:
    """Find top matches, grouping rooms by roamer set so each pair of groups is compared once."""
    rooms = rooms.assign(key=[roamers.tobytes() for roamers in rooms.roamers])
    other_rooms = rooms[~rooms.asks].sort_values(["audience", "rid"])
    other_ids = other_rooms.rid.to_numpy()
    audiences = other_rooms.audience.to_numpy()
    group_ids, group_keys = pd.factorize(other_rooms.key)
    groups_by_roamer = defaultdict(list)
    for group, roamers in enumerate(other_rooms.drop_duplicates("key").roamers):
        for roamer in roamers.tolist():
            groups_by_roamer[roamer].append(group)
    groups_by_roamer = {
        roamer: np.array(groups) for roamer, groups in groups_by_roamer.items()
    }
    # Counting only roamers, a group's smallest rooms score highest. Keep one extra for a self-match.
    smallest_idx = np.flatnonzero(other_rooms.groupby("key").cumcount() <= limit)

    pairs = pairs.assign(other=pd.Index(other_ids).get_indexer(pairs.other_rid)).query(
        "other >= 0"
    )
    pairs_by_room = pairs.groupby("rid").indices
    empty = np.empty(0, np.int64)
    other_idx = pairs.other.to_numpy()
    shared_regulars = pairs.shared_users.to_numpy()

    results = [(empty, empty, empty, np.empty(0))]
    for _, group in rooms[rooms.asks].groupby("key"):
        posting_lists = [
            groups_by_roamer.get(roamer, empty)
            for roamer in group.roamers.iat[0].tolist()
        ]
        shared_roamers = np.bincount(
            np.concatenate(posting_lists), minlength=len(group_keys)
        )
        overlap_idx = smallest_idx[
            shared_roamers[group_ids[smallest_idx]] >= min_shared
        ]
        for rid, audience, lower_bound in zip(
            group.rid, group.audience, group["floor"]
        ):
            pair_idx = pairs_by_room.get(rid, empty)
            # Prune by upper bound: roamer-only similarity is at most roamer count / audience size.
            eligible_idx = (
                overlap_idx if len(posting_lists) / audience >= lower_bound else empty
            )
            candidate_idx = np.concatenate(
                [
                    other_idx[pair_idx],
                    np.setdiff1d(eligible_idx, other_idx[pair_idx], True),
                ]
            )
            ids = other_ids[candidate_idx]
            shared = shared_roamers[group_ids[candidate_idx]]
            shared[: len(pair_idx)] += shared_regulars[pair_idx]
            similarity = shared / (audience + audiences[candidate_idx] - shared)
            top_idx = np.flatnonzero(
                (ids != rid) & (shared >= min_shared) & (similarity >= lower_bound)
            )
            top_idx = top_idx[np.lexsort((ids[top_idx], -similarity[top_idx]))[:limit]]
            results.append(
                (
                    np.full(len(top_idx), rid),
                    ids[top_idx],
                    shared[top_idx],
                    similarity[top_idx],
                )
            )
    columns = list(map(np.concatenate, zip(*results)))
    return pa.table(columns, names=["rid", "other_rid", "shared_users", "similarity"])
