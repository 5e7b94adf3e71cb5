"""Tests for the models against holdout data and exact recomputation. Inline rows are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from roomtide.models.holdout import last_week_start
from roomtide.models.propensity import predict_gifter_propensity
from roomtide.models.recommendations import recommend_rooms
from roomtide.plans import rooms, viewers
from roomtide.plans.shared_sql import SHARED_CTES
from roomtide.schemas import CHATS_SCHEMA, GIFTS_SCHEMA
from roomtide.sources.tables import DataFolder
from tests.comparison import data_dir, run_sql
from tests.made_up import START, at, create_df, to_epoch_millis, write_data_dir


@pytest.fixture(scope="module")
def sample():
    """Return the largest sample's path, timestamped chats of known users, and last week's start."""
    folder = data_dir("sf0.1")
    chats = pd.read_parquet(f"{folder}/chat_history.parquet")
    cutoff = chats.sent_at.max().floor("D") - pd.Timedelta(days=6)
    return folder, chats[(chats.uid != 0) & chats.sent_at.notna()], cutoff


def _collect_rooms_by_user(recommendations_df):
    rows_by_user = defaultdict(list)
    for row in sorted(recommendations_df.collect()):
        rows_by_user[row.uid].append(row)
    for rows in rows_by_user.values():
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {uid: [row.rid for row in rows] for uid, rows in rows_by_user.items()}


def test_recommendations_outperform_popularity_baseline(spark, sample):
    folder, chats, cutoff = sample
    chats = chats[chats.rid != 0]
    train_rooms = chats[chats.sent_at < cutoff].groupby("uid").rid.agg(set).to_dict()
    holdout_rooms = chats[chats.sent_at >= cutoff].groupby("uid").rid.agg(set).to_dict()
    popular_rooms = [
        rid
        for rid, _ in Counter(
            r for seen in train_rooms.values() for r in seen
        ).most_common()
    ]

    recommended = _collect_rooms_by_user(viewers.room_recommendations(spark, folder))
    assert recommended.keys() == train_rooms.keys()
    hits = baseline_hits = 0
    for uid, seen in train_rooms.items():
        assert len(set(recommended[uid]) - seen) == len(recommended[uid]) == 5
        baseline_rooms = [
            rid for rid in popular_rooms[: len(seen) + 5] if rid not in seen
        ][:5]
        hits += not holdout_rooms.get(uid, set()).isdisjoint(recommended[uid])
        baseline_hits += not holdout_rooms.get(uid, set()).isdisjoint(baseline_rooms)
    assert hits > 1.3 * baseline_hits


def test_unvisited_room_from_user_cohort_ranks_first(spark, tmp_path):
    rows = [(0, None, None, START, 0), (1, None, None, None, 99)]
    holdout_room_by_user = {}
    for uid in range(1, 61):
        cohort_rooms = [uid % 3 * 10 + room for room in range(1, 5)]
        holdout_room_by_user[uid] = cohort_rooms.pop(uid % 4)
        rows += [(uid, None, None, at(-10 * 86400), room) for room in cohort_rooms * 2]
        rows.append((uid, None, None, START, holdout_room_by_user[uid]))
    folder = write_data_dir(tmp_path, {"chat_history": rows})
    recommended = _collect_rooms_by_user(viewers.room_recommendations(spark, folder))
    assert {
        uid: top_room for uid, (top_room, *_) in recommended.items()
    } == holdout_room_by_user


def test_recommends_all_unvisited_rooms_when_fewer_than_five(spark):
    visits = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 1), (2, 0), (0, 4), (3, 2), (3, 1)]
    rows = [(uid, None, None, at(-1), rid) for uid, rid in visits]
    rows += [(2, None, None, START, 5), (4, None, None, None, 6)]
    recommendations_df = recommend_rooms(
        create_df(spark, rows, CHATS_SCHEMA), int(START.timestamp())
    )
    assert _collect_rooms_by_user(recommendations_df) == {2: [2, 3], 3: [3]}


def test_propensity_meets_auc_and_calibration_thresholds_on_holdout(spark, sample):
    folder, chats, cutoff = sample
    gifts = pd.read_parquet(f"{folder}/gift_history.parquet")
    days_since_cutoff = (gifts.sent_ms / 1000 - cutoff.timestamp()) / 86400
    gifter_ids = gifts.uid[(days_since_cutoff >= 0) & (days_since_cutoff < 7)]

    predictions = viewers.gifter_propensity(spark, folder).toArrow().to_pandas()
    assert sorted(predictions.uid) == sorted(set(chats.uid[chats.sent_at < cutoff]))
    assert (predictions.gave == predictions.uid.isin(gifter_ids)).all()
    n_pos = predictions.gave.sum()
    n_neg = (~predictions.gave).sum()
    auc = (
        predictions.probability.rank()[predictions.gave].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.70
    assert abs(predictions.probability.mean() - predictions.gave.mean()) <= 0.05


def test_propensity_identifies_frequent_gifters(spark, tmp_path):
    rng = random.Random(8)
    chats = []
    gifts = [(1, 1, None, None, 1, None, 0, None, 3)]
    for uid in range(300):
        for day in range(-20, 1):
            chats.append((uid, None, None, rng.choice([at(day * 86400), None]), 1))
            if rng.random() < (0.4 if uid % 4 == 0 else 0.005):
                gifts.append(
                    (
                        uid,
                        1,
                        None,
                        None,
                        1,
                        None,
                        0,
                        to_epoch_millis(at(day * 86400)),
                        3,
                    )
                )
    folder = write_data_dir(
        tmp_path, {"chat_history": chats * 2, "gift_history": gifts}
    )
    predictions = viewers.gifter_propensity(spark, folder).collect()
    assert len(predictions) == 299
    assert sum((row.probability > 0.5) == row.gave for row in predictions) > 0.9 * len(
        predictions
    )


def test_propensity_has_no_data_leakage_from_holdout(spark):
    data = DataFolder(spark, data_dir("sf0.01"))
    chats_df = data.read("chat_history")
    gifts_df = data.read("gift_history")
    cutoff = last_week_start(chats_df)
    pre_cutoff_tables = chats_df.where(
        f"unix_seconds(sent_at) < {cutoff}"
    ), gifts_df.where(f"sent_ms < {cutoff * 1000}")
    full_scores, pre_cutoff_scores = (
        dict(
            predict_gifter_propensity(*tables, cutoff)
            .select("uid", "probability")
            .collect()
        )
        for tables in ((chats_df, gifts_df), pre_cutoff_tables)
    )
    assert pre_cutoff_scores == full_scores


def test_propensity_without_training_data(spark):
    chats_df = create_df(
        spark, [(1, None, None, at(-1), 1), (2, None, None, START, 1)], CHATS_SCHEMA
    )
    predictions_df = predict_gifter_propensity(
        chats_df, create_df(spark, [], GIFTS_SCHEMA), int(START.timestamp())
    )
    assert list(map(tuple, predictions_df.collect())) == [(1, 0.5, False)]


def _compute_unexplained_variance_ratio(spark, folder):
    """Verify rooms, word counts and centroid distances; return the unexplained variance ratio."""
    sql = f"{SHARED_CTES} SELECT rid, word FROM history_words WHERE length(word) >= 3"
    words = run_sql(sql, folder).to_pandas()
    top_words = sorted(
        Counter(words.word).items(), key=lambda entry: (-entry[1], entry[0])
    )[:1000]
    words = words[words.word.isin(dict(top_words))]
    counts = words.groupby(["rid", "word"]).size().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 20]
    vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0)

    topics = rooms.room_topic_clusters(spark, folder).toArrow().to_pandas()
    topics = topics.set_index("rid").sort_index()
    assert topics.word_count.to_dict() == counts.sum(axis=1).to_dict()
    assert set(topics.cluster) <= set(range(8))
    distances = np.linalg.norm(
        vectors - vectors.groupby(topics.cluster).transform("mean"), axis=1
    )
    assert topics.distance.to_numpy() == pytest.approx(distances, abs=1e-6)
    return (distances**2).sum() / ((vectors - vectors.mean()) ** 2).to_numpy().sum()


def test_topic_clusters_explain_some_variance(spark):
    assert _compute_unexplained_variance_ratio(spark, data_dir("sf0.01")) <= 0.9


def test_topic_clusters_on_edge_case_data(spark, awkward_dir):
    assert _compute_unexplained_variance_ratio(spark, awkward_dir) < 1


def test_topic_clusters_with_fewer_distinct_vectors_than_clusters(spark, tmp_path):
    texts = {1: "aaa " * 20, 2: "aaa " * 40, 3: "bbb " * 20, 4: "too few words"}
    chats = [(1, None, text, None, rid) for rid, text in texts.items()]
    assert (
        _compute_unexplained_variance_ratio(
            spark, write_data_dir(tmp_path, {"chat_history": chats})
        )
        == 0
    )
