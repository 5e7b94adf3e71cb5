"""Cluster rooms into topics by the word frequencies of their chats."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.analytics.vocabulary import room_word_counts
from roomtide.operators.ranking import sum_counts
from roomtide.sources.lexicon import Lexicon
from roomtide.workspace import create_literal_df, materialize

ROOM_TOPICS_SCHEMA = "rid bigint, word_count bigint, cluster int, distance double"


def cluster_rooms_by_topic(
    chats: DataFrame,
    lexicon: Lexicon,
    topics: int = 8,
    vocabulary_size: int = 1000,
    min_words: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Return each room's k-means ``cluster`` and its ``distance`` from the centroid.

    Each room is an L2-normalized term-frequency vector over the most frequent words overall. Rooms
    with fewer than ``min_words`` occurrences of these words are excluded.
    """
    counts = materialize(room_word_counts(chats, lexicon))
    # Seeded initialization picks centroids by row position, so the order must be deterministic.
    sparse_vectors = _build_room_vectors(
        counts, vocabulary_size, min_words
    ).sortWithinPartitions("rid")
    rooms = materialize(
        sparse_vectors.withColumn("features", _to_dense_vector(vocabulary_size))
    )
    if rooms.isEmpty():
        return create_literal_df(chats.sparkSession, [], ROOM_TOPICS_SCHEMA)
    # The default solver fails when there are fewer distinct room vectors than topics.
    model = KMeans(k=topics, seed=seed, solver="row", predictionCol="cluster").fit(
        rooms
    )
    return _with_centroid_distances(
        materialize(model.transform(rooms).drop("features"))
    )


def _build_room_vectors(
    counts: DataFrame, vocabulary_size: int, min_words: int
) -> DataFrame:
    """Build sparse unit vectors over the vocabulary, as ``(rid, word_count, terms, weights)``."""
    top_words = (
        sum_counts(counts, "word").orderBy(F.desc("cnt"), "word").take(vocabulary_size)
    )
    terms = [
        {"word": row.word, "term": term_index}
        for term_index, row in enumerate(top_words)
    ]
    vocabulary = create_literal_df(counts.sparkSession, terms, "word string, term int")
    return (
        counts.join(F.broadcast(vocabulary), "word")
        .groupBy("rid")
        .agg(
            F.expr("sum(cnt) AS word_count"),
            F.expr("sqrt(sum(double(cnt) * cnt)) AS norm"),
            F.expr("sort_array(collect_list(struct(term, cnt))) AS entries"),
        )
        .filter(f"word_count >= {min_words}")
        .selectExpr(
            "rid",
            "word_count",
            "entries.term AS terms",
            "transform(entries.cnt, cnt -> cnt / norm) AS weights",
        )
    )


def _to_dense_vector(size: int) -> Column:
    """Convert sparse ``terms`` and ``weights`` to a dense vector, filling the gaps with zeros."""
    zeros_before = "array_repeat(0D, term - coalesce(get(terms, i - 1), -1) - 1)"
    padded = f"flatten(transform(terms, (term, i) -> concat({zeros_before}, array(weights[i]))))"
    return array_to_vector(
        F.expr(
            f"concat({padded}, array_repeat(0D, {size - 1} - element_at(terms, -1)))"
        )
    )


def _with_centroid_distances(rooms: DataFrame) -> DataFrame:
    """Compute distances to the final cluster means, which the model's centres only approximate."""
    cluster_sizes = rooms.groupBy("cluster").agg(F.expr("count(*) AS members"))
    term_weights = rooms.selectExpr(
        "rid",
        "word_count",
        "cluster",
        "inline(arrays_zip(terms, weights)) AS (term, weight)",
    )
    # Small enough to broadcast: at most one row per topic and vocabulary word.
    centroids = (
        term_weights.groupBy("cluster", "term")
        .agg(F.expr("sum(weight) AS total"))
        .join(F.broadcast(cluster_sizes), "cluster")
        .selectExpr("cluster", "term", "total / members AS mean")
        .selectExpr("*", "sum(mean * mean) OVER (PARTITION BY cluster) AS mean_square")
    )
    squared_distance = "max(mean_square) + sum(weight * (weight - 2 * mean))"
    return (
        term_weights.join(F.broadcast(centroids), ["cluster", "term"])
        .groupBy("rid", "word_count", "cluster")
        .agg(F.expr(f"sqrt(greatest({squared_distance}, 0)) AS distance"))
    )
