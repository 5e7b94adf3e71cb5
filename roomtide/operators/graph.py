"""Connected components and PageRank over edge tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.operators.skew import broadcast_if_few, skew_join
from roomtide.workspace import materialize

_ITERATIONS_PER_PLAN = 5
EDGES_PER_KEY = 256


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``(source, target)`` edges.

    Returns ``(node, root)``, where ``root`` is the component's minimum node ID. Roots themselves
    have no row. Edges are rewired until every component is a star around its root, which takes a
    logarithmic number of iterations regardless of graph diameter (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The edges of a high-degree node, such as the root
    of a giant component, stay distributed across tasks.
    """
    links = edges.filter("source <> target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS root"
    )
    links = materialize(_contract_batch_edges(links))
    while not _is_star_forest(links):
        links = materialize(_contract_batch_edges(_large_star(links)))
        links = materialize(_contract_batch_edges(_small_star(links)))
    return links


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, min_neighbours, "root", "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    return (
        skew_join(edges, _get_min_neighbours(edges), "node", "inner")
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (vertex, has_root)")
    vertices = endpoints.groupBy("vertex").agg(
        F.expr("max(has_root) = 1 AND count(*) > 1 AS unsettled")
    )
    return vertices.filter("unsettled").isEmpty()


def _contract_batch_edges(edges: DataFrame) -> DataFrame:
    """Contract each Arrow batch into stars with union-find, saving iterations without a shuffle."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find_root(node: int) -> int:
            while (parent := parents.get(node, node)) != node:
                parents[node] = parents.get(parent, parent)
                node = parent
            return node

        for batch in batches:
            parents: dict[int, int] = {}
            for endpoints in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
                low, high = sorted(map(find_root, endpoints))
                if low != high:
                    parents[high] = low
            nodes = list(parents)
            yield pa.record_batch(
                [nodes, [find_root(node) for node in nodes]], schema=batch.schema
            )

    return edges.mapInArrow(contract_batches, "node bigint, root bigint")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    virtual_id: int,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute weighted PageRank from ``(node)`` and ``(source, target, weight)``.

    Returns ``(node, score)`` with scores summing to 1. Dangling nodes (no outgoing edges)
    distribute their score uniformly. A virtual node tracks their total score; ``virtual_id`` must
    not be a real node's ID. Each iteration is therefore one join and one sum, with no global
    aggregate to wait for. For nodes with a high out-degree, especially the virtual node, edges are
    salted and the score is replicated per salt. Both inputs are read several times, so materialize
    them first.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    nodes = nodes.join(out_weights, "node", "left")
    node_count, dangling_count = nodes.selectExpr(
        "count(*)", "count_if(outflow IS NULL)"
    ).first()
    uniform_score = 1 / max(node_count, 1)

    transitions = (
        edges.join(out_weights.withColumnRenamed("node", "source"), "source")
        .selectExpr(
            "source", "target", f"{damping}D * weight / outflow AS share", "0D AS base"
        )
        .unionByName(
            nodes.select(
                F.lit(virtual_id).alias("source"),
                F.col("node").alias("target"),
                F.lit(damping * uniform_score).alias("share"),
                F.lit((1 - damping) * uniform_score).alias("base"),
            )
        )
    )
    # Contributions to dangling nodes also go to the virtual node, which is kept even without any.
    target_out_weights = out_weights.withColumnRenamed("node", "target")
    transitions = materialize(
        transitions.join(target_out_weights, "target", "left")
        .selectExpr(
            "source AS node",
            f"explode(if(outflow IS NULL, array(target, {virtual_id}), array(target))) AS target",
            "share",
            "base",
        )
        .union(nodes.sparkSession.sql(f"SELECT {virtual_id}, {virtual_id}, 0D, 0D"))
        .groupBy("node", "target")
        .agg(F.expr("sum(share) AS share"), F.expr("sum(base) AS base"))
    )
    transitions = materialize(salt_sources(transitions))

    def replicate_per_salt(scores: DataFrame) -> DataFrame:
        return scores.selectExpr(
            "target AS node", "score", "explode(sequence(1, copies)) AS salt"
        )

    initial_score = F.when(
        F.col("target") == virtual_id, dangling_count * uniform_score
    ).otherwise(uniform_score)
    scores = transitions.select(
        "target", "copies", initial_score.alias("score")
    ).distinct()
    transitions = broadcast_if_few(transitions)
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        scores = (
            transitions.join(replicate_per_salt(scores), ["node", "salt"])
            .groupBy("target", "copies")
            .agg(F.expr("sum(base + share * score) AS score"))
        )
    return scores.filter(f"target <> {virtual_id}").selectExpr(
        "target AS node", "score"
    )


def salt_sources(edges: DataFrame) -> DataFrame:
    """Add ``salt`` and ``copies`` (the target's salt count) to ``(node, target)`` edges.

    Each ``(node, salt)`` key has at most roughly ``EDGES_PER_KEY`` edges.
    """
    salt_counts = materialize(
        edges.groupBy("node")
        .agg(F.expr(f"int(ceil(count(*) / {EDGES_PER_KEY})) AS copies"))
        .filter("copies > 1")
    )
    salted = skew_join(edges, salt_counts, "node", "left").selectExpr(
        *edges.columns, "1 + pmod(hash(target), coalesce(copies, 1)) AS salt"
    )
    target_salt_counts = salt_counts.withColumnRenamed("node", "target")
    return skew_join(salted, target_salt_counts, "target", "left").fillna({"copies": 1})
