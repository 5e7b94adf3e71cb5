"""Find and remove exact and near-duplicate passages across documents.

Documents are joined on shared seeds. The matches for each document pair are chained with gap costs,
and only then are the words around each chain fetched and aligned. Text that these passages leave
uncovered is then searched for in all other documents containing its frequent seeds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roomtide.llm.batches import (
    RaggedArray,
    rows_to_batch,
    sizes_to_offsets,
    slice_batches,
)
from roomtide.llm.chaining import align, build_chains, merge_seeds
from roomtide.llm.frames import (
    deduplicate_by_key,
    select_texts,
    unique_column_name,
    keep_ids,
    exclude_ids,
)
from roomtide.llm.hidden_sources import find_missed_passages
from roomtide.llm.seeds import SeedConfig, find_seed_matches
from roomtide.operators.skew import join_lookup, repartition_by
from roomtide.workspace import default_settings, materialize

# Number of chains joined to each salted copy of a source document.
_CHAINS_PER_COPY = 64
# Matches on the same diagonal at most this many words apart are merged into one anchor.
_ANCHOR_GAP = 16
# Each step is materialized, so Spark can delete its shuffle files before the next step writes more.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_PAIR_FIELDS = {"doc_id": pa.int64(), "source_doc_id": pa.int64()}
_RANGE_FIELDS = dict.fromkeys(
    ("start", "end", "source_start", "source_end"), pa.int32()
)
_CHAIN_SCHEMA = pa.schema(
    _PAIR_FIELDS | _RANGE_FIELDS | {"anchors": pa.list_(pa.list_(pa.int32()))}
)
_PASSAGE_SCHEMA = pa.schema(_PAIR_FIELDS | _RANGE_FIELDS | {"edits": pa.int32()})


def find_passages(
    documents: DataFrame, seeding: SeedConfig = SeedConfig(), max_edit_rate: float = 0.2
) -> DataFrame:
    """Return ``(doc_id, source_doc_id, start, end, source_start, source_end, edits)``, in words.

    Each row is a range of at least ``seeding.min_words`` that duplicates a range in a document with
    a smaller id, with at most ``max_edit_rate`` word edits per word. Words are split on ASCII
    whitespace, and A to Z match case-insensitively. Ranges within a document may overlap.

    A passage starts and ends with words common to both ranges. Every exact duplicate is covered,
    and a near-duplicate within the edit limit always retains enough seeds. However many documents
    contain those seeds, each earlier one is checked as a source, unless a reported range already
    overlaps the passage.

    Null, empty and short texts have no passages, and rows with a null id are skipped. Rows are
    deduplicated by id, keeping the greatest text.
    """
    texts = deduplicate_by_key(
        select_texts(documents).where("doc_id IS NOT NULL"), "doc_id", "text"
    )
    with default_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        matches, pieces, words = find_seed_matches(texts, seeding, max_edit_rate)
        excerpts = _with_excerpts(materialize(_chain(matches, seeding)), words)
        passages = materialize(_align(excerpts, seeding.min_words, max_edit_rate))
        missed_passages = find_missed_passages(
            pieces, words, passages, seeding, max_edit_rate
        )
    return _deduplicate_passages(passages.union(missed_passages))


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all rows, removing the words in their passages and the whitespace after those words.

    A passage's first occurrence is kept. Other columns, and texts without passages, are unchanged.
    """
    ranges_col = unique_column_name(documents, "ranges")
    ranges = materialize(
        passages.groupBy("doc_id").agg(
            F.collect_set(F.array("start", "end")).alias(ranges_col)
        )
    )

    def remove_ranges(text: str, word_ranges: list[list[int]]) -> str:
        words = re.findall(r"\s*\S+\s*", text, re.ASCII)
        for start, end in word_ranges:
            words[start:end] = [""] * len(words[start:end])
        return "".join(words)

    @F.arrow_udf("string")
    def remove_ranges_udf(texts: pa.Array, word_ranges: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), word_ranges.to_pylist())
        return pa.array(
            [text and remove_ranges(text, ranges) for text, ranges in rows], pa.string()
        )

    changed = keep_ids(documents, ranges).join(ranges, "doc_id")
    changed = changed.withColumn("text", remove_ranges_udf("text", ranges_col)).drop(
        ranges_col
    )
    return exclude_ids(documents, ranges).unionByName(changed)


def _to_nested_lists(lists: pa.ListArray, num_fields: int) -> list[list[list[int]]]:
    """Convert to lists of records of ``num_fields`` integers, without creating Arrow scalars."""
    records = lists.flatten().flatten().to_numpy().reshape(-1, num_fields).tolist()
    offsets = sizes_to_offsets(lists.value_lengths().to_numpy()).tolist()
    return [records[start:stop] for start, stop in pairwise(offsets)]


def _chain(matches: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Chain seed matches; return each chain's ranges to fetch and its anchors relative to them."""
    # Pad the ranges, since edits may have broken all seeds for some distance past either end.
    margin = 3 * seeding.min_words

    def iter_chains(seeds: list[list[int]]) -> Iterator[tuple]:
        for chain in build_chains(merge_seeds(seeds, _ANCHOR_GAP), max_gap=2 * margin):
            first, last = chain[0], chain[-1]
            start, source_start = max(first.start - margin, 0), max(
                first.source_start - margin, 0
            )
            anchors = [
                [a - start, b - start, c - source_start, d - source_start, 0]
                for a, b, c, d, _ in chain
            ]
            yield start, last.end + margin, source_start, last.source_end + margin, anchors

    def chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["doc_id"].to_pylist(), batch["source_doc_id"].to_pylist())
            rows = [
                (*pair, *chain)
                for pair, seeds in zip(pairs, _to_nested_lists(batch["seeds"], 3))
                for chain in iter_chains(seeds)
            ]
            yield rows_to_batch(rows, _CHAIN_SCHEMA)

    # collect_list is bounded: a pair has at most a few matches per word of its later document.
    return (
        repartition_by(matches, *_PAIR_FIELDS)
        .groupBy(*_PAIR_FIELDS)
        .agg(F.expr("collect_list(array(start, source_start, length)) AS seeds"))
        .mapInArrow(chain_batches, from_arrow_schema(_CHAIN_SCHEMA))
    )


def _with_excerpts(chains: DataFrame, words: DataFrame) -> DataFrame:
    """Add the word hashes of both ranges. Sources with many chains are salted to avoid skew."""
    salt_counts = materialize(
        chains.groupBy("source_doc_id")
        .agg(F.expr(f"int(ceil(count(*) / {_CHAINS_PER_COPY})) AS copies"))
        .where("copies > 1")
    )
    sources = words.withColumnRenamed("doc_id", "source_doc_id")
    hot_sources = salt_counts.join(sources, "source_doc_id")
    hot_sources = hot_sources.selectExpr(
        "source_doc_id", "words", "explode(sequence(1, copies)) AS salt"
    )
    salted_chains = join_lookup(chains, salt_counts, "source_doc_id").withColumn(
        "salt", F.expr("1 + pmod(hash(doc_id, start), copies)")
    )
    excerpt_template = (
        "substring(words, 4 * {0}start + 1, 4 * ({0}end - {0}start)) AS {0}excerpt"
    )
    columns = [*_CHAIN_SCHEMA.names, excerpt_template.format("source_")]
    return (
        exclude_ids(chains, salt_counts, "source_doc_id")
        .join(sources, "source_doc_id")
        .selectExpr(*columns)
        .union(
            salted_chains.join(hot_sources, ["source_doc_id", "salt"]).selectExpr(
                *columns
            )
        )
        .join(words, "doc_id")
        .selectExpr(*_CHAIN_SCHEMA.names, "source_excerpt", excerpt_template.format(""))
    )


def _align(excerpts: DataFrame, min_words: int, max_edit_rate: float) -> DataFrame:
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "excerpt"):
            texts = (
                RaggedArray.from_binary(batch[n], np.uint32)
                for n in ("excerpt", "source_excerpt")
            )
            aligned = align(
                *texts, _to_nested_lists(batch["anchors"], 5), min_words, max_edit_rate
            )
            passages = np.array(
                [(row, *passage) for row, passage in aligned], np.int32
            ).reshape(-1, 6)
            chains = batch.select([*_PAIR_FIELDS, "start", "source_start"]).take(
                passages[:, 0]
            )
            passages[:, 1:3] += chains["start"].to_numpy()[:, None]
            passages[:, 3:5] += chains["source_start"].to_numpy()[:, None]
            yield pa.record_batch(
                [*chains.columns[:2], *passages.T[1:]], schema=_PASSAGE_SCHEMA
            )

    return excerpts.mapInArrow(align_batches, from_arrow_schema(_PASSAGE_SCHEMA))


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Drop ranges contained in another from the same source, as chains may yield the same passage.

    If several sources match an identical range, keep the earliest.
    """
    pair_window = Window.partitionBy(*_PAIR_FIELDS).orderBy(
        "start", F.desc("end"), "edits", *_RANGE_FIELDS
    )
    prev_max_end = F.max("end").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    maximal_ranges = passages.withColumn("reached", prev_max_end).where(
        "reached IS NULL OR reached < end"
    )
    return (
        maximal_ranges.groupBy("doc_id", "start", "end")
        .agg(
            F.min(
                F.struct("source_doc_id", "source_start", "source_end", "edits")
            ).alias("first")
        )
        .select("doc_id", "start", "end", "first.*")
        .select(*_PASSAGE_SCHEMA.names)
    )
