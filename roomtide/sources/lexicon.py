"""The dictionary used for word segmentation of unspaced Han text."""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.filesystem import FileSystemPath
from roomtide.functions import words
from roomtide.functions.words import (
    HAN,
    Segmenter,
    WordTrie,
    segment_texts,
    longest_match,
)
from roomtide.task_files import resolve_file_system
from roomtide.workspace import new_scratch_path

# Pickle the segmenters by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(words)

RANKED_WORD_LENGTH = 3
MAX_BROADCAST_CHARACTERS = 5_000_000


class Lexicon:
    """Segments text using a snapshot of a table's ``word`` column, taken at construction.

    A lexicon within the size limit is sent to every task. A larger one is written to shared
    storage, and each batch loads only the words that occur in its texts. Both strategies produce
    the same tokens, avoid shuffling the text, and work on batch and streaming DataFrames.
    """

    def __init__(
        self, entries: DataFrame, max_shipped_characters: int = MAX_BROADCAST_CHARACTERS
    ):
        # Other entries either cannot match within a Han run or do not affect its segmentation.
        entries = entries.filter(F.col("word").rlike(rf"^{HAN}{{2,}}\z")).select("word")
        total_characters, word_lengths = entries.selectExpr(
            "coalesce(sum(length(word)), 0)", "collect_set(length(word))"
        ).first()
        if total_characters <= max_shipped_characters:
            trie = WordTrie(entries.toArrow()["word"].to_pylist())
            self._trie_for = lambda texts: trie
        else:
            self._trie_for = _make_shared_trie_loader(entries, word_lengths)

    def with_words(
        self,
        df: DataFrame,
        segmenter: Segmenter = longest_match,
        min_length: int = 1,
        text_col: str = "chat_text",
    ) -> DataFrame:
        """Add a ``words`` column containing the tokens of at least ``min_length`` characters."""
        load_trie = self._trie_for

        @F.arrow_udf("array<string>")
        def tokenize(texts: pa.Array) -> pa.Array:
            return segment_texts(texts, segmenter, load_trie(texts), min_length)

        return df.withColumn("words", tokenize(text_col))

    def with_ranked_words(self, df: DataFrame) -> DataFrame:
        """Add a ``words`` column containing the ``chat_text`` tokens long enough to be ranked."""
        return self.with_words(df, min_length=RANKED_WORD_LENGTH)


def _make_shared_trie_loader(
    entries: DataFrame, word_lengths: list[int]
) -> Callable[[pa.Array], WordTrie]:
    spark = entries.sparkSession
    uri = FileSystemPath(spark, new_scratch_path(spark, "lexicon")).uri
    entries.distinct().write.parquet(uri)

    def load_trie(texts: pa.Array) -> WordTrie:
        han_runs = set(
            re.findall(f"{HAN}{{2,}}", "\n".join(texts.drop_null().to_pylist()))
        )
        ngrams = {
            r[i : i + n]
            for r in han_runs
            for n in word_lengths
            for i in range(len(r) - n + 1)
        }
        filesystem, path = resolve_file_system(uri)
        in_batch = ds.field("word").isin(pa.array(ngrams, pa.string()))
        matches = ds.dataset(path, filesystem=filesystem).to_table(
            filter=in_batch, use_threads=False
        )
        return WordTrie(matches["word"].to_pylist())

    return load_trie
