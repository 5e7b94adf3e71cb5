"""Normalize leetspeak, spaced-out letters and repeated letters using a corpus-trained model."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.llm.batches import (
    SLICE_BYTES,
    WordCache,
    TokenizedTexts,
    sizes_to_offsets,
    byte_sizes,
    slice_batches,
    split_by_size,
)
from roomtide.llm.frames import broadcast_with_code, select_texts
from roomtide.llm.gaps import GapFilter
from roomtide.llm.lattice import (
    WORD_BOUNDARY,
    CLOSING,
    GAP,
    OPENING,
    NGRAM_ORDER,
    WORD_START,
    CharacterModel,
    restore_pieces,
    restore_word,
)
from roomtide.llm.ngram_table import build_character_model

# Three or more single characters in a row. The pattern starts at the first space for speed.
_SPACED_OUT = re.compile(r" (?=\S \S)(?<=\S )(?<!\w\S )(?:\S )+\S(?![^\W_])")


class TextRestorer:
    """Restores batches of texts within a task, decoding each distinct word once."""

    def __init__(self, model: CharacterModel):
        self._model = model
        self._memo = WordCache(pa.string())
        self._gaps = GapFilter(model)

    def restore(self, texts: pa.StringArray) -> pa.StringArray:
        spans = split_by_size(byte_sizes(texts), SLICE_BYTES)
        return pa.concat_arrays(
            [texts[:0], *(self._restore_slice(texts[span]) for span in spans)]
        )

    def _restore_slice(self, texts: pa.StringArray) -> pa.StringArray:
        lowered = pc.binary_join(
            pc.utf8_split_whitespace(pc.utf8_lower(texts)), " "
        ).to_pylist()
        collapsed = [
            _SPACED_OUT.sub(lambda match: match[0].replace(" ", GAP), t)
            for t in lowered
        ]
        words = TokenizedTexts(pa.array(collapsed, pa.string()))
        restored = self._memo.apply(self._restore_words, words.distinct)

        # Tokens separated by ambiguous word boundaries form a run, which is decoded as a whole.
        is_run_start = ~self._gaps.doubtful(restored, words.codes)
        sizes = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        run_tokens = words.distinct.take(
            words.codes.values[np.repeat(sizes > 1, sizes)]
        )
        runs = _join_words(
            run_tokens, sizes_to_offsets(sizes[sizes > 1])
        ).dictionary_encode()
        decoded = self._memo.apply(self._restore_runs, runs.dictionary)
        codes = words.codes.values[is_run_start]
        codes[sizes > 1] = len(restored) + runs.indices.to_numpy()
        output_words = pa.concat_arrays([restored, decoded]).take(codes)
        return _join_words(
            output_words, sizes_to_offsets(is_run_start)[words.codes.bounds]
        )

    def _restore_runs(self, runs: pa.StringArray) -> pa.StringArray:
        restored = [
            restore_pieces(run.split(" "), self._model) for run in runs.to_numpy(False)
        ]
        return pa.array(restored, pa.string())

    def _restore_words(self, words: pa.StringArray) -> pa.StringArray:
        restored = [restore_word(word, self._model) for word in words.to_numpy(False)]
        return pa.array(restored, pa.string())


def _join_words(words: pa.StringArray, offsets: np.ndarray) -> pa.StringArray:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " "
    )


class Deobfuscator:
    """Fits a character n-gram model on the corpus and uses it to decode obfuscated text.

    The model keeps all n-grams. At most ``max_ngrams`` are broadcast, and tasks look up the rest in
    the shared folder, so the limit does not affect the result.
    """

    def __init__(self, documents: DataFrame, max_ngrams: int = 200_000):
        model = build_character_model(_count_ngrams(documents), max_ngrams)
        self._restorer = broadcast_with_code(
            documents.sparkSession, TextRestorer(model)
        )

    def restored(self, text: Column) -> Column:
        """Return the most likely intended text, lowercased and single-spaced. Null becomes ''."""
        restorer = self._restorer

        @F.arrow_udf("string")
        def restore(texts: pa.Array) -> pa.Array:
            return restorer.value.restore(texts.fill_null(""))

        return restore(text)


def _count_ngrams(documents: DataFrame) -> DataFrame:
    """Count n-grams in alphabetic words as ``(gram, uses)``, packing 16 bits per character."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts(batch["text"])
            normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), OPENING + CLOSING)
            is_alpha = np.asarray(pc.utf8_is_alpha(normalized))
            word_counts = np.bincount(words.codes.values, minlength=len(normalized))[
                is_alpha
            ]
            if len(word_counts):
                yield _count_batch_ngrams(normalized.filter(is_alpha), word_counts)

    partial_counts = select_texts(documents).mapInArrow(count, "gram long, uses long")
    return partial_counts.groupBy("gram").agg(F.sum("uses").alias("uses"))


def _count_batch_ngrams(
    words: pa.StringArray, word_counts: np.ndarray
) -> pa.RecordBatch:
    joined = (
        WORD_START + WORD_START.join(words.to_numpy(zero_copy_only=False)) + WORD_START
    )
    chars = np.minimum(np.frombuffer(joined.encode("utf-32-le"), "<u4"), 0xFFFD).astype(
        np.int64
    )
    ngrams = np.zeros(len(chars) - NGRAM_ORDER + 1, np.int64)
    for offset in range(NGRAM_ORDER):
        ngrams = ngrams << 16 | chars[offset : offset + len(ngrams)]
    # N-grams that end in two boundary markers lie between words.
    in_word = ngrams & 0xFFFFFFFF != ord(WORD_BOUNDARY) * 0x10001
    weights = np.repeat(
        word_counts, pc.utf8_length(words).to_numpy() + NGRAM_ORDER - 1
    )[in_word]
    encoded = pa.array(ngrams[in_word]).dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
    return pa.record_batch({"gram": encoded.dictionary, "uses": totals})
