"""Broadcastable encoders that load a tokenizer file and encode batches of texts."""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import accumulate, batched, chain, pairwise
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roomtide.llm.batches import WordCache, RaggedArray, TokenizedTexts, map_where

_TEXTS_PER_CALL = 64

# Normalizers that never use context across whitespace.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Pre-tokenizers that split on all whitespace and discard it.
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# Letters unchanged by NFC normalization, and punctuation that may trail a word made of them.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?")%&$#*'
# SentencePiece's whitespace marker.
_SPACE = "\u2581"


class TokenizedText(NamedTuple):
    """The id, character offsets and pre-token (word) index of each token in a text."""

    ids: list[int]
    offsets: list[tuple[int, int]]
    piece_numbers: list[int]


def load_encoder(path: str) -> TextEncoder | SentencePieceEncoder:
    """Load an encoder from a SentencePiece ``.model`` file or a ``tokenizers`` JSON file."""
    return SentencePieceEncoder(path) if path.endswith(".model") else TextEncoder(path)


class SentencePieceEncoder:
    """Encodes text with the ``sentencepiece`` library, without BOS or EOS tokens."""

    def __init__(self, path: str):
        self._library = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        self.vocabulary_size = len(self._library)
        self.dtype = _get_id_dtype(self.vocabulary_size)
        vocabulary = self._library.id_to_piece(list(range(self.vocabulary_size)))
        self.longest_added_token = max(map(len, vocabulary))
        self._merges_across_words = any(
            _SPACE in token.lstrip(_SPACE) for token in vocabulary
        )

    def ids(self, texts: pa.StringArray) -> RaggedArray:
        encoded = (self._library.encode(text.as_py()) for text in texts)
        packed = [array(self.dtype.char, ids).tobytes() for ids in encoded]
        return RaggedArray.from_binary(pa.array(packed, pa.binary()), self.dtype)

    def scan(self, text: str) -> TokenizedText:
        """Tokenize with offsets, treating each word and its leading spaces as one pre-token.

        If any vocabulary token can span two words, the whole text is a single pre-token.
        """
        encoding = self._library.encode_as_offset_mapping(text)
        word_starts = (
            token.startswith(_SPACE) and not prev_token.endswith(_SPACE)
            for prev_token, token in pairwise([_SPACE, *encoding["pieces"]])
        )
        pre_token_starts = (
            int(is_start and not self._merges_across_words) for is_start in word_starts
        )
        return TokenizedText(
            encoding["ids"], encoding["offsets"], list(accumulate(pre_token_starts))
        )


class TextEncoder:
    """Encodes text with ``tokenizers``, without adding special tokens, truncating or padding.

    If the config shows that words can be encoded independently, each distinct word is encoded
    once and cached, which is several times faster. Otherwise, texts are encoded in full.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        added_tokens = config["added_tokens"]
        vocabulary = config["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        self.vocabulary_size = 1 + max(
            chain(ids, (token["id"] for token in added_tokens))
        )
        self.dtype = _get_id_dtype(self.vocabulary_size)
        self.longest_added_token = max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        self.works_by_word = _supports_per_word_encoding(config)
        self._works_by_stem = self.works_by_word and _works_by_stem(config)
        self._memo = WordCache(pa.binary())

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def ids(self, texts: pa.StringArray) -> RaggedArray:
        if not self.works_by_word:
            return RaggedArray.from_binary(self._new_ids(texts), self.dtype)
        words = TokenizedTexts(texts)
        parts = (
            _split_trailing_punctuation(words.distinct)
            if self._works_by_stem
            else [words.distinct]
        )
        packed = pc.binary_join_element_wise(*map(self._remembered_ids, parts), b"")
        return words.expand(packed, self.dtype)

    def scan(self, text: str) -> TokenizedText:
        encoding = self._library.encode(text, add_special_tokens=False)
        return TokenizedText(encoding.ids, encoding.offsets, encoding.word_ids)

    def _remembered_ids(self, words: pa.StringArray) -> pa.BinaryArray:
        words = words.dictionary_encode()
        return self._memo.apply(self._new_ids, words.dictionary).take(words.indices)

    def _new_ids(self, words: pa.StringArray) -> pa.BinaryArray:
        if not self._works_by_stem:
            return pa.array(self._packed_ids(words.to_pylist()), pa.binary())
        is_stem = pc.match_substring_regex(words, f"^[{_LETTERS}]+$")
        packed = map_where(
            is_stem, self._packed_stem_ids, words, pa.nulls(len(words), pa.binary())
        )
        return map_where(pc.invert(is_stem), self._packed_ids, words, packed)

    def _packed_stem_ids(self, stems: list[str]) -> Iterator[bytes]:
        """Encode stems (letter-only words) directly with the model, as each is one pre-token."""
        tokenize = self._library.model.tokenize
        translation_table = self._spellings
        get_id = attrgetter("id")
        for stem in stems:
            yield array(
                self.dtype.char,
                map(get_id, tokenize(stem.translate(translation_table))),
            ).tobytes()

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each letter to its normalized, pre-tokenized form."""
        normalize = self._library.normalizer.normalize_str
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
        }

    def _packed_ids(self, texts: Sequence[str]) -> Iterator[bytes]:
        for batch in batched(texts, _TEXTS_PER_CALL):
            encodings = self._library.encode_batch_fast(batch, add_special_tokens=False)
            yield from (
                array(self.dtype.char, encoding.ids).tobytes() for encoding in encodings
            )


def _get_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.dtype(np.uint16 if vocabulary_size <= 1 << 16 else np.uint32)


def _steps(config: dict) -> tuple[list[dict], list[dict]]:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    return (
        normalizer.get("normalizers", [normalizer]) if normalizer else [],
        pre_tokenizer.get("pretokenizers", [pre_tokenizer]) if pre_tokenizer else [],
    )


def _supports_per_word_encoding(config: dict) -> bool:
    normalizers, pre_tokenizers = _steps(config)
    return (
        all(step in _WORD_NORMALIZERS for step in normalizers)
        and any(step in _WORD_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation")
            for step in pre_tokenizers[1:]
        )
        and not any(
            char.isspace() for t in config["added_tokens"] for char in t["content"]
        )
        and not config["model"].get("dropout")
    )


def _works_by_stem(config: dict) -> bool:
    """Check that a per-word tokenizer ignores case and makes a word's letters one pre-token.

    Trailing punctuation must be split off from that pre-token.
    """
    normalizers, pre_tokenizers = _steps(config)
    return (
        {"type": "Lowercase"} in normalizers
        and {"type": "NFD"} not in normalizers
        and pre_tokenizers[0]["type"] != "WhitespaceSplit"
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(
            set(t["content"]) - set(_LETTERS + _PUNCTUATION)
            for t in config["added_tokens"]
        )
    )


def _split_trailing_punctuation(
    words: pa.StringArray,
) -> tuple[pa.StringArray, pa.StringArray]:
    """Split "Word," into "word" and ",", which halves the number of distinct words.

    Anything other than letters followed by optional punctuation is left unchanged.
    """
    is_splittable = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
    return (
        pc.if_else(
            is_splittable, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        ),
        pc.if_else(is_splittable, pc.utf8_ltrim(words, _LETTERS), ""),
    )
