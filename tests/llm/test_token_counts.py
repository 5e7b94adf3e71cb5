"""Test token counts against the tokenizer library's output for unchunked texts."""

import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomtide.llm import token_counts
from roomtide.llm.batches import WordCache
from roomtide.llm.token_counts import count_tokens
from roomtide.llm.tokenizer import TextEncoder
from tests.comparison import collect_row_counts
from tests.llm.brute_force import load_reference_encoder
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x01\x0b\x1c\x85\xa0aAJ1'sΣİ漢.,!ÉßÞ×🙂\u0301\u030c",
    "<|endoftext|>",
    "'ll",
]


def expected_counts(rows, tokenizer_name="word_bpe_49k.json"):
    texts = [(row[0], row[1] or "") for row in rows]
    encode = load_reference_encoder(tokenizer_file(tokenizer_name))
    return Counter(
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    )


@pytest.mark.parametrize(
    ("changes", "by_word"),
    [
        ({}, True),
        ({"normalizer": None}, True),
        ({"pre_tokenizer": {"type": "Whitespace"}}, True),
        ({"pre_tokenizer": {"type": "WhitespaceSplit"}}, True),
        ({"pre_tokenizer": None}, False),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(tmp_path, changes, by_word):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(json.loads(Path(tokenizer_file()).read_text()) | changes)
    )
    encoder = TextEncoder(str(path))
    tokenizer = Tokenizer.from_file(str(path))
    encoder._memo = WordCache(pa.binary(), max_bytes=2000)
    assert encoder.works_by_word == by_word

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        actual = encoder.ids(pa.array(texts, pa.string())).to_lists().to_pylist()
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_edge_case_rows_and_empty_input(spark):
    df = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    assert collect_row_counts(count_tokens(df, tokenizer_file())) == expected_counts(
        make_edge_case_rows()
    )
    assert (
        count_tokens(create_documents_df(spark, []), tokenizer_file()).collect() == []
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunk_boundaries_do_not_affect_counts(spark, name):
    texts = [
        generate_text(400, 1),
        "<|endoftext|>" * 100,
        "a<|endoftext|> it's 12 " * 60,
        "'s''ll'" * 150,
        "漢字，かな。" * 200,
        "e\u0301 J\u030c " * 200,
        generate_text(40, 2) + " a" + "\u0316" * 400 + "\u0301 " + generate_text(40, 3),
        generate_text(40, 4) + " " * 700 + generate_text(40, 5),
        "ab" * 900,
    ]
    rows = list(enumerate("x" * shift + text for text in texts for shift in (0, 1, 5)))
    counts_df = count_tokens(
        create_documents_df(spark, rows),
        tokenizer_file(name),
        chunk_chars=97,
        overlap=60,
    )
    assert collect_row_counts(counts_df) == expected_counts(rows, name)


@pytest.fixture
def encoded(monkeypatch):
    """Record the number of characters encoded at each overlap width."""
    chars_by_overlap = {}
    original_sight_pieces = token_counts._sight_pieces

    def sight_pieces_spy(chunks_df, encoder, overlap):
        chars_by_overlap[overlap] = chunks_df.selectExpr("sum(length(text))").first()[0]
        return original_sight_pieces(chunks_df, encoder, overlap)

    monkeypatch.setattr(token_counts, "_sight_pieces", sight_pieces_spy)
    return chars_by_overlap


def test_overlap_widens_only_at_misaligned_chunk_boundaries(spark, encoded):
    rows = [
        (1, generate_text(900, 1)),
        (2, f"{generate_text(3000, 2)} {'z' * 300} {generate_text(3000, 3)}"),
    ]
    counts_df = count_tokens(
        create_documents_df(spark, rows), tokenizer_file(), chunk_chars=200, overlap=80
    )
    assert collect_row_counts(counts_df) == expected_counts(rows)
    assert list(encoded) == [80, 640]
    assert encoded[640] <= 2 * (200 + 640) < len(rows[1][1]) / 10


def test_word_spanning_many_chunks_is_encoded_once_per_overlap_increase(spark, encoded):
    rows = [
        (1, f"{generate_text(200, 1)} {'z' * 20_000} {generate_text(200, 2)}"),
        (2, "y" * 20_000),
    ]
    counts_df = count_tokens(
        create_documents_df(spark, rows), tokenizer_file(), chunk_chars=200, overlap=80
    )
    assert collect_row_counts(counts_df) == expected_counts(rows)
    assert list(encoded) == [80, 640]
    assert encoded[640] < sum(len(text) for _, text in rows)
