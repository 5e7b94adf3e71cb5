"""Test Huffman codes against brute force and check that token files round-trip exactly."""

from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from roomtide.llm import token_files
from roomtide.llm.batches import RaggedArray, sizes_to_offsets
from roomtide.llm.huffman import HuffmanCode, limited_code_lengths
from roomtide.llm.token_files import read_token_files, write_token_files
from tests.llm import corpus
from tests.llm.brute_force import load_reference_encoder
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
)


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = limited_code_lengths(np.array(counts), max_bits).astype(int)
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    valid_lengths = [
        candidate
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    ]
    assert tuple(lengths) in valid_lengths
    assert lengths @ counts == (np.array(valid_lengths) @ counts).min()


def test_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError):
        limited_code_lengths(np.ones(9, np.int64), 3)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), block_size=4)
    payloads, _ = code.encode(RaggedArray(np.array([1, 4, 0, 3]), np.arange(5)))
    assert list(payloads.values[:4]) == [
        0b0_0000000,
        0b10_000000,
        0b110_00000,
        0b111_00000,
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 29), min_size=1, max_size=40), min_size=1, max_size=5
    ),
    st.integers(1, 9),
    st.sampled_from([5, 12, 20]),
)
def test_decodes_rows_and_single_blocks(rows, block_size, max_bits):
    code = HuffmanCode(limited_code_lengths(2 ** np.arange(30), max_bits), block_size)
    symbols = RaggedArray(
        np.concatenate(rows), sizes_to_offsets([len(row) for row in rows])
    )
    payloads, checkpoints = code.encode(symbols)
    payload = payloads.values[: payloads.bounds[-1]].tobytes()
    bit_offsets = checkpoints.values + 8 * np.repeat(
        payloads.bounds[:-1], checkpoints.sizes
    )
    assert (
        code.decode(payload, bit_offsets, symbols.sizes).to_lists().to_pylist() == rows
    )
    last_block = rows[-1][(len(rows[-1]) - 1) // block_size * block_size :]
    assert (
        list(code.decode(payload, bit_offsets[-1:], np.array([len(last_block)])).values)
        == last_block
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rows = make_edge_case_rows() + [
        (100 + 7 * n % 60, generate_text(n * 9, n)) for n in range(60)
    ]
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    df = with_conflicting_columns(create_documents_df(spark, rows))
    write_token_files(
        df, str(output_dir), tokenizer_file(), end_id=1, shard_bytes=15_000
    )
    return rows, output_dir


def test_edge_case_rows_round_trip_in_id_order(spark, written):
    rows, output_dir = written
    tokenizer = Tokenizer.from_file(tokenizer_file())
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert Counter((r.doc_id, *np.frombuffer(r.ids, "<u4")) for r in actual) == Counter(
        (row[0], *tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1)
        for row in rows
    )
    assert [r.doc_id for r in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0]),
    ]
    assert [r.start for r in actual] == [
        0,
        *accumulate(r.n_tokens for r in actual[:-1]),
    ]
    assert len(list(output_dir.glob("shards/*.tok"))) > 4
    index_df = spark.read.parquet(f"{output_dir}/index")
    assert index_df.selectExpr("sum(length) / sum(n_tokens)").first()[0] < 1.3


def test_read_filters_by_id_range(spark, written):
    actual = read_token_files(spark, str(written[1]), id_range=(-7, 4)).collect()
    assert sorted(row.doc_id for row in actual) == [-7, 1, 2, 3, 4, 4]


def test_completed_output_is_not_overwritten(spark, written):
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, []), str(written[1]), tokenizer_file(), end_id=1
        )


def test_empty_input(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path), tokenizer_file(), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_single_symbol_survives_task_retry_and_corruption_is_detected(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "new_file", corpus.new_file_of_a_lost_executor)
    write_token_files(
        create_documents_df(spark, [(3, None)]),
        str(tmp_path),
        tokenizer_file(),
        end_id=1,
    )
    assert len(shards := list(tmp_path.glob("shards/*.tok"))) == 2
    assert read_token_files(spark, str(tmp_path)).collect() == [
        (3, 0, 1, b"\x01\0\0\0")
    ]
    # Simulate corruption by overwriting the last byte of each shard.
    for shard in shards:
        shard.write_bytes(shard.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_sentencepiece_ids_round_trip(spark, tmp_path):
    tokenizer_path = tokenizer_file("piece_bpe_32k.model")
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        create_documents_df(spark, make_edge_case_rows()),
        output_dir,
        tokenizer_path,
        end_id=2,
    )
    encode = load_reference_encoder(tokenizer_path)
    actual = read_token_files(spark, output_dir).collect()
    expected = Counter(
        (row[0], *encode(row[1] or ""), 2) for row in make_edge_case_rows()
    )
    assert (
        Counter((row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in actual)
        == expected
    )
