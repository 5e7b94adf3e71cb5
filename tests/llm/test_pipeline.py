"""Test the pipeline on a synthetic corpus with a test case injected for each stage."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roomtide.llm.token_files import read_token_files
from roomtide.workspace import materialize
from tests.comparison import collect_row_counts
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
    apply_random_edits,
)

BENCHMARK_ITEM = generate_text(30, -1000)
TOXIC = range(100, 300, 5)
DISGUISED = 400
NEAR_COPY = 402
LEAK = 403


def make_pipeline_rows():
    rows = [
        (
            n,
            generate_text(40, n) + " idiot" * (n in TOXIC),
            ["en", "en", "de"][n % 3],
            "ab"[n % 7 // 6],
        )
        for n in range(100, 300)
    ]
    texts = [
        f"{generate_text(40, 400)} 1 d 1 0 t",
        generate_text(3000, 401),
        f"{generate_text(3000, 401)} more",
    ]
    texts.append(f"{generate_text(40, 403)} {apply_random_edits(BENCHMARK_ITEM, 3, 1)}")
    return (
        make_edge_case_rows()
        + rows
        + [(n, text, "en", "a") for n, text in enumerate(texts, 400)]
    )


def write_data_dir(spark, folder, rows):
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    ids = list(range(100, 300))
    labels = pa.table({"doc_id": ids, "toxic": [int(n in TOXIC) for n in ids]})
    pq.write_table(labels, folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each stage."""
    folder = write_data_dir(
        spark, tmp_path_factory.mktemp("corpus"), make_pipeline_rows()
    )
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    return results


def get_dropped_ids(tables, stage_index):
    dropped_rows = collect_row_counts(tables[stage_index]) - collect_row_counts(
        tables[stage_index + 1]
    )
    return Counter(row[0] for row in dropped_rows.elements())


def test_filters_preserve_schema_and_row_values(tables):
    for input_df, output_df in zip(tables, tables[1:5]):
        assert output_df.dtypes == input_df.dtypes and collect_row_counts(
            output_df
        ) <= collect_row_counts(input_df)


def test_each_filter_drops_only_expected_rows(tables):
    assert get_dropped_ids(tables, 0) == Counter([*TOXIC, DISGUISED])
    # Besides the near-duplicate: two extra texts with no words, an exact duplicate, and three duplicate IDs.
    assert get_dropped_ids(tables, 1) == Counter([NEAR_COPY, 2, 3, 5, None, 4, 6])
    assert get_dropped_ids(tables, 2) == Counter([LEAK])
    assert 0 < get_dropped_ids(tables, 3).total() < tables[3].count() / 2


def test_token_files_match_filtered_documents(tables):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    start = 0
    for row in tables[4].orderBy("doc_id").collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert collect_row_counts(tables[5]) == Counter(expected)


def test_cli_runs_all_stages_on_empty_corpus(spark, tmp_path):
    corpus_pipeline.main([write_data_dir(spark, tmp_path, []), f"{tmp_path}/tokens"])
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []
