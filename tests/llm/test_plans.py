"""Test the predefined corpus queries on the sample tables against Python or SQL references."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from roomtide.llm import plans
from roomtide.llm.__main__ import main
from tests.comparison import assert_matches_sql, data_dir, collect_row_counts
from tests.llm.brute_force import (
    get_covered_word_positions,
    reference_components,
    compute_recall,
    find_repeated_word_positions,
)
from tests.llm.corpus import tokenizer_file


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def read_row_tuples(folder, table_name, *columns):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


@pytest.fixture(scope="module")
def texts(folder):
    return sorted(read_row_tuples(folder, "documents", "doc_id", "text"))


def test_token_counts_and_export(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected_counts = []
    expected_export = []
    start = 0
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        expected_export.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        start += len(ids) + 1
    assert collect_row_counts(plans.token_counts(spark, folder)) == Counter(
        expected_counts
    )
    assert collect_row_counts(plans.token_export(spark, folder)) == Counter(
        expected_export
    )


def test_source_mixture_samples_target_fraction_and_upweights_rare_languages(
    spark, folder, texts
):
    sample = plans.source_mixture(spark, folder).collect()
    text_by_id = dict(texts)
    assert all(row.n_tokens == len(text_by_id[row.doc_id].split()) for row in sample)
    assert len(sample) / len(texts) == pytest.approx(plans.MIXED_FRACTION, abs=0.05)
    mean_probability = {
        lang: np.mean([r.probability for r in sample if r.lang == lang])
        for lang in ("en", "es")
    }
    assert mean_probability["es"] > 1.3 * mean_probability["en"]


def test_repeated_passages_cover_all_exact_repeats(spark, folder, texts):
    repeats = find_repeated_word_positions(texts)
    assert repeats and repeats <= get_covered_word_positions(
        plans.repeated_passages(spark, folder).collect()
    )


def test_nearest_embeddings_meet_recall_target(spark, folder):
    vectors = sorted(read_row_tuples(folder, "embeddings", "vec_id", "embedding"))
    matrix = np.array([vector for _, vector in vectors])
    neighbors = plans.nearest_embeddings(spark, folder).collect()
    assert compute_recall(neighbors, matrix, range(0, len(matrix), 50)) >= 0.9


def test_toxicity_scores_on_held_out_labels(spark, folder, texts):
    scores = plans.toxicity_scores(spark, folder).collect()
    assert len(scores) == len(texts) and all(0 <= row.score <= 1 for row in scores)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    labels = dict(read_row_tuples(folder, "labels", "doc_id", "toxic"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] < 0.05 * confusion_matrix[0, 0]
    )


def test_license_scan_detects_notices(spark, folder, texts):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    }
    licenses_by_doc = dict(
        plans.license_scan(spark, folder).select("doc_id", "licenses").collect()
    )
    for doc_id, text in texts:
        assert {name for notice, name in notices.items() if notice in text} <= set(
            licenses_by_doc[doc_id]
        )
        assert not licenses_by_doc[doc_id] or "icense" in text or "reserved" in text


def test_simhash_groups(spark, folder, texts):
    expected = [
        (i, f"{fingerprint % 2**64:016x}", group_id)
        for i, fingerprint, group_id in reference_components(texts)
    ]
    assert collect_row_counts(plans.simhash_groups(spark, folder)) == Counter(expected)


def test_benchmark_leaks_include_all_exact_matches(spark, folder, texts):
    items = read_row_tuples(folder, "benchmark", "item_id", "text")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    leaks_df = (
        plans.benchmark_leaks(spark, folder)
        .filter("edits = 0")
        .select("doc_id", "item_id")
    )
    assert exact_matches and exact_matches <= set(collect_row_counts(leaks_df))


def test_warc_round_trip_via_cli(spark, folder, tmp_path):
    main(["warc_round_trip", folder, "--output", f"{tmp_path}/records"])
    records_df = spark.read.parquet(f"{tmp_path}/records")
    assert assert_matches_sql(records_df, plans.WARC_ROUND_TRIP_SQL, folder)
