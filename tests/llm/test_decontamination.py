"""Test benchmark contamination detection against brute-force edit distance on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from roomtide.llm import decontamination
from roomtide.llm.cgk import WalkHasher
from roomtide.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import collect_row_counts
from tests.llm.brute_force import reference_edit_distance
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    apply_random_edits,
)

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def test_single_insertion_changes_few_embedding_coordinates():
    words = np.random.default_rng(1).integers(1, 1 << 32, 100, dtype=np.uint32)
    embeddings = WalkHasher(200).embed(
        np.array([words[:40], np.insert(words[:39], 3, 7), words[60:]])
    )
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).mean(axis=0)) < 0.15
    assert np.median((embeddings[..., 0] != embeddings[..., 2]).mean(axis=0)) > 0.85


def test_matches_brute_force_at_target_recall(spark):
    items = [
        (n, generate_text(num_words, n))
        for n, num_words in enumerate([5, 9, 14, 25, 40, 64])
    ]
    rows, expected = [], {}
    for doc_id in range(300):
        item_id, item = items[doc_id % 6]
        max_edits = len(item.split()) // 5
        leaked_text = apply_random_edits(
            item, [0, max_edits, max_edits, max_edits + 2][doc_id // 6 % 4], doc_id
        )
        text = f"{generate_text(doc_id % 7 * 15, 1000 + doc_id)} {leaked_text} {generate_text(doc_id % 5, 2000 + doc_id)}"
        rows.append((doc_id, text))
        if (
            edits := reference_edit_distance(item.split(), text.split(), anywhere=True)
        ) <= max_edits:
            expected[doc_id, item_id] = edits

    matches = find_contamination(
        create_documents_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    actual = {(row.doc_id, row.item_id): row.edits for row in matches}
    assert actual.items() <= expected.items() and len(actual) >= 0.98 * len(expected)
    assert all(pair in actual for pair, edits in expected.items() if edits == 0)
    for row in matches:
        words = rows[row.doc_id][1].split()[row.start : row.end]
        assert (
            reference_edit_distance(items[row.item_id][1].split(), words) == row.edits
        )


def test_detects_insert_only_and_delete_only_edits_at_document_start(spark):
    items = [(n, generate_text(55, n)) for n in range(600)]
    rows = []
    for n, item in items:
        words, edit_positions = item.split(), np.random.default_rng(n).choice(
            55, 11, replace=False
        )
        with_deletions = [
            word
            for position, word in enumerate(words)
            if position not in edit_positions
        ]
        with_insertions = [
            f"x{position} {w}" if position in edit_positions else w
            for position, w in enumerate(words)
        ]
        rows.append(
            (
                n,
                " ".join(
                    [
                        *[words[11:], with_deletions, with_insertions][n % 3],
                        generate_text(20, 1000 + n),
                    ]
                ),
            )
        )
    matches = find_contamination(
        create_documents_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    match_counts = np.bincount(
        [row.doc_id % 3 for row in matches], minlength=3
    ).tolist()
    assert min(match_counts) >= 0.98 * 200, match_counts
    assert all(
        row[1:] == (row.doc_id, 0, 55, 11, 0, 44)
        for row in matches
        if row.doc_id % 3 == 0
    )


@pytest.mark.parametrize("filter_slots", [1 << 22, 1])
def test_handles_case_punctuation_unspaced_scripts_and_long_items(
    spark, monkeypatch, filter_slots
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_SLOTS", filter_slots)
    items = [
        (1, "Which École is the oldest one?"),
        (2, "下列哪一个城市最大"),
        (3, generate_text(150, 1)),
    ]
    rows = [
        (1, "Quiz - WHICH\nécole, is the (oldest) one"),
        (2, "问：下列哪一个城镇最大？"),
        (3, f"{generate_text(100, 2)} {generate_text(150, 1)}"),
        (4, "which école is"),
        (5, "the oldest one"),
    ]
    matches_df = find_contamination(
        create_documents_df(spark, rows).coalesce(1),
        create_df(spark, items, ITEMS_SCHEMA),
    )
    assert sorted(matches_df.collect()) == [
        (1, 1, 0, 6, 0, 1, 7),
        (2, 2, 0, 9, 1, 1, 10),
        *((3, 3, start, 50, 0, 100 + start, 150 + start) for start in (0, 50, 100)),
    ]


def test_handles_edge_case_documents_and_items(spark):
    last_words = " ".join(generate_text(30_000, 5).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "it's"),
        (None, generate_text(20, 2)),
        *[(4, last_words)] * 2,
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    clean_df = drop_contaminated(
        documents_df, with_conflicting_columns(create_df(spark, items, ITEMS_SCHEMA))
    )
    assert collect_row_counts(clean_df) == collect_row_counts(
        documents_df.filter("doc_id IS NULL OR doc_id NOT IN (4, 5, -7)")
    )


def test_handles_empty_tables(spark):
    rows = [(1, generate_text(20, 1))]
    assert (
        drop_contaminated(
            create_documents_df(spark, []), create_df(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, rows), create_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
