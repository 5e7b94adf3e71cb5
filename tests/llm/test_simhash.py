"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm.pigeonring import PigeonringFilter
from roomtide.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from roomtide.operators.graph import connected_components
from tests.comparison import collect_row_counts
from tests.llm.brute_force import (
    reference_components,
    reference_groups,
    to_signed_int64,
)
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    apply_random_edits,
)


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(0, 63), max_size=6), st.integers(0, 3), st.integers(2, 12))
def test_every_layout_accepts_all_pairs_within_max_distance(
    flipped_bits, slack, size_exponent
):
    diff_mask = sum(1 << bit for bit in flipped_bits)
    ring = PigeonringFilter.cheapest(
        len(flipped_bits) + slack, values=10**size_exponent
    )
    assert any(
        all(
            (diff_mask & int(masks[start])).bit_count() <= limit
            for masks, limit in ring.chain_limits()
        )
        for start, key in ring.keys()
        if not diff_mask & key
    )


def test_key_width_grows_with_corpus_size():
    layouts = [
        PigeonringFilter.cheapest(4, corpus_size).keys()
        for corpus_size in (10**5, 10**8, 10**11)
    ]
    widths = [min(mask.bit_count() for _, mask in keys) for keys in layouts]
    assert widths[0] < widths[1] < widths[2]


@pytest.mark.parametrize(
    "ring", [PigeonringFilter(4, 5, 1), PigeonringFilter(4, 10, 7)]
)
def test_small_blocks_preserve_components_of_dense_fingerprint_clusters(spark, ring):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 7)) for n in range(600)
    ]
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    df = create_df(
        spark, [(fp,) for fp in fingerprints], pa.schema({"fingerprint": pa.int64()})
    )
    roots = dict(
        connected_components(
            find_near_duplicate_edges(df, ring, block_size=8)
        ).collect()
    )
    groups = reference_groups(fingerprints)
    assert roots == {
        fp: min(groups[fp]) for fp in fingerprints if fp != min(groups[fp])
    }


def test_groups_edge_case_rows_and_near_duplicates(spark):
    rows = make_edge_case_rows() + [
        (100 + n, apply_random_edits(generate_text(600, n % 3), n // 3, n))
        for n in range(30)
    ]
    rows += [
        (200, "One two"),
        (201, " one\x0bTWO "),
        (202, "one\u00a0two"),
        (203, "É"),
        (204, "é"),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert collect_row_counts(groups_df) == reference_components(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    df = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_row_counts(deduplicated_df) <= collect_row_counts(df)
    assert Counter(r.doc_id for r in deduplicated_df.collect()) == Counter(
        [1, None, 4, 6, -7, 2**63 - 1]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
