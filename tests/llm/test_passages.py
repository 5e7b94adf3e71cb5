"""Repeated passages against brute force."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm import banded, chaining, contexts, hidden_sources, seeds
from roomtide.llm.batches import RaggedArray, sizes_to_offsets
from roomtide.llm.chaining import GAP_COST, Match, find_best_predecessors, build_chains
from roomtide.llm.edit_distance import find_best_match, edit_distance
from roomtide.llm.passages import find_passages, remove_passages
from roomtide.workspace import settings as session_settings
from tests.comparison import collect_row_counts
from tests.llm.brute_force import (
    get_covered_word_positions,
    contains_passage,
    reference_edit_distance,
    find_repeated_word_positions,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    apply_random_edits,
)

SYMBOLS = st.lists(st.integers(0, 2), max_size=12)
POSITIONS = st.integers(0, 80)
ANCHORS = st.lists(st.tuples(POSITIONS, POSITIONS, st.integers(1, 9)), max_size=15)


def assert_passages_match_sources(passages, rows):
    words = {doc_id: text.lower().split() for doc_id, text in rows}
    for row in passages:
        own = words[row.doc_id][row.start : row.end]
        source = words[row.source_doc_id][row.source_start : row.source_end]
        assert row.source_doc_id < row.doc_id and len(own) == row.end - row.start >= 50
        distance = 0 if own == source else reference_edit_distance(own, source)
        assert distance <= row.edits <= len(own) / 5


@given(SYMBOLS, SYMBOLS)
def test_edit_distances(pattern, text):
    assert edit_distance(pattern, text) == reference_edit_distance(pattern, text)
    edits, start, end = find_best_match(pattern, text)
    assert edits == reference_edit_distance(pattern, text, anywhere=True)
    assert edits == reference_edit_distance(pattern, text[start:end])


@settings(max_examples=300)
@given(ANCHORS)
def test_chain_scores_equal_the_quadratic_recurrence(drawn):
    anchors = sorted(Match(x, x + n, y, y + n) for x, y, n in drawn)
    expected = []
    for one in anchors:
        carried = [
            score
            - GAP_COST * (one.start - other.end + one.source_start - other.source_end)
            for other, score in zip(anchors, expected)
            if other.end <= one.start and other.source_end <= one.source_start
        ]
        expected.append(one.end - one.start + max([0, *carried]))
    assert find_best_predecessors(anchors)[0] == pytest.approx(expected)
    assert (
        sorted(anchor for chain in build_chains(anchors, 20) for anchor in chain)
        == anchors
    )


def align_pairs(pairs, anchor):
    texts = (
        RaggedArray(
            np.concatenate(side).astype(np.uint32),
            sizes_to_offsets([len(text) for text in side]),
        )
        for side in zip(*pairs)
    )
    return sorted(chaining.align(*texts, [[anchor]] * len(pairs), 50, 0.2))


def test_ends_that_lead_nowhere_are_not_followed_one_by_one(monkeypatch):
    monkeypatch.delattr(chaining, "_reach")
    monkeypatch.delattr(chaining, "_stretch")
    words = np.arange(200)
    pairs = [(words, np.r_[words[:n], words[n:][::-1]]) for n in (20, 60)]
    assert align_pairs(pairs, Match(0, 4, 0, 4)) == [(1, Match(0, 60, 0, 60))]


def test_ruling_out_ends_changes_no_passage(monkeypatch):
    draw, pairs = np.random.default_rng(0), []
    for rate in np.linspace(0.05, 0.4, 600):
        words = draw.integers(0, 30, 204)
        copies = draw.choice(3, 204, p=[rate / 2, 1 - rate, rate / 2])
        before = np.r_[np.full(100, 99), words[:100].repeat(copies[:100])][-100:]
        pairs.append(
            (words, np.r_[before, words[100:104], words[104:].repeat(copies[104:])])
        )
    found = align_pairs(pairs, Match(100, 104, 100, 104))
    for name in ("can_extend", "can_stretch"):
        monkeypatch.setattr(chaining, name, lambda *_: np.ones(len(pairs), bool))
    assert 0 < len(found) < len(pairs) and found == align_pairs(
        pairs, Match(100, 104, 100, 104)
    )


def test_edited_ends_are_followed_together(monkeypatch):
    monkeypatch.delattr(chaining, "_edit_once")
    words = np.arange(200)
    places = np.r_[10:90:10, 120:200:10]
    replaced = np.where(np.isin(words, places), 999, words)
    dropped = np.delete(replaced, places[8:])
    added = np.insert(words, places[8:], 999)
    assert align_pairs(
        [(words, s) for s in (replaced, dropped, added)], Match(100, 104, 100, 104)
    ) == [
        (0, Match(0, 200, 0, 200, 16)),
        (1, Match(0, 200, 0, 192, 16)),
        (2, Match(0, 200, 0, 208, 8)),
    ]


def test_sifting_the_anchors_of_loops_loses_no_passage():
    draw, anchors = np.random.default_rng(0), []
    words = draw.integers(1, 12, (200, 100)).astype(np.uint32)
    words[0, 30:66] = 0
    for n in range(1, 200):
        words[n, 30 : 50 + n % 20] = 0
        starts = [(30, 30 + k) for k in range(17 + n % 20)] + [
            (at, 30) for at in range(31, 63)
        ]
        anchors += [
            (at, 0, 100, 100 * n + other, 100 * n, 100 * n + 100)
            for at, other in starts
        ]
    sifted = banded.prefilter_anchors(words.ravel(), np.array(anchors), 50, 0.2)
    found, expected = (
        banded.passages_through(words.ravel(), np.array(some), 50, 0.2)[:, 1:].tolist()
        for some in (sifted, anchors)
    )
    assert len(sifted) < len(anchors) and found == expected != []


def test_a_stutter_too_short_for_a_passage_is_not_aligned(spark, monkeypatch):
    monkeypatch.delattr(hidden_sources, "passages_through")
    # Made-up texts that repeat one word 40 to 49 times.
    rows = [
        (n, f"own{n} " * 20 + "ha " * (40 + n) + f"end{n} " * 20) for n in range(10)
    ]
    assert find_passages(create_documents_df(spark, rows)).collect() == []


def test_ruling_out_sources_by_their_words_loses_no_passage():
    draw = np.random.default_rng(0)
    words = draw.integers(0, 99, 20).repeat(draw.integers(1, 7, 20)).astype(np.uint32)
    sources = []
    for edits in range(200):
        source = words.tolist()
        for place in sorted(
            draw.choice(len(words), edits // 5, replace=False), reverse=True
        ):
            source[place : place + 1] = [[99], [], [99, source[place]]][
                draw.integers(3)
            ]
        sources.append(source)
    excerpts = RaggedArray(
        np.hstack(sources).astype(np.uint32), sizes_to_offsets(list(map(len, sources)))
    )
    kept = hidden_sources._filter_sources_by_edit_bound(
        words, excerpts, np.arange(200), 50, 0.2
    )
    expected = {
        n
        for n, source in enumerate(sources)
        if contains_passage(words.tolist(), source)
    }
    assert set() < expected <= set(kept.tolist()) < set(range(200))


def test_an_original_seeks_no_source_and_its_words_join_without_a_shuffle(spark):
    text = " ".join(f"word{n}" for n in range(80))
    rows = [(1, "word30 word31 word32 word33"), (2, text), (3, text)]
    _, pieces, words = seeds.find_seed_matches(
        create_documents_df(spark, rows), seeds.SeedConfig(), 0.2
    )
    assert [row.doc_id for row in pieces.filter("seeks > 0").collect()] == [3]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            pieces.join(words, "doc_id")._jdf.queryExecution().executedPlan().toString()
        )
    assert plan.count("Exchange hashpartitioning") == 1


@given(st.lists(st.tuples(*[st.integers(0, 2) | st.integers(-(2**63), 2**63 - 1)] * 3)))
def test_packed_keys_order_entries_of_any_size(entries):
    table = np.array(entries, np.int64).reshape(-1, 3).T
    assert [entries[n] for n in seeds._order(table)] == sorted(entries)


@pytest.mark.parametrize("count", [0, 1, 500])
def test_words_have_equal_hashes_just_if_they_are_equal(count):
    # Made-up texts with odd characters, and long words that differ only in order or length.
    draw = random.Random(5)
    parts = [*"aAéÉ \t\n\r\0\x1c\xa0", "b" * 8, "c" * 8]
    texts = ["".join(draw.choices(parts, k=n % 30)) for n in range(count)]
    hashes = seeds._hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [text.encode().lower().split() for text in texts]
    assert hashes.sizes.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


def test_fifty_words_are_a_passage_and_fewer_are_not(spark):
    passage = generate_text(50, 1).split()
    rows = [
        (1, f"{generate_text(30, 2)} {' '.join(passage[:49])} {generate_text(30, 3)}"),
        (2, f"{generate_text(10, 4)} {' '.join(passage)}"),
        (3, f"{'  '.join(passage).upper()}\n{generate_text(99, 5)}"),
    ]
    assert find_passages(create_documents_df(spark, rows)).collect() == [
        (3, 2, 0, 50, 10, 60, 0)
    ]


def test_edited_and_reordered_passages(spark):
    first = generate_text(300, 1)
    second = generate_text(200, 2)
    rows = [
        (1, f"{first} {generate_text(20, 3)} {second}"),
        (2, f"{second} {generate_text(20, 4)} {first}"),
    ]
    for n in range(10, 30):
        rows.append(
            (
                n,
                f"{generate_text(40, n)} {apply_random_edits(first, 15, n)} {generate_text(40, n + 99)}",
            )
        )
    passages = find_passages(create_documents_df(spark, rows)).collect()
    assert_passages_match_sources(passages, rows)
    covered = Counter(doc_id for doc_id, _ in get_covered_word_positions(passages))
    assert covered[1] == 0 and covered[2] == 500
    assert all(280 <= covered[n] <= 320 for n in range(10, 30))


def generate_edited_pairs(length, edits, first_id, pairs):
    """Made-up sources, each followed by a copy of ``length`` words with edits between its ends."""
    for n in range(first_id, first_id + 2 * pairs, 2):
        draw = random.Random(n)
        copy = generate_text(length, n)
        words = copy.split()
        evenly = range(3, length - 1, length // edits)[:edits]
        for place in sorted(
            draw.sample(range(1, length - 1), edits) if n % 8 else evenly
        )[::-1]:
            words[place : place + 1] = draw.choice([["x"], [], ["x", words[place]]])
        yield n, f"{generate_text(30, 10**6 + n)} {' '.join(words)} {generate_text(30, 2 * 10**6 + n)}"
        yield n + 1, f"{generate_text(20, 3 * 10**6 + n)} {copy} {generate_text(20, 4 * 10**6 + n)}"


def test_short_passages_are_found_with_all_the_edits_allowed(spark):
    rows = [
        row
        for n in (50, 60, 100)
        for row in generate_edited_pairs(n, n // 5, 100 * n, 40)
    ]
    passages = find_passages(create_documents_df(spark, rows)).collect()
    assert_passages_match_sources(passages, rows)
    assert {row[:2] for row in passages} == {(n, n - 1) for n, _ in rows[1::2]}


def test_pieces_in_other_documents_do_not_hide_the_source_of_an_edited_copy(spark):
    def family(first_id, changes, pieces_again):
        """Two pieces of a passage, the passage, perhaps the pieces again, and a made-up copy."""
        words = generate_text(60, first_id).split()
        pieces = [words[:45], words[15:]]
        copy = [changes.get(place, word) for place, word in enumerate(words)]
        return enumerate(
            map(" ".join, [*pieces, words, *pieces * pieces_again, copy]), first_id
        )

    rows = [
        *family(1, {30: "x"}, False),
        *family(11, dict.fromkeys((3, 7, 52, 56), "x"), False),
        *family(21, {30: "x"}, True),
        *family(31, {20: "", 30: "", 40: "x"}, True),
    ]
    passages = sorted(find_passages(create_documents_df(spark, rows)).collect())
    assert_passages_match_sources(passages, rows)
    assert [row[:2] for row in passages] == [(4, 3), (14, 13), (26, 23), (36, 33)]
    assert passages[0] == (4, 3, 0, 60, 0, 60, 1)


def generate_families_with_decoys(count):
    """Made-up sources between pieces that hold all their seeds, each before an edited copy."""
    for n in range(count):
        draw = random.Random(n)
        length = (50, 60, 100)[n % 3]
        copy = generate_text(length, n).split()
        source = copy.copy()
        places = [2, length - 3, *draw.sample(range(4, length - 4), length // 5 - 2)]
        for place in sorted(places, reverse=True):
            source[place : place + 1] = draw.choice([["x"], [], ["x", source[place]]])
        pieces = [source[start : start + 24] for start in range(0, len(source), 20)]
        yield from enumerate(map(" ".join, [*pieces, source, *pieces, copy]), 100 * n)


@pytest.mark.parametrize("words_per_block", [1 << 22, 500])
def test_no_passage_is_left_however_its_source_is_hidden(
    spark, monkeypatch, words_per_block
):
    monkeypatch.setattr(hidden_sources, "_WORDS_PER_BLOCK", words_per_block)
    rows = list(generate_families_with_decoys(30))
    passages = find_passages(create_documents_df(spark, rows)).collect()
    assert_passages_match_sources(passages, rows)
    copies = {doc_id // 100: doc_id for doc_id, _ in rows}.values()
    assert {row[:2] for row in passages} == {(n, n - n % 100 // 2 - 1) for n in copies}


def test_holders_that_share_seeds_by_chance_do_not_meet(spark, monkeypatch):
    draw = random.Random(3)
    deal = hidden_sources._deal
    dealt = []

    def counting_deal(holders, *others, **named):
        dealt.append(holders.count())
        return deal(holders, *others, **named)

    monkeypatch.setattr(hidden_sources, "_deal", counting_deal)
    # Made-up texts in which stock phrases of five words alternate with three words of their own.
    phrases = [f"a{k} b{k} c{k} d{k} e{k} x# y# z#" for k in range(40)]
    rows = [
        (n, " ".join(draw.sample(phrases, 12)).replace("#", str(n))) for n in range(60)
    ]
    assert find_passages(create_documents_df(spark, rows)).collect() == []
    assert dealt == [0]


def test_allowed_edits_leave_a_seed_that_goes_on_alike():
    draw, pieces = random.Random(4), []
    for hub in range(3000):
        copy = list(range(1, 51 + hub % 11))
        source, edits = copy.copy(), len(copy) // 5
        # One edit in each of as many blocks as can be leaves the fewest words that go on alike.
        for block in sorted(draw.sample(range(len(copy) // 4), edits), reverse=True):
            at = 4 * block + (draw.randrange(4) if hub % 2 else hub // 2 % 4)
            source[at : at + 1] = draw.choice([[99], [], [99, source[at]]])
        for doc_id, words in enumerate([source, copy]):
            place = {"start": 0, "length": len(words), "low": 0, "high": len(words)}
            padded = np.array(words + [0] * 8, np.uint32).tobytes()
            pieces.append(
                {"doc_id": doc_id, "hub": hub, "offers": 1, "words": padded} | place
            )
    kept = contexts._filter_hub_pieces(pa.Table.from_pylist(pieces), 4).to_pydict()
    assert kept["seeks"] == [0, 1] * 3000 and kept["offers"] == [1, 0] * 3000


@pytest.mark.parametrize("words_per_bucket", [1 << 20, 30])
def test_a_source_is_found_whichever_of_its_seeds_are_frequent(
    spark, monkeypatch, words_per_bucket
):
    monkeypatch.setattr(contexts, "_WORDS_PER_BUCKET", words_per_bucket)
    rows = []
    # Made-up copies that keep seven seeds. Other documents hold one or more of these.
    for choice in range(1, 128):
        source = [f"word{choice}-{n}" for n in range(50)]
        copy = [
            f"x{choice}" if n % 4 == 3 and n < 40 else word
            for n, word in enumerate(source)
        ]
        held = [source[40 + n : 44 + n] for n in range(7) if choice >> n & 1]
        rows += enumerate(map(" ".join, [*held, source, *held, copy]), 100 * choice)
    passages = find_passages(create_documents_df(spark, rows)).collect()
    assert_passages_match_sources(passages, rows)
    assert {row.doc_id // 100 for row in passages} == set(range(1, 128))


def test_seeds_shuffled_in_several_passes_give_the_same_passages(spark, monkeypatch):
    table = create_documents_df(spark, list(generate_families_with_decoys(9)))
    expected = collect_row_counts(find_passages(table))
    monkeypatch.setattr(seeds, "_SEEDS_PER_BUCKET", 400)
    assert len(expected) >= 9 and collect_row_counts(find_passages(table)) == expected


def test_nothing_outside_the_passages_of_an_edited_patchwork_is_a_passage(spark):
    draw = random.Random(2)
    patches = [generate_text(draw.randint(8, 30), n) for n in range(6)] + ["ha " * 25]
    # Made-up edits, which leave few exact repeats.
    rows = [
        (n, apply_random_edits(" ".join(draw.choices(patches, k=5)), 7, n))
        for n in range(60)
    ]
    passages = find_passages(create_documents_df(spark, rows)).collect()
    assert_passages_match_sources(passages, rows)
    covered = get_covered_word_positions(passages)
    for n, text in rows:
        for is_covered, run in groupby(
            enumerate(text.split()), lambda at: (n, at[0]) in covered
        ):
            if len(words := [word for _, word in run]) >= 50 and not is_covered:
                assert not any(
                    contains_passage(words, source.split()) for _, source in rows[:n]
                )


def test_hot_seeds_spread_over_buckets_keep_their_first_occurrence(spark, monkeypatch):
    monkeypatch.setattr(seeds, "_HOT_OCCURRENCES", 100)
    rows = [(n, f"own{n} {generate_text(60, 0)} end{n}") for n in range(400)]
    expected = Counter((n, 0, 1, 61, 1, 61, 0) for n in range(1, 400))
    assert (
        collect_row_counts(find_passages(create_documents_df(spark, rows))) == expected
    )


def test_every_exact_repeat_in_a_patchwork_is_covered(spark):
    draw = random.Random(1)
    patches = [generate_text(draw.randint(5, 45), n) for n in range(8)]
    patches += ["ha " * 70, "one two three " * 30]
    rows = [
        (n, " ".join([*draw.choices(patches, k=6), generate_text(n % 9, 100 + n)]))
        for n in range(150)
    ]
    passages = find_passages(create_documents_df(spark, rows)).collect()
    assert find_repeated_word_positions(rows) <= get_covered_word_positions(passages)
    assert_passages_match_sources(passages[::5], rows)


def test_a_passage_in_every_document_gives_one_row_each(spark):
    rows = [(n, f"own{n} {generate_text(60, 0)} end{n}") for n in range(400)]
    expected = Counter((n, 0, 1, 61, 1, 61, 0) for n in range(1, 400))
    assert (
        collect_row_counts(find_passages(create_documents_df(spark, rows))) == expected
    )


def test_removal_from_odd_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (8, f"Keep  this\n{generate_text(80, 2)}\n and this", "en", "a"),
    ]
    table = with_conflicting_columns(create_documents_df(spark, rows))
    cleaned = remove_passages(table, find_passages(table))
    changed = {5: "", 8: "Keep  this\nand this"}
    expected = [(row[0], changed.get(row[0], row[1]), *row[2:]) for row in rows]
    assert collect_row_counts(cleaned) == collect_row_counts(
        with_conflicting_columns(create_documents_df(spark, expected))
    )


def test_empty_table(spark):
    assert find_passages(create_documents_df(spark, [])).collect() == []
