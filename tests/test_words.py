"""Tests for word segmentation against brute-force references, using synthetic texts."""

import math
import re
from itertools import combinations, groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.analytics.vocabulary import chat_words, smart_chat_words, unit_mentions
from roomtide.functions.words import (
    WordTrie,
    best_reading,
    segment_texts,
    leftovers,
    longest_match,
)
from roomtide.schemas import CHATS_SCHEMA
from roomtide.sources.lexicon import Lexicon
from tests.comparison import collect_row_counts
from tests.made_up import LEXICON, START, create_df

DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)
lexicons = st.sets(st.text("甲乙丙", min_size=2, max_size=4), max_size=8)
texts = st.lists(
    st.none() | st.text("甲乙丙甲乙丙aZ7 éＧİ😂\n\0", max_size=25), max_size=4
)


def _segment_text(text, segmenter, lexicon=()):
    return segment_texts(pa.array([text]), segmenter, WordTrie(lexicon))[0].as_py()


def _reference_segment_runs(text, lexicon):
    for run in re.findall("[A-Za-z0-9]+|[\u4e00-\u9fff]+", text or ""):
        tokens = []
        while run:
            prefix_matches = [word for word in lexicon if run.startswith(word)]
            tokens.append(
                run.lower()
                if run.isascii()
                else max(prefix_matches, key=len, default=run[0])
            )
            run = run[len(tokens[-1]) :]
        yield tokens


@DETERMINISTIC_SETTINGS
@given(texts, lexicons, st.integers(1, 3))
def test_longest_match(texts, lexicon, min_length):
    expected = [
        [
            word
            for run in _reference_segment_runs(text, lexicon)
            for word in run
            if len(word) >= min_length
        ]
        for text in texts
    ]
    actual = segment_texts(
        pa.array(texts, pa.string()), longest_match, WordTrie(lexicon), min_length
    )
    assert actual.to_pylist() == expected


@DETERMINISTIC_SETTINGS
@given(st.text("甲乙丙a ", max_size=25), lexicons)
def test_adjacent_unmatched_characters_are_merged_within_run(text, lexicon):
    expected = [
        "".join(tokens)
        for run in _reference_segment_runs(text, lexicon)
        for is_unmatched, tokens in groupby(
            run, lambda word: len(word) == 1 and not word.isascii()
        )
        if is_unmatched
    ]
    assert _segment_text(text, leftovers, lexicon) == expected


def _score_segmentation(spans):
    lengths = [end - start for start, end in spans]
    extent = spans[-1][1] - spans[0][0]
    position_weight = sum(
        position * length for position, length in enumerate(lengths, 1)
    )
    return (
        sum(lengths),
        -len(spans),
        extent,
        spans[-1][1],
        math.prod(lengths),
        position_weight,
    )


@DETERMINISTIC_SETTINGS
@given(
    st.text("甲乙", min_size=3, max_size=8),
    st.sets(st.text("甲乙", min_size=2, max_size=4), min_size=3, max_size=9),
)
def test_best_reading_selects_highest_scoring_segmentation(text, lexicon):
    words = _segment_text(text, best_reading, lexicon)
    assert "".join(words) == text
    word_boundaries = [len("".join(words[:n])) for n in range(len(words) + 1)]
    word_spans = [
        (start, end) for start, end in pairwise(word_boundaries) if end - start > 1
    ]
    lexicon_spans = [
        (start, end)
        for start, end in combinations(range(len(text) + 1), 2)
        if text[start:end] in lexicon
    ]
    split_points = [
        n
        for n in range(len(text) + 1)
        if not any(start < n < end for start, end in lexicon_spans)
    ]
    for chunk_start, chunk_end in pairwise(split_points):
        candidate_spans = [
            span for span in lexicon_spans if chunk_start <= span[0] < chunk_end
        ]
        segmentations = [
            spans
            for count in range(1, 5)
            for spans in combinations(candidate_spans, count)
            if all(left[1] <= right[0] for left, right in pairwise(spans))
        ]
        if candidate_spans:
            selected_spans = [span for span in word_spans if span in candidate_spans]
            assert _score_segmentation(selected_spans) == max(
                map(_score_segmentation, segmentations)
            )


@DETERMINISTIC_SETTINGS
@given(st.lists(st.sampled_from([*"甲乙a3十个人 ", "分钟"]), max_size=12).map("".join))
def test_best_reading_preserves_letters_digits_and_han_characters(text):
    words = _segment_text(text, best_reading, ["甲乙", "个人", "十分", "乙十", "钟甲"])
    assert "".join(words) == text.replace(" ", "")


def test_best_reading_resolves_ambiguity_where_longest_match_fails():
    lexicon = ["研究", "研究生", "生命", "起源"]
    assert _segment_text("研究生命起源", longest_match, lexicon) == [
        "研究生",
        "命",
        "起源",
    ]
    assert _segment_text("研究生命起源", best_reading, lexicon) == [
        "研究",
        "生命",
        "起源",
    ]


@pytest.mark.parametrize("cutter", [longest_match, best_reading])
def test_long_texts_are_segmented_without_truncation(cutter):
    batch = pa.array(["x " * 600_000 + "end", None, "甲乙" * 5000 + "丙"])
    actual = segment_texts(batch, cutter, WordTrie(["甲乙", "乙甲"]), min_length=2)
    assert actual.to_pylist() == [["end"], [], ["甲乙"] * 5000]


def _create_lexicon(spark, **options):
    return Lexicon(
        create_df(spark, [(word,) for word in LEXICON], "word string"), **options
    )


def test_smart_chat_words_keeps_quantities_and_emails_as_single_tokens(spark):
    text = "送3个超级火箭 十五分钟 ＧＧ 1,000.5 a.b@mail.example. C++ の"
    chats_df = create_df(
        spark, [(1, "amy", text, START, 1), (2, "bo", None, None, 1)], CHATS_SCHEMA
    )
    words_df = (
        smart_chat_words(chats_df, _create_lexicon(spark))
        .orderBy("pos")
        .select("word", "kind")
    )
    assert list(map(tuple, words_df.collect())) == [
        ("送", "character"),
        ("3个", "quantity"),
        ("超级火箭", "dictionary"),
        ("十五分钟", "quantity"),
        ("gg", "latin"),
        ("1,000.5", "number"),
        ("a.b@mail.example", "latin"),
        ("c++", "latin"),
        ("の", "character"),
    ]


def test_quantities_are_counted_per_unit_in_lookup_table(spark):
    texts = [
        "送3个火箭，再送３个",
        "十五分钟 1,200个 2.5分",
        "3 个 a3个 7只",
        "2火箭",
        None,
    ]
    chats_df = create_df(
        spark, [(1, None, text, START, 1) for text in texts], CHATS_SCHEMA
    )
    units_df = create_df(
        spark,
        [(word,) for word in ("个", "个", "分", "分钟", "火", "只 ", "")],
        "word string",
    )
    assert sorted(
        unit_mentions(chats_df, _create_lexicon(spark), units_df).collect()
    ) == [
        ("个", 3, 2, "3"),
        ("分", 1, 1, "2.5"),
        ("分钟", 1, 1, "十五"),
    ]


@pytest.mark.parametrize("words_of", [chat_words, smart_chat_words])
def test_oversized_lexicon_yields_same_segmentation_without_shuffle(
    spark, awkward_tables, words_of
):
    chats_df = create_df(spark, awkward_tables["chat_history"], CHATS_SCHEMA)
    words_df = words_of(chats_df, _create_lexicon(spark, max_shipped_characters=5))
    assert "Exchange" not in words_df._jdf.queryExecution().executedPlan().toString()
    assert collect_row_counts(words_df) == collect_row_counts(
        words_of(chats_df, _create_lexicon(spark))
    )


def test_segmentation_udf_is_evaluated_once(spark, awkward_dir):
    words_df = chat_words(
        spark.read.parquet(f"{awkward_dir}/chat_history.parquet"),
        _create_lexicon(spark),
    )
    assert (
        words_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
