"""Test deobfuscation and held-out toxicity scoring. All texts and obfuscations are synthetic."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roomtide.llm import ngram_table
from roomtide.llm.deobfuscation import Deobfuscator, _count_ngrams
from roomtide.llm.lattice import WORD_START, CharacterModel, readings, viterbi
from roomtide.llm.toxicity import ToxicityModel
from tests.comparison import collect_row_counts
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
INSULTS = ["idiot", "stupid", "loser", "trash", "worthless"]
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l0s3r!": "loser!",
    "1oser": "loser",
    "tr@sh,": "trash,",
    "w0rth1e55": "worthless",
    "id*ot": "idiot",
    "stuuuuupid": "stupid",
    "looooser": "loser",
    "worthlesssss": "worthless",
    "iiidiot": "idiot",
    "stuupid": "stupid",
    "traash!": "trash!",
    "i d i o t": "idiot",
    "l o s e r.": "loser.",
    "t.r.a.s.h": "trash",
    "s-t-u-p-1-d": "stupid",
    "l 0 $ e r": "loser",
}


def reference_ngrams(words):
    padded = [f"{WORD_START}{word} " for word in words]
    return Counter(word[n : n + 4] for word in padded for n in range(len(word) - 3))


def example(doc_id):
    """Return a ``(doc_id, text)`` row. Every fifth document contains two insults."""
    rng = random.Random(doc_id)
    words = generate_text(20 + doc_id % 200, doc_id).split()
    for insult in rng.sample(INSULTS, 2 * (doc_id % 5 == 0)):
        words.insert(rng.randrange(len(words)), insult)
    return doc_id, " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(100, 700)] + [
        (None, 1),
        (1, None),
        (100, 1),
    ]
    corpus_df = create_documents_df(
        spark, [*make_edge_case_rows(), *map(example, range(100, 700))]
    )
    return ToxicityModel(
        with_conflicting_columns(corpus_df),
        create_df(spark, labels, LABELS_SCHEMA),
        500,
    )


@settings(deadline=None)
@given(st.text("10!.dot", min_size=1, max_size=5))
def test_viterbi_finds_min_cost_path(word):
    char_model = CharacterModel(reference_ngrams(INSULTS))
    lattice = list(readings(word))
    costs = {}
    for path in product(*lattice):
        text = "".join(t for t, _ in path)
        total = sum(c for _, c in path)
        context = WORD_START
        for character in text:
            context, cost = char_model.step(context, character)
            total += cost
        costs[text] = min(total, costs.get(text, total))
    assert costs[viterbi(lattice, char_model)] == pytest.approx(min(costs.values()))


def test_counts_ngrams_of_all_unobfuscated_words(spark):
    rows = [(1, "Ab, ab. c4d É"), (2, None), (3, "ab abcde ... 가")]
    counts = _count_ngrams(create_documents_df(spark, rows)).collect()
    actual = {
        ngram.to_bytes(8, signed=True).decode("utf-16-be"): count
        for ngram, count in counts
    }
    assert actual == reference_ngrams(["ab", "ab", "é", "ab", "abcde", "가"])


def test_deobfuscates_rare_language_beyond_broadcast_limit(spark):
    corpus_df = create_documents_df(
        spark, [(1, generate_text(3000, 1)), (2, "дурак дурак")]
    )
    restored_col = Deobfuscator(corpus_df, max_ngrams=50).restored(
        F.lit("д у р а к дуурак")
    )
    assert spark.range(1).select(restored_col).first()[0] == "дурак дурак"


def test_file_backed_ngram_costs_match_in_memory_model(spark, monkeypatch):
    monkeypatch.setattr(ngram_table, "_KEYS_PER_FILE", 40)
    words = [*INSULTS, "дурак", "가나다라마"]
    counts_df = _count_ngrams(create_documents_df(spark, list(enumerate(words))))
    file_backed = ngram_table.build_character_model(counts_df, 5)
    in_memory = CharacterModel(reference_ngrams(words))
    for ngram in reference_ngrams([*words, "idiom", "zzz", "라가나다", "a𐐨b"]):
        assert file_backed.step(ngram[:3], ngram[3]) == in_memory.step(
            ngram[:3], ngram[3]
        )


def test_restores_obfuscated_words_and_preserves_clean_text(spark, model):
    clean_texts = [
        "",
        "kola, 2024! (1.5%)",
        "bako-rima",
        "1 2 3 4",
        "mone... tura!!!",
        "kola | bako",
    ]
    cases = {
        f"kola {k} bako": f"kola {v} bako" for k, v in OBFUSCATED_WORDS.items()
    } | OBFUSCATED_WORDS
    cases |= dict(zip(clean_texts, clean_texts)) | {None: ""}
    df = create_documents_df(spark, list(enumerate(cases)))
    assert (
        dict(df.select("text", model.deobfuscator.restored(F.col("text"))).collect())
        == cases
    )


def test_rejoins_words_split_by_any_whitespace(spark, model):
    # Synthetic examples of words split by whitespace.
    splits = {
        "i  d  i  o  t": "idiot",
        "l\to\ts\te\tr": "loser",
        "t\nr\r\na\u00a0s\nh": "trash",
        "id iot": "idiot",
        "st up id": "stupid",
        "w0rth less!": "worthless!",
        "stupid idiot": "stupid idiot",
    }
    cases = {f"kola {k} bako": f"kola {v} bako" for k, v in splits.items()} | splits
    cases |= {text: text for text in ("id", "iot", generate_text(2000, 1))}
    df = create_documents_df(spark, list(enumerate(cases))).coalesce(1)
    assert (
        dict(df.select("text", model.deobfuscator.restored(F.col("text"))).collect())
        == cases
    )


def test_classifies_held_out_texts(spark, model):
    scores = dict(
        model.scores(
            create_documents_df(spark, list(map(example, range(1000, 1300))))
        ).collect()
    )
    assert all((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores.items())


def test_detects_obfuscated_insult_at_end_of_long_text(spark, model):
    rows = [
        (n, f"{generate_text(5000, n)} {obfuscated}")
        for n, obfuscated in enumerate(OBFUSCATED_WORDS)
    ]
    assert model.drop_toxic(create_documents_df(spark, rows)).collect() == []


def test_ambiguous_word_is_toxic_only_when_repeated_nearby(spark):
    def make_row(n):
        """Build a row. The word appears twice within ten words in 20% of rows, far apart in another 20%."""
        gap = {0: 8, 1: 300}.get(n % 5)
        suffix = f"pig {generate_text(gap, -n)} pig" if gap else ""
        return n, f"{generate_text(40, n)} {suffix}"

    labels_df = create_df(
        spark, [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA
    )
    model = ToxicityModel(
        create_documents_df(spark, list(map(make_row, range(400)))), labels_df
    )
    non_toxic_rows = model.drop_toxic(
        create_documents_df(spark, list(map(make_row, range(1000, 1100))))
    ).collect()
    assert sorted(row.doc_id for row in non_toxic_rows) == [
        n for n in range(1000, 1100) if n % 5
    ]


def test_edge_case_rows_are_not_toxic(spark, model):
    df = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    assert collect_row_counts(model.drop_toxic(df)) == collect_row_counts(df)
    scores = model.scores(df).collect()
    assert len(scores) == len(make_edge_case_rows())
    assert dict(scores)[1] == dict(scores)[2] == pytest.approx(model.base_chance)


@pytest.mark.parametrize("rows", [[], [(1, "1d10t"), (2, None)]])
def test_model_without_labels_drops_no_rows(spark, rows):
    df = create_documents_df(spark, rows)
    assert ToxicityModel(df, create_df(spark, [], LABELS_SCHEMA)).drop_toxic(
        df
    ).count() == len(rows)
