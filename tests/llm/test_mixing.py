"""Test raking against reference iterative proportional fitting, and samples against targets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomtide.llm import mixing
from roomtide.llm.mixing import TemperatureSampling, calibrate, mix
from roomtide.llm.topics import classify_topic_by_keywords
from tests.comparison import collect_row_counts
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

TARGETS = {
    "source": {"a": 5, "b": 3, None: 2},
    "lang": {"en": 0.5, "de": 0.5, "absent": 9},
    "topic": {"legal": 1, "general": 1},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """A corpus skewed toward one mostly English source, with topic correlated with language."""
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["a", "b", None], [6, 3, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "a" else 0.4) else "de"
        first_word = (
            "Copyright" if rng.random() < (0.3 if lang == "en" else 0.5) else "word"
        )
        rows.append((doc_id, first_word + " word" * rng.randrange(20), lang, source))
    return create_documents_df(spark, rows).withColumn(
        "topic", classify_topic_by_keywords(F.col("text"))
    )


def test_probabilities_match_iterative_proportional_fitting(corpus):
    cells = calibrate(corpus, TARGETS, fraction=0.2, tolerance=1e-9).collect()
    token_counts = np.array([cell.tokens for cell in cells], float)
    fitted = token_counts.copy()
    target_shares = [
        {"a": 0.5, "b": 0.3, None: 0.2},
        {"en": 0.5, "de": 0.5},
        {"legal": 0.5, "general": 0.5},
    ]
    for axis, share_by_value in list(enumerate(target_shares)) * 100:
        for value, share in share_by_value.items():
            mask = np.array([cell.cell[axis] == value for cell in cells])
            fitted[mask] *= 0.2 * token_counts.sum() * share / fitted[mask].sum()
    assert [cell.probability for cell in cells] == pytest.approx(
        fitted / token_counts, abs=1e-7
    )


def test_sample_meets_all_targets_with_saturated_cells(corpus):
    sample_df = mix(corpus, TARGETS, 0.45, probability_column="p").withColumn(
        "n", mixing.word_count()
    )
    plan = sample_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Pandas", "InArrow"))
    rows = sample_df.collect()
    total_tokens = corpus.agg(F.sum(mixing.word_count())).first()[0]
    assert max(row.p for row in rows) == 1
    target_shares = [
        ("source", None, 0.2),
        ("lang", "en", 0.5),
        ("topic", "legal", 0.5),
    ]
    for column, value, share in target_shares:
        sampled_tokens = sum(row.n for row in rows if row[column] == value)
        assert sampled_tokens / total_tokens == pytest.approx(0.45 * share, rel=0.04)


def test_join_based_raking_matches_single_task_raking(corpus, monkeypatch):
    targets = {"source": TemperatureSampling(), "lang": TARGETS["lang"]}
    monkeypatch.setattr(mixing, "_SWEEPS_PER_CHECK", 2)
    single_task_result = dict(
        calibrate(corpus, targets, 0.3)
        .selectExpr("string(cell)", "probability")
        .collect()
    )
    monkeypatch.setattr(mixing, "MAX_CELLS_IN_ONE_TASK", 0)
    join_based_df = calibrate(corpus, targets, 0.3).selectExpr(
        "string(cell)", "probability"
    )
    assert dict(join_based_df.collect()) == pytest.approx(single_task_result)


def test_temperature_sampling_upweights_small_classes_up_to_max_boost(spark):
    rows = [
        (n, "w " * num_words, "en", f"s{n}")
        for n, num_words in enumerate([400, 100, 1])
    ]
    cells_df = calibrate(
        create_documents_df(spark, rows),
        {"source": TemperatureSampling(0.5, max_boost=3)},
        0.1,
    )
    large_prob, medium_prob, small_prob = (
        cell.probability for cell in cells_df.orderBy("cell").collect()
    )
    assert (medium_prob / large_prob, small_prob / large_prob) == pytest.approx((2, 3))


def test_infeasible_target_warns_and_unlisted_values_get_zero_probability(spark):
    rows = [
        (1, "w " * 90, "en", "a"),
        (2, "w " * 5, "en", "b"),
        (3, "w " * 5, "en", "c"),
    ]
    with pytest.warns(UserWarning, match="missed by 80"):
        cells_df = calibrate(
            create_documents_df(spark, rows),
            {"source": {"a": 1, "b": 1}},
            0.5,
            max_sweeps=8,
        )
    probabilities = [cell.probability for cell in cells_df.orderBy("cell").collect()]
    assert probabilities == pytest.approx([25 / 90, 1, 0])


def test_edge_case_rows_pass_through_unchanged(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    sample_df = mix(
        documents_df,
        dict.fromkeys(["source", "lang"], TemperatureSampling(exponent=1)),
        fraction=1,
    )
    assert sample_df.columns == documents_df.columns
    # Rows with a null language or source have no tokens, so they are not sampled.
    assert collect_row_counts(sample_df) == collect_row_counts(
        documents_df.where("lang IS NOT NULL AND source IS NOT NULL")
    )


def test_sampling_depends_only_on_ids_and_seed(corpus):
    def sample_ids(df, seed):
        return collect_row_counts(
            mix(df, {"lang": TemperatureSampling()}, 0.5, seed=seed).select("doc_id")
        )

    assert (
        sample_ids(corpus, 1)
        == sample_ids(corpus.repartition(7), 1)
        != sample_ids(corpus, 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "en", "a")]])
def test_input_without_tokens_yields_empty_sample(spark, rows):
    targets = {"source": TemperatureSampling(), "lang": {"en": 1}}
    assert mix(create_documents_df(spark, rows), targets, 0.5).collect() == []


def test_classifies_topics_by_keywords(spark):
    texts = [
        None,
        "nothing",
        "SOFTWARE license",
        "license, software password",
        "a Theorem",
    ]
    rows = (
        create_documents_df(spark, list(enumerate(texts)))
        .select(classify_topic_by_keywords(F.col("text")))
        .collect()
    )
    assert [topic for (topic,) in rows] == [
        "general",
        "general",
        "legal",
        "computing",
        "science",
    ]
