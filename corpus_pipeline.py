"""Five-stage pipeline that converts raw documents into token files for training.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with
the ``documents``, ``labels`` and ``benchmark`` tables. The first four stages filter ``docs`` and
preserve all input columns, regardless of their names. Every stage treats null text as empty, never
truncates text, and returns an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm import plans
from roomtide.llm.decontamination import drop_contaminated
from roomtide.llm.frames import unique_column_name
from roomtide.llm.mixing import TemperatureSampling, mix
from roomtide.llm.simhash import drop_near_duplicates
from roomtide.llm.topics import classify_topic_by_keywords
from roomtide.llm.toxicity import ToxicityModel
from roomtide.workspace import releasing_materialized, new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose restored text is classified as toxic. Each row is scored on its text only."""
    return ToxicityModel(docs, plans.training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, along with all rows that share their id."""
    return drop_contaminated(docs, plans.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources, languages and topics by temperature sampling. Null is its own category."""
    topic_col = unique_column_name(docs, "topic")
    targets = dict.fromkeys(("source", "lang", topic_col), TemperatureSampling())
    with_topics = docs.withColumn(topic_col, classify_topic_by_keywords(F.col("text")))
    return mix(with_topics, targets, plans.MIXED_FRACTION).drop(topic_col)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids to the token files and return its location, length and checksum."""
    return plans.export_tokens(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def _run_stages(
    spark: SparkSession, stages: list[tuple[str, Stage]], sf_dir: str
) -> DataFrame:
    """Run the stages in order, writing each result to Parquet and releasing intermediate tables."""
    docs = plans.read_documents(spark, sf_dir)
    for name, stage in stages:
        path = new_scratch_path(spark, name)
        with releasing_materialized(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing token files to the shared directory."""
    return _run_stages(spark, STAGES, sf_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument("data", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    with releasing_materialized(spark):
        manifest = plans.export_tokens(
            _run_stages(spark, STAGES[:-1], args.data), args.output
        )
        manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
