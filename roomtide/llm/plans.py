"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as
``<table>.parquet``. Queries write their output files under the shared checkpoint directory.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.filesystem import FileSystemPath
from roomtide.llm.decontamination import find_contamination
from roomtide.llm.licenses import scan_licenses
from roomtide.llm.mixing import TemperatureSampling, mix, word_count
from roomtide.llm.neighbours import NeighbourIndex
from roomtide.llm.passages import find_passages
from roomtide.llm.simhash import find_near_duplicate_groups
from roomtide.llm.token_counts import count_tokens
from roomtide.llm.token_files import read_token_files, write_token_files
from roomtide.llm.topics import classify_topic_by_keywords
from roomtide.llm.toxicity import THRESHOLD, ToxicityModel
from roomtide.llm.warc import WarcFolder
from roomtide.workspace import materialize, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CONTEXT_TOKENS = 2048
MIXED_FRACTION = 0.6

_MIN_SPLIT_BYTES = 4 << 20


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet table. With ``spread``, repartition it if it is too small to use all cores."""
    path = f"{data_dir.rstrip('/')}/{table_name}.parquet"
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if spread and FileSystemPath(spark, path).is_smaller_than(
        num_cores * _MIN_SPLIT_BYTES
    ):
        return df.repartition(num_cores)
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample rebalanced by source, language and topic, with sampling probabilities."""
    features = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        "lang",
        classify_topic_by_keywords(F.col("text")).alias("topic"),
        word_count().alias("n_tokens"),
    )
    targets = dict.fromkeys(("source", "lang", "topic"), TemperatureSampling())
    return mix(
        materialize(features), targets, MIXED_FRACTION, F.col("n_tokens"), "probability"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words that exactly or nearly match an earlier document."""
    return find_passages(read_table(spark, data_dir, "documents"))


def export_tokens(documents: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files, then read them back for each document's offset, length and checksum."""
    spark = documents.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(documents, output_dir, tokenizer_path(), END_ID)
    exported = read_token_files(spark, output_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents as Huffman-coded token files and summarise the files per document."""
    return export_tokens(read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% of ids held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_holdout())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_documents(spark, data_dir)
    scores = ToxicityModel(documents, training_labels(spark, data_dir)).scores(
        documents
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a benchmark item, with the item, match position and edits."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read each record's metadata back through the index."""
    archive = WarcFolder(spark, new_scratch_path(spark, "warc"))
    archive.write(read_table(spark, data_dir, "pages"))
    return archive.records(archive.index()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = """
    SELECT page_id, payload_bytes, payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM (
        SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
               nullif(min(page_id) FILTER (strlen(payload) >= 100) OVER copies, page_id) refers_to
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
        WINDOW copies AS (PARTITION BY payload)
    )"""
