"""Chat tokenization and word frequency queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import vocabulary
from roomtide.plans.shared_sql import SHARED_CTES, floor_time_sql, top_items_sql
from roomtide.sources.tables import DataFolder
from roomtide.streaming.totals import FrequentWords
from roomtide.streaming.windows import TrendingWords
from roomtide.workspace import new_scratch_path


def chat_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize archived chats, segmenting Han text by longest dictionary match."""
    tables = DataFolder(spark, data_dir)
    return vocabulary.chat_words(
        tables.read("chat_history", spread=True), tables.lexicon()
    )


CHAT_TOKENS_SQL = (
    f"{SHARED_CTES} SELECT uid, rid, sent_at, pos, word FROM history_words"
)


def smart_word_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize archived chats, resolving overlapping matches and merging numbers with units."""
    tables = DataFolder(spark, data_dir)
    return vocabulary.smart_chat_words(
        tables.read("chat_history", spread=True), tables.lexicon()
    )


def chat_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of quantity mentions and the most frequent amount per measure word."""
    tables = DataFolder(spark, data_dir)
    chats = tables.read("quantity_chats", spread=True)
    return vocabulary.unit_mentions(
        chats, tables.lexicon(), tables.read("measure_words")
    )


def room_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's ten most frequent words for its word cloud."""
    tables = DataFolder(spark, data_dir)
    return vocabulary.room_top_words(
        tables.read("chat_history", spread=True), tables.lexicon()
    )


ROOM_TOP_WORDS_SQL = f"""{SHARED_CTES}
    SELECT *, cnt / sum(cnt) OVER (PARTITION BY rid) AS share
    FROM ({top_items_sql("history_words WHERE length(word) >= 3", "word", None, "rid")})
    QUALIFY rank <= 10"""


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary Han slang used by at least five users."""
    tables = DataFolder(spark, data_dir)
    return vocabulary.lexicon_candidates(
        tables.read("chat_history", spread=True), tables.lexicon()
    )


LEXICON_CANDIDATES_SQL = f"""{SHARED_CTES},
    singles AS (
        SELECT *, i - row_number() OVER (PARTITION BY chat_text, run_no ORDER BY i) AS stretch
        FROM history_pieces WHERE is_han AND length(word) = 1
    ),
    leftovers AS (
        SELECT chat_text, string_agg(word, '' ORDER BY i) AS candidate
        FROM singles GROUP BY chat_text, run_no, stretch HAVING count(*) BETWEEN 3 AND 8
    )
    SELECT candidate, count(DISTINCT nullif(uid, 0)) AS users, count(*) AS cnt
    FROM history JOIN leftovers USING (chat_text) GROUP BY candidate HAVING users >= 5"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words per ten-minute window by count increase over the previous window."""
    tables = DataFolder(spark, data_dir)
    job = TrendingWords(spark, new_scratch_path(spark, "trending"), tables.lexicon())
    return job.drain(tables.stream("messages", spread=True))


TRENDING_WORDS_SQL = f"""{SHARED_CTES},
    slots AS (
        SELECT {floor_time_sql("ts", 600)} AS slot_start, word, count(*) AS cnt
        FROM log_words WHERE length(word) >= 3 GROUP BY ALL
    ),
    compared AS (
        SELECT a.*, coalesce(b.cnt, 0) AS prev_cnt
        FROM slots a
        LEFT JOIN slots b ON a.word = b.word AND a.slot_start = b.slot_start + INTERVAL 10 MINUTE
    )
    SELECT slot_start,
           row_number() OVER (PARTITION BY slot_start ORDER BY prev_cnt - cnt, word)::INT AS rank,
           word, cnt, prev_cnt
    FROM compared WHERE cnt > prev_cnt QUALIFY rank <= 10"""


def word_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that exceed 0.1% of all word occurrences, using fixed-size state."""
    tables = DataFolder(spark, data_dir)
    job = FrequentWords(spark, new_scratch_path(spark, "frequent"), tables.lexicon())
    return job.drain(tables.stream("messages", spread=True))
