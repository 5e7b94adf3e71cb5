"""The words of the chat archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.analytics.boards import TOP_ITEMS
from roomtide.functions.words import HAN, NUMBER, UNIT, best_reading, leftovers
from roomtide.operators.ranking import count_by, most_frequent, top_counts
from roomtide.sources.lexicon import Lexicon

MAX_UNITS = 10_000

# Full-width forms lie at a fixed distance from the printable ASCII characters.
_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(chr(ord(character) + 0xFEE0) for character in _ASCII)


def chat_words(chats: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row per word of each chat, by longest match, numbered from 1 by ``pos``."""
    return _explode_words(lexicon.with_words(chats))


def smart_chat_words(chats: DataFrame, lexicon: Lexicon, unit: str = UNIT) -> DataFrame:
    """As ``chat_words``, but by the best reading, and with each word's ``kind``.

    Full-width letters and digits count as their ASCII forms. The kinds are 'number', 'quantity' (a
    number and what the pattern ``unit`` matches), 'latin', 'dictionary' and 'character'.
    """
    narrow = F.translate("chat_text", _FULL_WIDTH, _ASCII)
    cutter = partial(best_reading, unit=unit)
    words = lexicon.with_words(chats.withColumn("chat_text", narrow), cutter)
    kind = rf"""CASE
        WHEN word RLIKE r'^{NUMBER}\z' THEN 'number'
        WHEN word RLIKE r'^{NUMBER}{unit}\z' THEN 'quantity'
        WHEN word RLIKE r'^[a-z0-9]' THEN 'latin'
        WHEN word RLIKE r'^{HAN}{{2}}' THEN 'dictionary'
        ELSE 'character'
    END AS kind"""
    return _explode_words(words).selectExpr("*", kind)


def unit_mentions(
    chats: DataFrame, lexicon: Lexicon, measure_words: DataFrame
) -> DataFrame:
    """Per unit: how often the smart cut finds it after a number, and its most frequent amount.

    The units are the Han entries of ``measure_words``. One that the cut reads as the start of a
    longer dictionary word is no mention.
    """
    entries = (
        measure_words.filter(F.col("word").rlike(rf"^{HAN}+\z"))
        .select("word")
        .distinct()
    )
    units = [
        word
        for (word,) in entries.orderBy(-F.length("word"), "word").take(MAX_UNITS + 1)
    ]
    if len(units) > MAX_UNITS:
        raise ValueError(
            f"No language has over {MAX_UNITS} measure words; is this a lexicon?"
        )
    unit = f"(?:{'|'.join(units) or '(?!)'})"
    parts = rf"^({NUMBER})({unit})\z"
    mentions = count_by(
        smart_chat_words(chats, lexicon, unit).filter("kind = 'quantity'"),
        F.regexp_extract("word", parts, 2).alias("unit"),
        F.regexp_extract("word", parts, 1).alias("amount"),
    )
    return mentions.groupBy("unit").agg(
        F.expr("sum(cnt) AS mentions"),
        F.expr("count(*) AS amounts"),
        most_frequent("amount").alias("top_amount"),
    )


def _explode_words(chats: DataFrame) -> DataFrame:
    # Exploding a bare column would add a filter on its size, which cuts every text a second time.
    chat = ["uid", "rid", "sent_at"]
    words = chats.selectExpr(
        *chat, "posexplode(coalesce(words, array())) AS (place, word)"
    )
    return words.selectExpr(*chat, "place + 1 AS pos", "word")


def room_word_counts(chats: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(rid, word, cnt)`` for the words that are long enough to rank."""
    return count_by(_explode_words(lexicon.with_ranked_words(chats)), "rid", "word")


def room_top_words(
    chats: DataFrame, lexicon: Lexicon, limit: int = TOP_ITEMS
) -> DataFrame:
    """Each room's most used words, with their ``share`` of all its words."""
    counts = room_word_counts(chats, lexicon)
    totals = counts.groupBy("rid").agg(F.expr("sum(cnt) AS total"))
    return (
        top_counts(counts, ["rid"], "word", limit)
        .join(totals, "rid")
        .selectExpr("rid", "rank", "word", "cnt", "cnt / total AS share")
    )


def lexicon_candidates(
    chats: DataFrame,
    lexicon: Lexicon,
    min_users: int = 5,
    lengths: tuple[int, int] = (3, 8),
) -> DataFrame:
    """Stretches of Han text that the lexicon cannot cut, although many users write them."""
    shortest, longest = lengths
    uses = (
        _explode_words(lexicon.with_words(chats, leftovers, shortest))
        .selectExpr("uid", "word AS candidate")
        .filter(f"length(candidate) <= {longest}")
    )
    return (
        count_by(uses, "candidate", "uid")
        .groupBy("candidate")
        .agg(F.expr("count_if(uid <> 0) AS users"), F.expr("sum(cnt) AS cnt"))
        .filter(f"users >= {min_users}")
    )
