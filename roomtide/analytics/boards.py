"""Dashboard leaderboard definitions and their JSON serialization.

All leaderboards share one schema. An *entry* ``(board, grp, item)`` is one occurrence to count, so
any set of leaderboards can be computed with a single scan and a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import from_millis
from roomtide.functions.payloads import CHAT, GIFT
from roomtide.operators.decoding import with_payload
from roomtide.operators.ranking import top_counts
from roomtide.schemas import CHAT_TOPIC, GIFT_TOPIC
from roomtide.sources.gift_dictionary import GiftDictionary
from roomtide.sources.lexicon import Lexicon

LEADERBOARD_KEY = ("board", "grp", "item")
LEADERBOARD_COUNTS_SCHEMA = "board string, grp string, item string, cnt bigint"
TOP_ITEMS = 10
TOP_SENDERS = 20


@dataclass(frozen=True)
class Leaderboard:
    """A leaderboard that counts each of ``items`` per ``group`` in rows matching ``counts_when``.

    Leaderboards without a limit rank gift names, so their size is bounded by the gift dictionary.
    """

    name: str
    counts_when: str
    items: str
    limit: int | None
    group: str | None = None


WORDS = Leaderboard("words", "is_chat", "words", TOP_ITEMS)
# Rooms are counted by message key without decoding, so their counts include invalid payloads.
ROOMS = Leaderboard("room", "in_chat_topic", "array(msg_key)", TOP_ITEMS)
USERS = Leaderboard("liveUser", "is_chat", "array(snick)", TOP_ITEMS)
GIFTS_BY_ROOM = Leaderboard(
    "giftByRoom", "is_gift", "array(gift_name)", None, group="string(rid)"
)
SENDERS_BY_GIFT = Leaderboard(
    "giftByGift", "is_gift", "array(nick_name)", TOP_SENDERS, group="gift_name"
)
GIFTS = Leaderboard("giftall", "is_gift", "array(gift_name)", None)

CHAT_LEADERBOARDS = (WORDS, ROOMS, USERS)
GIFT_LEADERBOARDS = (GIFTS_BY_ROOM, SENDERS_BY_GIFT, GIFTS)


@dataclass(frozen=True)
class LeaderboardSet:
    """Leaderboards computed together, with their lookup dictionaries and source topic names."""

    members: Sequence[Leaderboard]
    lexicon: Lexicon | None = None
    dictionary: GiftDictionary | None = None
    chat_topic: str = CHAT_TOPIC
    gift_topic: str = GIFT_TOPIC

    def __post_init__(self):
        if WORDS in self.members and self.lexicon is None:
            raise ValueError("Ranking words needs a lexicon.")
        if self._needs("is_gift") and self.dictionary is None:
            raise ValueError("Ranking gifts needs a gift dictionary.")

    def log_entries(self, messages: DataFrame) -> DataFrame:
        """Extract ``(board, grp, item, ts, msg_offset)`` entries from raw messages."""
        return self.decoded_entries(self.decode(messages))

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode only the payloads the leaderboards need (first step of ``log_entries``)."""
        passthrough_cols = [*messages.columns, "in_chat_topic"]
        df = self._own_topics(messages).withColumn(
            "in_chat_topic", F.col("topic") == self.chat_topic
        )
        if self._needs("is_chat"):
            df = with_payload(df, CHAT, self.chat_topic).selectExpr(
                *passthrough_cols, "snick", "chat_text", "reason IS NULL AS is_chat"
            )
            passthrough_cols = df.columns
        if self._needs("is_gift"):
            df = with_payload(df, GIFT, self.gift_topic).selectExpr(
                *passthrough_cols,
                "nick_name",
                "coalesce(gid, 0) AS gid",
                "coalesce(rid, 0) AS rid",
                "reason IS NULL AS is_gift",
            )
            df = self.dictionary.with_names(df)
        return df.drop("msg_value")

    def decoded_entries(self, decoded: DataFrame) -> DataFrame:
        """Tokenize chat text and explode rows into entries (second step of ``log_entries``)."""
        return self._entries(decoded, self.members, "ts", "msg_offset")

    def chat_entries(self, chats: DataFrame) -> DataFrame:
        """Extract ``(board, grp, item, ts)`` chat leaderboard entries from archived chats."""
        df = chats.selectExpr(
            "snick",
            "chat_text",
            "sent_at AS ts",
            "string(rid) AS msg_key",
            "true AS in_chat_topic",
            "true AS is_chat",
        )
        return self._entries(
            df, [b for b in self.members if b in CHAT_LEADERBOARDS], "ts"
        )

    def gift_entries(self, gifts: DataFrame) -> DataFrame:
        """Extract ``(board, grp, item, ts)`` gift leaderboard entries from archived gifts."""
        df = self.dictionary.with_names(gifts).withColumns(
            {"ts": from_millis("sent_ms"), "is_gift": F.lit(True)}
        )
        return self._entries(
            df, [b for b in self.members if b in GIFT_LEADERBOARDS], "ts"
        )

    def leaders(self, counts: DataFrame) -> DataFrame:
        """Filter counts to the top N items per group, using each leaderboard's limit."""
        limits = {board.name: board.limit for board in self.members if board.limit}
        if not limits:
            return counts
        when_clauses = " ".join(
            f"WHEN '{name}' THEN {limit}" for name, limit in limits.items()
        )
        limit_expr = f"CASE board {when_clauses} END"
        # Without a limit, each item is ranked in its own group, so it gets rank 1 and is kept.
        group_exprs = ["board", "grp", f"if({limit_expr} IS NULL, item, NULL)"]
        ranked = top_counts(counts, group_exprs, "item", max(limits.values()))
        return ranked.filter(f"rank <= coalesce({limit_expr}, 1)").drop("rank")

    def _needs(self, condition: str) -> bool:
        return any(board.counts_when == condition for board in self.members)

    def _own_topics(self, messages: DataFrame) -> DataFrame:
        for boards, topic in (
            (CHAT_LEADERBOARDS, self.chat_topic),
            (GIFT_LEADERBOARDS, self.gift_topic),
        ):
            if all(board in boards for board in self.members):
                return messages.filter(F.col("topic") == topic)
        return messages

    def _entries(
        self, df: DataFrame, boards: Sequence[Leaderboard], *passthrough_cols: str
    ) -> DataFrame:
        if WORDS in boards:
            df = self.lexicon.with_ranked_words(df)
        board_structs = ", ".join(
            f"""struct('{board.name}' AS board, {board.group or "''"} AS grp,
                if({board.counts_when}, {board.items}, NULL) AS items)"""
            for board in boards
        )
        return df.selectExpr(
            f"inline(array({board_structs}))", *passthrough_cols
        ).selectExpr("board", "grp", "explode(items) AS item", *passthrough_cols)


# Dashboards depend on these field names. A flat leaderboard is an array of pairs. A grouped one is
# an object with the gifts-by-room field names, which are also reused for senders-by-gift.
_PAIRS_SCHEMA = "array<struct<_1:string,_2:bigint>>"
_NESTED_SCHEMA = "struct<rid:string,gifts:array<struct<giftName:string,number:bigint>>>"
_IS_NESTED = f"snapshot IN ('{GIFTS_BY_ROOM.name}', '{SENDERS_BY_GIFT.name}')"


def collect_ranked_entries(top_items: DataFrame) -> DataFrame:
    """Return ``(board, grp, entries)`` with each group's ``(item, cnt)`` pairs in rank order."""
    return (
        top_items.groupBy("board", "grp")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(-cnt AS minus_cnt, item, cnt))) AS ranked"
            )
        )
        .selectExpr("board", "grp", "arrays_zip(ranked.item, ranked.cnt) AS entries")
    )


def to_documents(top_items: DataFrame) -> DataFrame:
    """Return ``(snapshot, grp, payload)`` with one JSON document per leaderboard and group."""
    json_options = "map('ignoreNullFields', 'false')"
    payload_expr = f"""if({_IS_NESTED},
        to_json(cast(struct(grp, entries) AS {_NESTED_SCHEMA}), {json_options}),
        to_json(cast(entries AS {_PAIRS_SCHEMA}), {json_options})
    )"""
    ranked_entries = collect_ranked_entries(top_items).withColumnRenamed(
        "board", "snapshot"
    )
    return ranked_entries.selectExpr("snapshot", "grp", f"{payload_expr} AS payload")


def from_documents(documents: DataFrame) -> DataFrame:
    """Parse published JSON documents into ``(snapshot, grp, rank, item, cnt)`` rows."""
    entries_expr = f"""if({_IS_NESTED},
        cast(from_json(payload, '{_NESTED_SCHEMA}').gifts AS {_PAIRS_SCHEMA}),
        from_json(payload, '{_PAIRS_SCHEMA}')
    )"""
    return documents.selectExpr(
        "snapshot", "grp", f"posexplode({entries_expr}) AS (place, entry)"
    ).selectExpr(
        "snapshot", "grp", "place + 1 AS rank", "entry._1 AS item", "entry._2 AS cnt"
    )
