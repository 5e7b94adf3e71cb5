"""CLI commands for streaming jobs."""

from __future__ import annotations

from argparse import Namespace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from roomtide import schemas
from roomtide.analytics.boards import GIFT_LEADERBOARDS, WORDS, LeaderboardSet
from roomtide.analytics.log_health import get_latest_commits
from roomtide.cli.arguments import (
    LEADERBOARDS,
    CommandRegistry,
    load_gift_dictionary,
    read_kv_store,
    load_lexicon,
    open_message_log,
    read_table,
    open_snapshot_store,
)
from roomtide.stores.offsets import OffsetStore
from roomtide.stores.snapshots import SnapshotStore
from roomtide.streaming import activity, archives, consumers, live, totals, windows
from roomtide.streaming.job import StreamJob
from roomtide.streaming.vehicles import StationSpeeds, VehicleTracker
from roomtide.workspace import SHARED_FOLDER_SETTING, new_scratch_path

COMMANDS = CommandRegistry()
_LOG = "source topics checkpoint"
_STREAM = "--once --batch-size --source-option"


def _board(spark: SparkSession, args: Namespace) -> LeaderboardSet:
    leaderboard = LEADERBOARDS[args.board]
    if leaderboard is WORDS and not args.lexicon:
        args.usage_error("this board needs --lexicon")
    if leaderboard in GIFT_LEADERBOARDS and not args.kv_store:
        args.usage_error("this board needs --kv-store")
    return LeaderboardSet(
        [leaderboard],
        load_lexicon(spark, args) if args.lexicon else None,
        load_gift_dictionary(spark, args) if args.kv_store else None,
    )


def _snapshots(spark: SparkSession, args: Namespace) -> SnapshotStore:
    return open_snapshot_store(
        spark, args.snapshots or f"{args.checkpoint}/snapshots", args
    )


def _offsets(spark: SparkSession, args: Namespace) -> OffsetStore:
    return OffsetStore(spark, args.offsets or f"{args.checkpoint}/offsets", args.group)


def _run_job(
    job: StreamJob, args: Namespace, stream_df: DataFrame | None = None
) -> DataFrame | None:
    """Run a job until stopped, or caught up with ``--once``. Read the source topics by default."""
    if stream_df is None:
        topics = getattr(args, "topics", None)
        stream_df = open_message_log(args).stream(job.spark, topics)
    if args.once:
        return job.drain(stream_df)
    job.start(stream_df).awaitTermination()
    return None


@COMMANDS.add(
    "live-rankings",
    "source topics group checkpoint --lexicon! --kv-store! --snapshots --offsets "
    f"--publish-to --key-prefix --chat-topic --gift-topic {_STREAM}",
)
def _live_rankings(spark, args):
    """Continuously publish nine rankings of words, rooms, users and gifts."""
    job = live.LiveRankings(
        spark,
        args.checkpoint,
        load_lexicon(spark, args),
        load_gift_dictionary(spark, args),
        _snapshots(spark, args),
        _offsets(spark, args),
        args.chat_topic,
        args.gift_topic,
    )
    return _run_job(job, args)


@COMMANDS.add(
    "arrival-rankings",
    f"{_LOG} --lexicon! --snapshots --publish-to --key-prefix --chat-topic {_STREAM}",
)
def _arrival_rankings(spark, args):
    """Publish the top words, rooms and users over the last minute of processing time."""
    job = live.ArrivalRankings(
        spark,
        args.checkpoint,
        load_lexicon(spark, args),
        _snapshots(spark, args),
        args.chat_topic,
    )
    return _run_job(job, args)


@COMMANDS.add("all-time", f"{_LOG} board --lexicon --kv-store --key-prefix {_STREAM}")
def _all_time(spark, args):
    """Maintain one cumulative ranking over all messages."""
    return _run_job(
        totals.AllTimeRankings(spark, args.checkpoint, _board(spark, args)), args
    )


@COMMANDS.add("sliding", f"{_LOG} board --lexicon --kv-store --key-prefix {_STREAM}")
def _sliding(spark, args):
    """Maintain one ranking over a one-minute window that slides every five seconds."""
    if LEADERBOARDS[args.board].group:
        args.usage_error("a sliding ranking needs a board without groups")
    return _run_job(
        windows.SlidingRanking(spark, args.checkpoint, _board(spark, args)), args
    )


@COMMANDS.add("seeded-rankings", f"{_LOG} --history! --lexicon! {_STREAM}")
def _seeded_rankings(spark, args):
    """Maintain the word and user rankings, seeded from the chat archive."""
    job = totals.SeededRankings(spark, args.checkpoint, load_lexicon(spark, args))
    messages_df = open_message_log(args).read(spark, args.topics)
    job.seed(read_table(spark, args.history, schemas.CHATS_SCHEMA), messages_df)
    return _run_job(job, args)


@COMMANDS.add("gift-editions", f"{_LOG} switch_at --kv-store! --key-prefix {_STREAM}")
def _gift_editions(spark, args):
    """Maintain gift totals, switching to the next dictionary version at a given time."""
    job = totals.VersionedGiftTotals(
        spark, args.checkpoint, lambda: read_kv_store(spark, args), args.switch_at
    )
    return _run_job(job, args)


@COMMANDS.add("name-gifts", f"{_LOG} --kv-store! --key-prefix --output {_STREAM}")
def _name_gifts(spark, args):
    """Enrich valid gifts with their dictionary names and write the result."""
    job = archives.GiftNameEnricher(
        spark, args.checkpoint, load_gift_dictionary(spark, args), args.output
    )
    return _run_job(job, args)


@COMMANDS.add("archive-chats", f"{_LOG} --history --output {_STREAM}")
def _archive_chats(spark, args):
    """Merge valid chats into the day-partitioned archive."""
    job = archives.ChatArchive(spark, args.checkpoint, args.output)
    if args.history:
        job.load_history(read_table(spark, args.history, schemas.CHATS_SCHEMA))
    return _run_job(job, args)


def _register_job(
    name: str, job_type: type[StreamJob], extra_args: str, help_text: str
) -> None:
    """Register a command for a job whose only extra arguments are an output path or a lexicon."""

    def run(spark, args):
        job_kwargs = {"output": args.output} if "output" in args else {}
        job_kwargs |= (
            {"lexicon": load_lexicon(spark, args)} if "lexicon" in args else {}
        )
        return _run_job(job_type(spark, args.checkpoint, **job_kwargs), args)

    run.__doc__ = help_text
    COMMANDS.add(name, f"{_LOG} {extra_args} {_STREAM}")(run)


_register_job(
    "archive-topics",
    archives.TopicArchive,
    "--output",
    "Archive the log by topic, day and hour.",
)
_register_job(
    "quarantine", archives.PayloadQuarantine, "--output", "Set invalid payloads aside."
)
_register_job(
    "deduplicate",
    archives.MessageDeduplicator,
    "--output",
    "Store each record of the log once.",
)
_register_job(
    "trending-words",
    windows.TrendingWords,
    "--lexicon!",
    "Track the words that rise most.",
)
_register_job(
    "frequent-words",
    totals.FrequentWords,
    "--lexicon!",
    "Track frequent words in small state.",
)
_register_job(
    "nickname-counts",
    totals.NicknameCounts,
    "",
    "Keep each nickname's chat count per room.",
)
_register_job(
    "room-activity",
    activity.RoomActivity,
    "",
    "Count chats, chatters and gifts per minute.",
)
_register_job(
    "sessions",
    activity.ViewerSessions,
    "",
    "Group each user's chats and gifts into visits.",
)
_register_job(
    "gift-reactions",
    activity.GiftReactions,
    "",
    "Count the chats around each broadcast gift.",
)
_register_job(
    "interval-counts",
    consumers.IntervalCounts,
    "",
    "Count records per topic and five seconds.",
)
_register_job(
    "key-registry",
    consumers.KeyRegistry,
    "",
    "Keep every message key with its first time.",
)


@COMMANDS.add("tail", f"source topics --head {_STREAM}")
def _tail(spark, args):
    """Print every record from the given topics as a line of JSON."""
    _run_job(
        consumers.MessageTail(
            spark, new_scratch_path(spark, "tail"), args.head, keep=False
        ),
        args,
    )


@COMMANDS.add("monitor", f"source topics group --checkpoint --offsets {_STREAM}")
def _monitor(spark, args):
    """Log the offset ranges and row count of every micro-batch, and commit its offsets."""
    if not args.checkpoint:
        shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not shared_dir:
            args.usage_error(
                f"resuming needs --checkpoint or the setting {SHARED_FOLDER_SETTING}"
            )
        args.checkpoint = (
            f"{shared_dir}/roomtide/monitor-of-{quote(args.group, safe='')}"
        )
    return _run_job(
        consumers.ProgressMonitor(spark, args.checkpoint, _offsets(spark, args)), args
    )


@COMMANDS.add(
    "replay", f"source topics group checkpoint start --offsets --chat-topic {_STREAM}"
)
def _replay(spark, args):
    """Replay topics from the given offsets and output the chat records."""
    job = consumers.ChatReplay(
        spark, args.checkpoint, _offsets(spark, args), args.chat_topic
    )
    return _run_job(
        job, args, open_message_log(args).stream(spark, args.topics, args.start)
    )


@COMMANDS.add("resume", f"source topics group checkpoint --offsets --commits {_STREAM}")
def _resume(spark, args):
    """Resume a consumer group from its committed offsets."""
    offset_store = _offsets(spark, args)
    if args.commits:
        offset_store.copy_from(
            get_latest_commits(
                read_table(spark, args.commits, schemas.OFFSET_COMMITS_SCHEMA)
            )
        )
    job = consumers.ResumedConsumer(spark, args.checkpoint, offset_store)
    return _run_job(job, args, job.subscribe(open_message_log(args), args.topics))


@COMMANDS.add("stream-sql", f"{_LOG} statement --parameter --output {_STREAM}")
def _stream_sql(spark, args):
    """Run SQL against the 'message_log' view in append mode. The statement must not aggregate."""
    job = consumers.ContinuousSql(
        spark, args.checkpoint, args.statement, dict(args.parameter), output=args.output
    )
    return _run_job(job, args)


@COMMANDS.add("station-speeds", f"source checkpoint --topic --reset-at {_STREAM}")
def _station_speeds(spark, args):
    """Track each vehicle's distance, elapsed time and speed between readings as they arrive."""
    readings_df = open_message_log(args).station_stream(
        spark, [args.topic or schemas.STATION_TOPIC]
    )
    return _run_job(
        StationSpeeds(spark, args.checkpoint, args.reset_at), args, readings_df
    )


@COMMANDS.add(
    "track-vehicles",
    f"source topics group checkpoint --offsets --quarantine --reset-at {_STREAM}",
)
def _track_vehicles(spark, args):
    """Track each vehicle's latest position and speed from a topic, quarantining invalid messages."""
    offset_store = _offsets(spark, args)
    job = VehicleTracker(
        spark, args.checkpoint, offset_store, args.quarantine, args.reset_at
    )
    return _run_job(
        job, args, open_message_log(args).station_stream(spark, args.topics)
    )
