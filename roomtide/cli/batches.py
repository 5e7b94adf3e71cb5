"""CLI commands for batch jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from roomtide import schemas
from roomtide.analytics import leaderboards
from roomtide.cli.arguments import (
    LEADERBOARDS,
    CommandRegistry,
    open_database,
    read_table,
    open_snapshot_store,
)
from roomtide.operators.decoding import encode_chats
from roomtide.plans.catalog import QUERIES
from roomtide.sources.tables import DataFolder
from roomtide.sources.user_exports import read_numbered_lines
from roomtide.stores.daily_table import overwrite_day_partitions
from roomtide.stores.snapshots import SnapshotStore
from roomtide.stores.topics import publish
from roomtide.warehouse import erasure, members, schools, user_schools
from roomtide.warehouse.user_sync import UserSync

COMMANDS = CommandRegistry()


def _read_user_lines(data: DataFolder, args: Namespace) -> DataFrame:
    return (
        read_numbered_lines(data.spark, args.exports)
        if args.exports
        else data.read("user_lines")
    )


@COMMANDS.add("query", "query data --output")
def _query(spark, args):
    """Run a predefined query on a data directory and show the result or write it as Parquet."""
    result_df = QUERIES[args.query].run(spark, args.data)
    return result_df.write.parquet(args.output) if args.output else result_df


@COMMANDS.add("snapshot", "snapshots snapshot --of")
def _snapshot(spark, args):
    """Print one JSON document from a snapshot store."""
    if (
        args.snapshot in LEADERBOARDS
        and LEADERBOARDS[args.snapshot].group
        and not args.of
    ):
        args.usage_error(
            "name a room or gift with --of, or get all of them with export-snapshots"
        )
    document = SnapshotStore(spark, args.snapshots).get(args.snapshot, args.of)
    if document is None:
        raise SystemExit(f"No such snapshot has been published in {args.snapshots}.")
    print(document)


@COMMANDS.add("export-snapshots", "snapshots output --name")
def _export_snapshots(spark, args):
    """Export full snapshots, including every room and gift document, to JSON text files."""
    exported_df = SnapshotStore(spark, args.snapshots).export(args.output, args.name)
    return exported_df.groupBy("snapshot").count()


@COMMANDS.add("rebuild-snapshots", "data snapshots --publish-to --key-prefix")
def _rebuild_snapshots(spark, args):
    """Recompute all-time rankings from a stored log and upsert them into a snapshot store."""
    data = DataFolder(spark, args.data)
    documents_df = leaderboards.all_time_documents(
        data.read("messages"), data.lexicon(), data.gift_dictionary()
    )
    open_snapshot_store(spark, args.snapshots, args).upsert(documents_df)


@COMMANDS.add("backfill", "data output --day")
def _backfill(spark, args):
    """Backfill daily rankings from the archive, overwriting only the processed day partitions."""
    data = DataFolder(spark, args.data)
    archive_dfs = data.read("chat_history"), data.read("gift_history")
    dictionaries = data.lexicon(), data.gift_dictionary()
    rankings_df = leaderboards.daily_rankings(
        *archive_dfs, *dictionaries, days=args.day
    )
    return overwrite_day_partitions(
        rankings_df, args.output, "rank_day", args.day or ()
    )


@COMMANDS.add("publish", "folder target topic")
def _publish(spark, args):
    """Publish stored chats to a topic as keyed JSON messages."""
    publish(
        encode_chats(read_table(spark, args.folder, schemas.CHATS_SCHEMA)),
        args.target,
        args.topic,
    )


@COMMANDS.add("load-users", "folder output quarantine")
def _load_users(spark, args):
    """Load user text files into typed rows, quarantining invalid lines."""
    return members.load_user_files(spark, args.folder, args.output, args.quarantine)


@COMMANDS.add("refill-members", "data target_table --exports")
def _refill_members(spark, args):
    """Overwrite the ORC user table with the members, then append the exported users."""
    data = DataFolder(spark, args.data)
    members_df = data.read("members")
    user_lines_df = _read_user_lines(data, args)
    return members.reload_member_table(args.target_table, members_df, user_lines_df)


@COMMANDS.add("merge-users", "data output --exports")
def _merge_users(spark, args):
    """Merge members and exports into a persistent table with one current name per user."""
    data = DataFolder(spark, args.data)
    name_table = members.CurrentNameTable(spark, args.output)
    name_table.add_members(data.read("members"))
    name_table.merge_export(_read_user_lines(data, args))
    return name_table.read()


@COMMANDS.add("sync-users", "folder members target_table report_table quarantine")
def _sync_users(spark, args):
    """Incrementally load new user text files into a persistent table and report on each file."""
    sync = UserSync(spark, args.target_table, args.report_table, args.quarantine)
    lines_df = read_numbered_lines(spark, args.folder, skipped=sync.report())
    return sync.load(lines_df, read_table(spark, args.members, schemas.MEMBERS_SCHEMA))


@COMMANDS.add("store-archives", "data chat_table gift_table")
def _store_archives(spark, args):
    """Write the chat and gift archives to new catalog tables, partitioned by day."""
    data = DataFolder(spark, args.data)
    erasure.DayArchive(spark, args.chat_table).create(
        data.read("chat_history"), erasure.chat_day()
    )
    erasure.DayArchive(spark, args.gift_table).create(
        data.read("gift_history"), erasure.gift_day()
    )


@COMMANDS.add("erase-users", "chat_table gift_table users")
def _erase_users(spark, args):
    """Delete all rows for the given users from the archive tables and report results per day."""
    archives = (
        erasure.DayArchive(spark, table) for table in (args.chat_table, args.gift_table)
    )
    return erasure.erase_users(*archives, read_table(spark, args.users, "uid bigint"))


@COMMANDS.add(
    "user-schools", "url table member_table target_table --replace --property"
)
def _user_schools(spark, args):
    """Join members to a JDBC schools table and write the result partitioned by province."""
    return user_schools.build_user_school_table(
        open_database(spark, args),
        args.table,
        args.member_table,
        args.target_table,
        args.replace,
    )


@COMMANDS.add("export-user-schools", "data target_table output external_table")
def _export_user_schools(spark, args):
    """Publish the user-school join as a managed table and an external table at a new location."""
    data = DataFolder(spark, args.data)
    joined_df = user_schools.join_schools(data.read("members"), data.read("schools"))
    return user_schools.publish_external(
        joined_df, args.target_table, args.output, args.external_table
    )


@COMMANDS.add("refresh-province", "data target_table province --exports")
def _refresh_province(spark, args):
    """Rebuild one province partition of the user-school table from the exported users."""
    data = DataFolder(spark, args.data)
    user_schools.refresh_province(
        args.target_table,
        args.province,
        data.read("schools"),
        _read_user_lines(data, args),
    )


@COMMANDS.add("bucket-schools", "folder target_table")
def _bucket_schools(spark, args):
    """Write the schools to a bucketed, sorted ORC table."""
    schools_df = read_table(spark, args.folder, schemas.SCHOOLS_SCHEMA)
    return schools.store_bucketed(schools_df, args.target_table)


@COMMANDS.add("preview-schools", "url table --statement --parameter --property")
def _preview_schools(spark, args):
    """Run a SQL statement against the 'school' view; by default, show ten rows."""
    row_limit = None if args.statement else schools.PREVIEW_ROWS
    schools_df = schools.read_schools(open_database(spark, args), args.table, row_limit)
    return schools.query_schools(
        schools_df, args.statement or schools.FIRST_SCHOOLS, args.parameter
    )


@COMMANDS.add("reload-schools", "folder url table quarantine --property")
def _reload_schools(spark, args):
    """Clear and reload a JDBC schools table that has length-limited text columns."""
    schools_df = read_table(spark, args.folder, schemas.SCHOOLS_SCHEMA)
    return schools.reload_schools(
        schools_df, open_database(spark, args), args.table, args.quarantine
    )
