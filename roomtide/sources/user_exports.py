"""Daily text exports of users, one ``userId,username,date`` per line, with no quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.operators.ordered import SkewAwareWindow, running_sum
from roomtide.operators.skew import join_lookup
from roomtide.workspace import materialize

USERS_SCHEMA = "user_id bigint, username string, date_text string"


def read_lines(
    spark: SparkSession, input_dir: str, line_sep: str | None = None
) -> DataFrame:
    """Read all files in the directory as ``line_text``. By default lines end at LF, CR or CRLF."""
    return spark.read.schema("line_text string").text(input_dir, lineSep=line_sep)


def read_numbered_lines(
    spark: SparkSession, input_dir: str, skipped: DataFrame | None = None
) -> DataFrame:
    """Read ``(line_id, file_name, line_text)``, numbered from 1 by file name and then line order.

    Files whose ``file_name`` is in ``skipped`` are not opened.
    """
    lines = read_lines(spark, input_dir)
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    if skipped is not None:
        # The collect is bounded by the directory listing, which Spark already holds in memory.
        all_files = (
            spark.read.format("binaryFile")
            .load(input_dir)
            .selectExpr(f"{file_name_expr} AS file_name")
        )
        files_to_read = all_files.join(skipped, "file_name", "left_anti").collect()
        lines = lines.filter(
            F.expr(file_name_expr).isin([row.file_name for row in files_to_read])
        )
    indexed_df = materialize(
        lines.selectExpr(
            f"{file_name_expr} AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "line_text",
        )
    )
    files = indexed_df.select("file_name").distinct()
    files = files.selectExpr(
        "*", "row_number() OVER (ORDER BY file_name) AS file_number"
    )
    indexed_df = join_lookup(indexed_df, files, "file_name")
    window = SkewAwareWindow(indexed_df, [], ["file_number", "block", "place"])
    return window.scan(indexed_df, line_id=running_sum("1")).select(
        "line_id", "file_name", "line_text"
    )


def with_user_fields(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``username`` and ``date_text``. The ID is null exactly for invalid lines.

    A line is valid if it has at least three fields and the first is a 32-bit integer (digits with
    an optional sign). Fields are not trimmed or unquoted, and extra fields are ignored.
    """
    is_well_formed = r"line_text RLIKE r'^[-+]?[0-9]+,[^,]*,'"
    id_expr, username_expr, date_expr = (
        f"substring_index(substring_index(line_text, ',', {index}), ',', -1)"
        for index in (1, 2, 3)
    )
    return lines.selectExpr(
        "*",
        f"if({is_well_formed}, bigint(try_cast({id_expr} AS int)), NULL) AS user_id",
        f"{username_expr} AS username",
        f"{date_expr} AS date_text",
    )


def good_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines with their parsed fields."""
    return with_user_fields(lines).filter("user_id IS NOT NULL")


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their original columns."""
    return with_user_fields(lines).filter("user_id IS NULL").select(*lines.columns)
