"""Readers that load raw weekly logs as numbered lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.functions.rows import to_aliased_columns
from voltrail.scaling.joins import Lookup
from voltrail.scaling.windows import Windows, running_sum
from voltrail.sources.scratch import materialize

# Match only completed weekly files; in-progress uploads have a different suffix.
WEEKLY_SUFFIX = "_week.csv"
WEEKLY_FILES = {"recursiveFileLookup": "true", "pathGlobFilter": f"*{WEEKLY_SUFFIX}"}

_SPLIT_KEYS = ("file_path", "split_start")


@dataclass(frozen=True)
class WeeklyLogs:
    """The weekly log files in one load.

    `lines` has `file_path`, `line_no` (1-based) and `line`. `files` is materialized, with `file_path` and `last_line_no`.
    """

    lines: DataFrame
    files: DataFrame


def filter_weekly_files(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_path").endswith(WEEKLY_SUFFIX))


def list_files(lines: DataFrame) -> DataFrame:
    """Build the `WeeklyLogs.files` table from any DataFrame with `file_path` and `line_no` columns."""
    return materialize(
        lines.groupBy("file_path").agg(
            *to_aliased_columns({"last_line_no": "max(line_no)"})
        )
    )


def logs_from_table(lines: DataFrame, first_files: int | None = None) -> WeeklyLogs:
    """Load weekly logs from a table of numbered lines, optionally limited to `first_files` files in path order."""
    lines = filter_weekly_files(lines)
    if first_files is not None:
        lines = _filter_first_files(
            lines, lines.select("file_path").distinct(), first_files
        )
    return WeeklyLogs(lines, list_files(lines))


def logs_from_text(
    spark: SparkSession, pattern: str, first_files: int | None = None
) -> WeeklyLogs:
    """Read the weekly text files under a directory or glob. Files beyond the `first_files` limit aren't opened."""
    raw_lines = with_file_metadata(spark.read.options(**WEEKLY_FILES).text(pattern))
    if first_files is not None:
        listing = spark.read.format("binaryFile").options(**WEEKLY_FILES).load(pattern)
        raw_lines = _filter_first_files(
            raw_lines, listing.select("_metadata.file_path"), first_files
        )
    logs = number_lines(raw_lines)
    if logs.files.isEmpty():
        # A mistyped path must not overwrite the warehouse with empty tables.
        raise FileNotFoundError(
            f"no *{WEEKLY_SUFFIX} files with any lines under {pattern}"
        )
    return logs


def with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    """Return each line from Spark's text source with its file path and the start offset of its split."""
    return raw_lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def number_lines(raw_lines: DataFrame) -> WeeklyLogs:
    """Add per-file line numbers to the output of `with_file_metadata`, reading the text once without shuffling it.

    A large file is read as many parallel splits. Spark's row ids are consecutive within a split, so the line number
    is derived from the row id and the line counts of preceding splits. Lines are materialized with their ids to
    keep them stable even if a file grows or the cluster changes.
    """
    raw_lines = materialize(
        raw_lines.withColumn("row_id", F.monotonically_increasing_id())
    )
    splits = raw_lines.groupBy(*_SPLIT_KEYS).agg(
        *to_aliased_columns({"first_id": "min(row_id)", "n_lines": "count(*)"})
    )
    splits = materialize(
        Windows(["file_path"], ["split_start"]).add(
            splits, {"through": running_sum("n_lines")}
        )
    )
    joined = Lookup(splits, _SPLIT_KEYS).join(raw_lines, "left", is_stored=True)
    files = splits.groupBy("file_path").agg(
        *to_aliased_columns({"last_line_no": "max(through)"})
    )
    return WeeklyLogs(
        joined.selectExpr(
            "file_path", "through - n_lines + row_id - first_id + 1 AS line_no", "line"
        ),
        files,
    )


def _filter_first_files(lines: DataFrame, paths: DataFrame, n_files: int) -> DataFrame:
    if n_files < 1:
        raise ValueError(
            f"the number of files to load must be at least 1, got {n_files}"
        )
    last_path = (
        paths.orderBy("file_path").limit(n_files).agg(F.max("file_path")).first()[0]
    )
    return lines.filter(F.col("file_path") <= F.lit(last_path).cast("string"))
