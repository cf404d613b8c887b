"""Parse raw log lines into typed pings. Invalid values become null and malformed lines are quarantined."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltrail.functions import cells
from voltrail.functions.numbers import total
from voltrail.functions.rows import (
    unpivot_records,
    to_aliased_columns,
    union_by_name,
    text,
)
from voltrail.functions.times import file_name
from voltrail.scaling.joins import Lookup
from voltrail.scaling.series import Series
from voltrail.scaling.windows import running_sum
from voltrail.schema import LOG_HEADER, LOG_COLUMNS, PING_KEY, TRIP_KEY

_PROVENANCE_EXPRS = ("file_path", "line_no", f"{file_name('file_path')} AS source_file")
_HAS_ALL_FIELDS = cells.has_cells("line", len(LOG_COLUMNS))
_IS_VALID_DATA_LINE = f"line_no > 1 AND {_HAS_ALL_FIELDS}"
_IS_HEADER_MISMATCH = f"line != {text(','.join(LOG_HEADER))}"


def land(lines: DataFrame, up_to: str = LOG_COLUMNS[-1]) -> DataFrame:
    """Parse each data line that has all its fields into a typed row with provenance columns.

    Fields after the `up_to` column are not parsed.
    """
    columns = LOG_COLUMNS[: LOG_COLUMNS.index(up_to) + 1]
    return _parse_lines(lines, columns).selectExpr(
        *_PROVENANCE_EXPRS, *(f"{_cast_column_sql(name)} AS {name}" for name in columns)
    )


def land_all_lines(lines: DataFrame) -> DataFrame:
    """Return the rows of `land` plus headers and malformed lines, in one pass. `line` is null for parsed rows."""
    parsed = lines.selectExpr(
        "*",
        f"IF({_IS_VALID_DATA_LINE}, {_parse_line_sql(LOG_COLUMNS)}, NULL) AS parsed",
    )
    cast_exprs = (f"{_cast_column_sql(name)} AS {name}" for name in LOG_COLUMNS)
    return parsed.selectExpr(
        *_PROVENANCE_EXPRS, *cast_exprs, "IF(parsed IS NULL, line, NULL) AS line"
    )


def select_landed_pings(bronze: DataFrame) -> DataFrame:
    """Filter out the headers and malformed lines that `land_all_lines` keeps in a bronze table."""
    return (
        bronze.filter("line IS NULL").drop("line")
        if "line" in bronze.columns
        else bronze
    )


def by_title(lines: DataFrame) -> DataFrame:
    """Reorder each line's fields by header name into the expected column order, so moved columns parse correctly.

    Header names must match exactly. A duplicate name resolves to its first position, and a missing name yields
    empty fields. Headers, malformed lines and files with the expected header are left unchanged.
    """
    positions_expr = f"transform(array({', '.join(map(text, LOG_HEADER))}), title -> array_position(split(line, ','), title))"
    changed_headers = lines.filter(f"line_no = 1 AND {_IS_HEADER_MISMATCH}").selectExpr(
        "file_path", f"{positions_expr} AS places"
    )
    with_positions = Lookup.computed_once(changed_headers, ["file_path"]).join(
        lines, "left", is_stored=True
    )
    split_lines = with_positions.selectExpr(
        "*",
        f"IF(places IS NOT NULL AND {_IS_VALID_DATA_LINE}, split(line, ','), NULL) AS cells",
    )
    reordered_line = (
        "array_join(transform(places, place -> get(cells, int(place) - 1)), ',', '')"
    )
    return split_lines.selectExpr(
        "file_path", "line_no", f"IF(cells IS NULL, line, {reordered_line}) AS line"
    )


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that `land` rejects for having too few fields, with provenance columns and a reason."""
    return lines.filter(f"line_no > 1 AND NOT {_HAS_ALL_FIELDS}").selectExpr(
        *_PROVENANCE_EXPRS,
        f"{cells.count_cells('line')} AS n_cells",
        "IF(trim(line) = '', 'blank', 'too_few_cells') AS reason",
        "line",
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Count mismatched header names per file, and report the first mismatch with the name actually `found`.

    A file with mismatches loads without error but incorrectly, unless it goes through `by_title`. `header_changed`
    also flags differences that are not name mismatches: whitespace padding and extra trailing columns.
    """
    # Some editors write a byte order mark before the first header name.
    headers = lines.filter("line_no = 1").selectExpr(
        "*", r"split(btrim(line, '\uFEFF'), ',') AS titles"
    )
    column_structs = (
        f"struct({text(name)} AS name, {text(header_name)} AS usual, trim(get(titles, {index})) AS found)"
        for index, (name, header_name) in enumerate(zip(LOG_COLUMNS, LOG_HEADER))
    )
    with_mismatches = headers.selectExpr(
        "*",
        f"filter(array({', '.join(column_structs)}), c -> NOT c.found <=> c.usual) AS odd",
    )
    mismatch_exprs = {
        "n_mistitled": "size(odd)",
        "column_name": "get(odd, 0).name",
        "found": "get(odd, 0).found",
    }
    return with_mismatches.select(
        "file_path",
        *to_aliased_columns({**mismatch_exprs, "header_changed": _IS_HEADER_MISMATCH}),
    )


def with_load_order(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Add `load_seq`, a bigint sort key equivalent to (file_path, line_no). Only the file list is sorted."""
    cumulative_counts = Series((), ("file_path",)).apply(
        files,
        lambda df, windows: windows.add(df, {"through": running_sum("last_line_no")}),
    )
    offsets = cumulative_counts.selectExpr(
        "file_path", "through - last_line_no AS lines_before"
    )
    with_offsets = Lookup(offsets, ["file_path"]).join(landed, is_stored=True)
    return with_offsets.selectExpr(
        "lines_before + line_no AS load_seq", *landed.columns
    )


def count_cast_failures(lines: DataFrame) -> DataFrame:
    """Count the missing, unparseable and parsed values in valid data lines, per file and column."""
    count_aggs = {"n_cells": "count(*)"}
    for index, name in enumerate(LOG_COLUMNS):
        count_aggs[f"missing_{name}"] = (
            f"count_if({cells.is_missing(f'get(cells, {index})')})"
        )
        count_aggs[f"parsed_{name}"] = f"count({_cast_column_sql(name)})"
    per_column = unpivot_records(
        "column_name string, n_missing bigint, n_parsed bigint",
        ((text(name), f"missing_{name}", f"parsed_{name}") for name in LOG_COLUMNS),
    )
    split_lines = _parse_lines(lines, LOG_COLUMNS).selectExpr(
        "*", f"split(line, ',', {len(LOG_COLUMNS) + 1}) AS cells"
    )
    per_file = split_lines.groupBy(
        *to_aliased_columns({"source_file": file_name("file_path")})
    ).agg(*to_aliased_columns(count_aggs))
    return per_file.select("source_file", "n_cells", per_column).selectExpr(
        "source_file",
        "column_name",
        "n_cells",
        "n_missing",
        "n_cells - n_missing - n_parsed AS n_failed",
        "n_parsed",
    )


def build_landing_report(landed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Build a one-row load summary with counts of rows, files, natural key duplicates and rejected lines."""
    key_counts = (
        landed.groupBy(*PING_KEY)
        .count()
        .selectExpr("count AS n_rows", "count - 1 AS n_dup_keys")
    )
    files = landed.select("source_file").distinct().selectExpr("1L AS n_files")
    partial_counts = union_by_name(
        key_counts, files, rejected.selectExpr("1L AS n_rejected")
    )
    return partial_counts.agg(
        *to_aliased_columns(
            {
                name: total(name)
                for name in ("n_rows", "n_files", "n_dup_keys", "n_rejected")
            }
        )
    )


def build_file_report(
    files: DataFrame, landed: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count landed rows, rejected lines and trips for every file in a load, including files with no landed rows."""
    trips = (
        landed.groupBy("file_path", *TRIP_KEY)
        .count()
        .selectExpr("file_path", "count AS n_landed", "1L AS n_trips")
    )
    partial_counts = union_by_name(
        files.select("file_path"),
        trips,
        rejected.selectExpr("file_path", "1L AS n_rejected"),
    )
    count_aggs = {name: total(name) for name in ("n_landed", "n_rejected", "n_trips")}
    return partial_counts.groupBy("file_path").agg(
        *to_aliased_columns({"source_file": file_name("file_path"), **count_aggs})
    )


def _parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    return lines.filter(_IS_VALID_DATA_LINE).selectExpr(
        "*", f"{_parse_line_sql(columns)} AS parsed"
    )


def _parse_line_sql(columns: Sequence[str]) -> str:
    # Parse IDs as strings first, because a double would lose precision on large values.
    return cells.parse_cells(
        "line", {name: "string" if name in PING_KEY else "double" for name in columns}
    )


def _cast_column_sql(name: str) -> str:
    return (cells.to_bigint if name in PING_KEY else cells.finite_or_null)(
        f"parsed.{name}"
    )
