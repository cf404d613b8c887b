"""Queries for ingesting raw log lines into the bronze table."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.operators import landing
from voltrail.plans import tables
from voltrail.plans.layers import build_bronze, read_landed
from voltrail.schema import LOG_HEADER, LOG_COLUMNS, PING_KEY
from voltrail.sources.inputs import read_table
from voltrail.sources.logs import logs_from_table, filter_weekly_files
from voltrail.sources.warehouse import Warehouse


def bronze_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the weekly logs into the typed bronze table and quarantine malformed lines."""
    warehouse = Warehouse(spark, out_dir)
    build_bronze(warehouse, logs_from_table(read_table(spark, data_dir, "log_lines")))
    return read_landed(warehouse).drop("load_seq")


def bronze_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine lines with too few cells, recording location and reason so that nothing is dropped silently."""
    return Warehouse(spark, out_dir).write(
        tables.QUARANTINE,
        landing.quarantine_malformed_lines(_read_weekly_lines(spark, data_dir)),
    )


def landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows, files, duplicate keys and rejected lines in a load."""
    lines = _read_weekly_lines(spark, data_dir)
    return landing.build_landing_report(
        landing.land(lines, up_to="ts_ms"), landing.quarantine_malformed_lines(lines)
    )


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls caused by failed casts rather than missing values, per file and column."""
    return landing.count_cast_failures(_read_weekly_lines(spark, data_dir))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against the column names and order that ingestion expects."""
    return landing.check_headers(_read_weekly_lines(spark, data_dir)).drop(
        "header_changed"
    )


def first_files_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_files: int = 3
) -> DataFrame:
    """Run a trial load of the first `n_files` weekly files and return per-file counts."""
    warehouse = Warehouse(spark, out_dir)
    logs = logs_from_table(read_table(spark, data_dir, "log_lines"), n_files)
    build_bronze(warehouse, logs)
    return landing.build_file_report(
        logs.files, read_landed(warehouse), warehouse.read(tables.QUARANTINE)
    )


def _read_weekly_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_weekly_files(read_table(spark, data_dir, "log_lines"))


def _cell_sql(name: str) -> str:
    return f"trim(cells[{LOG_COLUMNS.index(name) + 1}], ' ')"


def _value_sql(name: str) -> str:
    return typed_cell_sql(name, f"cells[{LOG_COLUMNS.index(name) + 1}]")


def typed_cell_sql(name: str, text: str) -> str:
    """Return SQL that casts the string expression `text` to the type of column `name`, or NULL if invalid."""
    cell = f"trim({text}, ' ')"
    is_number = rf"regexp_full_match({cell}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    sql_type = "BIGINT" if name in PING_KEY else "DOUBLE"
    return f"if({is_number} AND isfinite(try_cast({cell} AS DOUBLE)), try_cast({cell} AS {sql_type}), NULL)"


_DATA_LINES = """(
SELECT *, string_split(file_path, '/')[-1] AS source_file, string_split(line, ',') AS cells
FROM log_lines WHERE ends_with(file_path, '_week.csv') AND line_no > 1
)"""

BRONZE_LANDING_SQL = f"""
SELECT file_path, line_no, source_file, {", ".join(f"{_value_sql(name)} AS {name}" for name in LOG_COLUMNS)}
FROM {_DATA_LINES} WHERE len(cells) >= 22
"""

BRONZE_QUARANTINE_SQL = f"""
SELECT file_path, line_no, source_file, len(cells)::INT AS n_cells,
       if(regexp_full_match(line, ' *'), 'blank', 'too_few_cells') AS reason, line
FROM {_DATA_LINES} WHERE len(cells) < 22
"""

LANDING_REPORT_SQL = f"""
WITH landed AS ({BRONZE_LANDING_SQL})
SELECT count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT veh_id, trip, ts_ms FROM landed)) AS n_dup_keys,
       (SELECT count(*) FROM ({BRONZE_QUARANTINE_SQL})) AS n_rejected
FROM landed
"""

_CELL_OUTCOMES = ", ".join(
    f"{{column_name: '{name}', is_missing: {_cell_sql(name)} IN ('', 'NaN'), is_null: {_value_sql(name)} IS NULL}}"
    for name in LOG_COLUMNS
)

CAST_FAILURES_SQL = f"""
SELECT source_file, column_name, count(*) AS n_cells, count(*) FILTER (is_missing) AS n_missing,
       count(*) FILTER (is_null AND NOT is_missing) AS n_failed, count(*) FILTER (NOT is_null) AS n_parsed
FROM (SELECT source_file, unnest([{_CELL_OUTCOMES}], recursive := true) FROM {_DATA_LINES} WHERE len(cells) >= 22)
GROUP BY ALL
"""

HEADER_CHECK_SQL = f"""
WITH titles AS (
    SELECT file_path, n, {list(LOG_COLUMNS)}[n] AS name, trim(string_split(trim(line, chr(65279)), ',')[n], ' ') AS title,
           title IS DISTINCT FROM {list(LOG_HEADER)}[n] AS is_odd
    FROM (SELECT *, unnest(range(1, 23)) AS n FROM log_lines WHERE ends_with(file_path, '_week.csv') AND line_no = 1)
)
SELECT file_path, count_if(is_odd)::INT AS n_mistitled, first(name ORDER BY n) FILTER (is_odd) AS column_name,
       first(title ORDER BY n) FILTER (is_odd) AS found
FROM titles GROUP BY file_path
"""

FIRST_FILES_RUN_SQL = f"""
WITH chosen AS (SELECT DISTINCT file_path FROM log_lines WHERE ends_with(file_path, '_week.csv') ORDER BY 1 LIMIT 3),
landed AS ({BRONZE_LANDING_SQL}),
trips AS (SELECT DISTINCT file_path, veh_id, trip FROM landed),
rejected AS ({BRONZE_QUARANTINE_SQL})
SELECT file_path, string_split(file_path, '/')[-1] AS source_file,
       (SELECT count(*) FROM landed WHERE file_path = chosen.file_path) AS n_landed,
       (SELECT count(*) FROM rejected WHERE file_path = chosen.file_path) AS n_rejected,
       (SELECT count(*) FROM trips WHERE file_path = chosen.file_path) AS n_trips
FROM chosen
"""
