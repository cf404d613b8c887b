"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltrail import schema, settings
from voltrail.sources.files import Files

WEEK_1 = "FLT_230102_week.csv"
WEEK_2 = "FLT_230109_week.csv"
WEEK_9 = "FLT_230227_week.csv"

# Low thresholds so that a few hundred rows exercise the code paths meant for multi-terabyte tables.
LARGE_TABLE_CONF = {settings.HOT_KEY_ROWS: 20, settings.MAX_BROADCAST_ROWS: 0}
# Trigger only the hot-key handling; lookup tables are still small enough to broadcast.
SKEWED_TABLE_CONF = {settings.HOT_KEY_ROWS: 20}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def parametrize_queries(*queries: Callable) -> pytest.MarkDecorator:
    """Run a test once for each of `queries`."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def to_arrow(columns: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows given as tuples or mappings. Omitted columns are null."""
    spark_schema = StructType.fromDDL(columns)
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession, columns: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(columns, rows), columns)


def append_input_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping | tuple]
) -> None:
    """Append rows to an input table in `data_dir` as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow(schema.INPUT_SCHEMAS[table_name], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping | tuple]) -> Path:
    """Write all input tables to `data_dir`. Tables that aren't provided are written empty."""
    for table_name in schema.INPUT_SCHEMAS:
        append_input_file(data_dir, table_name, rows_by_table.get(table_name, ()))
    return data_dir


def pings(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of pings in load order, defaulting to vehicle 1, trip 1 and the `WEEK_1` source file."""
    defaults = {"source_file": WEEK_1, "veh_id": 1, "trip": 1}
    return create_df(
        spark,
        schema.PING_SCHEMA,
        ({"load_seq": n, **defaults, **row} for n, row in enumerate(rows)),
    )


def vehicles(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(
        spark,
        "veh_id bigint, engine_type string, vehicle_class string, weight double",
        rows,
    )


def at(seconds: float) -> datetime:
    return datetime(2023, 3, 1, 12) + timedelta(seconds=seconds)


def message(seq: int, seconds: float | None, delay: float = 1, **columns) -> dict:
    """Build a message for scooter 1 with event time `at(seconds)` (null if None) and an arrival `delay` in seconds."""
    timestamps = {
        "event_time": None if seconds is None else at(seconds),
        "received_at": at((seconds or 0) + delay),
    }
    return {"ingest_seq": seq, "scooter_id": 1, **timestamps, **columns}


def values(rows: DataFrame, *columns: str) -> list:
    """Collect `columns` (all by default) as sorted tuples, or as scalars if exactly one column is requested."""
    sorted_rows = _sort_rows(rows.select(*(columns or rows.columns)).collect())
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def collect_in_load_order(rows: DataFrame, column: str) -> list:
    return [value for _, value in values(rows, "load_seq", column)]


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def most_rows_of_any_step(rows: DataFrame) -> int:
    """Execute the DataFrame and return the largest `numOutputRows` of any operator in its physical plan."""
    rows.collect()
    as_java = rows.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    stack = [rows._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    while stack:
        node = stack.pop()
        if node.metrics().contains("numOutputRows"):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        stack.extend(
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else as_java(node.children())
        )
    return max_rows


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_is_same, left, right))
        ), f"{left} != {right}"


def run_duckdb_sql(
    sql: str, data_dir: Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB on the tables in `data_dir`. Return the (column name, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for table_name in schema.INPUT_SCHEMAS:
            path = data_dir / f"{table_name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, _SPARK_TYPES.get(duckdb_type, duckdb_type.lower()))
            for name, duckdb_type, *_ in result_schema
        ]
        return dtypes, connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path) -> int:
    """Assert that `result_df` matches the schema and rows of the reference SQL, and return the row count."""
    expected_dtypes, expected_rows = run_duckdb_sql(sql, data_dir)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df, expected_rows)
    return len(expected_rows)


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a job crashing mid-run."""


@contextmanager
def stopping_at_marker(markers_written: int) -> Iterator[None]:
    """Simulate a crash partway through writing a marker file, after `markers_written` successful writes."""
    original_write = Files.write_text
    attempts = count()

    def write_or_crash(fs: Files, path: str, text: str) -> None:
        if next(attempts) >= markers_written:
            if text:
                original_write(fs, path, text[: len(text) // 2])
            raise Stopped(path)
        original_write(fs, path, text)

    with patch.object(Files, "write_text", write_or_crash):
        yield


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    column_order = (
        sorted(range(len(rows[0])), key=lambda i: i in float_indices) if rows else []
    )
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in column_order]
    )


def _is_same(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
