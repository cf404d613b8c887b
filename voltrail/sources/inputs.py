"""Readers for input tables, stored as `<name>.parquet` files or directories in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.schema import INPUT_SCHEMAS
from voltrail.sources.sheets import conform_sheets


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with an inferred schema, so that quality checks cover new signals automatically."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both vehicle sheets in `data_dir` and combine them into one vehicle table."""
    return conform_sheets(
        read_table(spark, data_dir, "fuel_vehicles"),
        read_table(spark, data_dir, "plugin_vehicles"),
    )
