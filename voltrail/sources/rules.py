"""Range rules: data quality checks stored as a table, one row per column."""

from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

import pyarrow.csv
from pyspark.sql import DataFrame, SparkSession

from voltrail.functions.rows import double, quoted, text
from voltrail.schema import RULE_SCHEMA


@dataclass(frozen=True)
class RangeRule:
    """The inclusive valid range of one column. Its SQL predicates evaluate to null for null values."""

    column: str
    low: float
    high: float

    @property
    def is_below(self) -> str:
        return f"({quoted(self.column)} < {double(self.low)})"

    @property
    def is_above(self) -> str:
        """Also true for NaN, which Spark orders above every number."""
        return f"({quoted(self.column)} > {double(self.high)})"

    @property
    def is_broken(self) -> str:
        return f"({self.is_below} OR {self.is_above})"


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule table from Parquet, or from CSV with a header: column name, minimum, maximum, description."""
    reader = spark.read.schema(RULE_SCHEMA)
    if path.lower().endswith(".csv"):
        return reader.csv(path, header=True, escape='"', mode="FAILFAST")
    return reader.parquet(path)


def default_rules(spark: SparkSession) -> DataFrame:
    """Load the rule table bundled with the library."""
    with resources.files(__package__).joinpath("default_rules.csv").open(
        "rb"
    ) as csv_file:
        return spark.createDataFrame(pyarrow.csv.read_csv(csv_file), RULE_SCHEMA)


def collect_rules_for_columns(
    rules_df: DataFrame, columns: Sequence[str]
) -> list[RangeRule]:
    """Collect the rules whose column name exactly matches one of `columns`, in column order.

    Each column has at most one rule, so few rows are collected, and the bounds become literals that are
    checked during the scan instead of through a join.
    """
    matching_df = rules_df.filter(f"column_name IN ({', '.join(map(text, columns))})")
    rules_by_column: dict[str, RangeRule] = {}
    for name, low, high in matching_df.select(
        "column_name", "min_value", "max_value"
    ).take(len(columns) + 1):
        if name in rules_by_column:
            raise ValueError(f"more than one range rule for {name}")
        if low is None or high is None:
            raise ValueError(f"the range rule for {name} lacks a limit")
        rules_by_column[name] = RangeRule(name, low, high)
    return [rules_by_column[name] for name in columns if name in rules_by_column]
