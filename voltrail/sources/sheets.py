"""Read and conform the manually maintained vehicle spreadsheets."""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each vehicle table column to its data type and accepted header aliases.
_COLUMNS = {
    "veh_id": ("bigint", ("vehid",)),
    "engine_type": ("string", ("vehicletype", "enginetype")),
    "vehicle_class": ("string", ("vehicleclass",)),
    "weight": ("double", ("generalizedweight",)),
}


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet exported as CSV with a header, or as Parquet."""
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, escape='"')
    return spark.read.parquet(path)


def conform_sheets(*sheet_dfs: DataFrame) -> DataFrame:
    """Union sheets with different headers into one vehicle table, without cleaning or dropping rows.

    Header matching ignores case, spaces and underscores. Non-numeric values in numeric columns become null.
    """
    return reduce(DataFrame.unionByName, map(_conform_sheet, sheet_dfs))


def _conform_sheet(sheet_df: DataFrame) -> DataFrame:
    header_lookup = {
        re.sub("[^a-z]", "", header.lower()): header for header in sheet_df.columns
    }
    columns = []
    for name, (data_type, aliases) in _COLUMNS.items():
        matched_headers = [
            header_lookup[alias] for alias in aliases if alias in header_lookup
        ]
        if not matched_headers:
            raise ValueError(
                f"no column for {name} among the sheet's headers {sheet_df.columns}"
            )
        columns.append(F.col(f"`{matched_headers[0]}`").try_cast(data_type).alias(name))
    return sheet_df.select(columns)
