"""Approximate profiling of large datasets. Each profile takes one scan and shuffles only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltrail.functions.geo import HAS_GPS_FIX, to_packed_cell, unpack_cell
from voltrail.functions.rows import unpivot_records, to_aliased_columns, text
from voltrail.schema import GAUGES, PING_KEY, TRIP_KEY

# 2**14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14
# A KLL sketch of this size has a rank error of about 0.0005.
_KLL_K = 6_000
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# Grid cells are hash-partitioned across this many frequent-item sketches, so that no single task merges them all.
_SHARDS = 16


def estimate_distinct_counts(pings: DataFrame) -> DataFrame:
    """Estimate distinct vehicles, trips and natural keys per file and overall (null `source_file`)."""

    def hash_key(columns: Sequence[str]) -> str:
        # xxhash64 skips nulls, so null flags are needed to distinguish (null, 7) from (7, null).
        return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"

    key_exprs = {
        "est_vehicles": "veh_id",
        "est_trips": hash_key(TRIP_KEY),
        "est_keys": hash_key(PING_KEY),
    }
    sketch_aggs = {
        name: f"hll_sketch_agg({expr}, {_HLL_BITS})" for name, expr in key_exprs.items()
    }
    per_file = pings.groupBy("source_file").agg(
        *to_aliased_columns({"n_pings": "count(*)", **sketch_aggs})
    )
    union_aggs = {name: f"hll_union_agg({name})" for name in key_exprs}
    overall = per_file.agg(
        *to_aliased_columns(
            {
                "source_file": "string(NULL)",
                "n_pings": "coalesce(sum(n_pings), 0)",
                **union_aggs,
            }
        )
    )
    estimates = to_aliased_columns(
        {name: f"hll_sketch_estimate({name})" for name in key_exprs}
    )
    return per_file.unionByName(overall).select("source_file", "n_pings", *estimates)


def estimate_signal_quantiles(
    pings: DataFrame, signals: Sequence[str] = GAUGES
) -> DataFrame:
    """Estimate each signal's 1st, 50th and 99th percentiles per file and overall (null `source_file`)."""
    sketch_aggs = {f"n_{name}": f"count({name})" for name in signals}
    sketch_aggs |= {
        f"sketch_{name}": f"kll_sketch_agg_double({name}, {_KLL_K})" for name in signals
    }
    per_signal = unpivot_records(
        "signal string, n_values bigint, sketch binary",
        ((text(name), f"n_{name}", f"sketch_{name}") for name in signals),
    )
    per_file = (
        pings.groupBy("source_file")
        .agg(*to_aliased_columns(sketch_aggs))
        .select("source_file", per_signal)
        .filter("n_values > 0")
    )
    grouped = per_file.groupingSets(
        [("source_file", "signal"), ("signal",)], "source_file", "signal"
    )
    merged = grouped.agg(
        *to_aliased_columns(
            {
                "n_values": "sum(n_values)",
                "sketch": f"kll_merge_agg_double(sketch, {_KLL_K})",
            }
        )
    )
    quantiles = {
        name: f"kll_sketch_get_quantile_double(sketch, {rank}d)"
        for name, rank in _QUANTILES.items()
    }
    return merged.select(
        "source_file", "signal", "n_values", *to_aliased_columns(quantiles)
    )


def find_frequent_cells(pings: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return all grid cells with at least a `min_support` fraction of valid positions, and none below half of that."""
    # A frequent-item sketch that tracks k items has an error of at most 4 / k of its row count.
    max_items_tracked = math.ceil(20 / min_support)
    cells = pings.filter(HAS_GPS_FIX).selectExpr(
        f"{to_packed_cell('lat', 'lon')} AS cell"
    )
    sketch_aggs = {
        "n_pings": "count(*)",
        "top": f"approx_top_k(cell, {math.ceil(2 / min_support)}, {max_items_tracked})",
    }
    shards = cells.groupBy(
        *to_aliased_columns({"shard": f"pmod(xxhash64(cell), {_SHARDS})"})
    ).agg(*to_aliased_columns(sketch_aggs))
    merged = shards.agg(
        *to_aliased_columns(
            {"n_pings": "sum(n_pings)", "top": "flatten(collect_list(top))"}
        )
    )
    cell_y, cell_x = unpack_cell("item")
    frequent_cells = merged.selectExpr("n_pings", "inline(top)").filter(
        f"count >= {0.75 * min_support} * n_pings"
    )
    return frequent_cells.selectExpr(
        f"{cell_y} AS cell_y", f"{cell_x} AS cell_x", "count AS est_pings"
    )
