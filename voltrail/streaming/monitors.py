"""Streaming aggregations over the telemetry.

No watermark is set, because rows must be counted however late they arrive. State still doesn't grow with
message volume: it has one entry per file, per day and region, or per scooter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltrail.functions.geo import HAS_GPS_FIX
from voltrail.functions.limits import is_within_limits
from voltrail.functions.rows import to_aliased_columns
from voltrail.functions.times import SECOND_US, elapsed_us
from voltrail.operators.quality import (
    CHECK_KEY,
    FILE_KEY,
    run_column_checks,
    get_columns_to_profile,
)
from voltrail.sources.rules import RangeRule
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming.sinks import upsert

SCORECARD = "live_scorecard"
DAILY_QUALITY = "live_daily_quality"
LATEST_STATE = "live_scooter_state"


def maintain_scorecard(
    pings_df: DataFrame, warehouse: Warehouse, rules: Sequence[RangeRule]
) -> DataStreamWriter:
    """Maintain null rates and range violations per file."""
    return upsert(
        run_column_checks(pings_df, get_columns_to_profile(pings_df), rules),
        warehouse,
        SCORECARD,
        [*FILE_KEY, *CHECK_KEY],
    )


def maintain_daily_quality(
    messages_df: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[RangeRule],
    late_after_s: int = 600,
) -> DataStreamWriter:
    """Maintain counts per day and region of messages that are late, out of range or missing a GPS fix."""
    delay_us = elapsed_us("event_time", "received_at")
    agg_exprs = {
        "n_pings": "count(*)",
        "n_late": f"count_if({delay_us} > {late_after_s * SECOND_US})",
        "n_out_of_range": f"count_if({' OR '.join(['false', *(rule.is_broken for rule in rules)])})",
        "n_no_fix": "count_if(lat IS NULL OR lon IS NULL)",
        "max_delay_s": f"max({delay_us}) / {SECOND_US}",
    }
    daily_groups = messages_df.filter("event_time IS NOT NULL").groupBy(
        *to_aliased_columns({"event_day": "date(event_time)"}), "region_name"
    )
    return upsert(
        daily_groups.agg(*to_aliased_columns(agg_exprs)),
        warehouse,
        DAILY_QUALITY,
        ["event_day", "region_name"],
    )


def maintain_latest_state(
    messages_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each scooter's latest firmware, valid state of charge and valid position, by event time."""

    def build_latest_sql(columns: str, condition: str = "true") -> str:
        # Bitwise NOT reverses the sort order, so ties on `event_time` resolve to the lowest `ingest_seq`.
        return f"max(struct(event_time, ~ingest_seq AS priority, {columns})) FILTER (WHERE {condition})"

    agg_exprs = {
        "seen": build_latest_sql("firmware"),
        "charge": build_latest_sql("hv_soc_pct", is_within_limits("hv_soc_pct")),
        "fix": build_latest_sql("lat, lon", HAS_GPS_FIX),
    }
    latest_df = (
        messages_df.filter("event_time IS NOT NULL")
        .groupBy("scooter_id")
        .agg(*to_aliased_columns(agg_exprs))
    )
    state_df = latest_df.selectExpr(
        "scooter_id",
        "seen.event_time AS last_seen",
        "seen.firmware",
        "charge.hv_soc_pct",
        "charge.event_time AS soc_time",
        "fix.lat",
        "fix.lon",
        "fix.event_time AS fix_time",
    )
    return upsert(state_df, warehouse, LATEST_STATE, ["scooter_id"])
