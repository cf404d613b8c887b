"""Sessionize scooter messages into rides and compute ride energy. Messages have an event time but no trip ID."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from voltrail.functions.bands import MILD_LABEL, temp_band
from voltrail.functions.limits import null_if_out_of_range
from voltrail.functions.numbers import total
from voltrail.functions.rows import to_aliased_columns, text
from voltrail.functions.times import HOUR_US, SECOND_US, epoch_us
from voltrail.operators.battery import (
    fit_capacity_trends,
    rank_routes_by_consumption,
    route_endpoint_aggs,
)
from voltrail.operators.dropouts import count_null_runs, compute_run_lengths
from voltrail.operators.energy import IS_BATTERY_DRIVE, HAS_MIN_DISTANCE, energy_aggs
from voltrail.operators.quality import (
    run_column_checks,
    unpivot_structural_checks,
    structural_checks,
)
from voltrail.operators.sessions import (
    DEFAULT_GAP_MS,
    IS_MOVING,
    label_sessions,
    deduplicate_and_apply,
)
from voltrail.scaling.series import Series
from voltrail.scaling.windows import Windows
from voltrail.schema import MESSAGE_KEY, SCOOTER_SIGNALS
from voltrail.sources.rules import RangeRule

RIDE_KEY = ("scooter_id", "ride_start")

# A battery-powered ride whose distance is not inflated by a bad GPS fix.
IS_PLAUSIBLE_RIDE = f"{IS_BATTERY_DRIVE} AND distance_km <= 40"

_FIRMWARE_REGION_KEY = ("firmware", "region_name")
_SCOOTER_SERIES = Series(("scooter_id",), ("event_us", "ingest_seq"))

_RIDE_AGGS = {
    "ride_start": "min(event_time)",
    "ride_end": "max(event_time)",
    "n_pings": "count(*)",
    "distance_km": total("seg_km"),
    "moving_s": f"{total(f'IF({IS_MOVING}, dt_us, 0)')} / {SECOND_US}",
    "idle_s": f"{total(f'IF({IS_MOVING}, 0, dt_us)')} / {SECOND_US}",
    "avg_speed_kmh": "avg(speed_kmh)",
    "avg_oat_c": "avg(oat_c)",
}


def scooter_health(messages: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Run the data quality checks per firmware version and region."""
    structural = structural_checks(
        messages, _FIRMWARE_REGION_KEY, ["scooter_id"], "event_time", "ingest_seq"
    )
    return run_column_checks(
        messages, SCOOTER_SIGNALS, rules, _FIRMWARE_REGION_KEY
    ).unionByName(unpivot_structural_checks(structural, _FIRMWARE_REGION_KEY))


def summarise_scooter_dropouts(messages: DataFrame) -> DataFrame:
    """Return the max and mean length of per-scooter null runs for each signal, firmware version and region."""
    return compute_run_lengths(
        count_null_runs(
            messages,
            SCOOTER_SIGNALS,
            _FIRMWARE_REGION_KEY,
            ["scooter_id"],
            "ingest_seq",
        ),
        _FIRMWARE_REGION_KEY,
    )


def clean_messages(messages: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Drop messages without an event time and set out-of-range readings to null, passing `extra_columns` through."""
    readings = to_aliased_columns(
        {name: null_if_out_of_range(name) for name in SCOOTER_SIGNALS}
    )
    return messages.filter("event_time IS NOT NULL").select(
        *MESSAGE_KEY, "ingest_seq", *extra_columns, *readings
    )


def label_rides(pings: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Deduplicate each scooter's pings, keeping the first, and split them into rides at gaps over `gap_ms`.

    Adds the ride's `session_idx`; the `opens_ride` flag; `dt_us`, the time until the ride's next ping; and `seg_km`,
    the distance from its previous ping.
    """

    def flag_ride_starts(df: DataFrame, _: Windows) -> DataFrame:
        return df.selectExpr(
            "*",
            f"coalesce(event_us - time_before > {gap_ms * 1000}, true) AS opens_ride",
        )

    with_event_us = pings.selectExpr("*", f"{epoch_us('event_time')} AS event_us")
    transforms = flag_ride_starts, label_sessions("event_us", gap_ms * 1000, "dt_us")
    return deduplicate_and_apply(_SCOOTER_SERIES, with_event_us, *transforms)


def build_ride_pings(messages: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Clean the messages, retaining firmware and region, and sessionize them with `label_rides`."""
    return label_rides(clean_messages(messages, _FIRMWARE_REGION_KEY), gap_ms)


def aggregate_rides(ride_pings: DataFrame, aggs: Mapping[str, str]) -> DataFrame:
    """Group the output of `label_rides` by ride and compute `aggs`."""
    return (
        ride_pings.groupBy("scooter_id", "session_idx")
        .agg(*to_aliased_columns(aggs))
        .drop("session_idx")
    )


def summarise_rides(ride_pings: DataFrame) -> DataFrame:
    """Return one summary row per ride, including single-ping rides."""
    return aggregate_rides(ride_pings, _RIDE_AGGS)


def compute_ride_energy(
    ride_pings: DataFrame, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute energy, state-of-charge drop, Wh/km and `extra_aggs` for each ride with battery pack readings."""
    soc_reading_time = "IF(hv_soc_pct IS NULL, NULL, event_us)"
    aggs = {
        name: _RIDE_AGGS[name]
        for name in ("ride_start", "ride_end", "distance_km", "avg_oat_c")
    }
    aggs["soc_drop_pct"] = (
        f"min_by(hv_soc_pct, {soc_reading_time}) - max_by(hv_soc_pct, {soc_reading_time})"
    )
    rides = aggregate_rides(
        ride_pings, aggs | energy_aggs("dt_us", HOUR_US) | dict(extra_aggs or {})
    )
    net_wh = "(discharge_wh - regen_wh)"
    wh_per_km = f"IF({HAS_MIN_DISTANCE}, {net_wh} / distance_km, NULL)"
    metered_rides = rides.filter("n_metered > 0").drop("n_metered")
    return metered_rides.selectExpr(
        "*", f"{net_wh} AS net_consumed_wh", f"{wh_per_km} AS wh_per_km"
    )


def compute_ride_efficiency_by_temp(energy: DataFrame) -> DataFrame:
    """Compute mean battery consumption per temperature band and range loss relative to the 20-30 °C band."""
    aggs = {
        "n_rides": "count(*)",
        "avg_wh_per_km": "avg(wh_per_km)",
        "avg_soc_pct_per_km": "avg(soc_drop_pct / distance_km)",
    }
    rides = energy.filter(f"{IS_BATTERY_DRIVE} AND avg_oat_c IS NOT NULL")
    bands = rides.groupBy(
        *to_aliased_columns({"temp_band": temp_band("avg_oat_c")})
    ).agg(*to_aliased_columns(aggs))
    # Collect the five bands into one row so that each can be compared with the mild baseline.
    baseline = f"max(avg_wh_per_km) FILTER (WHERE temp_band = {text(MILD_LABEL)})"
    with_baseline = bands.agg(
        *to_aliased_columns({"mild": baseline, "bands": "collect_list(struct(*))"})
    ).selectExpr("inline(bands)", "mild")
    return with_baseline.selectExpr(
        *bands.columns, "100 * (1 - try_divide(mild, avg_wh_per_km)) AS range_loss_pct"
    )


def estimate_pack_degradation(energy: DataFrame) -> DataFrame:
    """Fit each scooter's battery pack capacity trend from the output of `compute_ride_energy`."""
    with_start_day = energy.selectExpr(
        "*", f"{epoch_us('ride_start')} / {24 * HOUR_US} AS start_day"
    )
    return fit_capacity_trends(with_start_day, ["scooter_id"]).withColumnRenamed(
        "n_sessions", "n_rides"
    )


def find_inefficient_ride_routes(ride_pings: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` routes (origin and destination grid cells) by energy consumption per kilometre."""
    rides = compute_ride_energy(ride_pings, route_endpoint_aggs("event_us")).filter(
        IS_PLAUSIBLE_RIDE
    )
    return rank_routes_by_consumption(rides, k, min_km=2).withColumnRenamed(
        "n_sessions", "n_rides"
    )
