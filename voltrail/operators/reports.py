"""Chart datasets for the fleet report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.bands import CHART_LABELS, TEMPERATURE_EDGES_C, assign_band
from voltrail.functions.numbers import rounded_mean
from voltrail.functions.rows import unpivot_records, to_aliased_columns, text
from voltrail.functions.times import MINUTE_MS, week_start
from voltrail.operators.battery import IS_PLAUSIBLE
from voltrail.operators.energy import IS_BATTERY_DRIVE
from voltrail.scaling.ranking import get_top_k
from voltrail.schema import PLUGIN_TYPES, SESSION_KEY_COLUMNS
from voltrail.sources.scratch import materialize


def top_null_columns(checks: DataFrame, k: int = 12) -> DataFrame:
    """Return the `k` columns with the highest mean null rate across files."""
    by_column = checks.filter("check_category = 'null_rate'").groupBy("check_name")
    return get_top_k(
        by_column.agg(*to_aliased_columns({"pct": rounded_mean("flagged_pct", 1)})),
        [F.desc("pct"), "check_name"],
        k,
    )


def violation_rates(checks: DataFrame) -> DataFrame:
    """Compute the mean out-of-range rate across files for each signal with a range rule."""
    by_signal = checks.filter("check_category = 'range_violation'").groupBy(
        "check_name"
    )
    return by_signal.agg(*to_aliased_columns({"pct": "avg(flagged_pct)"}))


def null_rate_matrix(checks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot null rates to one row per file and one column for each of `columns`."""
    pivot_aggs = {
        name: f"max(flagged_pct) FILTER (WHERE check_name = {text(name)})"
        for name in columns
    }
    return (
        checks.filter("check_category = 'null_rate'")
        .groupBy("source_file")
        .agg(*to_aliased_columns(pivot_aggs))
    )


def sessions_per_trip(validation: DataFrame, max_sessions: int = 5) -> DataFrame:
    """Count trips by number of sessions. Trips with `max_sessions` or more share the last bucket."""
    by_session_count = validation.groupBy(
        *to_aliased_columns({"sessions_per_trip": f"least(n_sessions, {max_sessions})"})
    )
    return by_session_count.agg(*to_aliased_columns({"n_trips": "count(*)"}))


def duration_histogram(
    sessions: DataFrame, bins: int = 40, max_duration_s: int = 7200
) -> DataFrame:
    """Count sessions up to `max_duration_s` long in equal-width bins over the observed range, including empty bins.

    Durations are binned as integer milliseconds to avoid floating-point errors at bin edges.
    """
    in_range = sessions.filter(f"duration_s BETWEEN 0 AND {max_duration_s}")
    durations = materialize(
        in_range.groupBy(
            *to_aliased_columns({"ms": "bigint(rint(duration_s * 1000))"})
        ).count()
    )
    min_ms, max_ms = durations.selectExpr("min(ms)", "max(ms)").first()
    all_bins = sessions.sparkSession.range(
        0 if min_ms is None else bins, numPartitions=1
    )
    if min_ms == max_ms:
        min_ms, max_ms = (min_ms or 0) - MINUTE_MS // 2, (min_ms or 0) + MINUTE_MS // 2

    def bin_edge_sql(index: str) -> str:
        return f"({min_ms} + ({index}) * {max_ms - min_ms}L / {bins}) / {MINUTE_MS}"

    binned = durations.selectExpr(
        f"least((ms - {min_ms}) * {bins} div {max_ms - min_ms}, {bins - 1}) AS id",
        "count",
    )
    by_bin = binned.unionByName(all_bins.selectExpr("id", "0L AS count")).groupBy(
        *to_aliased_columns({"bin": "int(id)"})
    )
    return by_bin.agg(*to_aliased_columns({"n_sessions": "sum(count)"})).selectExpr(
        "bin",
        f"{bin_edge_sql('bin')} AS from_minutes",
        f"{bin_edge_sql('bin + 1')} AS to_minutes",
        "n_sessions",
    )


def efficiency_with_hvac(efficiency: DataFrame, hvac: DataFrame) -> DataFrame:
    """Full outer join the efficiency and HVAC tables on temperature band."""
    consumption = efficiency.selectExpr(
        "temp_band",
        "n_sessions AS n_drive_sessions",
        "avg_soc_pct_per_km",
        "avg_wh_per_km",
    )
    return consumption.join(
        hvac.withColumnRenamed("n_sessions", "n_hvac_sessions"), "temp_band", "full"
    )


def drivetrain_efficiency(energy: DataFrame) -> DataFrame:
    """Compute mean energy per kilometre for every plug-in type and temperature band; null where there are no drives."""

    def mean_sql(engine_type: str, label: str) -> str:
        return f"avg(wh_per_km) FILTER (WHERE engine_type = {text(engine_type)} AND chart_band = {text(label)})"

    band_records = (
        (text(engine_type), text(label), str(order), mean_sql(engine_type, label))
        for engine_type in PLUGIN_TYPES
        for order, label in enumerate(CHART_LABELS, start=1)
    )
    drives = energy.filter(IS_BATTERY_DRIVE).selectExpr(
        "*",
        f"{assign_band('avg_oat_c', TEMPERATURE_EDGES_C, CHART_LABELS)} AS chart_band",
    )
    return drives.select(
        unpivot_records(
            "engine_type string, band string, band_order int, wh_per_km double",
            band_records,
        )
    )


def energy_vs_distance(energy: DataFrame) -> DataFrame:
    """Select the energy, distance and temperature of each plausible drive for a scatter plot."""
    return energy.filter(IS_PLAUSIBLE).select(
        "session_key", "source_file", "distance_km", "net_consumed_wh", "avg_oat_c"
    )


def soc_curve(
    silver: DataFrame,
    energy: DataFrame,
    min_km: float = 5,
    min_drop_pct: float = 8,
    min_pings: int = 200,
) -> DataFrame:
    """Return state-of-charge readings for the qualifying EV drive with the most pings; empty if none qualifies."""
    max_drop_expr = f"max(soc_drop_pct) OVER (PARTITION BY {', '.join(SESSION_KEY_COLUMNS)}) AS greatest_drop"
    drives = energy.selectExpr("*", max_drop_expr).filter(
        f"engine_type = 'EV' AND greatest_drop > {min_drop_pct}"
    )
    candidates = drives.filter(f"distance_km > {min_km} AND n_pings > {min_pings}")
    top_session = (
        candidates.orderBy(F.desc("n_pings"), *SESSION_KEY_COLUMNS)
        .select(*SESSION_KEY_COLUMNS)
        .first()
    )
    # Literal IDs enable predicate pushdown, so only that trip's pings are read again.
    session_filter = (
        "false"
        if top_session is None
        else " AND ".join(
            f"{name} = {top_session[name]}" for name in SESSION_KEY_COLUMNS
        )
    )
    readings = silver.filter(session_filter).filter("hv_soc_pct IS NOT NULL")
    return readings.selectExpr(
        "load_seq",
        "session_key",
        "ts_ms",
        f"ts_ms / {MINUTE_MS} AS minutes",
        "hv_soc_pct",
    )


def weekly_volume(files: DataFrame, count_col: str) -> DataFrame:
    """Return each weekly file's ping count from `count_col`, with the week start parsed from the file name."""
    return files.select(
        "source_file",
        *to_aliased_columns(
            {"week_start": week_start("source_file"), "n_pings": count_col}
        ),
    )
