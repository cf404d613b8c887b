"""Quality layer queries: null, range, duplicate and ordering checks on the pings."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.operators import dropouts, quality, reports, sketches, tallies
from voltrail.operators.cleaning import nullify_out_of_range
from voltrail.plans import tables
from voltrail.plans.layers import build_quality
from voltrail.queries.sessions import create_warehouse_from_pings
from voltrail.queries.sql import decimal_round, exact_percent, unpivot_readings
from voltrail.schema import LOG_COLUMNS, SIGNALS
from voltrail.sources.inputs import read_table
from voltrail.sources.rules import collect_rules_for_columns
from voltrail.sources.scratch import materialize


def quality_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the quality layer and return its scorecard, with a row per file and check."""
    warehouse = create_warehouse_from_pings(spark, data_dir, out_dir)
    build_quality(warehouse, read_table(spark, data_dir, "range_rules"))
    return warehouse.read(tables.SCORECARD)


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate per file and column."""
    return _run_null_checks(read_table(spark, data_dir, "pings")).drop("check_category")


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of out-of-range readings per file and range rule."""
    return _run_range_checks(read_table(spark, data_dir, "pings"), data_dir).drop(
        "check_category"
    )


def structural_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate natural keys and out-of-order pings per file."""
    return quality.structural_checks(read_table(spark, data_dir, "pings"))


def dropout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and mean run length of consecutive nulls per file and monitored signal."""
    return dropouts.dropout_runs(read_table(spark, data_dir, "pings"))


def dropout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per long sensor dropout, with its vehicle, trip, length and time range."""
    return dropouts.find_dropout_episodes(read_table(spark, data_dir, "pings"))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an overall quality score out of 100 from the range and structural checks."""
    return quality.overall_score(_run_validity_checks(spark, data_dir))


def worst_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five validity checks with the highest failure rates."""
    return quality.worst_checks(_run_validity_checks(spark, data_dir))


def top_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 columns with the highest null rates."""
    return reports.top_null_columns(
        _run_null_checks(read_table(spark, data_dir, "pings"))
    )


def violation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean out-of-range rate across files for each signal with a range rule."""
    return reports.violation_rates(
        _run_range_checks(read_table(spark, data_dir, "pings"), data_dir)
    )


def null_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the null rates into a file-by-column matrix for a heat map."""
    pings = read_table(spark, data_dir, "pings")
    return reports.null_rate_matrix(
        _run_null_checks(pings), quality.get_columns_to_profile(pings)
    )


def scorecard_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard metrics, flagging those that degraded sharply compared with the preceding weeks."""
    pings = read_table(spark, data_dir, "pings")
    rules = collect_rules_for_columns(
        read_table(spark, data_dir, "range_rules"), LOG_COLUMNS
    )
    counts = materialize(
        tallies.compute_check_counts(
            pings, tallies.trip_counts(pings), LOG_COLUMNS, rules
        )
    )
    return quality.detect_scorecard_drift(tallies.to_scorecard(counts))


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise violation counts, extreme readings and affected vehicles per range rule."""
    pings = read_table(spark, data_dir, "pings")
    rules = read_table(spark, data_dir, "range_rules")
    return quality.summarise_sensor_spikes(
        pings, collect_rules_for_columns(rules, quality.get_columns_to_profile(pings))
    )


def rule_guarded_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pings, with readings that violate a range rule set to null."""
    rules = collect_rules_for_columns(
        read_table(spark, data_dir, "range_rules"), SIGNALS
    )
    return nullify_out_of_range(read_table(spark, data_dir, "pings"), rules)


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pings in each weekly file, parsing the week's start date from the file name."""
    return reports.weekly_volume(
        read_table(spark, data_dir, "pings").groupBy("source_file").count(), "count"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles, trips and ping keys per file and overall, as a cheap check on a large load."""
    return sketches.estimate_distinct_counts(read_table(spark, data_dir, "pings"))


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per signal and file to detect distribution shifts that range rules miss."""
    return sketches.estimate_signal_quantiles(read_table(spark, data_dir, "pings"))


def _run_null_checks(pings: DataFrame) -> DataFrame:
    return quality.run_column_checks(pings, quality.get_columns_to_profile(pings))


def _run_range_checks(pings: DataFrame, data_dir: str) -> DataFrame:
    rules = read_table(pings.sparkSession, data_dir, "range_rules")
    return quality.run_column_checks(
        pings,
        rules=collect_rules_for_columns(rules, quality.get_columns_to_profile(pings)),
    )


def _run_validity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    pings = read_table(spark, data_dir, "pings")
    return _run_range_checks(pings, data_dir).unionByName(
        quality.unpivot_structural_checks(quality.structural_checks(pings))
    )


_RULES = f"(SELECT * FROM range_rules WHERE column_name IN {LOG_COLUMNS})"

NULL_RATES_SQL = f"""
SELECT source_file, name AS check_name, count(*) AS n_total, count(*) FILTER (reading IS NULL) AS n_flagged,
       {exact_percent("n_flagged", "n_total", 2)} AS flagged_pct
FROM {unpivot_readings("pings", "source_file")} GROUP BY source_file, name
"""

RANGE_VIOLATIONS_SQL = f"""
SELECT source_file, name AS check_name, count(reading) AS n_total,
       count(*) FILTER (reading NOT BETWEEN min_value AND max_value) AS n_flagged,
       {exact_percent("n_flagged", "n_total", 4)} AS flagged_pct
FROM {unpivot_readings("pings", "source_file")} JOIN range_rules ON name = column_name GROUP BY source_file, name
"""

STRUCTURAL_CHECKS_SQL = """
SELECT source_file, count(*) AS n_rows, count(*) FILTER (is_repeat) AS n_dup_key,
       count(*) FILTER (steps_back) AS n_out_of_order
FROM (
    SELECT source_file, load_seq > min(load_seq) OVER (PARTITION BY source_file, veh_id, trip, ts_ms) AS is_repeat,
           ts_ms < lag(ts_ms) OVER (PARTITION BY veh_id, trip ORDER BY load_seq) AS steps_back
    FROM pings
) GROUP BY source_file
"""

_RUNS = f"""
SELECT name AS signal, min(load_seq) AS first_load_seq, max(load_seq) AS last_load_seq, source_file, veh_id, trip,
       count(*) AS n_pings, min(ts_ms) AS from_ts_ms, max(ts_ms) AS to_ts_ms, max(n_readings) = 0 AS never_reported
FROM (
    SELECT *, count(reading) OVER series AS n_readings,
           max(load_seq) FILTER (reading IS NOT NULL) OVER (series ORDER BY load_seq) AS last_heard
    FROM {unpivot_readings("pings", "source_file, veh_id, trip, load_seq, ts_ms", dropouts.MONITORED_SIGNALS)}
    WINDOW series AS (PARTITION BY name, source_file, veh_id, trip)
) WHERE reading IS NULL GROUP BY name, source_file, veh_id, trip, last_heard
"""

DROPOUT_RUNS_SQL = f"""
SELECT source_file, signal, max(n_pings) AS max_null_run, {decimal_round("avg(n_pings)", 1)} AS avg_null_run
FROM ({_RUNS}) GROUP BY ALL
"""

DROPOUT_EPISODES_SQL = f"SELECT * FROM ({_RUNS}) WHERE n_pings >= 20"

_KEY_CHECKS = f"""
SELECT *, {exact_percent("n_flagged", "n_total", 4)} AS flagged_pct
FROM (
    SELECT source_file, unnest(['duplicate_key', 'out_of_order']) AS check_category,
           unnest(['natural_key_dup', 'late_timestamp']) AS check_name, n_rows AS n_total,
           unnest([n_dup_key, n_out_of_order]) AS n_flagged
    FROM ({STRUCTURAL_CHECKS_SQL})
)
"""

COLUMN_CHECKS_SQL = f"""
SELECT source_file, 'null_rate' AS check_category, * EXCLUDE (source_file) FROM ({NULL_RATES_SQL})
UNION ALL
SELECT source_file, 'range_violation', * EXCLUDE (source_file) FROM ({RANGE_VIOLATIONS_SQL})
"""

QUALITY_SCORECARD_SQL = f"""
SELECT *, flagged_pct AS metric_value FROM ({COLUMN_CHECKS_SQL} UNION ALL {_KEY_CHECKS})
UNION ALL BY NAME
SELECT source_file, 'dropout_run' AS check_category, signal AS check_name, max_null_run::DOUBLE AS metric_value
FROM ({DROPOUT_RUNS_SQL})
"""

_SCORED = f"(SELECT * FROM ({COLUMN_CHECKS_SQL} UNION ALL {_KEY_CHECKS}) WHERE check_category != 'null_rate')"

QUALITY_SCORE_SQL = f"SELECT {decimal_round('avg(100 - flagged_pct)', 2)} AS overall_score FROM {_SCORED}"

WORST_CHECKS_SQL = f"""
SELECT row_number() OVER (ORDER BY pct DESC, check_category, check_name)::INT AS position, *
FROM (
    SELECT check_category, check_name, {decimal_round("avg(flagged_pct)", 3)} AS pct
    FROM {_SCORED} GROUP BY ALL HAVING sum(flagged_pct) > 0
) QUALIFY position <= 5
"""

TOP_NULL_COLUMNS_SQL = f"""
SELECT row_number() OVER (ORDER BY pct DESC, check_name)::INT AS position, *
FROM (SELECT check_name, {decimal_round("avg(flagged_pct)", 1)} AS pct FROM ({NULL_RATES_SQL}) GROUP BY ALL)
QUALIFY position <= 12
"""

VIOLATION_RATES_SQL = f"SELECT check_name, avg(flagged_pct) AS pct FROM ({RANGE_VIOLATIONS_SQL}) GROUP BY ALL"

NULL_RATE_MATRIX_SQL = f"""
SELECT source_file,
       {", ".join(f"round(1e2 * count(*) FILTER (pings.{name} IS NULL) / count(*), 2) AS {name}" for name in LOG_COLUMNS)}
FROM pings GROUP BY source_file
"""

SCORECARD_DRIFT_SQL = f"""
SELECT source_file, check_category, check_name, metric_value, max(metric_value) OVER recent AS recent_max,
       count(*) OVER recent = 4 AND metric_value > 2 * recent_max AS is_alert
FROM ({QUALITY_SCORECARD_SQL}) WHERE metric_value IS NOT NULL
WINDOW recent AS (PARTITION BY check_category, check_name ORDER BY source_file ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
"""

SENSOR_SPIKES_SQL = f"""
WITH checked AS (SELECT * FROM {_RULES} LEFT JOIN {unpivot_readings("pings", "veh_id")} ON name = column_name),
offenders AS (
    SELECT column_name, count(*) AS n_offenders, first(veh_id ORDER BY n DESC, veh_id) AS worst_veh_id
    FROM (
        SELECT column_name, veh_id, count(*) AS n FROM checked
        WHERE veh_id IS NOT NULL AND reading NOT BETWEEN min_value AND max_value GROUP BY ALL
    ) GROUP BY column_name
)
SELECT column_name, count(reading) AS n_values, count(*) FILTER (reading < min_value) AS n_below,
       count(*) FILTER (reading > max_value) AS n_above, min(reading) AS lowest, max(reading) AS highest,
       coalesce(n_offenders, 0) AS n_vehicles, worst_veh_id
FROM checked LEFT JOIN offenders USING (column_name) GROUP BY ALL
"""


def _range_violation_sql(name: str) -> str:
    min_sql, max_sql = (
        f"(SELECT {bound}_value FROM range_rules WHERE column_name = '{name}')"
        for bound in ("min", "max")
    )
    return f"coalesce({name} NOT BETWEEN {min_sql} AND {max_sql}, false)"


RULE_GUARDED_PINGS_SQL = f"""
SELECT * REPLACE ({", ".join(f"if({_range_violation_sql(name)}, NULL, {name}) AS {name}" for name in SIGNALS)}),
       {" + ".join(f"{_range_violation_sql(name)}::INT" for name in SIGNALS)} AS n_nulled
FROM pings
"""

WEEKLY_VOLUME_SQL = """
SELECT source_file, try_strptime('20' || regexp_extract(source_file, '_([0-9]{6})_', 1), '%Y%m%d')::DATE AS week_start,
       count(*) AS n_pings
FROM pings GROUP BY source_file
"""
