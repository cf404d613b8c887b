"""Compare the built-in queries with their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.statements import REFERENCE_SQL, STREAM_REFERENCE_SQL
from tests.support import LARGE_TABLE_CONF, assert_matches_sql
from voltrail.queries import (
    audits,
    energy,
    fleet,
    jobs,
    landing,
    positions,
    quality,
    scooters,
    sessions,
    streams,
)

EMPTY_TABLE_QUERIES = (
    jobs.warehouse_full_run,
    jobs.refresh_gold,
    jobs.refresh_serving,
    scooters.scooter_full_run,
    jobs.refresh_scorecard,
    jobs.upsert_resent_pings,
    landing.first_files_run,
    landing.landing_report,
    fleet.fleet_usage_rollup,
    quality.quality_score,
    quality.sensor_spikes,
    quality.rule_guarded_pings,
    sessions.silver_report,
    sessions.duration_histogram,
    sessions.gap_threshold_sweep,
    energy.drivetrain_efficiency,
    energy.cold_weather_penalty,
    energy.power_sign_check,
    energy.inefficient_vehicles,
    positions.stop_places,
    scooters.ride_validation,
    scooters.scooter_efficiency_by_temp,
    *STREAM_REFERENCE_SQL,
)

# Together, these queries cover every sliced-window and salted-join code path.
LARGE_TABLE_QUERIES = (
    jobs.upsert_resent_pings,
    jobs.refresh_scorecard,
    landing.bronze_landing,
    quality.dropout_episodes,
    sessions.gap_threshold_sweep,
    sessions.fill_short_dropouts,
    energy.efficiency_with_hvac,
    positions.gps_jumps,
    scooters.scooter_health,
    scooters.ride_validation,
    audits.delivery_audit,
    streams.stream_booking_pings,
)

CASES = [
    *(("sample", query) for query in (*REFERENCE_SQL, *STREAM_REFERENCE_SQL)),
    *(("odd", query) for query in REFERENCE_SQL),
    *(("huge", query) for query in LARGE_TABLE_QUERIES),
    *(("empty", query) for query in EMPTY_TABLE_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_dir, empty_dir):
    """Run the selected cases concurrently, because a single small query leaves most cores idle."""
    data_dirs = {
        "sample": data_root / "sf0.01",
        "odd": odd_dir,
        "huge": odd_dir,
        "empty": empty_dir,
    }
    large_table_spark = spark.newSession()
    for key, value in LARGE_TABLE_CONF.items():
        large_table_spark.conf.set(key, value)

    def compare(data, query):
        result = query(
            large_table_spark if data == "huge" else spark, str(data_dirs[data])
        )
        return assert_matches_sql(
            result, (REFERENCE_SQL | STREAM_REFERENCE_SQL)[query], data_dirs[data]
        )

    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "query"), CASES)
def test_query_matches_reference_sql(request, comparisons, data, query):
    n_rows = comparisons[request.node.nodeid].result()
    assert (
        n_rows or data != "odd"
    ), f"the odd fleet gives {query.__name__} nothing to return"
