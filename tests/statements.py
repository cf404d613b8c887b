"""Map each query to the reference SQL that defines its expected result."""

from inspect import getmembers, isfunction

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

# By convention, a batch query's reference SQL is the <QUERY_NAME>_SQL constant in the same module.
REFERENCE_SQL = {
    query: getattr(module, f"{name.upper()}_SQL")
    for module in (
        landing,
        fleet,
        quality,
        sessions,
        energy,
        positions,
        scooters,
        audits,
        jobs,
    )
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and hasattr(module, f"{name.upper()}_SQL")
}

STREAM_REFERENCE_SQL = {
    streams.stream_landing: landing.BRONZE_LANDING_SQL,
    streams.stream_scorecard: quality.COLUMN_CHECKS_SQL,
    streams.stream_dedup: streams.FIRST_COPIES_SQL,
    streams.stream_rides: streams.RIDES_IN_TIME_SQL,
    streams.stream_daily_quality: streams.DAILY_QUALITY_SQL,
    streams.stream_dropout_alerts: streams.DROPOUT_ALERTS_SQL,
    streams.stream_latest_state: streams.LATEST_STATE_SQL,
    streams.stream_booking_pings: streams.BOOKING_PINGS_SQL,
}
