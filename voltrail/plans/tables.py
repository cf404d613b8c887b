"""Names of the warehouse tables used by the batch jobs."""

VEHICLES = "vehicle_dimension"

BRONZE = "bronze_pings"
QUARANTINE = "bronze_quarantine"
HEADERS = "bronze_headers"
DELIVERIES = "bronze_deliveries"
CORRECTED = "corrected_pings"

TRIP_COUNTS = "quality_trip_counts"
TALLY = "quality_tally"
LATE_TALLIES = "quality_late_tallies"
STRUCTURAL = "structural_checks"
DROPOUTS = "dropout_runs"
SCORECARD = "quality_scorecard"
SCORE = "quality_score"

SILVER = "silver_pings"
SESSIONS = "silver_sessions"
TRIPS = "trip_validation"

PLUGIN_SESSIONS = "gold_plugin_sessions"
ENERGY = "gold_session_energy"
EFFICIENCY = "efficiency_by_temp"
HVAC = "hvac_by_temp"

MESSAGES = "scooter_pings"
BOOKINGS = "app_rides"
SCOOTER_HEALTH = "scooter_health"
SCOOTER_DROPOUTS = "scooter_dropout_runs"
RIDE_PINGS = "scooter_ride_pings"
RIDES = "scooter_rides"
BOOKING_CHECKS = "ride_validation"
RIDE_ENERGY = "scooter_ride_energy"
RIDE_EFFICIENCY = "scooter_efficiency_by_temp"
PACK_DEGRADATION = "scooter_battery_degradation"
RIDE_OWNERS = "scooter_ride_owners"
RIDERS = "inefficient_riders"

# Tables that grow with the fleet. A late delivery patches them incrementally instead of rewriting them.
PATCHABLE = (SILVER, SESSIONS, TRIPS, PLUGIN_SESSIONS, ENERGY, CORRECTED)

# Tables that `voltrail sql` exposes as views, in addition to the landed pings.
QUERYABLE = (
    VEHICLES,
    HEADERS,
    QUARANTINE,
    DELIVERIES,
    STRUCTURAL,
    DROPOUTS,
    SCORECARD,
    SCORE,
    EFFICIENCY,
    HVAC,
)
QUERYABLE += PATCHABLE


def report(name: str) -> str:
    """Return the table name for a chart's dataset."""
    return f"reports/table={name}"


def served(name: str) -> str:
    """Return the table name for a dashboard export."""
    return f"serving/table={name}"


def csv_table_name(name: str) -> str:
    """Return the name of a table's CSV copy."""
    return f"csv/table={name}"


FLAT_SESSIONS = served("sessions")
FLAT_RIDES = served("rides")
