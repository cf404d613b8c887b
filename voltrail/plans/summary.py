"""Summary metrics for a pipeline run."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.operators.fleet import fleet_mix
from voltrail.operators.landing import build_landing_report, select_landed_pings
from voltrail.operators.quality import worst_checks
from voltrail.operators.sessions import rebuild_report
from voltrail.plans import tables
from voltrail.sources.warehouse import Warehouse

# Each entry is (title, source tables, function that builds the summary from those tables).
_SUMMARY_SPECS: tuple[tuple[str, tuple[str, ...], Callable[..., DataFrame]], ...] = (
    (
        "Listed vehicles",
        (tables.VEHICLES,),
        lambda vehicles: fleet_mix(vehicles).orderBy(F.desc("n_vehicles")),
    ),
    (
        "Landing",
        (tables.BRONZE, tables.QUARANTINE),
        lambda bronze, quarantine: build_landing_report(
            select_landed_pings(bronze), quarantine
        ),
    ),
    (
        "Changed headers",
        (tables.HEADERS,),
        lambda headers: headers.filter("header_changed").orderBy("file_path"),
    ),
    ("Quality score", (tables.SCORE,), lambda score: score),
    ("Worst checks", (tables.SCORECARD,), worst_checks),
    ("Sessions", (tables.TRIPS,), rebuild_report),
    (
        "Efficiency by temperature",
        (tables.EFFICIENCY,),
        lambda efficiency: efficiency.orderBy("temp_band"),
    ),
)


def show_summaries(warehouse: Warehouse, table_filter: Callable[[str], bool]) -> None:
    """Print each summary whose source tables all pass `table_filter`."""
    for title, source_tables, summarise in _SUMMARY_SPECS:
        if all(map(table_filter, source_tables)):
            print(title)
            summarise(*map(warehouse.read, source_tables)).show(truncate=False)
