"""Data quality checks, sessionization and energy analytics for vehicle telemetry on Spark."""

__version__ = "0.1.0"
