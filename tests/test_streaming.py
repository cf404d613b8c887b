"""Test each streaming job with incremental input, a restart per delivery and a replayed micro-batch."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_fleet
from tests.statements import STREAM_REFERENCE_SQL
from tests.support import (
    SKEWED_TABLE_CONF,
    append_input_file,
    assert_matches_sql,
    at,
    configured,
    parametrize_queries,
    message,
    values,
    write_tables,
)
from voltrail.plans.tables import QUARANTINE
from voltrail.queries import landing, streams
from voltrail.settings import MAX_BATCH_BYTES
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming import rides, sinks


def make_deliveries(count):
    """Split the edge-case dataset into deliveries: messages in arrival order, logs as whole files, the rest unordered."""
    tables = odd_fleet.tables()
    paths = sorted({path for path, *_ in tables["log_lines"]})
    messages = tables["scooter_pings"]
    for n in range(count):
        yield {
            "scooter_pings": messages[
                len(messages) * n // count : len(messages) * (n + 1) // count
            ],
            "log_lines": [
                line for line in tables["log_lines"] if line[0] in paths[n::count]
            ],
            "pings": tables["pings"][n::count],
            "app_rides": tables["app_rides"][n::count],
            "range_rules": [] if n else tables["range_rules"],
        }


def fail_once_before_commit(monkeypatch):
    """Simulate a crash after the next micro-batch writes its output but before it commits."""
    original_scope = sinks.scratch_scope

    @contextmanager
    def failing_scope(spark):
        with original_scope(spark):
            yield
        monkeypatch.undo()
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(sinks, "scratch_scope", failing_scope)


@parametrize_queries(*STREAM_REFERENCE_SQL)
def test_results_are_unaffected_by_batch_boundaries_and_crash_recovery(
    spark, tmp_path, monkeypatch, query
):
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    for n, delivery in enumerate(make_deliveries(3)):
        write_tables(data_dir, **delivery)
        if n == 1:
            fail_once_before_commit(monkeypatch)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                query(spark, str(data_dir), out_dir)
        assert_matches_sql(
            query(spark, str(data_dir), out_dir), STREAM_REFERENCE_SQL[query], data_dir
        )


@parametrize_queries(streams.stream_rides, streams.stream_dropout_alerts)
def test_stream_with_hot_key_matches_reference_sql(spark, odd_dir, query):
    with configured(spark, SKEWED_TABLE_CONF):
        assert_matches_sql(
            query(spark, str(odd_dir)), STREAM_REFERENCE_SQL[query], odd_dir
        )


def test_log_backlog_is_ingested_in_bounded_batches(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    for delivery in make_deliveries(3):
        write_tables(data_dir, **delivery)
    with configured(spark, {MAX_BATCH_BYTES: 1}):
        bronze = streams.stream_landing(spark, str(data_dir), str(out_dir))
    assert len({folder.name for folder in out_dir.glob("bronze_pings/**/batch=*")}) == 3
    assert_matches_sql(bronze, landing.BRONZE_LANDING_SQL, data_dir)
    assert_matches_sql(
        Warehouse(spark, str(out_dir)).read(QUARANTINE),
        landing.BRONZE_QUARANTINE_SQL,
        data_dir,
    )


@parametrize_queries(streams.stream_dedup, streams.stream_booking_pings)
def test_batch_prunes_unaffected_day_partitions(spark, tmp_path, query):
    day_s = 86_400
    bookings = [(n, 1, 1, at(n * day_s), at(n * day_s + 60)) for n in range(3)]
    write_tables(
        tmp_path,
        scooter_pings=[message(n, n * day_s) for n in range(3)],
        app_rides=bookings,
    )
    query(spark, str(tmp_path), str(tmp_path / "out"))
    # Corrupt the middle day's file so the query fails unless that partition is pruned.
    _, middle_file, _ = sorted(tmp_path.glob("out/**/event_day=*/*/*.parquet"))
    original_bytes = middle_file.read_bytes()
    middle_file.write_bytes(bytes(len(original_bytes)))
    append_input_file(
        tmp_path,
        "scooter_pings",
        [message(7, 0), message(8, 5), message(9, 2 * day_s + 5)],
    )
    result = query(spark, str(tmp_path), str(tmp_path / "out"))
    middle_file.write_bytes(original_bytes)
    assert_matches_sql(result, STREAM_REFERENCE_SQL[query], tmp_path)


def test_batch_writes_state_only_for_updated_scooters(spark, tmp_path):
    def run_batch(*messages):
        append_input_file(tmp_path, "scooter_pings", messages)
        assert (
            streams.stream_latest_state(
                spark, str(tmp_path), str(tmp_path / "out")
            ).count()
            == 50
        )
        return set(tmp_path.glob("out/live_*/**/*.parquet"))

    before = run_batch(*(message(n, 0, scooter_id=n) for n in range(50)))
    after = run_batch(message(99, 5))
    assert before < after and set(
        values(spark.read.parquet(*map(str, after - before)), "scooter_id")
    ) == {1}


def test_ping_within_allowed_lateness_merges_open_rides_and_later_ping_is_rejected(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))

    def run_batch(*messages):
        append_input_file(tmp_path, "scooter_pings", messages)
        return values(
            streams.stream_rides(spark, str(tmp_path), warehouse.root),
            "ride_start",
            "n_pings",
        )

    assert run_batch(message(1, 0), message(2, 60), message(3, None, delay=3_630)) == [
        (at(0), 1),
        (at(60), 1),
    ]
    assert run_batch() == [(at(0), 1), (at(60), 1)]
    assert run_batch(
        message(4, 30, delay=3_600), message(5, 70, delay=3_601), message(6, 9_000)
    ) == [
        (at(0), 3),
        (at(9_000), 1),
    ]
    assert values(warehouse.read(rides.FINISHED_RIDES), "ride_end") == [at(60)]
    assert values(warehouse.read(rides.REJECTED_MESSAGES), "ingest_seq") == [3, 5]


def test_dropout_alert_fires_once_on_fifth_consecutive_null(spark, tmp_path):
    def run_batch(*ingest_seqs):
        append_input_file(
            tmp_path,
            "scooter_pings",
            (message(n, n, oat_c=1.0, hv_soc_pct=1.0) for n in ingest_seqs),
        )
        alerts = streams.stream_dropout_alerts(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return values(alerts, "signal", "first_ingest_seq", "alert_ingest_seq")

    assert run_batch(1, 2, 3, 4) == []
    assert (
        run_batch(5)
        == run_batch(6, 7, 8, 9, 10, 11)
        == run_batch(12)
        == [("speed_kmh", 1, 5)]
    )
