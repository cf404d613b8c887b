"""A small synthetic fleet dataset with a high rate of telemetry data quality issues of every kind.

The data is skewed: one trip and one scooter each account for a third of their table,
and one ping and one message are duplicated 100 times.
"""

from functools import cache
from random import Random

from tests.support import WEEK_1, WEEK_2, WEEK_9, at
from voltrail.schema import LOG_COLUMNS, SCOOTER_SIGNALS, SIGNALS

FILES = (
    WEEK_1,
    WEEK_2,
    "FLT_230116_week.csv",
    "FLT_230230_week.csv",
    WEEK_9,
    "späť_week.csv",
)
HEADER = ",".join(LOG_COLUMNS)

_PAUSES_MS = (5_000,) * 40 + (4_321, 9_999, 30_000, 30_001, 400_000)
# Deliberately malformed CSV values.
_EDGE_CASE_CELLS = (
    "",
    " ",
    "ERR",
    "12f",
    '"7"',
    " 8 ",
    "1e2",
    "12.5",
    "-0.5",
    "1.2.3",
    "nan",
    "１２",
    "9" * 25,
    "1e999",
    "0x1F",
)


@cache
def tables() -> dict[str, list]:
    rng = Random(7)
    pings, dropped_pings = _generate_pings(rng)
    messages, bookings = _generate_scooter_data(rng)
    return {
        "pings": _add_sequence_numbers(pings, "load_seq"),
        "resent_pings": _add_sequence_numbers(
            _generate_delivery(rng, pings, dropped_pings), "load_seq"
        ),
        "log_lines": _generate_log_lines(rng, pings),
        "fuel_vehicles": [
            (5, "ICE", "Car", None, 3000.0),
            (5, "HEV", "Car", None, 3500.0),
            (6, "ice", None, "AUTO", None),
            (2, "EV", "Van", None, 4000.0),
            (None, "HEV", "Car", None, 2500.0),
            (90, None, None, None, None),
        ],
        "plugin_vehicles": [
            (1, "EV", "Car", "FWD", 3500.0),
            (1, "EV", "Car", "FWD", 3500.0),
            (2, "PHEV", "Van", None, 4500.0),
            (3, "PHEV", "Car", None, None),
            (4, "EV ", "Car", None, 3000.0),
            (None, "EV", None, None, None),
        ],
        "range_rules": [
            ("speed_kmh", 0.0, 200.0, None),
            ("rpm", 0.0, 8000.0, "engine"),
            ("hv_soc_pct", 0.0, 100.0, None),
            ("motor_temp_c", -45.0, 140.5, None),
            ("ts_ms", 0.0, 600_000.5, None),
            ("SPEED_KMH", 0.0, 1.0, "another spelling"),
            ("no such `column`", 0.0, 1.0, None),
        ],
        "scooter_pings": _add_sequence_numbers(
            sorted(messages, key=lambda row: row["received_at"]), "ingest_seq"
        ),
        "app_rides": bookings,
    }


def _add_sequence_numbers(rows: list[dict], column: str) -> list[dict]:
    return [{**row, column: 3 * n + 1} for n, row in enumerate(rows)]


def _generate_readings(rng: Random, count: int, signals: tuple[str, ...]) -> list[dict]:
    """Generate readings for a drive to one of two adjacent destinations, with outliers and runs of nulls."""
    ambient_temp_c = rng.uniform(-12, 38)
    destination_lat = 48 + rng.randrange(2) / 1024
    rows = [
        {signal: round(rng.uniform(0, 90), 1) for signal in signals}
        | {
            "lat": destination_lat - (count - n) * 0.0007,
            "lon": -62.5 + rng.random() / 5000,
            "speed_kmh": rng.choice((0.0, 3.0, 47.3, 51.9, 200.0)),
            "oat_c": round(ambient_temp_c + rng.random(), 2),
            "hv_current_a": round(rng.uniform(-40, 10), 2),
            "hv_soc_pct": round(95 - n * min(0.613, 80 / count), 3),
            "hv_voltage_v": round(rng.uniform(330, 390), 1),
        }
        for n in range(count)
    ]
    if rng.random() < 0.15:
        rng.choice(rows).update(lat=0.0, lon=0.0)
    for signal in signals:
        rng.choice(rows)[signal] = rng.choice((None, None, None, -999.0, 9999.0))
        gap_start = rng.randrange(count)
        gap_length = rng.choice((0, 0, 1, 2, 5, 6, 21))
        for row in (
            rows
            if rng.random() < 0.05 and count < 100
            else rows[gap_start : gap_start + gap_length]
        ):
            row[signal] = None
    return rows


def _generate_trip(
    rng: Random, veh_id: int | None, trip: int | None, count: int, pauses_ms=_PAUSES_MS
) -> list[dict]:
    source_file = rng.choice(FILES)
    ts_ms = 0
    rows = _generate_readings(rng, count, SIGNALS)
    for row in rows:
        day_num = (trip or 0) * 29 + ts_ms / 864e5 if rng.random() < 0.97 else None
        row.update(
            source_file=source_file,
            day_num=day_num,
            veh_id=veh_id,
            trip=trip,
            ts_ms=ts_ms,
        )
        ts_ms += rng.choice(pauses_ms)
    return rows


def _generate_pings(rng: Random) -> tuple[list[dict], list[dict]]:
    """Return the delivered pings in load order and the pings dropped in transit."""
    sent = _generate_trip(rng, 1, 99, 450, pauses_ms=(2_000, 2_500)) + _generate_trip(
        rng, 1, 98, 1_200
    )
    for veh_id in (1, 2, 3, 4, 5, 7, None):
        for trip in (None, *range(10 if veh_id in (1, 2, 3) else 3)):
            sent += _generate_trip(
                rng, veh_id, trip, rng.choice((1, 2, 25, 30, 40, 60))
            )
    on_time = []
    late = [dict(sent[3], speed_kmh=float(n)) for n in range(100)]
    dropped = []
    for row in sent:
        draw = rng.random()
        (dropped if draw < 0.02 else late if draw < 0.04 else on_time).append(row)
        if draw > 0.97:
            late.append({**row, "source_file": rng.choice(FILES), "rpm": None})
        elif draw > 0.965:
            late.append(
                {
                    **row,
                    "source_file": rng.choice(FILES),
                    "ts_ms": rng.choice((None, row["ts_ms"] + 1)),
                }
            )
    return on_time + late, dropped


def _generate_delivery(
    rng: Random, pings: list[dict], dropped_pings: list[dict]
) -> list[dict]:
    duplicates = [
        {**row, "speed_kmh": None} for row in rng.sample(pings, 12) for _ in range(2)
    ]
    rows = (
        dropped_pings[::2]
        + duplicates
        + _generate_trip(rng, 3, 50, 40)
        + [{**pings[0], "source_file": "FLT_240101_week.csv"}]
    )
    rows += [{**pings[0], "veh_id": None, "trip": None, "ts_ms": None}]
    rng.shuffle(rows)
    return [row for row in rows if row["source_file"] != WEEK_2]


def _generate_log_lines(rng: Random, pings: list[dict]) -> list[tuple]:
    lines_by_path = {
        "in/a/EMPTY_week.csv": [HEADER],
        f"in/a/{WEEK_1}.tmp": [HEADER, ",".join("1" * 22)],
    }
    for row in pings:
        cells = [
            "NaN" if row[column] is None else str(row[column]) for column in LOG_COLUMNS
        ]
        if rng.random() < 0.1:
            cells[rng.randrange(len(cells))] = rng.choice(_EDGE_CASE_CELLS)
        line = ",".join(cells)
        if rng.random() < 0.03:
            line = rng.choice(
                (
                    "",
                    "  ",
                    line[:30],
                    line + line,
                    line.replace(",", ";"),
                    line + ",",
                    HEADER,
                )
            )
        lines_by_path.setdefault(
            f"in/{'ab'[(row['trip'] or 0) % 2]}/{row['source_file']}", [HEADER]
        ).append(line)
    return [
        (path, line_no, line)
        for path, lines in lines_by_path.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_scooter_data(rng: Random) -> tuple[list[dict], list[tuple]]:
    messages = []
    bookings = [
        (0, 2, 1, at(-9e8), at(3_000)),
        (1, 77, 1, at(0), at(60)),
        (2, 3, None, at(5), at(5)),
    ]
    for scooter_id, n_rides in ((1, 16), (2, 8), (3, 8), (4, 8), (5, 8)):
        elapsed_s = 0.0
        for _ in range(n_rides):
            start_s = elapsed_s
            firmware = rng.choice(("1.0", "1.1", None))
            region_name = rng.choice(("North", "north", None))
            for row in _generate_readings(
                rng, rng.choice((1, 30, 45)), SCOOTER_SIGNALS
            ):
                elapsed_s += rng.choice(_PAUSES_MS) / 1000
                row.update(
                    scooter_id=scooter_id, firmware=firmware, region_name=region_name
                )
                for copy_index in range(
                    100 if not messages else rng.choice((1,) * 20 + (2,))
                ):
                    delay_s = rng.choice(
                        (0.5, 1.25, 9) * 10 + (-2, 600, 601, 3_600, 3_600.001, 200_000)
                    )
                    event_time = at(elapsed_s) if rng.random() < 0.98 else None
                    overrides = {"speed_kmh": 12.5} if copy_index else {}
                    messages.append(
                        {
                            **row,
                            **overrides,
                            "event_time": event_time,
                            "received_at": at(elapsed_s + delay_s),
                        }
                    )
            for _ in range(rng.choice((0, 1, 1, 1, 2))):
                end_time = rng.choice(
                    (
                        at(elapsed_s),
                        at(elapsed_s + 2),
                        at(elapsed_s + 2),
                        at(elapsed_s + 5_000),
                        at(start_s - 9),
                        None,
                    )
                )
                bookings.append(
                    (
                        len(bookings),
                        scooter_id,
                        rng.choice((1, 2, 3, None)),
                        at(start_s + 4),
                        end_time,
                    )
                )
            elapsed_s += rng.choice((10, 100, 4_000, 90_000, 9_000_000))
    return messages, bookings + bookings[::5]
