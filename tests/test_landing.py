"""Tests for log ingestion. The log lines are synthetic, and many are deliberately malformed."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from tests.support import WEEK_1, WEEK_2, configured, create_df, values
from voltrail.operators import landing
from voltrail.schema import LOG_HEADER, LOG_LINE_SCHEMA, LOG_COLUMNS
from voltrail.sources.logs import logs_from_table, logs_from_text

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def line(**cells):
    return ",".join(cells.get(name, "NaN") for name in LOG_COLUMNS)


def log(spark, *lines):
    numbered_lines = enumerate(["header", *lines], start=1)
    return create_df(
        spark,
        LOG_LINE_SCHEMA,
        ((f"in/{WEEK_1}", line_no, text) for line_no, text in numbered_lines),
    )


def parse_double(cell):
    return (
        float(cell)
        if NUMBER_PATTERN.fullmatch(cell.strip(" ")) and math.isfinite(float(cell))
        else None
    )


def parse_bigint(cell):
    if not parse_double(cell):
        return None if parse_double(cell) is None else 0
    rounded = int(Decimal(cell).to_integral_value(ROUND_HALF_UP))
    return rounded if -(2**63) <= rounded < 2**63 else None


def test_cell_parsing_matches_python_reference(spark):
    cells = [
        "7.",
        ".5",
        "+2E1",
        " 8 ",
        "\t8",
        "1.5f",
        "1d",
        "0x1p3",
        "NaN",
        "-NaN",
        "Inf",
        "Infinity",
        "",
        " ",
        '"3"',
    ]
    cells += [
        "12.5",
        "-12.5",
        "0.49999999999999999999",
        "1e3",
        "1e999",
        "1e-999",
        "0e99999999999",
        "1_000",
        "#1",
        "١",
    ]
    cells += [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        f"{2**63 - 2}.5",
        f"{2**63 - 1}.5",
        "9" * 400,
        "\x00",
        "−1",
    ]
    rng = Random(0)
    cells += [
        "".join(rng.choices("0011559..++--eE Naf", k=rng.randint(1, 6)))
        for _ in range(3_000)
    ]
    lines_df = log(
        spark,
        *(line(day_num=cell, veh_id=cell, lat="1", ltft_b2=cell) for cell in cells),
    )
    landed_rows = values(
        landing.land(lines_df), "line_no", "day_num", "veh_id", "lat", "ltft_b2"
    )
    for cell, (_, *parsed) in zip(cells, landed_rows, strict=True):
        assert parsed == [
            parse_double(cell),
            parse_bigint(cell),
            1.0,
            parse_double(cell),
        ], repr(cell)


def test_each_line_is_either_landed_or_quarantined(spark):
    short_line = line().removesuffix(",NaN")
    lines_df = log(
        spark,
        line(trip="1") + ",9" * 30_000,
        short_line,
        "",
        "  ",
        "\t",
        ",".join(LOG_COLUMNS),
        "," * 21,
    )
    assert values(landing.land(lines_df), "line_no", "source_file", "trip") == [
        (2, WEEK_1, 1),
        (7, WEEK_1, None),
        (8, WEEK_1, None),
    ]
    assert values(
        landing.quarantine_malformed_lines(lines_df),
        "line_no",
        "n_cells",
        "reason",
        "line",
    ) == [
        (3, 21, "too_few_cells", short_line),
        (4, 1, "blank", ""),
        (5, 1, "blank", "  "),
        (6, 1, "too_few_cells", "\t"),
    ]


def test_quotes_do_not_escape_delimiters(spark):
    assert values(
        landing.land(log(spark, line(day_num='"1', veh_id='2"', trip="3"))),
        "veh_id",
        "trip",
    ) == [(None, 3)]


def test_header_check_detects_swapped_or_missing_columns(spark):
    headers = {
        "marked": ("\ufeff" + LOG_HEADER[0], *LOG_HEADER[1:], "Extra"),
        "short": LOG_HEADER[:-1],
        "swapped": (LOG_HEADER[0], LOG_HEADER[2], LOG_HEADER[1], *LOG_HEADER[3:]),
        "usual": LOG_HEADER,
    }
    lines_df = create_df(
        spark,
        LOG_LINE_SCHEMA,
        ((path, 1, ",".join(header)) for path, header in headers.items()),
    )
    assert values(landing.check_headers(lines_df)) == [
        ("marked", 0, None, None, True),
        ("short", 1, "ltft_b2", None, True),
        ("swapped", 2, "veh_id", "Trip", True),
        ("usual", 0, None, None, False),
    ]


def test_columns_are_mapped_by_first_exact_header_match(spark):
    header = ["Trip", "vehid", "Trip", *LOG_HEADER[3:], "DayNum"]
    rows = [
        ",".join(header),
        ",".join(map(str, range(23))),
        ",".join(map(str, range(22))),
        "cut,short",
    ]
    files = {"moved": rows, "usual": [",".join(LOG_HEADER), line(trip="7")]}
    numbered_lines = (
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    )
    landed_df = landing.land_all_lines(
        landing.by_title(create_df(spark, LOG_LINE_SCHEMA, numbered_lines))
    )
    assert values(
        landing.select_landed_pings(landed_df), "trip", "day_num", "veh_id", "lat"
    ) == [
        (0, 22.0, None, 4.0),
        (0, None, None, 4.0),
        (7, None, None, None),
    ]
    assert values(landing.quarantine_malformed_lines(landed_df), "line_no", "line") == [
        (4, "cut,short")
    ]


def test_cast_failures_are_counted_separately_from_missing_values(spark):
    lines_df = log(
        spark,
        *(line(veh_id=cell) for cell in ("1", " NaN ", "", "nan", "9" * 20, "ERR")),
    )
    counts_df = landing.count_cast_failures(lines_df).filter("column_name = 'veh_id'")
    assert values(counts_df, "n_cells", "n_missing", "n_failed", "n_parsed") == [
        (6, 2, 3, 1)
    ]


def test_landing_report_counts_null_keys_as_values(spark):
    lines_df = log(spark, line(), line(), line(veh_id="1"), line(trip="1"), "")
    assert values(
        landing.build_landing_report(
            landing.land(lines_df), landing.quarantine_malformed_lines(lines_df)
        )
    ) == [(4, 1, 1, 1)]


def test_load_order_sorts_by_path_bytes_then_line_number(spark):
    line_keys = [
        ("Z/a_week.csv", 9),
        ("a/a_week.csv", 2),
        ("a/a_week.csv", 10),
        ("a_/a_week.csv", 2),
        ("é/_week.csv", 3),
    ]
    logs = logs_from_table(
        create_df(
            spark, LOG_LINE_SCHEMA, ((*key, line()) for key in reversed(line_keys))
        )
    )
    ordered_df = landing.with_load_order(landing.land(logs.lines), logs.files)
    assert [
        row[1:] for row in values(ordered_df, "load_seq", "file_path", "line_no")
    ] == line_keys


@pytest.fixture
def text_files(tmp_path):
    contents = {
        f"b/{WEEK_1}": [f"line {n}" if n % 7 else "" for n in range(1, 900)],
        f"a/deep folder/{WEEK_2}": ["header", "é,ü"],
        f"a/{WEEK_1}": ["header"],
    }
    for name, lines in {**contents, f"a/{WEEK_2}.tmp": ["unfinished"]}.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            ("\r\n" if "deep" in name else "\n").join(lines).encode()
        )
    return {
        (tmp_path / name).as_uri().replace("///", "/"): lines
        for name, lines in contents.items()
    }


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, text_files):
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        logs = logs_from_text(spark, str(tmp_path))
        assert values(logs.lines) == sorted(
            (path, line_no, text)
            for path, lines in text_files.items()
            for line_no, text in enumerate(lines, start=1)
        )
    assert values(logs.files) == sorted(
        (path, len(lines)) for path, lines in text_files.items()
    )


def test_text_files_are_read_once_and_spark_conf_is_unchanged(
    spark, tmp_path, text_files
):
    original_conf = spark.conf.getAll
    logs = logs_from_text(spark, str(tmp_path))
    (tmp_path / "a" / WEEK_1).write_text("written\nanew\n")
    assert (
        logs.lines.count() == sum(map(len, text_files.values()))
        and spark.conf.getAll == original_conf
    )


@pytest.mark.parametrize("count", [2, 9])
def test_file_limit_selects_first_files_in_path_order(
    spark, tmp_path, text_files, count
):
    assert (
        values(logs_from_text(spark, f"{tmp_path}/*", count).files, "file_path")
        == sorted(text_files)[:count]
    )


def test_directory_without_weekly_files_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        logs_from_text(spark, str(tmp_path))


def test_file_limit_must_be_at_least_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        logs_from_table(log(spark), first_files=0)
