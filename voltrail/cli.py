"""Build and maintain a telemetry warehouse on Spark."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from voltrail.operators.sessions import DEFAULT_GAP_MS
from voltrail.plans import layers, refresh, scooter_layers, tables
from voltrail.plans.summary import show_summaries
from voltrail.sources.logs import logs_from_text
from voltrail.sources.rules import default_rules, read_rules
from voltrail.sources.sheets import conform_sheets, read_sheet
from voltrail.sources.warehouse import IncompleteTableError, Warehouse
from voltrail.streaming.landing import land_files
from voltrail.streaming.sinks import run_available_now
from voltrail.streaming.sources import read_log_stream


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The cluster and Spark configuration come from `spark-submit`."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _run and args.layer in ("all", "bronze") and not args.logs:
        parser.error("the bronze layer needs --logs")
    try:
        args.command(SparkSession.builder.appName("voltrail").getOrCreate(), args)
    except (IncompleteTableError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    written_tables: list[str] = []
    warehouse = Warehouse(spark, args.warehouse, after_write=written_tables.append)
    vehicles = conform_sheets(*(read_sheet(spark, path) for path in args.sheets))
    inputs = layers.PipelineInputs(
        vehicles, _load_rules(spark, args), partial(logs_from_text, spark, args.logs)
    )
    options = {
        "first_files": args.first_files,
        "by_title": not args.by_position,
        "gap_ms": args.gap_ms,
    }
    layers.run(warehouse, inputs, args.layer, **options)
    show_summaries(warehouse, lambda table: table in written_tables)


def _run_scooters(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = {
        tables.MESSAGES: spark.read.parquet(args.messages),
        tables.BOOKINGS: spark.read.parquet(args.bookings),
    }
    scooter_layers.run(
        Warehouse(spark, args.warehouse, external=inputs),
        _load_rules(spark, args),
        args.layer,
    )


def _load_rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_rules(spark, args.rules) if args.rules else default_rules(spark)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    delivery = spark.read.parquet(args.delivery)
    refresh.apply_delivery(warehouse, delivery, args.number)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    for table in tables.PATCHABLE:
        warehouse.compact(table)


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    writer = land_files(
        read_log_stream(spark, args.logs),
        Warehouse(spark, args.warehouse),
        args.by_title,
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _run_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    show_summaries(warehouse, warehouse.has)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_views(tables.QUERYABLE)
    if warehouse.has(tables.BRONZE):
        layers.read_landed(warehouse).createOrReplaceTempView(tables.BRONZE)
    _write_or_show(spark.sql(args.statement), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(args.query(spark, args.data), args)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"voltrail.queries.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"voltrail.queries has no {name}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--out",
        help="a new folder for the whole result as Parquet; else its first rows are shown",
    )

    run_parser = add_command(
        "run",
        _run,
        "build all layers, or one from the stored tables before it",
        warehouse_options,
    )
    run_parser.add_argument(
        "--sheets",
        nargs="+",
        required=True,
        help="the vehicle sheets, as CSV or Parquet",
    )
    run_parser.add_argument(
        "--logs", help="a folder or glob under which the weekly files lie"
    )
    run_parser.add_argument(
        "--rules", help="range rules as CSV or Parquet, instead of the built-in ones"
    )
    run_parser.add_argument("--layer", choices=("all", *layers.LAYERS), default="all")
    run_parser.add_argument(
        "--first-files",
        type=int,
        metavar="N",
        help="load only the first N weekly files, as a trial",
    )
    run_parser.add_argument(
        "--by-position",
        action="store_true",
        help="take cells in the usual order, whatever their titles",
    )
    run_parser.add_argument(
        "--gap-ms",
        type=int,
        default=DEFAULT_GAP_MS,
        help="a longer pause starts a new session",
    )

    scooters_parser = add_command(
        "scooters",
        _run_scooters,
        "build all scooter layers, or one from the tables before it",
        warehouse_options,
    )
    scooters_parser.add_argument(
        "--messages", required=True, help="the scooter messages, as Parquet"
    )
    scooters_parser.add_argument(
        "--bookings", required=True, help="the app's bookings, as Parquet"
    )
    scooters_parser.add_argument(
        "--rules", help="range rules as CSV or Parquet, instead of the built-in ones"
    )
    scooters_parser.add_argument(
        "--layer", choices=("all", *scooter_layers.LAYERS), default="all"
    )

    refresh_parser = add_command(
        "refresh",
        _run_refresh,
        "carry a late delivery through all layers after bronze",
        warehouse_options,
    )
    refresh_parser.add_argument(
        "--delivery", required=True, help="the late pings, as Parquet"
    )
    refresh_parser.add_argument(
        "--number",
        type=int,
        required=True,
        help="higher for each new delivery, the same for a retry",
    )

    add_command(
        "compact",
        _run_compact,
        "fold the patches of earlier refreshes into their tables",
        warehouse_options,
    )

    watch_parser = add_command(
        "watch",
        _run_watch,
        "land the weekly files that have appeared since the last call",
        warehouse_options,
    )
    watch_parser.add_argument(
        "--logs", required=True, help="the folder under which the weekly files appear"
    )
    watch_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, such as '10 minutes'",
    )
    watch_parser.add_argument(
        "--by-title",
        action="store_true",
        help="take each cell by its title, as run does",
    )

    add_command(
        "summary",
        _run_summary,
        "show the headline figures of the stored tables",
        warehouse_options,
    )

    sql_parser = add_command(
        "sql",
        _run_sql,
        "run Spark SQL over the stored tables",
        warehouse_options,
        output_options,
    )
    sql_parser.add_argument("statement")

    query_parser = add_command(
        "query",
        _run_query,
        "run a ready-made query over a folder of input tables",
        output_options,
    )
    query_parser.add_argument(
        "query",
        type=_find_query,
        help="its module and name, such as energy.efficiency_by_temp",
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    return parser
