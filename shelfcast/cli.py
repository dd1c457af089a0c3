"""Forecast daily product demand from invoice lines."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.signals import StockoutRule
from shelfcast.jobs.features import build_sales_history
from shelfcast.jobs.forecast import run_forecast
from shelfcast.jobs.horizons import publish_next_day
from shelfcast.jobs.ingest import ingest_exports
from shelfcast.models.forecaster import Forecaster
from shelfcast.models.settings import PRESETS
from shelfcast.models.stages import EmptyStageError
from shelfcast.options import RunOptions
from shelfcast.plans.catalog import QUERIES
from shelfcast.session import get_session
from shelfcast.sources.exports import read_exports
from shelfcast.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command line by default) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        options.command(options)
    except EmptyStageError as error:
        sys.exit(
            f"Cannot train: {error}. Training needs at least three months of sales, with both "
            "small and large daily volumes."
        )


def _print_table(df: DataFrame) -> None:
    """Print the first rows, sorted by all columns, with doubles rounded for readability."""
    rounded = {
        name: F.round(name, 4) for name, data_type in df.dtypes if data_type == "double"
    }
    df.orderBy(*df.columns).withColumns(rounded).show(truncate=False)


def _resolve_run_options(
    defaults: RunOptions, options: argparse.Namespace
) -> RunOptions:
    """Return ``defaults`` with command-line overrides applied."""
    overrides = {
        field.name: getattr(options, field.name, None) for field in fields(defaults)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _run_pipeline(options: argparse.Namespace) -> None:
    """Load exports, train a forecaster and report on its last 30 days."""
    rule = StockoutRule(max_streak=options.oos_max_streak)
    run_options = _resolve_run_options(
        RunOptions(stockout_rule=rule, settings=PRESETS[options.preset]), options
    )
    run = run_forecast(get_session(), options.exports, options.output, run_options)
    for name, df in run.evaluation.items():
        print(name)
        _print_table(df.drop("run_id"))


def _ingest(options: argparse.Namespace) -> None:
    """Load exports into a clean table and a quarantine."""
    exports = read_exports(get_session(), options.exports)
    ingest_exports(
        exports, options.output, _resolve_run_options(RunOptions(), options).day_first
    )


def _forecast_next_day(options: argparse.Namespace) -> None:
    """Publish the next day's forecasts with a saved forecaster, by default under its options."""
    forecaster = Forecaster.load(get_session(), options.bundle)
    run_options = _resolve_run_options(forecaster.options, options)
    exports = read_exports(get_session(), options.exports)
    ingested = ingest_exports(exports, options.output, run_options.day_first)
    _print_table(
        publish_next_day(
            build_sales_history(ingested.lines, run_options), forecaster, options.output
        )
    )


def _run_query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = QUERIES[options.query](get_session(), options.data_dir)
    if options.output:
        result = write_table(result, options.output, options.query)
    _print_table(result)


def _list_queries(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    ingest_parent = argparse.ArgumentParser(add_help=False)
    ingest_parent.add_argument(
        "exports", help="a CSV file, or a folder or .parquet table of them"
    )
    ingest_parent.add_argument("output", help="the folder to write into")
    for flag, example_date in (
        ("--day-first", "3 February"),
        ("--month-first", "2 March"),
    ):
        ingest_parent.add_argument(
            flag,
            dest="day_first",
            action="store_const",
            const=flag == "--day-first",
            help=f"read 3/2/2021 as {example_date}",
        )
    forecast_parent = argparse.ArgumentParser(add_help=False, parents=[ingest_parent])
    forecast_parent.add_argument(
        "--min-sale-days", type=int, help="sale days that a SKU needs"
    )
    forecast_parent.add_argument(
        "--cap-quantile", type=float, help="where bulk orders are capped"
    )

    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run_pipeline, forecast_parent)
    run_parser.add_argument(
        "--name", dest="run_name", help="a label for the run record"
    )
    run_parser.add_argument(
        "--preset", choices=PRESETS, default="standard", help="the tree budgets"
    )
    run_parser.add_argument(
        "--low-threshold", type=float, help="the most units of a low-volume day"
    )
    run_parser.add_argument(
        "--oos-max-streak",
        type=int,
        default=StockoutRule.max_streak,
        help="the longest gap in sales that may be a stockout",
    )
    run_parser.add_argument(
        "--identity-from-training",
        action="store_true",
        help="keep validation and test days out of the SKUs' volume statistics",
    )
    add_command("ingest", _ingest, ingest_parent)
    tomorrow_parser = add_command("tomorrow", _forecast_next_day, forecast_parent)
    tomorrow_parser.add_argument(
        "--bundle", required=True, help="the folder of a saved forecaster"
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="a name from 'list'"
    )
    query_parser.add_argument("data_dir", help="the folder with the input tables")
    query_parser.add_argument(
        "--output", help="a folder to write the whole result into"
    )
    add_command("list", _list_queries)
    return parser
