"""Command-line interface: ``python -m wardcast <command> --input FOLDER --output FOLDER``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardcast.jobs import (
    daily_forecast,
    history,
    hourly_forecast,
    ledger,
    model_reports,
    registry,
    release,
    revenue,
    revenue_models,
    volume_models,
    weather,
)
from wardcast.jobs.extract import FACT_TABLES, Extract, extract_snapshots
from wardcast.plans.catalog import REPORTS
from wardcast.session import build_session
from wardcast.settings import Cutoffs
from wardcast.sources.jdbc import Warehouse
from wardcast.sources.tables import Outputs
from wardcast.streaming import daily_counts, forecast_refresh, merges, segment_revenue

log = logging.getLogger(__name__)

JOBS = (
    history.load_arrivals,
    history.arrivals_overview,
    history.enriched_series,
    weather.weather_parse,
    weather.weather_cache_refresh,
    revenue.revenue_daily_view,
    revenue.segment_daily_panel,
    revenue.revenue_bottom_up,
    volume_models.train_volume_model,
    volume_models.retrain_volume_model,
    volume_models.replay_weekly_retraining,
    revenue_models.train_revenue_models,
    revenue_models.forecast_revenue,
    revenue_models.train_and_forecast_revenue,
    model_reports.volume_model_residuals,
    model_reports.volume_model_test_days,
    model_reports.volume_horizon_backtest,
    model_reports.revenue_model_scorecard,
    registry.register_models,
    release.release_volume_model,
    hourly_forecast.forecast_hourly_arrivals,
    daily_forecast.forecast_arrivals,
    daily_forecast.forecast_arrivals_by_baseline,
    daily_forecast.train_and_forecast_arrivals,
    ledger.ledger_upsert,
    ledger.ledger_reconcile,
    daily_counts.stream_daily_counts,
    segment_revenue.stream_segment_revenue,
    merges.stream_ledger_upsert,
    merges.stream_weather_merge,
    forecast_refresh.stream_forecast_refresh,
    forecast_refresh.stream_model_service,
)

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Each keyword-only parameter of a command's function maps to a CLI option with the same default.
OPTIONS = {
    "today": {**_DATE_OPTION, "help": "the business date"},
    "first_night": {**_DATE_OPTION, "help": "the first extraction date to load"},
    "last_night": {**_DATE_OPTION, "help": "the last extraction date to load"},
    "origins": {**_DATE_OPTION, "nargs": "+", "help": "the days on which to retrain"},
    "first_origin": {
        **_DATE_OPTION,
        "help": "the first morning to replay; by default the day after validation ends",
    },
    "last_origin": {
        **_DATE_OPTION,
        "help": "the last morning to replay; by default yesterday",
    },
    "train": {
        "action": argparse.BooleanOptionalAction,
        "help": "train the version first if it is not saved",
    },
    "models": {"help": "the folder that holds the saved models; by default the output"},
    "version": {"help": "the model version"},
    "previous_version": {"help": "the version to compare with"},
    "max_rounds": {
        "type": int,
        "help": "a limit on boosting rounds other than the model's own",
    },
    "rows": {"type": int, "help": "how many rows to return"},
    "files_per_batch": {
        "type": int,
        "help": "the most landed files to take in one batch",
    },
    "poll_seconds": {
        "type": int,
        "help": "keep running, and look for new files this often",
    },
}


def _add_command(
    subparsers: argparse.Action, function: Callable[..., DataFrame]
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    subparser = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    subparser.set_defaults(function=function)
    subparser.add_argument(
        "--output", required=function not in REPORTS, help="the folder to publish to"
    )
    return subparser


def _keyword_parameters(function: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(function).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardcast", description="Demand and revenue forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in (*JOBS, *REPORTS):
        subparser = _add_command(subparsers, function)
        subparser.add_argument(
            "--input",
            action="append",
            required=True,
            help="a folder of tables; may be repeated",
        )
        for parameter in _keyword_parameters(function):
            name, default = parameter.name, parameter.default
            if name == "cutoffs":
                subparser.add_argument(
                    "--train-end",
                    **_DATE_OPTION,
                    default=default.train_end,
                    help="the last training day",
                )
                subparser.add_argument(
                    "--validation-end",
                    **_DATE_OPTION,
                    default=default.validation_end,
                    help="the last validation day",
                )
            else:
                option_kwargs = (
                    {"required": True}
                    if default is parameter.empty
                    else {"default": default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **option_kwargs, **OPTIONS[name]
                )

    extract_parser = _add_command(subparsers, extract_snapshots)
    extract_parser.add_argument("--url", required=True, help="the warehouse's JDBC URL")
    extract_parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="a JSON file of JDBC options, such as user and password",
    )
    extract_parser.add_argument(
        "--slices",
        type=int,
        default=Warehouse.slices,
        help="connections to use at a time",
    )
    for option, fields in (
        ("--table", ("NAME", "SLICE_BY")),
        ("--query", ("NAME", "SLICE_BY", "SQL")),
    ):
        help_text = "what to land in place of the two fact tables; may be repeated"
        extract_parser.add_argument(
            option,
            nargs=len(fields),
            metavar=fields,
            action="append",
            default=[],
            help=help_text,
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the parsed command and return its result. Reports are published only if an output folder is given."""
    function = args.function
    if function is extract_snapshots:
        jdbc_options = (
            json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
        )
        extracts = [
            Extract(*fields) for fields in (*args.table, *args.query)
        ] or FACT_TABLES
        return function(
            spark, Warehouse(args.url, args.slices, jdbc_options), args.output, extracts
        )
    arg_values = vars(args)
    if "train_end" in arg_values:
        arg_values = {
            **arg_values,
            "cutoffs": Cutoffs(args.train_end, args.validation_end),
        }
    kwargs = {
        parameter.name: arg_values[parameter.name]
        for parameter in _keyword_parameters(function)
    }
    if function in JOBS:
        return function(spark, args.input, args.output, **kwargs)
    report_df = function(spark, args.input, **kwargs)
    return (
        Outputs(spark, args.output).publish(function.__name__, report_df)
        if args.output
        else report_df
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print the first rows of its result. Return exit status 1 on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardcast").setLevel(logging.INFO)
    try:
        run(build_session(), args).show(truncate=30)
    except Exception:
        log.exception("%s failed", args.function.__name__)
        return 1
    return 0
