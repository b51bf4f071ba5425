"""Command-line interface with one subcommand per job, all sharing one warehouse directory."""

from __future__ import annotations

import argparse
import json
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from roadstead import schemas
from roadstead.errors import MissingDatasetError, ValidationError
from roadstead.plans import bronze, datasets, experiments, gold, reporting, training
from roadstead.plans.backtest import walk_forward
from roadstead.plans.end_to_end import ForecastRun, deliver_to_gold
from roadstead.plans.remaining_wait import train_remaining_wait
from roadstead.reports.quality import bronze_validation
from roadstead.runtime import start_session
from roadstead.settings import DEFAULTS, Settings
from roadstead.sources import daily_files
from roadstead.sources.delivery import Delivery
from roadstead.sources.tables import Table
from roadstead.sources.warehouse import Warehouse
from roadstead.sources.weather import read_responses
from roadstead.streaming import live_tables
from roadstead.streaming.arrival_forecasts import ArrivalForecasts, train_live_model
from roadstead.streaming.csv_ingest import CsvIngest

log = logging.getLogger(__name__)

STREAM_JOBS = {
    job.name: job
    for job in (
        CsvIngest,
        live_tables.HourlyPortState,
        live_tables.VisitDelays,
        live_tables.ShipState,
        live_tables.WeatherEnrichment,
        ArrivalForecasts,
    )
}


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number above 0")
    return int(text)


ARGUMENTS: dict[str, dict[str, Any]] = {
    "landing": {"help": "folder of daily CSV files, plain or compressed"},
    "feed": {"help": "Parquet table of typed ship reports"},
    "weather": {"help": "folder of saved weather responses"},
    "marine": {"help": "folder of saved wave responses"},
    "first": {"type": date.fromisoformat, "help": "first day, as YYYY-MM-DD"},
    "last": {
        "type": date.fromisoformat,
        "nargs": "?",
        "help": "last day (default: the first)",
    },
    "batch": {"help": "name of a batch, such as 2024H1"},
    "target": {"help": "new folder to write to"},
    "report": {"choices": list(reporting.REPORTS)},
    "job": {"choices": list(STREAM_JOBS)},
    "source": {"help": "folder to watch"},
    "run_name": {"help": "give the same name again to continue a stopped run"},
    "--days-per-step": {"type": _positive_int, "default": bronze.DAYS_PER_STEP},
    "--single-file": {"action": "store_true"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
}


@dataclass(frozen=True)
class CommandContext:
    """The warehouse, settings and parsed arguments passed to a command handler."""

    warehouse: Warehouse
    settings: Settings
    args: argparse.Namespace

    def days(self) -> list[date]:
        """Return the dates in the requested range."""
        return bronze.days_between(self.args.first, self.args.last or self.args.first)

    def landing(self) -> daily_files.LandingZone:
        """Return the landing zone for daily files."""
        return daily_files.LandingZone(self.warehouse.spark, self.args.landing)

    def delivery(self) -> Delivery:
        """Return the landed files for the requested dates as a ``Delivery``."""
        return Delivery.landed(self.landing(), self.days())

    def feed(self) -> DataFrame:
        """Read the typed report feed."""
        return Table(self.warehouse.spark, self.args.feed, schemas.FEED).read()

    def responses(self) -> list[DataFrame]:
        """Read the saved weather and marine responses, in that order."""
        paths = self.args.weather, self.args.marine
        return [read_responses(self.warehouse.spark, path) for path in paths]

    def visit_features(self) -> DataFrame:
        """Read the visit feature table for the configured mode."""
        return self.warehouse.visit_features(self.settings.features.mode).read()


Handler = Callable[[CommandContext], DataFrame | None]
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(name: str, *arg_names: str) -> Callable[[Handler], Handler]:
    """Register a subcommand with its ``ARGUMENTS``. Any DataFrame it returns is printed."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = (handler, arg_names)
        return handler

    return register


@command("ingest", "landing", "first", "last")
def _ingest(ctx: CommandContext) -> DataFrame:
    """Load a date or date range into bronze, overwriting existing data for those dates."""
    return bronze.load_days(ctx.warehouse, ctx.landing(), ctx.days(), ctx.settings)


@command("backfill", "landing", "first", "last", "--days-per-step")
def _backfill(ctx: CommandContext) -> DataFrame:
    """Backfill a date range in order, skipping dates completed by an earlier run."""
    landing = ctx.landing()
    days_per_step = ctx.args.days_per_step
    return bronze.backfill(
        ctx.warehouse, landing, ctx.days(), ctx.settings, days_per_step
    )


@command("reload", "landing", "first", "last")
def _reload(ctx: CommandContext) -> DataFrame:
    """Overwrite dates from redelivered files and show a summary of the changes."""
    summary_df = bronze.replace_days(ctx.warehouse, ctx.delivery(), ctx.settings)
    return summary_df.filter("reloaded")


@command("upsert", "landing", "first", "last")
def _upsert(ctx: CommandContext) -> DataFrame:
    """Upsert corrected files into bronze, keyed by ship and timestamp."""
    merged_df = bronze.upsert_delivery(ctx.warehouse, ctx.delivery(), ctx.settings)
    return merged_df.groupBy("change").count()


@command("refresh", "landing", "first", "last")
def _refresh(ctx: CommandContext) -> None:
    """Upsert new and corrected files into bronze and refresh gold."""
    deliver_to_gold(ctx.warehouse, ctx.landing(), ctx.days(), ctx.settings)


@command("quarantine", "landing", "first", "last")
def _quarantine(ctx: CommandContext) -> DataFrame:
    """Quarantine rejected lines for the given dates, along with lines from undated files."""
    lines_df = daily_files.with_line_numbers(
        ctx.landing().lines(ctx.days(), undated=True)
    )
    return bronze.quarantine(ctx.warehouse, Delivery.of(lines_df), ctx.settings)


@command("load-feed", "feed")
def _load_feed(ctx: CommandContext) -> DataFrame:
    """Overwrite bronze with the pings from a typed report feed."""
    bronze.load_feed(ctx.warehouse, ctx.feed(), ctx.settings)
    return bronze_validation(ctx.warehouse.bronze.read())


@command("gold")
def _gold(ctx: CommandContext) -> None:
    """Rebuild gold from all of bronze."""
    gold.build_gold(ctx.warehouse, ctx.settings)


@command("batch-gold", "batch")
def _batch_gold(ctx: CommandContext) -> None:
    """Rebuild gold for a single batch in isolation."""
    gold.build_batch_gold(ctx.warehouse, [ctx.args.batch], ctx.settings)


@command("export", "batch", "target", "--single-file")
def _export(ctx: CommandContext) -> None:
    """Export one batch of gold data to a new directory."""
    gold.export_batch(
        ctx.warehouse, ctx.args.batch, ctx.args.target, ctx.args.single_file
    )


@command("visits")
def _visits(ctx: CommandContext) -> None:
    """Update the visit table from the batches in bronze."""
    gold.update_visits(ctx.warehouse, ctx.settings)


@command("weather", "weather", "marine")
def _weather(ctx: CommandContext) -> None:
    """Rebuild the hourly weather table from saved responses."""
    datasets.build_weather(ctx.warehouse, *ctx.responses(), ctx.settings)


@command("merge")
def _merge(ctx: CommandContext) -> None:
    """Rebuild the merged dataset from gold and weather."""
    datasets.build_merged(ctx.warehouse)


@command("verify")
def _verify(ctx: CommandContext) -> DataFrame:
    """Summarize the merged dataset."""
    return datasets.verify_merged(ctx.warehouse, ctx.settings)


@command("clean")
def _clean(ctx: CommandContext) -> None:
    """Rebuild the clean dataset from the merged dataset."""
    datasets.build_clean(ctx.warehouse, ctx.settings)


@command("join-batches")
def _join_batches(ctx: CommandContext) -> None:
    """Rebuild the gold, merged and clean datasets from separately built batches and weather."""
    datasets.build_clean_from_batches(ctx.warehouse, ctx.settings)


@command("features")
def _features(ctx: CommandContext) -> None:
    """Rebuild the visit feature table from the clean dataset."""
    datasets.build_visit_features(ctx.warehouse, ctx.settings)


@command("train")
def _train(ctx: CommandContext) -> None:
    """Train the mean and quantile models on the clean dataset and save them as a run."""
    training.run_training(ctx.warehouse, ctx.settings)


@command("train-live")
def _train_live(ctx: CommandContext) -> None:
    """Train and save the model used by the arrival_forecasts stream."""
    train_live_model(ctx.warehouse, gold.stored_pings(ctx.warehouse), ctx.settings)


@command("train-remaining")
def _train_remaining(ctx: CommandContext) -> None:
    """Train and save a model that predicts time to mooring for each ping in the clean dataset."""
    train_remaining_wait(ctx.warehouse, ctx.settings)


@command("export-trees")
def _export_trees(ctx: CommandContext) -> None:
    """Fit the mean model on the feature table and export it as a table of tree nodes."""
    training.export_trees(ctx.warehouse, ctx.visit_features(), ctx.settings)


@command("backtest")
def _backtest(ctx: CommandContext) -> None:
    """Run a half-yearly walk-forward backtest on the clean dataset and save the forecasts."""
    walk_forward(ctx.warehouse, ctx.settings)


@command("score")
def _score(ctx: CommandContext) -> None:
    """Score the visits in the feature table using the latest training run."""
    training.score_latest(
        ctx.warehouse, ctx.visit_features(), ctx.settings.features.mode
    )


@command("explain")
def _explain(ctx: CommandContext) -> DataFrame:
    """Save per-forecast feature contributions for the latest run and show their means."""
    return training.explain_latest(
        ctx.warehouse, ctx.visit_features(), ctx.settings.features.mode
    )


@command("tune")
def _tune(ctx: CommandContext) -> DataFrame:
    """Tune the tree hyperparameters to minimize validation error."""
    return experiments.tune(ctx.warehouse, ctx.visit_features(), ctx.settings)


@command("compare-strategies")
def _compare_strategies(ctx: CommandContext) -> DataFrame:
    """Compare four training strategies on the clean dataset."""
    visits_df = datasets.build_visit_features(ctx.warehouse, ctx.settings)
    return experiments.compare_strategies(ctx.warehouse, visits_df, ctx.settings)


@command("compare-learners")
def _compare_learners(ctx: CommandContext) -> DataFrame:
    """Compare a random forest and boosted trees against a constant baseline."""
    return experiments.compare_learners(ctx.visit_features(), ctx.settings)


@command("report", "report")
def _report(ctx: CommandContext) -> DataFrame:
    """Compute a report from the stored datasets and write it under reports/."""
    return reporting.publish_report(ctx.warehouse, ctx.args.report, ctx.settings)


@command("stream", "job", "source", "--every")
def _stream(ctx: CommandContext) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --every."""
    job = STREAM_JOBS[ctx.args.job](ctx.warehouse, ctx.args.source, ctx.settings)
    job.start(ctx.args.every).awaitTermination()


@command("all", "run_name", "feed", "weather", "marine")
def _all(ctx: CommandContext) -> DataFrame:
    """Run every stage from the report feed to forecasts."""
    responses = ctx.responses()
    run_name = ctx.args.run_name
    run = ForecastRun(ctx.warehouse, ctx.feed(), *responses, run_name, ctx.settings)
    run.run()
    return run.account()


def _load_settings(path: str) -> Settings:
    parse = tomllib.loads if path.endswith(".toml") else json.loads
    try:
        return Settings.from_document(parse(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadstead", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored datasets"
    )
    parser.add_argument(
        "--settings", type=_load_settings, default=DEFAULTS, help="TOML or JSON"
    )
    parser.add_argument(
        "--show", type=int, default=60, help="most result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On invalid data or a missing dataset, log the error and return 1."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "last", None) and args.last < args.first:
        parser.error(f"the last day, {args.last}, is before the first")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadstead").setLevel(logging.INFO)
    spark = start_session(f"roadstead {args.command}")
    try:
        result = args.handler(
            CommandContext(Warehouse(spark, args.warehouse), args.settings, args)
        )
    except (MissingDatasetError, ValidationError) as exc:
        log.error("%s", exc)
        return 1
    if result is not None:
        result.orderBy(result.columns[0]).show(args.show, truncate=False)
    return 0
