"""Command-line interface. Run ``python -m doorstep COMMAND --help`` for details on each job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.analysis import queries as analysis
from doorstep.incremental import queries as incremental
from doorstep.incremental.current import CurrentTrips
from doorstep.incremental.fact import IncrementalFact
from doorstep.incremental.merchants import MerchantKpis
from doorstep.layers import gold, quality
from doorstep.layers import queries as layers
from doorstep.layers.silver import SILVER_TABLES, silver_trips
from doorstep.models import queries as models
from doorstep.models.arrival import score_arrival_time
from doorstep.models.comments import classify_comments
from doorstep.models.risk import (
    get_first_attempts,
    score_failure_risk,
    score_return_risk,
)
from doorstep.models.store import read_report
from doorstep.planning import queries as planning
from doorstep.plans import queries as plans
from doorstep.plans import refresh
from doorstep.plans.dashboard import refresh_dashboard
from doorstep.plans.dispatch import validate_dispatch
from doorstep.plans.extracts import ingest_extracts, refresh_from_extracts
from doorstep.reports import queries as reports
from doorstep.scratch import scratch_scope
from doorstep.session import build_session
from doorstep.sheets import RETURNS, TRIPS
from doorstep.sinks.warehouse import Warehouse
from doorstep.streaming import monitoring
from doorstep.streaming import queries as streaming
from doorstep.streaming.ingest import WorkbookIngest, WorkbooksToGold
from doorstep.streaming.matching import ReturnMatches

QUERIES = {
    name: function
    for module in (
        layers,
        reports,
        plans,
        analysis,
        planning,
        models,
        incremental,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "workbooks": WorkbookIngest,
    "workbooks-to-gold": WorkbooksToGold,
    "silver-updates": monitoring.SilverUpdates,
    "hourly-kpis": monitoring.HourlyKpis,
    "route-progress": monitoring.RouteProgress,
    "failure-alerts": monitoring.FailureAlerts,
    "vehicle-shifts": monitoring.VehicleShifts,
    "return-matches": ReturnMatches,
}
# Model name -> (training query, scoring function for silver trips).
MODELS = {
    "failure": (models.predict_failed_delivery, score_failure_risk),
    "return": (
        models.predict_package_return,
        lambda df, model_dir: score_return_risk(get_first_attempts(df), model_dir),
    ),
    "arrival": (models.predict_arrival_time, score_arrival_time),
    "comments": (models.classify_failure_comments, classify_comments),
}
SHEETS = {"trips": TRIPS, "returns": RETURNS}

# argparse settings, keyed by command parameter name.
OPTIONS = {
    "source": {"required": True, "help": "folder of files, or Parquet table, to load"},
    "warehouse": {"required": True, "help": "folder that holds the tables"},
    "export_dir": {"required": True, "help": "folder for the CSV exports"},
    "report_dir": {"required": True, "help": "folder for the dashboard's datasets"},
    "output_dir": {"required": True, "help": "folder for this job's own tables"},
    "run_ts": {
        "type": datetime.fromisoformat,
        "help": "run time to stamp on the rows (default: now, in UTC)",
    },
    "strict": {"action": "store_true", "help": "stop at an unreadable volume"},
    "deduplicate": {"action": "store_true", "help": "remove repeated rows from silver"},
    "fold_regions": {
        "action": "store_true",
        "help": "remove accents and extra spaces from silver's regions",
    },
    "route_dim": {
        "action": "store_true",
        "help": "publish the route dimension as a seventh gold table",
    },
    "date_formats": {
        "nargs": "*",
        "default": (),
        "help": "patterns to accept besides ISO, such as dd/MM/yyyy",
    },
    "sheet": {"required": True, "choices": SHEETS},
    "batch_id": {
        "required": True,
        "type": int,
        "help": "number of this batch, above all earlier ones",
    },
    "job": {"required": True, "choices": STREAMS},
    "landing": {
        "required": True,
        "nargs": "+",
        "help": "folder in which files arrive; trips, then returns if two",
    },
    "every": {
        "help": 'keep running at an interval such as "5 minutes" (default: end when up to date)'
    },
    "name": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": ", ".join(QUERIES),
    },
    "data_dir": {
        "required": True,
        "help": "folder with the raw tables, or a warehouse if silver is enough",
    },
    "model": {"required": True, "choices": MODELS},
    "model_dir": {"required": True, "help": "folder of the stored model"},
    "cutoff": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day to hold out from learning",
    },
    "save_to": {"help": "new folder in which to store the result as Parquet"},
}


def load_extracts(
    spark: SparkSession, source: str, sheet: str, warehouse: str, run_ts: datetime
) -> DataFrame:
    """Load CSV extracts of one sheet into bronze, quarantining malformed records and files."""
    return ingest_extracts(spark, source, SHEETS[sheet], warehouse, run_ts)


def census(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the warehouse tables with their layer and row count."""
    return Warehouse(spark, warehouse).table_census()


def headlines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Show the seven headline KPIs from the overall delivery KPI table."""
    return gold.headline_kpis(
        Warehouse(spark, warehouse).scan_table(gold.DELIVERY_KPIS)
    )


def reconcile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reconcile silver row counts against the gold tables and fail on any mismatch."""
    store = Warehouse(spark, warehouse)
    gold_tables = store.scan_tables(
        [gold.MERCHANT_KPIS, gold.VEHICLE_KPIS, gold.RETURN_REASON_KPIS]
    )
    return quality.layer_reconciliation(
        *store.scan_tables(SILVER_TABLES.values()).values(), gold_tables
    )


def check_dispatch(spark: SparkSession, warehouse: str, output_dir: str) -> DataFrame:
    """Validate silver trips for dispatch and split them into released and held trips."""
    return validate_dispatch(
        spark, Warehouse(spark, warehouse).scan_table(SILVER_TABLES[TRIPS]), output_dir
    )


def load_new_files(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Incrementally load raw trips from unprocessed files into the trip fact table."""
    fact_table = IncrementalFact(spark, output_dir)
    fact_table.load(spark.read.parquet(source))
    return fact_table.daily_totals()


def merge_updates(
    spark: SparkSession, source: str, batch_id: int, warehouse: str, output_dir: str
) -> DataFrame:
    """Merge raw trip updates into the current trips table, bootstrapped from silver, and update merchant KPIs."""
    current_trips = CurrentTrips(spark, output_dir)
    kpis = MerchantKpis(spark, output_dir)
    updates_df = silver_trips(spark.read.parquet(source))
    if not current_trips.batch_ids():
        silver_df = Warehouse(spark, warehouse).scan_table(SILVER_TABLES[TRIPS])
        current_trips.start(
            silver_df.select(
                "row_id",
                *(name for name in silver_df.columns if name in updates_df.columns),
            )
        )
    current_trips.merge(updates_df, batch_id)
    kpis.catch_up(current_trips)
    return kpis.read()


def stream(
    spark: SparkSession,
    job: str,
    landing: Sequence[str],
    output_dir: str,
    every: str | None,
) -> DataFrame:
    """Start or resume a streaming job."""
    streaming_job = STREAMS[job](spark, output_dir)
    streaming_job.start(*landing, every=every).awaitTermination()
    return streaming_job.read()


def query(
    spark: SparkSession, name: str, data_dir: str, save_to: str | None
) -> DataFrame:
    """Run a predefined query against a data directory."""
    return _write_and_reload(QUERIES[name](spark, data_dir), save_to)


def train(
    spark: SparkSession, model: str, data_dir: str, cutoff: date, model_dir: str
) -> DataFrame:
    """Train and save a model, then show its evaluation report for the holdout period."""
    train_fn, _ = MODELS[model]
    train_fn(spark, data_dir, cutoff, model_dir)
    return read_report(spark, model_dir)


def score(
    spark: SparkSession, model: str, data_dir: str, model_dir: str, save_to: str | None
) -> DataFrame:
    """Score trips with a saved model."""
    _, score_fn = MODELS[model]
    return _write_and_reload(
        score_fn(layers.silver_trips(spark, data_dir), model_dir), save_to
    )


def _write_and_reload(df: DataFrame, output_dir: str | None) -> DataFrame:
    if output_dir is None:
        return df
    df.write.parquet(output_dir)
    return df.sparkSession.read.parquet(output_dir)


COMMANDS: tuple[Callable[..., DataFrame], ...] = (
    refresh.refresh_layers,
    refresh.ingest_bronze,
    refresh.refine_silver,
    refresh.publish_gold,
    refresh.publish_star,
    refresh_from_extracts,
    refresh_dashboard,
    load_extracts,
    census,
    headlines,
    reconcile,
    check_dispatch,
    load_new_files,
    merge_updates,
    stream,
    query,
    train,
    score,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS`` and one option per parameter after ``spark``."""
    parser = argparse.ArgumentParser(
        prog="doorstep", description="Last-mile delivery analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}", **OPTIONS[parameter]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    if "run_ts" in args:
        args["run_ts"] = args["run_ts"] or datetime.now(UTC)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)

    command = args.pop("command")
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        command(spark, **args).show(50, truncate=60)
