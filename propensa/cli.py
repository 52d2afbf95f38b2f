"""Score and rank customers for sales campaigns."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from propensa.operators.group_reports import TOP_N
from propensa.operators.ranking import diff_replicas
from propensa.plans import campaign, intake, past_runs, publish, report
from propensa.session import build_session
from propensa.settings import read_settings
from propensa.sources.customers import read_customers
from propensa.sources.delimited import read_replicas
from propensa.sources.model_store import ModelStore, load_model
from propensa.sources.tables import SCHEMAS, stream_parquet
from propensa.streaming.ingest import ExtractIngestJob
from propensa.streaming.monitoring import DailyRecallJob
from propensa.streaming.ranking import TopCustomersJob
from propensa.streaming.upserts import LatestScoresJob

logger = logging.getLogger(__name__)

# Exit code for a run that completed but had no model or no rows to rank.
EXIT_NOTHING_EXPORTED = 3

Command = Callable[[SparkSession, argparse.Namespace], int | None]

# Streaming jobs that need only an input stream, each paired with the table defining its schema.
_STREAMING_JOBS = {
    "extracts": (ExtractIngestJob, "extract_lines"),
    "daily-recall": (DailyRecallJob, "scored_rows"),
    "top-customers": (TopCustomersJob, "scored_rows"),
    "latest-scores": (LatestScoresJob, "scored_rows"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("propensa").setLevel(logging.INFO)
    return args.command(build_session(args.master), args) or 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Train and monitor a champion model, then rank and export the validation month."""
    logger.info("To resume this run after a stop, add --run-time '%s'", args.run_time)
    replica_df = campaign.run_campaign(
        spark, read_settings(args.settings), args.run_time
    )
    return EXIT_NOTHING_EXPORTED if replica_df.isEmpty() else 0


def _score(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rank and export a month with a saved model, without training."""
    settings = read_settings(args.settings)
    store = ModelStore(spark, settings.locate(settings.paths.models))
    if args.run_id:
        model = past_runs.load_run_model(
            past_runs.get_run_log(spark, settings), args.run_id
        )
    else:
        model = load_model(spark, args.model) if args.model else store.newest()
    if model is None:
        logger.error("There is no saved model for %s", args.run_id or store.folder)
        return EXIT_NOTHING_EXPORTED
    logger.info("To resume this run after a stop, add --run-time '%s'", args.run_time)
    replica_df = campaign.run_with_saved_model(
        spark, settings, model, args.month, args.run_time
    )
    return EXIT_NOTHING_EXPORTED if replica_df.isEmpty() else 0


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard tables from the latest run and the run log."""
    report.report_campaign(spark, read_settings(args.settings), args.top).show()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a directory of CSV files, quarantining malformed lines."""
    table = intake.ingest_folder(spark, args.source, args.target)
    if args.customers:
        table.customer_table().write.parquet(args.customers, partitionBy="p_codmes")
    table.account().groupBy().sum("n_accepted", "n_rejected").show()


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine and count the invalid rows in a customer table."""
    customers_df = read_customers(spark, args.source)
    violations_df = intake.validate_input(
        customers_df, args.target, whole_rows=args.whole_rows
    )
    violations_df.groupBy("problem").count().show()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a Parquet load into the table keyed by customer and month."""
    load_id = args.load_id or args.source
    intake.merge_load(spark.read.parquet(args.source), load_id, args.target)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill ranks for every unranked or changed month in a Parquet score feed."""
    publish.backfill_ranks(spark.read.parquet(args.source), args.target)


def _republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one month's replica from a Parquet score feed to include late-arriving scores."""
    settings = read_settings(args.settings)
    scores_df = spark.read.parquet(args.source)
    model_label = settings.export.model_label
    publish.publish_month(
        scores_df, args.month, settings.destinations, model_label, args.run_time
    )


def _diff(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the customers who were added, removed or moved between two stored replicas."""
    old_df, new_df = (read_replicas(spark, [path]) for path in (args.old, args.new))
    diff_replicas(old_df, new_df).write.parquet(args.target)
    spark.read.parquet(args.target).groupBy("change_type").count().show()


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in a directory."""
    job_class, table_name = _STREAMING_JOBS[args.job]
    stream_df = stream_parquet(spark, args.source, SCHEMAS[table_name])
    job_class(spark, args.target).start(stream_df, args.every).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    arg_specs = {
        "settings": {"help": "TOML file with the campaign's settings"},
        "job": {"choices": _STREAMING_JOBS, "help": "table to keep"},
        "source": {"help": "file or folder to read"},
        "target": {"help": "folder to write to"},
        "old": {"help": "folder of the earlier replica"},
        "new": {"help": "folder of the later replica"},
        "--month": {"type": int, "required": True, "help": "month as YYYYMM"},
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now().replace(microsecond=0),
            "help": "time that names the run and is stamped on the replica (default: now)",
        },
        "--model": {"help": "folder of a saved model (default: the newest)"},
        "--run-id": {"help": "use the model that this run logged"},
        "--top": {
            "type": int,
            "default": TOP_N,
            "help": "length of the top list, 10 to 200",
        },
        "--customers": {
            "help": "new folder for all accepted rows, as a campaign's input"
        },
        "--whole-rows": {"action": "store_true", "help": "quarantine the features too"},
        "--load-id": {
            "help": "name by which a repeated load is recognised (default: its path)"
        },
        "--every": {
            "help": "interval such as '1 minute' (default: stop when caught up)"
        },
    }
    commands: dict[str, tuple[Command, list[str]]] = {
        "run": (_run, ["settings", "--run-time"]),
        "score": (_score, ["settings", "--month", "--model", "--run-id", "--run-time"]),
        "report": (_report, ["settings", "--top"]),
        "ingest": (_ingest, ["source", "target", "--customers"]),
        "validate": (_validate, ["source", "target", "--whole-rows"]),
        "merge": (_merge, ["source", "target", "--load-id"]),
        "backfill": (_backfill, ["source", "target"]),
        "republish": (_republish, ["settings", "source", "--month", "--run-time"]),
        "diff": (_diff, ["old", "new", "target"]),
        "follow": (_run_streaming_job, ["job", "source", "target", "--every"]),
    }
    parser = argparse.ArgumentParser(prog="propensa", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: as configured for Spark)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
