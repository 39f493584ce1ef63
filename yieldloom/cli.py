"""Command-line interface: load a store, publish reports and charts, update tables, or run a named query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from yieldloom.config import DEFAULTS, Settings
from yieldloom.jobs import etl, publish
from yieldloom.jobs.incremental import IncrementalFactTable
from yieldloom.jobs.upsert import CorrectableRuns
from yieldloom.models.training import MODEL_FAMILIES, train_and_evaluate
from yieldloom.plans import (
    control,
    learning,
    loads,
    outcomes,
    quality,
    sensors,
    series,
    streams,
)
from yieldloom.session import build_session
from yieldloom.sources.csv_export import (
    DEFAULT_EXPORT_FORMAT,
    ExportFormat,
    UnreadableTimesError,
)
from yieldloom.sources.csv_lines import read_lines
from yieldloom.sources.publication import Publication, PublicationError
from yieldloom.sources.store import Store
from yieldloom.streaming.aggregates import DailyFailureRate, QualityCounters, ToolPauses
from yieldloom.streaming.features import LiveFeatures
from yieldloom.streaming.feed import build_feed_schema, read_feed
from yieldloom.streaming.per_run import RunIngest

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 30

# Streaming jobs whose only input is the run feed.
STREAM_JOBS = {
    "ingest": RunIngest,
    "failure-rate": DailyFailureRate,
    "quality-counters": QualityCounters,
    "pauses": ToolPauses,
    "features": LiveFeatures,
}

Command = Callable[[argparse.Namespace], None]
AddCommand = Callable[[str, Command], argparse.ArgumentParser]


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in `yieldloom.plans`, keyed by name."""
    return {
        name: function
        for module in (
            loads,
            quality,
            series,
            outcomes,
            sensors,
            control,
            learning,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("yieldloom").setLevel(logging.INFO)
    try:
        args.command(args)
    except (
        etl.TooFewSensorsError,
        UnreadableTimesError,
        PublicationError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _load(args: argparse.Namespace) -> None:
    """Extract, validate, transform and load raw runs, replacing the store's tables."""
    store = Store(build_session(), args.store)
    export_format = ExportFormat(
        args.time_column,
        args.outcome_column,
        args.id_column,
        args.time_pattern,
        args.multiline,
    )
    settings = Settings(
        n_sensors=args.sensors,
        max_missing=args.max_missing,
        gap_threshold=timedelta(hours=args.gap_hours),
    )
    if args.format == "csv":
        etl.load_export(args.source, store, export_format, settings=settings)
    elif args.format == "mixed-csv":
        etl.load_csv_lines(
            read_lines(store.spark, args.source), store, export_format, settings
        )
    else:
        etl.load_table(store.spark.read.parquet(args.source), store, settings)
    if args.analyses:
        publish.publish_analyses(store.read(), args.analyses)


def _reports(args: argparse.Namespace) -> None:
    """Publish the six standard reports of a store."""
    reports = publish.publish_reports(
        Store(build_session(), args.store).read(), args.output
    )
    for name, report_df in reports.items():
        print(name)
        report_df.orderBy("position").show(MAX_DISPLAY_ROWS, truncate=False)


def _charts(args: argparse.Namespace) -> None:
    """Publish the chart datasets of a store."""
    publish.publish_charts(Store(build_session(), args.store).read(), args.output)


def _train(args: argparse.Namespace) -> None:
    """Train a failure model on a store, and test it on the last three months."""
    train_and_evaluate(
        Store(build_session(), args.store).read().fact, args.model, args.output
    )


def _editions(args: argparse.Namespace) -> None:
    """Print the path of the current snapshot, or the paths of superseded snapshots."""
    snapshot_store = Publication(build_session(), args.folder)
    for path in (
        snapshot_store.superseded()
        if args.superseded
        else [snapshot_store.current().folder]
    ):
        print(path)


def _refresh(args: argparse.Namespace) -> None:
    """Load a batch of the run feed into a fact table, updating rows affected by late-arriving runs."""
    spark = build_session()
    IncrementalFactTable(spark, args.table).load_batch(
        args.batch, spark.read.parquet(args.source)
    )


def _merge(args: argparse.Namespace) -> None:
    """Merge updates, deletes and late-arriving runs into the stored raw runs."""
    spark = build_session()
    target = CorrectableRuns(spark, args.table)
    if args.originals:
        target.initialise(spark.read.parquet(args.originals).drop("arrived_at"))
    target.merge(spark.read.parquet(args.source))
    if args.compact:
        target.compact()


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job over the run feed, resuming from its checkpoint."""
    spark = build_session()
    job = STREAM_JOBS[args.job](spark, args.folder)
    feed_df = read_feed(spark, args.inbox, build_feed_schema(args.sensors))
    if args.every:
        job.start(feed_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(feed_df)


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL over the three tables of a store. Filtering the fact table by month prunes partitions."""
    _write_or_show(Store(build_session(), args.store).sql(args.statement), args.output)


def _query(args: argparse.Namespace) -> None:
    """Run a named query."""
    _write_or_show(
        named_queries()[args.name](build_session(), args.data_dir), args.output
    )


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS)


def _count_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="yieldloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    _add_store_commands(add_command)
    _add_maintenance_commands(add_command)
    _add_query_commands(add_command)
    return parser


def _add_store_commands(add_command: AddCommand) -> None:
    load = add_command("load", _load)
    load.add_argument("source", help="a file or folder of raw runs")
    load.add_argument("store", help="the folder of the store")
    load.add_argument(
        "--format",
        choices=["csv", "mixed-csv", "parquet"],
        default="csv",
        help="mixed-csv reads each file by its own header and quarantines broken lines",
    )
    load.add_argument("--time-column", default=DEFAULT_EXPORT_FORMAT.time_column)
    load.add_argument("--outcome-column", default=DEFAULT_EXPORT_FORMAT.outcome_column)
    load.add_argument(
        "--id-column",
        help="csv only: a unique integer run id; by default runs are numbered as read",
    )
    load.add_argument(
        "--time-pattern",
        help="a Spark datetime pattern such as 'd/M/yyyy H:mm'; by default inferred",
    )
    load.add_argument(
        "--multiline",
        action="store_true",
        help="csv only: quoted fields may hold line breaks",
    )
    load.add_argument(
        "--sensors",
        type=_count_or_all,
        default=DEFAULTS.n_sensors,
        help="how many to keep, or 'all'",
    )
    load.add_argument(
        "--analyses",
        help="a folder in which to publish the reports and charts of this load",
    )
    load.add_argument(
        "--max-missing",
        type=float,
        default=DEFAULTS.max_missing,
        help="limit on the missing share",
    )
    load.add_argument(
        "--gap-hours", type=float, default=DEFAULTS.gap_threshold / timedelta(hours=1)
    )

    reports = add_command("reports", _reports)
    charts = add_command("charts", _charts)
    train = add_command("train", _train)
    for subparser in (reports, charts, train):
        subparser.add_argument("store", help="the folder of the store")
        subparser.add_argument("output", help="the folder to write under")
    train.add_argument("--model", choices=MODEL_FAMILIES, default="logistic")

    editions = add_command("editions", _editions)
    editions.add_argument(
        "folder", help="a store, or the output folder of reports or charts"
    )
    editions.add_argument(
        "--superseded", action="store_true", help="list what a retention job may remove"
    )


def _add_maintenance_commands(add_command: AddCommand) -> None:
    refresh = add_command("refresh", _refresh)
    refresh.add_argument("source", help="Parquet files with the new runs")
    refresh.add_argument("table", help="the folder of the fact table")
    refresh.add_argument(
        "--batch",
        type=int,
        required=True,
        help="a rising number; a loaded one is skipped",
    )

    merge = add_command("merge", _merge)
    merge.add_argument("source", help="Parquet files with the updates")
    merge.add_argument("table", help="the folder of the stored runs")
    merge.add_argument(
        "--originals", help="Parquet files with the runs that a new table starts from"
    )
    merge.add_argument(
        "--compact",
        action="store_true",
        help="afterwards fold all changes into a new snapshot",
    )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "inbox", help="the folder into which the feed is delivered as Parquet files"
    )
    stream.add_argument("folder", help="the folder of the job's checkpoint and tables")
    stream.add_argument(
        "--sensors",
        type=int,
        default=DEFAULTS.n_sensors,
        help="how many sensors the feed has",
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes', instead of catching up",
    )


def _add_query_commands(add_command: AddCommand) -> None:
    sql = add_command("sql", _sql)
    sql.add_argument("store", help="the folder of the store")
    sql.add_argument("statement")
    query = add_command("query", _query)
    query.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="one of those listed by 'queries'",
    )
    query.add_argument("data_dir", help="the folder of the plant's Parquet tables")
    for subparser in (sql, query):
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result; by default its first rows are shown",
        )
    add_command("queries", _list_queries)
