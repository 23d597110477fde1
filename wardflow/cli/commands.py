"""CLI subcommands. Each is a thin wrapper around a library job, and its docstring is used as its help text."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.catalog import QUERIES
from wardflow.cli import options
from wardflow.cli.options import (
    OptionGroup,
    open_archive,
    open_store,
    open_topic,
    option,
    build_stream_run,
    stream_topic,
)
from wardflow.monitoring.alerts import start_severity_alerts
from wardflow.monitoring.dashboard import DEFAULT_TOPIC, panel_values
from wardflow.monitoring.series import get_latest_timestamp
from wardflow.operators.normalize import Load
from wardflow.plans import maintenance, reading, repair
from wardflow.plans.batch_layer import refresh_breakdowns, run_batch_layer
from wardflow.plans.end_to_end import run_all_stages
from wardflow.plans.handover import start_speed_side
from wardflow.plans.layers import BATCH_PAUSE_SECONDS, LambdaPipeline
from wardflow.plans.publish import LINEAGE_FIELDS, get_next_load, publish_admissions
from wardflow.schemas import METRIC_SAMPLE_SCHEMA, EVENT_WITH_OFFSET_SCHEMA
from wardflow.sources.archive import Archive
from wardflow.sources.files import stream_files
from wardflow.sources.keyed_table import FolderTable
from wardflow.sources.serving import SERVING_LAYOUTS
from wardflow.streaming import delivery, feed_watch, rebilling, speed_layer
from wardflow.streaming.archiver import start_archiver

Command = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[Command, tuple[OptionGroup, ...]]] = {}

_OUTPUT = option("--output", required=True, help="the folder to write to")
_OPTIONAL_OUTPUT = option(
    "--output",
    help="write all rows to this new folder instead of showing the first ones",
)
_SAMPLES = option(
    "--samples", required=True, help="a Parquet path with the scraped samples"
)
_CHECKPOINTS = option(
    "--checkpoints",
    required=True,
    help="shared folder for the position and state of both streams",
)
_RUN_TIME = option(
    "--run-time", type=options.instant, help="the time to take as the present"
)
_LIMIT = option(
    "--limit",
    type=int,
    default=reading.DEFAULT_LIMIT,
    help=f"at most {reading.MAX_LIMIT}",
)


def command(*option_groups: OptionGroup) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand named after it."""

    def register(function: Command) -> Command:
        COMMANDS[function.__name__.replace("_", "-")] = (function, option_groups)
        return function

    return register


@command(
    options.source,
    options.order_and_caps,
    options.topic,
    options.archive(required=False),
    option(
        "--changes-only",
        action="store_true",
        help="send only the rows that the archive lacks",
    ),
    option(
        "--dry-run",
        action="store_true",
        help="build and count the messages, but send none",
    ),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish raw admissions to the topic as JSON events with sequence numbers.

    If an archive is given, sequence numbers continue from this producer's archived loads.
    """
    if args.changes_only and not args.archive:
        raise ValueError("--changes-only needs --archive")
    selection = options.selection(args)
    topic = open_topic(args)
    load = Load(args.table)
    published = None
    # With --changes-only, the limit applies to unpublished rows only, so it can't be pushed down to the source.
    raw = options.read_source(
        spark,
        args,
        replace(selection, limit=0, total=0) if args.changes_only else selection,
    )
    if args.archive and open_archive(args).exists(spark):
        archived = open_archive(args).read(spark, LINEAGE_FIELDS)
        load = get_next_load(archived, load)
        published = archived if args.changes_only else None
    publish_admissions(
        raw, topic, load, selection, unless_in=published, dry_run=args.dry_run
    )


@command(options.consumer_options(), options.archive())
def archive(spark: SparkSession, args: Namespace) -> None:
    """Append all topic messages to the archive, by default every 30 seconds."""
    start_archiver(
        stream_topic(spark, args), open_archive(args), build_stream_run(args)
    ).awaitTermination()


@command(
    options.archive(),
    options.store,
    _RUN_TIME,
    option(
        "--cutoff",
        type=options.instant,
        help="move the cutoff only this far, not as far as the archive",
    ),
    option(
        "--breakdowns",
        action="store_true",
        help="also fill the maps by age band and by diagnosis",
    ),
)
def batch(spark: SparkSession, args: Namespace) -> None:
    """Recompute the monthly views from the archive, take those events over from speed-months, and note the run."""
    source = open_archive(args)
    store = open_store(spark, args)
    if (
        run_batch_layer(spark, source, store, args.run_time, cutoff=args.cutoff).records
        and args.breakdowns
    ):
        refresh_breakdowns(spark, source, store, args.run_time)


@command(
    options.consumer_options("latest", speed_layer.KAFKA_MAX_OFFSETS_PER_TRIGGER),
    options.store,
    option(
        "--diagnoses",
        action="store_true",
        help="also keep each window's map by diagnosis; fixed by the first run",
    ),
)
def speed(spark: SparkSession, args: Namespace) -> None:
    """Update the speed view's sliding windows, by default every second, and record each micro-batch."""
    messages = stream_topic(spark, args)
    store = open_store(spark, args)
    speed_layer.start_speed_layer(
        messages,
        store.speed_view,
        build_stream_run(args),
        diagnoses=args.diagnoses,
        report_to=store,
    ).awaitTermination()


@command(options.consumer_options(), options.store)
def speed_months(spark: SparkSession, args: Namespace) -> None:
    """Continuously update the merged view's speed rows from events emitted after the last batch cutoff."""
    start_speed_side(
        stream_topic(spark, args), open_store(spark, args), build_stream_run(args)
    ).awaitTermination()


@command(
    options.topic,
    options.archive(),
    options.store,
    _CHECKPOINTS,
    option(
        "--pause",
        type=float,
        default=BATCH_PAUSE_SECONDS,
        help="seconds between batch runs",
    ),
    option("--batch-runs", type=int, help="stop after this many"),
)
def layers(spark: SparkSession, args: Namespace) -> None:
    """Run archive, speed-months and recurring batch runs as one application."""
    archive = open_archive(args, EVENT_WITH_OFFSET_SCHEMA)
    store = open_store(spark, args)
    LambdaPipeline(spark, open_topic(args), archive, store, args.checkpoints).run(
        args.pause, args.batch_runs
    )


@command(options.consumer_options(), _OUTPUT)
def minutes(spark: SparkSession, args: Namespace) -> None:
    """Append per-state totals for each one-minute window once it closes."""
    speed_layer.start_closed_windows(
        stream_topic(spark, args), args.output, build_stream_run(args)
    ).awaitTermination()


@command(options.consumer_options(), options.store)
def progress(spark: SparkSession, args: Namespace) -> None:
    """Track topic offsets in the ledger's speed row, for stores where the speed job isn't running."""
    ledger = open_store(spark, args).ledger
    feed_watch.start_progress_recorder(
        stream_topic(spark, args), ledger, build_stream_run(args)
    ).awaitTermination()


@command(options.consumer_options(), _OUTPUT, options.dead_letter_target)
def route(spark: SparkSession, args: Namespace) -> None:
    """Split the topic into valid events and dead letters."""
    messages = stream_topic(spark, args)
    run = build_stream_run(args)
    delivery.start_dead_letter_router(
        messages, args.output, args.dead_letters, run
    ).awaitTermination()


@command(
    options.consumer_options(),
    option(
        "--to", required=True, type=options.dead_letter_topic, help="the topic for them"
    ),
)
def dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Publish invalid messages to a dead-letter topic, with their rejection reason and origin."""
    delivery.start_dead_letter_publisher(
        stream_topic(spark, args), args.to, build_stream_run(args)
    ).awaitTermination()


@command(options.consumer_options(), options.archive(required=False), _OUTPUT)
def rebillings(spark: SparkSession, args: Namespace) -> None:
    """Maintain each stay's billing history, first backfilling from an archive if one is given."""
    history = FolderTable(spark, args.output, rebilling.BILL_HISTORY)
    if args.archive:
        rebilling.upsert_bill_history(
            history, open_archive(args).read(spark, rebilling.BILL_FIELDS)
        )
    rebilling.start_bill_history(
        stream_topic(spark, args), history, build_stream_run(args)
    ).awaitTermination()


@command(options.consumer_options(), _OUTPUT)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the stream, keeping the first event of each admission."""
    delivery.start_deduplicator(
        stream_topic(spark, args), args.output, build_stream_run(args)
    ).awaitTermination()


@command(
    options.source,
    options.topic,
    options.archive(),
    options.store,
    _CHECKPOINTS,
    option(
        "--state-partitions",
        type=int,
        help="of the speed layer; by default the session's shuffle partitions",
    ),
)
def run_all(spark: SparkSession, args: Namespace) -> None:
    """Publish, archive, and update the speed and monthly views, then stop."""
    raw = options.read_source(spark, args, options.selection(args))
    stores = open_topic(args), open_archive(args), open_store(spark, args)
    run_all_stages(
        raw,
        *stores,
        args.checkpoints,
        Load(args.table),
        state_partitions=args.state_partitions,
    )


@command(options.store, _RUN_TIME)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Delete speed view and speed log rows seven days after their last write."""
    store = open_store(spark, args)
    if not isinstance(store.speed_view, FolderTable):
        raise ValueError(
            "Cassandra expires rows by itself, through the table's time to live"
        )
    reading.expire_speed_rows(store.speed_view, args.run_time)
    reading.expire_speed_log(store.speed_log, args.run_time)


@command(
    option("view", choices=SERVING_LAYOUTS),
    options.store,
    option("--where", help="a SQL condition"),
    option("--columns", nargs="+", default=()),
    _LIMIT,
)
def read(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a serving table in key order."""
    reader = reading.ViewReader.of(open_store(spark, args))
    _show(reader.query(args.view, args.where, args.columns, args.limit))


@command(option("statement"), options.store, _LIMIT)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SELECT over the serving tables."""
    _show(
        reading.ViewReader.of(open_store(spark, args)).sql(args.statement, args.limit)
    )


@command(options.source, _OUTPUT)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Export raw admissions partitioned by billing year and show control totals."""
    raw = options.read_source(spark, args, options.selection(args))
    _show(maintenance.extract_by_year(raw, args.output).orderBy("ano_cmpt"))


@command(options.topic, options.archive())
def recover(spark: SparkSession, args: Namespace) -> None:
    """Backfill the archive with topic messages that the archiver skipped."""
    print(
        f"Recovered {repair.recover_lost_messages(spark, open_topic(args), open_archive(args))} messages"
    )


@command(
    options.archive(),
    _OUTPUT,
    option("--view", required=True, help="a new folder for its monthly view"),
)
def reprocess(spark: SparkSession, args: Namespace) -> None:
    """Copy the archive, rebuilding each event from its raw row with the current normalization rules."""
    source = open_archive(args)
    repair.reprocess_archive(
        source.read(spark).select(*source.schema.names), args.output, args.view
    )


@command(options.archive(), _OUTPUT)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Copy the archive, deduplicated to one event per admission and partitioned by admission month."""
    source = open_archive(args)
    maintenance.compact_archive(
        source.read(spark).select(*source.schema.names), args.output
    )


@command(
    option("--archive", required=True, help="a folder of JSON-lines files"),
    _OUTPUT,
    option("--quarantine", required=True, help="the folder for malformed lines"),
)
def convert(spark: SparkSession, args: Namespace) -> None:
    """Copy a JSON archive into a typed Parquet table."""
    maintenance.convert_json_lines(
        Archive(args.archive).read_lines(spark), args.output, args.quarantine
    )


@command(
    _SAMPLES,
    option(
        "--at", type=options.instant, help="by default the time of the newest sample"
    ),
    option(
        "--topic-name",
        default=DEFAULT_TOPIC,
        help="the topic whose message rate is shown",
    ),
    _OPTIONAL_OUTPUT,
)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Evaluate all monitoring dashboard panels at a single point in time."""
    samples = spark.read.schema(METRIC_SAMPLE_SCHEMA).parquet(args.samples)
    eval_time = F.lit(args.at) if args.at else get_latest_timestamp(samples)
    _write_or_show(panel_values(samples, eval_time, args.topic_name), args.output)


@command(_SAMPLES, options.stream, _OUTPUT)
def alerts(spark: SparkSession, args: Namespace) -> None:
    """Append an alert whenever a partition's consumer lag changes severity."""
    samples = stream_files(spark, args.samples, METRIC_SAMPLE_SCHEMA)
    start_severity_alerts(
        samples, args.output, build_stream_run(args)
    ).awaitTermination()


@command(options.ready_made_query, _OPTIONAL_OUTPUT)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined audit, analysis, model or job on a warehouse."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def _show(df: DataFrame) -> None:
    df.show(reading.MAX_LIMIT, truncate=False)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        _show(df)
