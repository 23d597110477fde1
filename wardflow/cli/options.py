"""Shared CLI option groups, each defined next to the function that builds an object from its parsed values."""

import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.catalog import QUERIES
from wardflow.operators.lineage import stored
from wardflow.operators.selection import DEFAULT_ORDER, Selection
from wardflow.schemas import ARCHIVED_EVENT_SCHEMA
from wardflow.sources.archive import Archive
from wardflow.sources.raw import JdbcTable, scan_admissions
from wardflow.sources.serving import ServingStore
from wardflow.sources.topic import ParquetTopic, KafkaTopic, StartPosition, Topic
from wardflow.streaming.runtime import StreamConfig

OptionGroup = Callable[[ArgumentParser], object]

# Read credentials from environment variables to keep them out of process listings.
_CREDENTIAL_VARIABLES = {"user": "WARDFLOW_DB_USER", "password": "WARDFLOW_DB_PASSWORD"}


def option(*flags: str, **kwargs: Any) -> OptionGroup:
    """Create an option group containing a single argument."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def source(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("raw admissions")
    group.add_argument("--source", required=True, help="a Parquet path or a jdbc: URL")
    group.add_argument(
        "--table",
        default="public.aih",
        help="the table in the database, and the sender's name",
    )
    group.add_argument(
        "--fetch-size", type=int, default=1000, help="rows per request to the database"
    )
    group.add_argument("--start-year", type=int, help="first billing year")
    group.add_argument("--end-year", type=int, help="last billing year")
    group.add_argument("--start-date", metavar="YYYYMMDD", help="first admission date")
    group.add_argument("--end-date", metavar="YYYYMMDD", help="last admission date")


def selection(args: Namespace) -> Selection:
    """Build a `Selection` from the `source` filters and, if present, the `order_and_caps` options."""
    order_and_limits = {
        name: getattr(args, name)
        for name in ("order", "limit", "total")
        if name in args
    }
    return Selection(
        args.start_year,
        args.end_year,
        args.start_date,
        args.end_date,
        **order_and_limits,
    )


def read_source(
    spark: SparkSession, args: Namespace, row_selection: Selection
) -> DataFrame:
    """Read the raw rows matching the filters. JDBC sources also apply the row limit and are queried only once."""
    if not args.source.startswith("jdbc:"):
        return row_selection.filter(scan_admissions(spark, args.source))
    years = (
        None
        if None in (args.start_year, args.end_year)
        else range(args.start_year, args.end_year + 1)
    )
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_VARIABLES.items()
        if name in os.environ
    }
    table = JdbcTable(
        args.source, args.table, years, args.fetch_size, credentials, row_selection
    )
    return stored(row_selection.filter(scan_admissions(spark, table)))


def order_and_caps(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("order and caps")
    group.add_argument(
        "--order", default=DEFAULT_ORDER, help="columns, with a minus for descending"
    )
    group.add_argument(
        "--no-order",
        dest="order",
        action="store_const",
        const=None,
        help="skip the sort",
    )
    group.add_argument(
        "--limit", type=int, default=0, help="most rows of this load; 0 for no cap"
    )
    group.add_argument(
        "--total", type=int, default=0, help="most rows overall; 0 for no cap"
    )


def topic(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, help="kafka://HOST:PORT[,HOST:PORT]/NAME or a folder"
    )


def open_topic(args: Namespace) -> Topic:
    return resolve_topic(args.topic)


def resolve_topic(
    location: str, folder_partitions: int = ParquetTopic.partitions
) -> Topic:
    if not location.startswith("kafka://"):
        return ParquetTopic(location, folder_partitions)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not (servers and name):
        raise ValueError(
            f"A Kafka topic is named kafka://HOST:PORT/NAME, not {location!r}"
        )
    return KafkaTopic(servers, name)


def dead_letter_target(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--dead-letters", help="a folder for rejected messages")
    group.add_argument(
        "--dead-letter-topic",
        dest="dead_letters",
        type=dead_letter_topic,
        help="a topic for them",
    )


def dead_letter_topic(location: str) -> Topic:
    return resolve_topic(location, folder_partitions=1)


def stream(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("stream")
    group.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder for this stream's position and state",
    )
    group.add_argument("--interval", help="time between batches, such as '10 seconds'")
    group.add_argument(
        "--catch-up", action="store_true", help="process what has arrived, then stop"
    )
    group.add_argument("--state-partitions", type=int, help="fixed by the first run")


def build_stream_run(args: Namespace) -> StreamConfig:
    return StreamConfig(
        args.checkpoint, args.interval, args.catch_up, args.state_partitions
    )


def consumer_options(start: str = "earliest", kafka_cap: int = 0) -> OptionGroup:
    """Create the option group for a streaming consumer, with job-specific defaults."""

    def add_options(parser: ArgumentParser) -> None:
        topic(parser)
        parser.add_argument(
            "--start",
            type=_parse_start,
            default=start,
            help=f"earliest, latest or a time; first run only (default {start})",
        )
        limit_help = f"0 for no cap (default {kafka_cap} on Kafka); a folder has none by default; one needs --catch-up"
        parser.add_argument("--max-per-batch", type=int, help=limit_help)
        parser.set_defaults(kafka_cap=kafka_cap)
        stream(parser)

    return add_options


def get_batch_limit(args: Namespace) -> int:
    if args.max_per_batch is not None:
        return args.max_per_batch
    return args.kafka_cap if isinstance(open_topic(args), KafkaTopic) else 0


def stream_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    return build_stream_run(args).messages(
        spark, open_topic(args), args.start, get_batch_limit(args)
    )


def archive(required: bool = True) -> OptionGroup:
    def add_options(parser: ArgumentParser) -> None:
        group = parser.add_argument_group("archive")
        group.add_argument("--archive", required=required, help="the archive's folder")
        group.add_argument(
            "--archive-format", choices=["json", "parquet"], default="json"
        )
        group.add_argument(
            "--by-day",
            action="store_true",
            help="it has a subfolder per day of ingestion",
        )

    return add_options


def open_archive(
    args: Namespace, schema: StructType = ARCHIVED_EVENT_SCHEMA
) -> Archive:
    return Archive(args.archive, args.archive_format, args.by_day, schema)


def store(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store",
        required=True,
        help="the serving tables: cassandra://KEYSPACE or a folder",
    )


def open_store(spark: SparkSession, args: Namespace) -> ServingStore:
    if args.store.startswith("cassandra://"):
        return ServingStore.in_cassandra(spark, args.store.removeprefix("cassandra://"))
    return ServingStore.in_folder(spark, args.store)


def ready_made_query(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries listed below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the warehouse: a folder with each table as <name>.parquet",
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )


def _parse_start(text: str) -> StartPosition:
    return text if text in ("earliest", "latest") else instant(text)
