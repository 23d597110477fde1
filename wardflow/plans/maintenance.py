"""Partitioning, compaction and format conversion jobs. Each writes to a new path and leaves its source unchanged."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardflow.functions.events import money_sum
from wardflow.functions.identity import row_fingerprint
from wardflow.operators.deduplicate import deduplicate_latest_wide
from wardflow.operators.messages import decode_json
from wardflow.operators.monthly import with_admission_month
from wardflow.schemas import ARCHIVE_LINE_SCHEMA, ARCHIVED_EVENT_SCHEMA, project_schema
from wardflow.sources.archive import is_blank_line
from wardflow.sources.files import write_table


def extract_by_year(raw_df: DataFrame, path: str) -> DataFrame:
    """Write raw admissions partitioned by billing year and return control totals for the output."""
    return compute_control_totals(write_table(raw_df, path, partition_by=("ano_cmpt",)))


def compute_control_totals(raw_df: DataFrame) -> DataFrame:
    """Compute totals per billing year to detect missing rows, stripped padding or empty strings converted to null."""
    fingerprint_totals = raw_df.groupBy("ano_cmpt", row_fingerprint()).agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("diag_princ") == "").alias("empty_diagnoses"),
        money_sum("val_tot").alias("amount"),
    )
    return fingerprint_totals.groupBy("ano_cmpt").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum("empty_diagnoses").alias("empty_diagnoses"),
        money_sum("amount").alias("total_val_tot"),
    )


def compact_archive(events: DataFrame, path: str) -> DataFrame:
    """Write the latest record for each admission, partitioned by admission month, and return the table.

    Rebalancing produces one file for a small partition and splits a large one across multiple tasks.
    """
    deduplicated_df = with_admission_month(deduplicate_latest_wide(events))
    return write_table(
        deduplicated_df.hint("rebalance", "ano", "mes"),
        path,
        partition_by=("ano", "mes"),
    )


@dataclass(frozen=True)
class ConversionResult:
    """The typed table and the quarantine table written by `convert_json_lines`."""

    table: DataFrame
    quarantine: DataFrame


def convert_json_lines(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> ConversionResult:
    """Convert a JSON Lines archive to a typed table and quarantine malformed lines unchanged.

    Malformed lines are found in a second, syntax-only scan, which is cheaper than caching
    all decoded rows. Raises RuntimeError if the input and output row counts don't reconcile.
    """
    input_metrics = Observation()
    table_metrics = Observation()
    quarantine_metrics = Observation()
    row_count = F.count("*").alias("rows")
    observed_df = lines.observe(
        input_metrics, row_count, F.count_if(is_blank_line()).alias("blank")
    )

    decoded_df = decode_json(
        observed_df.filter(~is_blank_line()),
        F.col("json_line"),
        ARCHIVED_EVENT_SCHEMA,
        ["file_name"],
    )
    events = decoded_df.filter(~F.col("malformed")).select(
        *ARCHIVED_EVENT_SCHEMA.names, "file_name"
    )
    table = write_table(events.observe(table_metrics, row_count), table_path)

    syntax_checked_df = decode_json(
        lines.filter(~is_blank_line()),
        F.col("json_line"),
        project_schema(ARCHIVED_EVENT_SCHEMA, ["id"]),
        ARCHIVE_LINE_SCHEMA.names,
    )
    malformed_df = (
        syntax_checked_df.filter("malformed")
        .select(*ARCHIVE_LINE_SCHEMA.names)
        .hint("rebalance")
    )
    quarantine = write_table(
        malformed_df.observe(quarantine_metrics, row_count), quarantine_path
    )

    processed_count = (
        table_metrics.get["rows"]
        + quarantine_metrics.get["rows"]
        + input_metrics.get["blank"]
    )
    if processed_count != input_metrics.get["rows"]:
        raise RuntimeError(
            f"Read {input_metrics.get['rows']} lines but accounted for {processed_count}"
        )
    return ConversionResult(table, quarantine)
