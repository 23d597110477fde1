"""Predefined audit queries over a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.audits import archive, raw, topic, views
from wardflow.sources.serving import BATCH_VIEW
from wardflow.sources.warehouse import Warehouse


def admission_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admission date range of each billing period."""
    return raw.date_span(
        Warehouse(spark, data_dir).admissions(), by=["ano_cmpt", "mes_cmpt"]
    )


def state_resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the state is resolved from the residence, from the facility or not at all."""
    inputs = Warehouse(spark, data_dir)
    return raw.state_resolution(inputs.admissions(), inputs.states())


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the raw table per billing year."""
    inputs = Warehouse(spark, data_dir)
    return raw.quality_profile(inputs.admissions(), inputs.states())


def repeated_authorizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify authorizations billed more than once as exact duplicates, rebillings or continued stays."""
    return raw.repeated_authorizations(Warehouse(spark, data_dir).admissions())


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, offset gaps and late arrivals per topic partition."""
    return topic.partition_health(Warehouse(spark, data_dir).messages())


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types seen on the topic, including fields that are not in the schema."""
    return topic.field_drift(Warehouse(spark, data_dir).messages())


def archive_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic messages that are missing from the archive."""
    inputs = Warehouse(spark, data_dir)
    return topic.unarchived_messages(inputs.messages(), inputs.events())


def replay_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each producer's archived sequence numbers."""
    return archive.sequence_gaps(Warehouse(spark, data_dir).events())


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily producer-to-archive latency."""
    return archive.ingestion_latency(Warehouse(spark, data_dir).events())


def renormalize_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived fields that would change if the current normalization rules were reapplied."""
    inputs = Warehouse(spark, data_dir)
    return archive.renormalization_changes(inputs.events(), inputs.states())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of each facility's archived admissions, with a minimum of three."""
    return archive.facility_sample(Warehouse(spark, data_dir).events())


def layer_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile speed layer counts with the batch layer, which counts more because it skips validation."""
    return views.layer_disagreement(Warehouse(spark, data_dir).events())


def view_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored batch view with the archive to flag missing, outdated and orphaned rows."""
    inputs = Warehouse(spark, data_dir)
    return views.view_drift(inputs.events(), inputs.stored(BATCH_VIEW))
