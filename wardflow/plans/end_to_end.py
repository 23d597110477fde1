"""End-to-end pipeline from the raw table to the serving tables."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from wardflow.functions.admissions import STATE_BY_PREFIX, States
from wardflow.operators.normalize import Load
from wardflow.plans.batch_layer import run_batch_layer
from wardflow.plans.ledger import RunCounts, create_ledger
from wardflow.plans.publish import LINEAGE_FIELDS, get_next_load, publish_admissions
from wardflow.sources.archive import Archive
from wardflow.sources.serving import ServingStore
from wardflow.sources.topic import Topic
from wardflow.streaming.archiver import start_archiver
from wardflow.streaming.runtime import StreamConfig
from wardflow.streaming.speed_layer import start_speed_layer


def run_all_stages(
    raw_df: DataFrame,
    topic: Topic,
    archive: Archive,
    store: ServingStore,
    checkpoint_dir: str,
    load: Load,
    states: States = STATE_BY_PREFIX,
    state_partitions: int | None = None,
) -> RunCounts:
    """Publish a load, consume it with the archiver and the speed layer concurrently, then run the batch layer.

    Cycle and sequence numbers continue from the source table's archived loads. The speed layer's
    `state_partitions` is fixed on the first run and defaults to the session's shuffle partition count.
    """
    spark = raw_df.sparkSession
    create_ledger(spark, store.ledger, load.sent_at)
    if archive.exists(spark):
        load = get_next_load(archive.read(spark, LINEAGE_FIELDS), load)
    publish_admissions(raw_df, topic, load, states=states)

    archiver_config = StreamConfig(f"{checkpoint_dir}/archiver", catch_up=True)
    speed_config = StreamConfig(
        f"{checkpoint_dir}/speed_layer",
        catch_up=True,
        state_partitions=state_partitions,
    )
    with ExitStack() as stack:
        archiver = start_archiver(
            archiver_config.messages(spark, topic), archive, archiver_config
        )
        stack.callback(archiver.stop)
        speed_layer = start_speed_layer(
            speed_config.messages(spark, topic), store.speed_view, speed_config
        )
        stack.callback(speed_layer.stop)
        archiver.awaitTermination()
        counts = run_batch_layer(spark, archive, store)
        speed_layer.awaitTermination()
    return counts
