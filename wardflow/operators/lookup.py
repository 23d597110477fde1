"""Skew-aware joins between a fact table and a lookup table with one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from wardflow.operators.lineage import checkpointed, checkpoint_with_metric
from wardflow.operators.skew import estimate_hot_keys
from wardflow.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.wardflow.broadcastLimitBytes"

_DEFAULT_BROADCAST_LIMIT = 32 * 1024**2
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


class Lookup:
    """A lookup table with one row per key, checkpointed and sized once for reuse across joins.

    If the table fits within the broadcast limit, it is broadcast to avoid shuffling the fact table.
    Otherwise, the fact table's hot keys are salted to spread them across tasks according to their row counts.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self.keys = list(keys)
        self.rows, size_bytes = checkpoint_with_metric(
            rows, F.sum(_estimate_row_bytes(rows))
        )
        self.is_empty = not size_bytes
        broadcast_limit = int(
            rows.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.is_broadcast = self.is_empty or size_bytes <= broadcast_limit
        # A shuffle hash join avoids sorting the fact table, but each task must hold its lookup partition in memory.
        bytes_per_partition = (size_bytes or 0) / get_shuffle_partitions(
            rows.sparkSession
        )
        self._shuffled_join = (
            "shuffle_hash" if bytes_per_partition <= broadcast_limit else "merge"
        )

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Return the equivalent of `facts.join(rows, keys, how)` for an inner, left, left semi or left anti join."""
        if self.is_broadcast:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        return self._salted_join(facts, how)

    def _salted_join(self, facts: DataFrame, how: str) -> DataFrame:
        hot_keys = F.broadcast(
            checkpointed(
                estimate_hot_keys(facts, self.keys).withColumnRenamed(
                    "shares", "_shares"
                )
            )
        )
        # Salted keys are hash partitioned, so an even distribution needs several salts per partition.
        max_salts = F.lit(4 * get_shuffle_partitions(facts.sparkSession))
        num_salts = F.least(F.coalesce("_shares", F.lit(1)), max_salts)
        # Rows with a null in the join key never match, so they can take any salt.
        has_null_key = F.array_contains(F.array(*map(F.isnull, self.keys)), True)
        salt = F.pmod(
            _deterministic_salt(facts),
            F.when(has_null_key, max_salts).otherwise(num_salts),
        )
        salted_facts = facts.join(hot_keys, self.keys, "left").withColumn("_salt", salt)
        replicated_lookup = self.rows.join(hot_keys, self.keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        replicated_lookup = replicated_lookup.drop("_shares").hint(self._shuffled_join)
        return (
            salted_facts.drop("_shares")
            .join(replicated_lookup, [*self.keys, "_salt"], how)
            .drop("_salt")
        )


def _deterministic_salt(rows: DataFrame) -> Column:
    """Return a pseudorandom salt that is stable across task retries. Exact duplicates are salted by input partition."""
    scalar_cols = (
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (StringType, *_FIXED_WIDTH_TYPES))
    )
    return F.xxhash64(F.spark_partition_id(), *scalar_cols)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes, erring on the high side."""
    variable_width_cols = (
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    byte_lengths = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in variable_width_cols
    )
    return sum(byte_lengths, F.lit(24 * len(rows.columns)))
