"""DataFrame-based Bloom filters for pre-filtering rows before a shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.lineage import stored

MAX_BYTES_SETTING = "spark.wardflow.bloomFilterMaxBytes"

_DEFAULT_MAX_BYTES = 128 * 1024**2
# Size of a Spark bitmap. All bits for a key are in one page, so a membership test takes a single lookup.
_PAGE_BITS = 32_768
# These values give a false positive rate of about 0.5%.
_BITS_PER_ROW = 16
_BITS_PER_KEY = 3


class BloomFilter:
    """Bloom filter of the keys occurring `at_least` times or more in `row_count` rows, with no false negatives.

    A bit is set once that many rows hash to it. Counts are partially aggregated before the shuffle, so hot keys
    cause no skew. The filter is broadcast and its size is capped at `spark.wardflow.bloomFilterMaxBytes`.
    Exceeding its capacity raises the false positive rate, which affects performance but not correctness.
    """

    def __init__(self, rows: DataFrame, key: str, row_count: int, at_least: int = 1):
        max_bits = 8 * int(
            rows.sparkSession.conf.get(MAX_BYTES_SETTING, str(_DEFAULT_MAX_BYTES))
        )
        num_pages = max(
            1,
            min(
                math.ceil(row_count * _BITS_PER_ROW / _PAGE_BITS),
                max_bits // _PAGE_BITS,
            ),
        )
        self._page = F.pmod(F.xxhash64(key), num_pages)
        self._positions = [
            F.pmod(F.xxhash64(F.lit(seed), key), _PAGE_BITS)
            for seed in range(_BITS_PER_KEY)
        ]

        positions_df = rows.select(
            self._page.alias("_page"),
            F.explode(F.array(*self._positions)).alias("position"),
        )
        set_bits_df = (
            positions_df.groupBy("_page", "position")
            .count()
            .filter(F.col("count") >= at_least)
        )
        # Repartition by page first so that each task doesn't build its own copy of every bitmap.
        by_page = set_bits_df.repartition("_page").groupBy("_page")
        self._pages = stored(
            by_page.agg(F.bitmap_construct_agg("position").alias("_bitmap"))
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        joined_df = rows.withColumn("_page", self._page).join(
            F.broadcast(self._pages), "_page", "left"
        )
        is_candidate = F.least(*map(_get_bit, self._positions)).eqNullSafe(1)
        return joined_df.filter(is_candidate).select(*rows.columns), joined_df.filter(
            ~is_candidate
        ).select(*rows.columns)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.split(rows)[0]


def _get_bit(position: Column) -> Column:
    byte = F.substring("_bitmap", F.shiftright(position, 3).cast("int") + 1, 1)
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8)
