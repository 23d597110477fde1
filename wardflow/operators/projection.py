"""Projections that act as optimizer barriers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(
    rows: DataFrame, /, *passthrough_cols: str, **computed_cols: Column
) -> DataFrame:
    """Select `passthrough_cols` followed by `computed_cols`, evaluating each expression once per row.

    After a plain `select`, Spark inlines an expression into every downstream filter on its column, which
    can parse the same date or message repeatedly. Using a generator blocks that predicate pushdown.
    """
    computed_struct = F.struct(
        *(column.alias(name) for name, column in computed_cols.items())
    )
    return (
        rows.select(*passthrough_cols, computed_struct.alias("_computed"))
        .select("*", F.inline(F.array("_computed")))
        .drop("_computed")
    )


def share_via_exchange_reuse(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once for all branches of a query. Unlike caching, this works on streams.

    Spark reuses identical shuffle exchanges. The generator stops each branch's filters and column pruning
    from being pushed below the shuffle, which would prevent reuse. Select only the needed columns first.
    """
    return (
        rows.select(F.struct("*").alias("row"))
        .repartition("row")
        .select(F.inline(F.array("row")))
    )
