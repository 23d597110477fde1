"""Document conventions shared by the operators: an integer `doc_id`, a `text` column and word delimiters.

Words are delimited by spaces and the ASCII characters from tab through carriage return. These are exactly
the characters that `\\s` matches in Spark regexes and that `bytes.split` and Arrow's ASCII functions split on.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.lookup import Lookup


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_doc_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`, pruning the rest to avoid extra reads and name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_columns
    )


def with_row_struct(docs: DataFrame) -> DataFrame:
    """Like `select_doc_text`, but preserve all input columns in a `row` struct for filtering operators."""
    return select_doc_text(docs, F.struct("*").alias("row"))


def flag_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows_per_key: int
) -> tuple[DataFrame, bool]:
    """Add `is_hot` for keys (including null) exceeding `max_rows_per_key`, and also return whether any key is hot."""
    keyed_df = df.withColumn("key", F.xxhash64(*keys))
    hot_keys = Lookup(
        keyed_df.groupBy("key")
        .agg((F.count("*") > max_rows_per_key).alias("is_hot"))
        .filter("is_hot"),
        "key",
    )
    if hot_keys.is_empty:
        return df.withColumn("is_hot", F.lit(False)), False
    return hot_keys.join(keyed_df, "left").drop("key").fillna(False, "is_hot"), True


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. An inline expression is re-evaluated for each array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
