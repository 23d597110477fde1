"""Reconstruct reply threads from messages that quote each other with '>', so that each reply follows its parent.

Quoted sentences are normalised, hashed and joined to their source message, so matching is robust to trimmed
and rewrapped quotes. Linking shuffles only ids and hashes, and everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import floor_div
from wardflow.llm.bloom import BloomFilter
from wardflow.llm.corpus import sanitize_text
from wardflow.llm.quotations import strip_quotes, extract_passages
from wardflow.llm.thread_order import (
    assign_threads_by_aggregation,
    assign_threads_by_join,
)
from wardflow.operators.lineage import stored, store_with_metric
from wardflow.operators.lookup import Lookup

MAX_MESSAGES_PER_PART = 64
MAX_COLLECTED_MESSAGES = 1000

_MAX_COLLECTED_BYTES = 4 * 1024**2
_NULL_TURN_SENTINEL = 2**62


def build_reply_threads(
    messages: DataFrame,
    part_messages: int = MAX_MESSAGES_PER_PART,
    gathered_messages: int = MAX_COLLECTED_MESSAGES,
) -> DataFrame:
    """Group rows of `conv_id`, `turn`, `role` and `text` into reply threads, with quotes removed.

    A message's parent is the earlier turn it quotes in the same conversation, preferring the lowest quote level,
    then the most quoted characters, then the latest turn. Without a matching quote, the parent is the previous
    turn. The first reply to a message continues its thread. Each later reply starts a new thread, with the parent
    prepended as context.

    The result has columns `conv_id`, `thread_id`, `part` and `messages`. Each message has `turn`, `role` and
    `content`, plus flags for whether it was linked `by_quote` or is only included as `context`. Long threads are
    split into parts of `part_messages` messages.

    A conversation with at most `gathered_messages` messages and 4 MiB of text is ordered in a single task, so its
    text is shuffled once. Larger ones are distributed across all tasks and shuffled twice, with identical results.

    Null text is treated as empty, long text is not truncated, and null roles are preserved. Null turns sort last,
    and all null ids form one conversation. Duplicate rows are removed; distinct messages with the same turn are
    never linked to each other. Extra columns are ignored, and empty input returns no rows.
    """
    keyed_messages = _with_message_keys(messages)
    contents = keyed_messages.withColumn("content", strip_quotes(F.col("text"))).drop(
        "text"
    )
    quotes = stored(_find_quoted_messages(keyed_messages))
    large_ids = _find_large_conversations(keyed_messages, gathered_messages)
    if large_ids.is_empty:
        return _split_into_parts(
            assign_threads_by_aggregation(contents, quotes), part_messages
        )
    small_df = assign_threads_by_aggregation(
        large_ids.join(contents, "left_anti"), large_ids.join(quotes, "left_anti")
    )
    large_df = assign_threads_by_join(
        large_ids.join(contents, "left_semi"), large_ids.join(quotes, "left_semi")
    )
    return _split_into_parts(small_df, part_messages).union(
        _split_into_parts(large_df, part_messages)
    )


def apply_chat_template(
    messages: Column, template: str = "<|im_start|>%s\n%s<|im_end|>\n"
) -> Column:
    """Render a thread as one string by formatting each role and content with `template`. Null roles become 'unknown'.

    Any '<|' in either field is escaped as '< |' to prevent special token injection.
    """

    def render(message: Column) -> Column:
        fields = (F.coalesce(message["role"], F.lit("unknown")), message["content"])
        return F.format_string(
            template, *(F.replace(field, F.lit("<|"), F.lit("< |")) for field in fields)
        )

    return F.array_join(F.transform(messages, render), "")


def _with_message_keys(messages: DataFrame) -> DataFrame:
    """Add a `message` id and non-null numeric `conversation` and `position` keys."""
    df = messages.select(
        "conv_id",
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        sanitize_text(),
    )
    return df.toDF("conv_id", "turn", "role", "text").withColumns(
        {
            "message": F.unhex(
                F.md5(F.concat(F.to_json(F.struct("conv_id", "turn", "role")), "text"))
            ),
            "conversation": F.xxhash64("conv_id"),
            "position": F.coalesce("turn", F.lit(_NULL_TURN_SENTINEL)),
        }
    )


def _find_quoted_messages(keyed_messages: DataFrame) -> DataFrame:
    """Map each quoting message to the id of the earlier message it quotes (`quoted`).

    Each sentence is attributed to the first message in the conversation that contains it, so common sentences
    don't cause join fan-out. Sentences that are never quoted are neither materialised nor shuffled.
    """
    quoting_messages = keyed_messages.filter(F.col("text").contains(">"))
    quotes, quote_count = store_with_metric(
        _explode_passages(quoting_messages).filter("level > 0"), F.count("*")
    )
    candidates = BloomFilter(quotes, "passage", quote_count).candidates(
        _explode_passages(keyed_messages).filter("level = 0")
    )
    origins = candidates.groupBy("conversation", "passage").agg(
        F.min(F.struct("position", "message")).alias("origin")
    )
    matches = (
        Lookup(origins, "conversation", "passage")
        .join(quotes)
        .filter("origin.position < position")
    )
    match_lengths = matches.groupBy("conversation", "message", "origin", "level").agg(
        F.sum("chars").alias("chars")
    )
    best_match = F.max(F.struct(-F.col("level"), "chars", "origin"))["origin"][
        "message"
    ]
    return match_lengths.groupBy("conversation", "message").agg(
        best_match.alias("quoted")
    )


def _explode_passages(keyed_messages: DataFrame) -> DataFrame:
    passages = keyed_messages.select(
        "message", "conversation", "position", F.inline(extract_passages(F.col("text")))
    )
    return passages.withColumn("passage", F.xxhash64("conversation", "passage"))


def _find_large_conversations(keyed_messages: DataFrame, max_messages: int) -> Lookup:
    is_large = (F.count("*") > max_messages) | (
        F.sum(F.octet_length("text")) > _MAX_COLLECTED_BYTES
    )
    conversations = keyed_messages.groupBy("conversation").agg(
        is_large.alias("is_large")
    )
    return Lookup(
        conversations.filter("is_large").select("conversation"), "conversation"
    )


def _split_into_parts(threaded_messages: DataFrame, part_messages: int) -> DataFrame:
    """Group messages into thread parts. Grouping on `conversation` avoids a shuffle if already partitioned by it."""
    entry = F.struct(
        "place",
        "turn",
        "role",
        "content",
        "by_quote",
        (F.col("place") < 0).alias("context"),
    )
    part = floor_div(F.greatest("place", F.lit(0)), part_messages)
    sorted_messages = F.transform(
        F.sort_array(F.collect_set(entry)), lambda message: message.dropFields("place")
    )
    threads = threaded_messages.groupBy(
        "conversation", "conv_id", F.lower(F.hex("head")), part
    ).agg(sorted_messages)
    return threads.drop("conversation").toDF("conv_id", "thread_id", "part", "messages")
