"""Assign each message to a thread and a position within it, using either of two equivalent strategies.

Both take `messages`, with `conversation`, `position` and the `message` id, and `quotes`, which maps a message to
the earlier one it `quoted`. They add the thread's first message (`head`), the position in the thread (`place`) and
a `by_quote` flag. A message used as context for a thread gets an extra row, with that thread's `head` and `place` -1.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.blocked_windows import with_preceding_max
from wardflow.operators.lineage import stored, store_with_metric
from wardflow.operators.projection import select_once

_TURNS_PER_BLOCK = 256


def assign_threads_by_aggregation(messages: DataFrame, quotes: DataFrame) -> DataFrame:
    """Assign threads for conversations known to fit in one row. Shuffles once, partitioning by conversation."""
    fields = F.struct(
        "position",
        "message",
        *messages.drop("conversation", "position", "message").columns
    )
    sorted_turns = F.sort_array(F.collect_set(fields)).alias("turns")
    links = F.map_from_entries(F.collect_list(F.struct("message", "quoted"))).alias(
        "links"
    )
    df = messages.groupBy("conversation").agg(sorted_turns)
    df = df.join(quotes.groupBy("conversation").agg(links), "conversation", "left")
    df = select_once(
        df, "*", ids=F.col("turns.message"), positions=F.col("turns.position")
    )
    df = select_once(df, "*", parents=F.transform("turns", _parent_index))
    places = F.aggregate(
        "parents",
        F.array().cast("array<struct<head: binary, place: bigint>>"),
        _append_thread_position,
    )
    return df.select(
        "conversation", F.inline(F.flatten(F.transform(places, _build_thread_entries)))
    )


def assign_threads_by_join(messages: DataFrame, quotes: DataFrame) -> DataFrame:
    """Assign threads for conversations of any size, using O(log n) distributed joins for a thread of n messages."""
    return messages.join(
        _compute_thread_positions(_build_reply_links(messages, quotes)), "message"
    )


def _parent_index(turn: Column) -> Column:
    """Return the parent's index in `turns`: the quoted message, or else the first one at the previous position."""

    def index_of(array_col: str, value: Column) -> Column:
        return (F.array_position(array_col, value) - 1).cast("int")

    prev_position = F.get("positions", index_of("positions", turn["position"]) - 1)
    return F.coalesce(
        index_of("ids", F.try_element_at("links", turn["message"])),
        index_of("positions", prev_position),
    )


def _append_thread_position(places: Column, parent: Column) -> Column:
    """Append the next message's thread position. Parents precede replies, so the parent is already in `places`."""
    index = F.size(places)
    parent_position = F.get(places, parent)
    is_first_reply = F.array_position("parents", parent) == index + 1
    head_position = F.struct(
        F.get("ids", index).alias("head"), F.lit(0).cast("long").alias("place")
    )
    next_position = parent_position.withField("place", parent_position["place"] + 1)
    return F.array_append(
        places, F.when(is_first_reply, next_position).otherwise(head_position)
    )


def _build_thread_entries(placed: Column, at: Column) -> Column:
    """Build a message's thread entry, plus a context entry for its parent if it is a reply that starts a thread."""

    def build_entry(turn: Column, place: Column, by_quote: Column) -> Column:
        return (
            turn.withField("head", placed["head"])
            .withField("place", place)
            .withField("by_quote", by_quote)
        )

    entry = build_entry(
        F.get("turns", at),
        placed["place"],
        F.try_element_at("links", F.get("ids", at)).isNotNull(),
    )
    context_entry = build_entry(
        F.get("turns", F.get("parents", at)), F.lit(-1).cast("long"), F.lit(False)
    )
    return F.array_compact(F.array(entry, F.when(placed["place"] == 0, context_entry)))


def _build_reply_links(messages: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each distinct `message` with its `position`, its `parent` and whether it was linked `by_quote`."""
    keys = stored(messages.select("message", "conversation", "position").distinct())
    linked = keys.join(_find_previous_turns(keys), ["conversation", "position"])
    linked = linked.join(quotes.select("message", "quoted"), "message", "left")
    parent = F.coalesce("quoted", "previous").alias("parent")
    by_quote = F.col("quoted").isNotNull().alias("by_quote")
    return stored(linked.select("message", "position", parent, by_quote))


def _find_previous_turns(keys: DataFrame) -> DataFrame:
    """For each conversation and position, return the lowest message id of the previous turn."""
    turns = keys.groupBy("conversation", "position").agg(
        F.min("message").alias("message")
    )
    turn = F.struct("position", "message")
    order = F.col("position")
    lagged = with_preceding_max(
        turns,
        "turn",
        turn,
        keys=["conversation"],
        position=order,
        block_size=_TURNS_PER_BLOCK,
    )
    return lagged.select(
        "conversation", "position", F.col("turn.message").alias("previous")
    )


def _compute_thread_positions(links: DataFrame) -> DataFrame:
    """Compute each message's thread `head` and its `place` in that thread. Context rows have `place` -1."""
    first_reply = F.min(F.struct("position", "message"))["message"].alias("message")
    first_replies = (
        links.dropna(subset="parent")
        .groupBy("parent")
        .agg(first_reply, F.lit(True).alias("continues"))
    )
    flagged_links = stored(
        links.join(first_replies.drop("parent"), "message", "left").fillna(
            False, "continues"
        )
    )
    context_rows = flagged_links.filter(
        "parent IS NOT NULL AND NOT continues"
    ).selectExpr(
        "parent AS message", "false AS by_quote", "message AS head", "-1L AS place"
    )
    initial_pointers = flagged_links.selectExpr(
        "message",
        "by_quote",
        "if(continues, parent, message) AS head",
        "bigint(continues) AS place",
        "continues",
    )
    return _resolve_thread_heads(initial_pointers).unionByName(context_rows)


def _resolve_thread_heads(pointers: DataFrame) -> DataFrame:
    """Resolve each `head` by pointer jumping, doubling the distance per iteration until `continues` is false.

    Threads don't branch, so no two unresolved rows point to the same message and the join has no hot key.
    Resolved rows are not rewritten.
    """
    resolved: list[DataFrame] = []
    while True:
        pointers, unresolved_count = store_with_metric(
            pointers, F.count_if("continues")
        )
        resolved.append(pointers.filter("NOT continues"))
        if not unresolved_count:
            return reduce(DataFrame.union, resolved).drop("continues")
        unresolved = pointers.filter("continues")
        next_hops = reduce(DataFrame.union, resolved, unresolved).selectExpr(
            "message AS head", "head AS next", "place AS further", "continues"
        )
        joined = unresolved.drop("continues").join(next_hops, "head")
        pointers = joined.selectExpr(
            "message",
            "by_quote",
            "next AS head",
            "place + further AS place",
            "continues",
        )
