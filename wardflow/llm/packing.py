"""Pack documents into fixed-length training sequences with little padding.

Each document is split into full sequences and a remainder. Documents are hashed into groups, and
each group packs its pieces by first-fit decreasing (Johnson, "Near-optimal bin packing algorithms", 1973).
A random group has the same length distribution as the corpus, so it packs about as tightly as one global run.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.bpe.codec import codec_for, unpack_token_ids
from wardflow.llm.bpe.merging import TOKEN_ID_DTYPE
from wardflow.llm.bpe.vocabulary import Vocabulary
from wardflow.llm.corpus import select_doc_text, flag_hot_keys
from wardflow.llm.tasks import (
    SLICE_BYTES,
    Batches,
    from_flat_buffers,
    to_flat_buffers,
    map_batches,
    sizes_to_offsets,
    slice_by_size,
    expand_ranges,
    rebatch_by_text_bytes,
)
from wardflow.session import get_shuffle_partitions

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long"
_SEQUENCES_PER_GROUP = 2**32


@dataclass(frozen=True)
class PackingConfig:
    """Settings for the sequence `capacity`, the end-of-document token id and document grouping."""

    capacity: int = 1024
    end_id: int = 0
    documents_per_group: int = 1000
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.capacity, self.documents_per_group) < 1:
            raise ValueError("Sequences and groups cannot be empty")


class FirstFitPacker:
    """A tournament tree whose leaves are bins and whose nodes hold the maximum free space in their subtree.

    Finding and updating the first bin with enough space takes logarithmic time.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, and return the bin index and the item's offset in that bin."""
        if self._room[1] < size:
            self._double()
        free_space = self._room
        num_bins = len(self._room) // 2
        node = 1
        while node < num_bins:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - num_bins, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        """Double the number of bins: the current tree becomes the left subtree, and the right holds empty bins."""
        new_tree, level_size = [0, self._capacity], 1
        while level_size < len(self._room):
            new_tree += (
                self._room[level_size : 2 * level_size] + [self._capacity] * level_size
            )
            level_size *= 2
        self._room = new_tree


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per document piece, with its `ids` and its position in the document and assigned sequence.

    The columns are `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`. Sequence
    ids are unique but not consecutive, and are independent of input partitioning.

    Token ids are shuffled once. Spark sorts each group and streams its pieces through the packer, so no task
    holds a whole group in memory. Duplicate texts are spread across groups. If they also share an id and would fill
    a group, only the input partition distinguishes them, so in that case partitioning does affect the result.

    Null or empty text yields only the end id, and long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with a null id. Pieces of equal length are ordered by `doc_id`.
    Other columns are ignored, and empty input returns no rows.
    """
    num_groups = max(1, math.ceil(docs.count() / packing.documents_per_group))
    texts, _ = flag_hot_keys(
        select_doc_text(docs), ["doc_id"], packing.documents_per_group
    )
    row_hash = F.xxhash64(
        F.lit(packing.seed),
        "doc_id",
        "text",
        F.when(F.col("is_hot"), F.spark_partition_id()),
    )
    grouped = texts.select(
        "doc_id", "text", F.pmod(row_hash, num_groups).alias("group")
    )
    pieces = map_batches(
        grouped,
        partial(_encode_and_split, vocabulary, packing),
        f"{_PIECE_SCHEMA}, group long, ids binary",
    )
    # Assigning groups to partitions round-robin balances tasks better than hash partitioning.
    partitioned = pieces.repartitionById(
        min(num_groups, get_shuffle_partitions(docs.sparkSession)),
        F.col("group").cast("int"),
    )
    sorted_pieces = partitioned.sortWithinPartitions(
        "group", F.desc("length"), "doc_id", "start", "ids"
    )
    return map_batches(
        sorted_pieces,
        partial(_assign_to_sequences, packing),
        f"{_PIECE_SCHEMA}, sequence_id long, offset long, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids`, `n_tokens` before padding and the `offsets` of its pieces.

    Sequences are padded to capacity with the end id. Those whose length is a power of two are left unpadded,
    as they form batches of their own size.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    target_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(packing.capacity)
        .cast("int")
    )
    padded = F.rpad(
        concatenated,
        target_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(packing.end_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _encode_and_split(
    vocabulary: Vocabulary, packing: PackingConfig, batches: Batches
) -> Batches:
    """Encode documents and split them into pieces. Ids use the smallest dtype that fits, to reduce shuffle size."""
    codec = codec_for(vocabulary)
    compact_dtype = np.min_scalar_type(
        max(codec.size - 1, packing.end_id)
    ).newbyteorder("<")
    for batch in rebatch_by_text_bytes(batches):
        ids, doc_offsets = unpack_token_ids(codec.encode(batch["text"]))
        ids = np.insert(ids.astype(compact_dtype), doc_offsets[1:], packing.end_id)
        doc_tokens = np.diff(doc_offsets) + 1
        piece_counts = -(-doc_tokens // packing.capacity)
        doc_indexes = np.repeat(np.arange(len(batch)), piece_counts)
        starts = (
            expand_ranges(np.zeros_like(piece_counts), piece_counts) * packing.capacity
        )
        lengths = np.minimum(doc_tokens[doc_indexes] - starts, packing.capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indexes),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indexes],
                "group": batch["group"].take(doc_indexes),
                "ids": from_flat_buffers(ids, sizes_to_offsets(lengths)),
            }
        )


def _assign_to_sequences(packing: PackingConfig, batches: Batches) -> Batches:
    """Assign a sequence and offset to each of the sorted pieces, starting a new packer for each group."""
    current_group = None
    packer = FirstFitPacker(packing.capacity)
    for batch in (
        input_batch[chunk]
        for input_batch in batches
        for chunk in slice_by_size(input_batch["length"].to_numpy(), SLICE_BYTES)
    ):
        sequence_ids, offsets = [], []
        for group, length in zip(
            batch["group"].to_pylist(), batch["length"].to_pylist()
        ):
            if group != current_group:
                current_group = group
                packer = FirstFitPacker(packing.capacity)
            bin_index, offset = packer.place(length)
            sequence_ids.append(group * _SEQUENCES_PER_GROUP + bin_index)
            offsets.append(offset)
        data = to_flat_buffers(batch["ids"])[0]
        buffer_offsets = sizes_to_offsets(batch["length"].to_numpy())
        ids = from_flat_buffers(
            data.view(f"<u{len(data) // buffer_offsets[-1]}").astype(TOKEN_ID_DTYPE),
            buffer_offsets,
        )
        piece_columns = {
            name: batch[name] for name in ("doc_id", "start", "length", "doc_tokens")
        }
        yield pa.record_batch(
            piece_columns | {"sequence_id": sequence_ids, "offset": offsets, "ids": ids}
        )
