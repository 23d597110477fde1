"""Encode documents to token ids and decode them again, without a shuffle.

Ids are stored as binary values of little-endian unsigned 32-bit integers. A trainer can read them with
`numpy.frombuffer`, and Spark transfers them much faster than arrays.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.bpe.codec import codec_for, unpack_token_ids
from wardflow.llm.bpe.vocabulary import Vocabulary
from wardflow.llm.corpus import select_doc_text
from wardflow.llm.tasks import Batches, map_batches, rebatch_by_text_bytes


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, `ids` and `offsets` (each token's starting byte in the text).

    With `round_trip`, the same task also decodes the ids into the binary column `decoded`.

    Null or empty text has no tokens, and long text is not truncated. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """

    def encode(batches: Batches) -> Batches:
        codec = codec_for(vocabulary)
        for batch in rebatch_by_text_bytes(batches):
            ids = codec.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": _count_tokens(ids),
                "ids": ids,
                "offsets": codec.offsets(ids),
            }
            yield pa.record_batch(
                columns | {"decoded": codec.decode(ids)} if round_trip else columns
            )

    schema = "doc_id long, n_tokens long, ids binary, offsets binary"
    return map_batches(
        select_doc_text(docs),
        encode,
        f"{schema}, decoded binary" if round_trip else schema,
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` to bytes, returning `doc_id` and `decoded`. Null ids decode to empty bytes; an unknown id raises."""

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": codec_for(vocabulary).decode(batch["ids"]),
                }
            )

    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b""))
    ).toDF("doc_id", "ids")
    return map_batches(ids_df, decode, "doc_id long, decoded binary")


def encoded_lengths(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and `n_tokens` as in `encode_documents`, without sending the ids back from Python."""

    def compute_lengths(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches):
            lengths = _count_tokens(codec_for(vocabulary).encode(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": lengths})

    return map_batches(
        select_doc_text(docs), compute_lengths, "doc_id long, n_tokens long"
    )


def _count_tokens(encoded: pa.Array) -> np.ndarray:
    return np.diff(unpack_token_ids(encoded)[1])
