"""Read and write WARC files as chunks: one row per record id and chunk number, so large records never make large rows.

Tasks stream the files through Arrow's file systems, so the folder must be on a shared mount, HDFS, S3, GCS or Azure.
"""

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.dates import floor_div
from wardflow.llm.corpus import sanitize_text
from wardflow.llm.tasks import SLICE_BYTES, Batches, map_batches
from wardflow.llm.web.warc_format import Chunk, read_records, write_records
from wardflow.operators.lineage import stored
from wardflow.operators.lookup import Lookup
from wardflow.operators.projection import select_once
from wardflow.sources.files import Folder

CHUNK_BYTES = 64 * 1024
# Below this size, a revisit record would be no smaller than the payload it replaces.
MIN_REVISIT_BYTES = 100
PAGE_ID_HEADER = "Page-ID"

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.string(),
        "file": pa.string(),
        "record_no": pa.int64(),
    }
)
_WRITE_COLUMNS = ("record_id", "chunk_no", "is_last", "headers", "http_head", "data")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CHUNK_OVERHEAD_BYTES = 1024


def build_page_chunks(
    pages: DataFrame, captured_at: datetime, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert each row of `page_id`, `url` and `html` to a chunked WARC record for `write_archives`.

    Identical payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the page with the smallest id becomes
    a response record, and the others become revisit records with no payload. Only digests are shuffled to find them.

    Null HTML becomes an empty payload, and a null or empty URL becomes 'about:blank'. Null ids sort last.
    Duplicate rows produce identical records, and long pages span as many chunks as needed. Other columns
    are ignored, and empty input returns no rows.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"),
        _target_uri(),
        sanitize_text("html").cast("binary"),
    )
    payloads = select_once(
        payloads.toDF("page_id", "uri", "payload"), "*", digest=F.sha2("payload", 256)
    )
    records = payloads.withColumn("record_id", _record_id())

    original_id = F.min_by(
        "record_id", F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    ).alias("original")
    dedup_candidates = records.filter(F.length("payload") >= MIN_REVISIT_BYTES)
    digest_groups = dedup_candidates.groupBy("digest").agg(
        original_id, F.count("*").alias("n")
    )
    joined = Lookup(digest_groups.filter("n > 1").drop("n"), "digest").join(
        records, "left"
    )

    is_revisit = (F.col("original") != F.col("record_id")).eqNullSafe(True)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_head = F.format_string(_HTTP_HEAD, F.length("payload")).cast("binary")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original")),
        PAGE_ID_HEADER: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.length(body),
    }
    return _split_into_chunks(
        select_once(
            joined,
            "record_id",
            headers=_build_non_null_map(headers),
            head=http_head,
            body=body,
        ),
        chunk_bytes,
    )


def write_archives(chunks: DataFrame, path: str, level: int = 3) -> int:
    """Write one `.warc.gz` file per partition to a new folder and return the record count.

    A record's chunks must be contiguous and in order, as returned by `build_page_chunks` and `read_archives`.
    After a shuffle, repartition by record and sort by record and chunk number. Files are renamed into place only
    when complete, and task retries overwrite them, so a lost executor leaves no partial or duplicate records.
    """
    folder = Folder(chunks.sparkSession, path)
    if folder.exists():
        raise FileExistsError(f"{path} exists already")
    folder.file_system.mkdirs(folder.location)
    uri = folder.file_system.makeQualified(folder.location).toUri().toASCIIString()
    record_counts = map_batches(
        chunks.select(*_WRITE_COLUMNS), partial(_write_file, uri, level), "records long"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under `path` into rows with the fields of `Chunk`.

    `file` and `record_no` uniquely identify a record even if its id is duplicated. Each file is read by one task.
    A folder with no archives returns no rows, and a corrupt archive fails the job.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = spark.createDataFrame(_CHUNK_SCHEMA.empty_table()).schema.toDDL()
    return map_batches(
        files.select("_metadata.file_path"), partial(_read_files, chunk_bytes), schema
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record with `record_id`, `headers`, and the computed `payload_bytes` and `payload_sha256`.

    A revisit takes its size, digest and `original_headers` from the record it refers to; all three are null
    if that record is missing. `intact` is whether the digest matches the record's declared SHA-256, if it has one.
    """
    payload_stats = F.when(
        F.col("is_last"), F.struct("payload_bytes", "payload_sha256")
    )
    metadata = chunks.filter("chunk_no = 0 OR is_last").select(
        "file", "record_no", "record_id", "headers", payload_stats
    )
    metadata = stored(
        metadata.toDF("file", "record_no", "record_id", "headers", "figures")
    )
    # Only multi-chunk records have their headers and payload stats in separate rows.
    is_complete = F.col("headers").isNotNull() & F.col("figures").isNotNull()
    aggs = (F.any_value(name, True).alias(name) for name in ("headers", "figures"))
    records = metadata.filter(is_complete).unionByName(
        metadata.filter(~is_complete).groupBy(*metadata.columns[:3]).agg(*aggs)
    )

    is_revisit = F.col("headers")["WARC-Type"].eqNullSafe("revisit")
    revisits = records.filter(is_revisit).select(
        "record_id", "headers", F.col("headers")["WARC-Refers-To"].alias("to")
    )
    targets = records.selectExpr(
        "record_id AS to", "headers AS original_headers", "figures"
    )
    originals = (
        Lookup(revisits.select("to").distinct(), "to")
        .join(targets)
        .dropDuplicates(["to"])
    )
    resolved = Lookup(originals, "to").join(revisits, "left")
    declared_digest = F.regexp_extract(
        F.col("headers")["WARC-Payload-Digest"], "^sha256:([0-9a-f]{64})$", 1
    )
    intact = F.when(
        declared_digest != "", declared_digest == F.col("figures.payload_sha256")
    ).alias("intact")
    index = resolved.unionByName(records.filter(~is_revisit), allowMissingColumns=True)
    return index.select("record_id", "headers", "figures.*", "original_headers", intact)


def _target_uri() -> Column:
    uri = F.coalesce(F.nullif(sanitize_text("url"), F.lit("")), F.lit("about:blank"))
    for character in "\t\n\r ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _record_id() -> Column:
    """Derive a version 8 UUID from the record's content, so ids are deterministic across task retries."""
    content_hash = F.sha2(F.concat_ws(" ", "digest", "uri", "page_id"), 256)
    return F.regexp_replace(
        content_hash, "(.{8})(.{4}).(...).(...)(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_non_null_map(values: dict[str, Column]) -> Column:
    entries = (
        part
        for name, value in values.items()
        for part in (F.lit(name), value.cast("string"))
    )
    return F.map_filter(F.create_map(*entries), lambda _, value: value.isNotNull())


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last_chunk_no = floor_div(F.greatest(F.length("body") - 1, F.lit(0)), chunk_bytes)
    chunk_no = F.col("chunk_no")
    return records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    ).select(
        "record_id",
        chunk_no,
        (chunk_no == last_chunk_no).alias("is_last"),
        F.when(chunk_no == 0, F.col("headers")).alias("headers"),
        F.when(chunk_no == 0, F.col("head")).alias("http_head"),
        F.substring(
            "body", (chunk_no * chunk_bytes + 1).cast("int"), chunk_bytes
        ).alias("data"),
    )


def _write_file(folder_uri: str, level: int, batches: Batches) -> Batches:
    chunks = (
        Chunk(*row)
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in zip(
            *(
                column.to_pylist(maps_as_pydicts="strict")
                for column in batch.slice(start, 256).columns
            )
        )
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    task = TaskContext.get()
    file_system, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/_attempt-{task.taskAttemptId()}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        record_count = write_records(chain([first_chunk], chunks), stream, level)
    file_system.move(temp_path, f"{folder}/part-{task.partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [record_count]})


def _read_files(chunk_bytes: int, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        record_no = 0
        for chunk in _read_file_chunks(uri, chunk_bytes):
            rows.append((*chunk, uri, record_no))
            record_no += chunk.is_last
            buffered_bytes += len(chunk.data) + _CHUNK_OVERHEAD_BYTES
            if buffered_bytes >= SLICE_BYTES:
                yield _to_record_batch(rows)
                rows, buffered_bytes = [], 0
    yield _to_record_batch(rows)


def _read_file_chunks(uri: str, chunk_bytes: int) -> Iterator[Chunk]:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_stream(path, compression=None) as raw:
        yield from read_records(
            gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw),
            chunk_bytes,
        )


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_CHUNK_SCHEMA)))
