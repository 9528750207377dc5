"""Write pages to WARC archives and read archives back, processing files in parallel."""

import hashlib
import io
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultboard.llm.columns import limit_arrow_batch_size, sanitize_text
from faultboard.llm.warc_format import (
    GZIP_WBITS,
    WarcRecord,
    gzip_record,
    format_sha1_digest,
    parse_digest,
    read_records,
)
from faultboard.operators.joins import skew_safe_join
from faultboard.sinks.files import HadoopFolder
from faultboard.sinks.scratch import materialize

MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Approximate size of the record batches exchanged between Python and Spark.
RECORD_BATCH_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 25

# Spark loads archives up to this size into memory. Larger ones are streamed inside the task.
FETCH_BYTES = 1 << 26

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, refers_to_record string,"
    " page_id string, url string, date string, http_status int, payload binary,"
    " payload_bytes long, payload_digest string, error string"
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as the response and the others as revisits of it. Records are dated ``captured_at``
    (default: now). Spark commits the files, so task retries do not create duplicates.

    Null html becomes an empty payload and a null URL becomes ``about:blank``. A page without an id
    gets no ``Page-ID`` header and is never a revisit target. Duplicate rows produce duplicate
    records, so a tie for the largest id produces several responses. Records are never split,
    regardless of size. Other columns are ignored, and empty input produces an empty archive.
    """
    limit_arrow_batch_size(pages_df.sparkSession)
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.coalesce(
            F.nullif(sanitize_text("url"), F.lit("")), F.lit("about:blank")
        ).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    serialized_df = _with_revisit_targets(payloads_df, min_revisit_bytes).mapInArrow(
        partial(_serialize_record_batches, date), "run binary"
    )
    # Spark has no binary sink, but its text sink writes bytes unchanged. The line separator
    # appended to each row restores the trailing zero byte stripped from each batch.
    writer = serialized_df.select(F.col("run").cast("string")).write
    writer = writer.option(
        "maxRecordsPerFile", max(archive_bytes // RECORD_BATCH_BYTES, 1)
    )
    writer.text(str(output_dir), compression="none", lineSep="\0")
    HadoopFolder(pages_df.sparkSession, output_dir).change_suffixes(".txt", ".warc.gz")


def read_archives(
    spark: SparkSession, path: str, fetch_bytes: int = FETCH_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files at or below ``path``, returning one row per record.

    Each archive is read sequentially by one task. Lengths, checksums and digests are validated;
    an invalid record has ``error`` set and does not affect other records. ``payload_digest`` is
    hex-encoded. Revisits have no payload of their own; see ``resolve_revisits``. Archives larger
    than ``fetch_bytes`` are streamed and must be on a file system that pyarrow can open.
    """
    limit_arrow_batch_size(spark)
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files_df = reader.format("binaryFile").load(str(path))
    small_files_df = files_df.where(F.col("length") <= fetch_bytes).select(
        "path", "content"
    )
    large_files_df = files_df.where(F.col("length") > fetch_bytes).select(
        "path", F.lit(None).cast("binary")
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    read_batches = partial(_read_record_batches, to_arrow_schema(schema))
    records_df = small_files_df.union(large_files_df).mapInArrow(read_batches, schema)
    return records_df.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Drop payloads and give each revisit its response's size and page id (``refers_to``).

    A revisit gets an ``error`` if no valid record matches its referenced id and digest.
    """
    metadata_df = materialize(records_df.drop("payload"))
    valid_df = metadata_df.where(
        F.col("payload_bytes").isNotNull() & F.col("error").isNull()
    )
    originals_df = valid_df.groupBy(
        F.col("record_id").alias("refers_to_record"), "payload_digest"
    ).agg(
        F.max("payload_bytes").alias("payload_bytes"),
        F.max("page_id").alias("refers_to"),
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = metadata_df.where(is_revisit).drop("payload_bytes")
    resolved_df = skew_safe_join(
        revisits_df, originals_df, ["refers_to_record", "payload_digest"], "left"
    )
    missing_error = F.when(
        F.col("payload_bytes").isNull(), "the revisited record is missing"
    )
    resolved_df = resolved_df.withColumn("error", F.coalesce("error", missing_error))
    return metadata_df.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _with_revisit_targets(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page that each revisit refers to.

    Payloads are compared by SHA-256, since SHA-1 has known collisions. Only digests are aggregated;
    payloads are shuffled only if there are too many duplicate digests to broadcast.
    """
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    digests_df = materialize(
        df.select("content", "page_id", "url", F.length("payload").alias("size"))
    )
    duplicates_df = (
        digests_df.where(F.col("size") >= min_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where((F.col("copies") > 1) & F.col("original.page_id").isNotNull())
    )
    joined_df = skew_safe_join(
        df, materialize(duplicates_df), ["content"], "left", like=digests_df
    )
    is_other_page = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    original = F.when(is_other_page, F.col("original")).alias("original")
    return joined_df.select("page_id", "url", "payload", original)


def _serialize_record_batches(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of concatenated gzip members, each batch without its trailing zero byte."""
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    for members in _batch_by_size(
        (_build_page_record(date, **page) for page in pages), len
    ):
        # A member ends with the high byte of its uncompressed size, which is nonzero from 16 MiB.
        # Append an empty member in that case so the batch still ends in zero.
        if members[-1][-1]:
            members.append(zlib.compress(b"", wbits=GZIP_WBITS))
        yield pa.record_batch({"run": [b"".join(members)[:-1]]})


def _build_page_record(
    date: str, page_id: int | None, url: str, payload: bytes, original: dict | None
) -> bytes:
    digest = format_sha1_digest(payload)
    http_header = HTTP_HEADER_TEMPLATE % len(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if not original:
        return gzip_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(date, digest, **original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    return gzip_record(headers | revisit_headers, http_header)


def _make_record_id(date: str, digest: str, page_id: int | None, url: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {date} {digest}').urn}>"


def _read_record_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open_archive(path, content) as archive:
                for records in _batch_by_size(
                    read_records(archive), _estimate_record_size
                ):
                    yield pa.RecordBatch.from_pylist(
                        [_record_to_row(path, record) for record in records], schema
                    )


def _open_archive(path: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    return io.BufferedReader(
        filesystem.open_input_file(fs_path), 8 * RECORD_BATCH_BYTES
    )


def _estimate_record_size(record: WarcRecord) -> int:
    return len(record.payload or b"") + sum(map(len, record.headers.values())) + 100


def _record_to_row(path: str, record: WarcRecord) -> dict:
    get_header = record.headers.get
    payload = record.payload
    if (declared_digest := get_header("warc-payload-digest")) and not record.error:
        digest = parse_digest(declared_digest)[1].hex()
    else:
        digest = None if payload is None else hashlib.sha1(payload).hexdigest()
    return {
        "file": path,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to_record": get_header("warc-refers-to"),
        "page_id": get_header("page-id"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "http_status": record.http_status,
        "payload": payload,
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": digest,
        "error": record.error,
    }


def _batch_by_size(
    values: Iterable, size_fn: Callable[[object], int]
) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for value in values:
        batch.append(value)
        batch_bytes += size_fn(value)
        if batch_bytes >= RECORD_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
