"""Write web pages to WARC archives and read them back, reassembling segmented records."""

import gzip
import hashlib
import io
import string
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.llm import files, warc_format
from cohortmill.llm.tasks import Batches, map_batches
from cohortmill.llm.warc_format import WarcFormatError, record_id, parse_int64
from cohortmill.operators.joins import summary_join
from cohortmill.sources import storage
from cohortmill.sources.parquet import write_parquet
from cohortmill.sources.workspace import materialize

DEFAULT_TARGET_URI = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_METADATA_SCHEMA = (
    "file string, record_id string, record_type string, page_id long, url string, "
    "refers_to_id string, declared_digest string, content_type string"
)
_RECORD_SCHEMA = f"{_METADATA_SCHEMA}, payload binary, n_segments long, problem string"
_SEGMENT_SCHEMA = f"{_METADATA_SCHEMA}, origin_id string, number long, total_length long, block binary"

_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 256

Record = dict[str, Any]


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16 * 2**10,
    chunk_bytes: int = 4 * 2**10,
    gzip_level: int = 1,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new folder and return the file manifest.

    The payload is the UTF-8 HTML (empty if null), in HTTP chunks of ``chunk_bytes``. Payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response
    record and the others get revisit records. Blocks larger than ``segment_bytes`` are split into
    continuation records. Each record is a separate gzip member, and the page id is stored in a
    ``Page-ID`` header.

    A missing URL is written as ``about:blank``. A page with a null id always gets a response
    record. Duplicate rows are all written, with the same record id.
    """
    spark = pages.sparkSession
    folder = files.require_empty_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = _rows(batches)
        if (first := next(rows, None)) is None:
            return
        n_pages = 0
        with files.task_file(folder, ".warc.gz") as (name, stream):
            for page in chain([first], rows):
                n_pages += 1
                fields, block = _build_page_record(page, date, chunk_bytes)
                for record in warc_format.segment_record(fields, block, segment_bytes):
                    stream.write(gzip.compress(record, gzip_level, mtime=0))
        yield pa.record_batch({"file": [name], "n_pages": [n_pages]})

    pages_with_originals = summary_join(hashed_pages, originals, ["digest"], "left")
    manifest = map_batches(
        pages_with_originals, write_partition, "file string, n_pages long"
    )
    return write_parquet(manifest, storage.join(folder, "manifest"))


def read_warc(
    spark: SparkSession, folder: str, buffered_bytes: int = files.BUFFERED_FILE_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per logical record.

    Segments may be spread across files, out of order or duplicated. They are grouped by origin id,
    concatenated in segment order and validated against the declared total length. Unsegmented
    records are not shuffled. ``payload`` is the dechunked HTTP body, or the raw block if not HTTP.

    Corrupt data never fails the job. A record with missing segments, malformed chunks, or a length
    or SHA-256 mismatch gets an error message in ``problem`` and a null payload. A truncated file
    yields its complete records plus one row with the error.
    """
    record_schema, segment_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_RECORD_SCHEMA, _SEGMENT_SCHEMA)
    )

    def read_unsegmented(batches: Batches) -> Batches:
        records = (
            record
            for record in _read_raw_records(batches)
            if not record.get("origin_id")
        )
        assembled = (
            record if "problem" in record else _assemble_record([record])
            for record in records
        )
        return _batch_records(assembled, record_schema, "payload")

    def read_segments(batches: Batches) -> Batches:
        segments = (
            record for record in _read_raw_records(batches) if record.get("origin_id")
        )
        return _batch_records(segments, segment_schema, "block")

    def reassemble(batches: Batches) -> Batches:
        groups = groupby(_rows(batches), itemgetter("origin_id"))
        return _batch_records(
            (_assemble_record(list(segments)) for _, segments in groups),
            record_schema,
            "payload",
        )

    archives = files.scan_files(spark, folder, "*.{warc,warc.gz}", buffered_bytes)
    sorted_segments = (
        map_batches(archives, read_segments, _SEGMENT_SCHEMA)
        .groupBy(*(name for name in segment_schema.names if name != "file"))
        .agg(F.min("file").alias("file"))
        .repartition("origin_id")
        .sortWithinPartitions("origin_id", "number")
    )
    unsegmented = map_batches(archives, read_unsegmented, _RECORD_SCHEMA)
    return unsegmented.unionByName(
        map_batches(sorted_segments, reassemble, _RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with its full payload's size and SHA-256.

    A revisit inherits both values from the response it references, and stores that response's page
    id in ``refers_to``. Size and digest are null if the response is missing or corrupt. Duplicate
    records are dropped.
    """
    captures = materialize(
        records.where(F.col("record_type").isin("response", "revisit"))
        .select(
            "record_id",
            "page_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            "refers_to_id",
        )
        .distinct()
    )
    referenced_ids = captures.select("refers_to_id").distinct()
    originals = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"),
        F.struct("page_id", "payload_bytes", "payload_digest").alias("original"),
    )
    originals = originals.join(referenced_ids, "refers_to_id", "left_semi")
    return summary_join(captures, originals, ["refers_to_id"], "left").select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "original.payload_digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def _build_page_record(
    page: Record, date: str, chunk_bytes: int
) -> tuple[dict[str, object], bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    original = page["original"]
    if original is None or page["page_id"] in (None, original["page_id"]):
        return fields, warc_format.build_chunked_response(page["payload"], chunk_bytes)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id(
            original["page_id"], original["url"], page["digest"]
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, warc_format.RESPONSE_HEAD


def _encode_target_uri(url: str | None) -> str:
    return quote(url or DEFAULT_TARGET_URI, safe=string.punctuation)


def _read_raw_records(batches: Batches) -> Iterator[Record]:
    """Yield the raw records in this partition's files, without reassembling segments."""
    for name, raw in files.open_files(batches):
        stream = (
            gzip.GzipFile(fileobj=raw)
            if name.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            for fields, block in warc_format.parse_records(stream):
                segment_number = parse_int64(fields.get("warc-segment-number"))
                record_id = fields.get("warc-record-id")
                yield {
                    "file": name,
                    "record_id": record_id,
                    "record_type": fields.get("warc-type"),
                    "page_id": parse_int64(fields.get("page-id")),
                    "url": fields.get("warc-target-uri"),
                    "refers_to_id": fields.get("warc-refers-to"),
                    "declared_digest": fields.get("warc-payload-digest"),
                    "content_type": fields.get("content-type"),
                    "origin_id": fields.get(
                        "warc-segment-origin-id", record_id if segment_number else None
                    ),
                    "number": segment_number,
                    "total_length": parse_int64(
                        fields.get("warc-segment-total-length")
                    ),
                    "block": block,
                }
        except (WarcFormatError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"file": name, "problem": f"unreadable rest of file: {error}"}


def _assemble_record(segments: list[Record]) -> Record:
    """Build a logical record from an unsegmented record or one origin's sorted segments."""
    first = segments[0]
    record_id = first["origin_id"] or first["record_id"]
    record = first | {"record_id": record_id, "n_segments": len(segments)}
    try:
        return record | {"payload": _extract_payload(first, _concat_segments(segments))}
    except WarcFormatError as error:
        return record | {"problem": str(error)}


def _concat_segments(segments: list[Record]) -> bytes:
    block = b"".join(segment["block"] for segment in segments)
    if segments[0]["origin_id"]:
        numbers = [segment["number"] for segment in segments]
        total_length = segments[-1]["total_length"]
        if len(set(numbers)) < len(numbers):
            raise WarcFormatError("conflicting segments")
        if numbers != list(range(1, len(segments) + 1)) or total_length is None:
            raise WarcFormatError("missing segments")
        if total_length != len(block):
            raise WarcFormatError("wrong total length")
    return block


def _extract_payload(record: Record, block: bytes) -> bytes | None:
    if record["record_type"] == "revisit":
        return None
    is_http = (record["content_type"] or "").lower().startswith("application/http")
    payload = warc_format.extract_response_payload(block) if is_http else block
    algorithm, _, declared_digest = (
        (record["declared_digest"] or "").lower().partition(":")
    )
    is_sha256_hex = algorithm == "sha256" and len(declared_digest) == 64
    if is_sha256_hex and declared_digest != hashlib.sha256(payload).hexdigest():
        raise WarcFormatError("wrong payload digest")
    return payload


def _rows(batches: Batches) -> Iterator[Record]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _batch_records(
    records: Iterable[Record], schema: pa.Schema, binary_column: str
) -> Batches:
    pending, pending_bytes = [], 0
    for record in records:
        pending.append(record)
        pending_bytes += len(record.get(binary_column) or b"")
        if pending_bytes >= _BATCH_BYTES or len(pending) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)
