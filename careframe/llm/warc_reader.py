"""Read WARC archives and reassemble segmented records, including those that span files."""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.llm.files import open_input_stream
from careframe.llm.warc_format import (
    CorruptRecordError,
    extract_http_payload,
    parse_records,
    sha1_base32,
    parse_int64,
)
from careframe.llm.workers import SLICE_BYTES, map_batches, slice_texts
from careframe.operators.skew import lookup
from careframe.sources.storage import materialize

_METADATA_FIELDS = {
    "archive": pa.string(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "url": pa.string(),
    "page_id": pa.int64(),
    "refers_to_record": pa.string(),
    "content_type": pa.string(),
    "stated_digest": pa.string(),
}
_SEGMENT_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {
        "origin": pa.string(),
        "number": pa.int64(),
        "total": pa.int64(),
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {
        "n_segments": pa.int64(),
        "status": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b"
_ROW_OVERHEAD_BYTES = 500


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``folder``, returning one row per record.

    The columns are archive, record_id, record_type, url, page_id, refers_to_record, content_type,
    stated_digest, n_segments, status, payload_digest (base32 SHA-1) and payload (with HTTP headers
    and chunked framing removed). Missing fields and revisit payloads are null.

    Files are streamed twice so that only segments need to be shuffled, keyed by origin ID.
    Segments are deduplicated; unsegmented records are not.
    The payload is null for every status other than ``ok``:

    - ``missing_segment``: numbering is not contiguous from 1 to a segment with the total length;
    - ``conflicting_segment``: segments with the same number differ, or one follows the final one;
    - ``length_mismatch``: segment lengths do not sum to the declared total length;
    - ``bad_framing``: the HTTP message or its chunks are malformed or truncated;
    - ``digest_mismatch``: the payload's SHA-1 does not match the declared digest;
    - ``unreadable``: placeholder row for the unreadable remainder of a corrupt file.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(folder)
    )
    paths = files.select(F.col("_metadata.file_path").alias("path"))
    unsegmented = map_batches(paths, _read_unsegmented_records, _RECORD_SCHEMA)
    segments = (
        map_batches(paths, _segments, _SEGMENT_SCHEMA)
        .withColumn("block_hash", F.sha2("block", 256))
        .dropDuplicates(["origin", "number", "total", "block_hash"])
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
    )
    return unsegmented.unionByName(
        map_batches(segments, _reassemble_records, _RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return payload metadata for :func:`read_warc` records, resolving revisits to their responses.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to (the response's
    page ID), n_segments and status, which is ``missing_response`` for an unmatched revisit.
    """
    with_sizes = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    metadata = materialize(
        with_sizes.drop("payload", "archive", "url", "stated_digest")
    )
    responses = (
        metadata.where(
            F.col("payload_digest").isNotNull() & F.col("record_id").isNotNull()
        )
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
                "response"
            )
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = lookup(metadata.where(is_revisit), responses, ["refers_to_record"])
    is_unmatched = is_revisit & F.col("response").isNull()
    return revisits.unionByName(
        metadata.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        F.coalesce("payload_bytes", "response.payload_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "response.payload_digest").alias("payload_digest"),
        "record_type",
        F.col("response.page_id").alias("refers_to"),
        "n_segments",
        F.when(is_unmatched, "missing_response")
        .otherwise(F.col("status"))
        .alias("status"),
    )


def _read_unsegmented_records(
    paths: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        record for record in _read_raw_records(paths) if not record.get("origin")
    )
    return _batch_rows(
        (_decode_record([record]) for record in records), _RECORD_SCHEMA, "payload"
    )


def _segments(paths: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (record for record in _read_raw_records(paths) if record.get("origin"))
    return _batch_rows(segments, _SEGMENT_SCHEMA, "block")


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["block"])
    )
    groups = groupby(
        (row for part in parts for row in part.to_pylist()), itemgetter("origin")
    )
    return _batch_rows(
        (_decode_record(list(group)) for _, group in groups), _RECORD_SCHEMA, "payload"
    )


def _read_raw_records(paths: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield raw records in file order, ending a corrupt file with a record whose block is None."""
    for path in (path for batch in paths for path in batch["path"].to_pylist()):
        with io.BufferedReader(open_input_stream(path), SLICE_BYTES) as stream:
            is_compressed = stream.peek(2).startswith(_GZIP_MAGIC)
            records = parse_records(
                gzip.GzipFile(fileobj=stream) if is_compressed else stream
            )
            try:
                yield from map(partial(_extract_record_fields, path), records)
            except (CorruptRecordError, EOFError, gzip.BadGzipFile, zlib.error):
                yield {"archive": path, "block": None}


def _extract_record_fields(archive: str, record: tuple[dict[str, str], bytes]) -> dict:
    fields, block = record
    origin_id = None
    if "warc-segment-number" in fields or fields.get("warc-type") == "continuation":
        declared_id = fields.get("warc-segment-origin-id") or fields.get(
            "warc-record-id"
        )
        origin_id = declared_id or sha1_base32(block)
    return {
        "archive": archive,
        "record_id": origin_id or fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": parse_int64(fields.get("warc-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "content_type": fields.get("content-type"),
        "stated_digest": fields.get("warc-payload-digest"),
        "origin": origin_id,
        "number": parse_int64(fields.get("warc-segment-number")),
        "total": parse_int64(fields.get("warc-segment-total-length")),
        "block": block,
    }


def _decode_record(segments: list[dict]) -> dict:
    """Decode one unsegmented record, or one record's ordered segments, into an output row."""
    record = segments[0] | {"n_segments": len(segments), "status": "ok"}
    try:
        block = _concat_segments(segments) if record.get("origin") else record["block"]
        if block is None:
            raise CorruptRecordError("unreadable")
        if record["record_type"] == "revisit":
            return record
        is_http = (record["content_type"] or "").lower().startswith("application/http")
        payload = extract_http_payload(block) if is_http else block
        digest = sha1_base32(payload)
        algorithm, _, expected = (record["stated_digest"] or "").upper().partition(":")
        if algorithm == "SHA1" and len(expected) == len(digest) and expected != digest:
            raise CorruptRecordError("digest_mismatch")
    except CorruptRecordError as error:
        return record | {"status": str(error)}
    return record | {"payload": payload, "payload_digest": digest}


def _concat_segments(segments: list[dict]) -> bytes:
    numbers = [segment["number"] for segment in segments]
    *preceding_totals, total_length = (segment["total"] for segment in segments)
    if len(set(numbers)) < len(numbers) or set(preceding_totals) - {None, total_length}:
        raise CorruptRecordError("conflicting_segment")
    if numbers != list(range(1, len(numbers) + 1)) or total_length is None:
        raise CorruptRecordError("missing_segment")
    block = b"".join(segment["block"] for segment in segments)
    if len(block) != total_length:
        raise CorruptRecordError("length_mismatch")
    return block


def _batch_rows(
    rows: Iterable[dict], schema: pa.Schema, data_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded batches, estimating each row's size from ``data_col``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _ROW_OVERHEAD_BYTES + len(row.get(data_col) or b"")
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
