"""Write web pages to WARC archives, deduplicating identical payloads."""

import base64
import datetime as dt
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careframe.llm.files import creating, resolve_new_folder_uri
from careframe.llm.warc_format import encode_chunked, format_record
from careframe.llm.workers import map_batches, slice_texts
from careframe.operators.skew import lookup, repeat_rows
from careframe.sources.storage import child_path, materialize

MANIFEST = "_manifest"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_COMPRESSION_LEVEL = 3
_GZIP_MEMBER = 16 + zlib.MAX_WBITS

# SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
_PAYLOAD_DEDUP_KEY = ["sha1", "second_hash"]

_ARCHIVE_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    archive_bytes: int = 1 << 30,
    captured_at: dt.datetime | None = None,
) -> DataFrame:
    """Write each (page_id, url, html) row as a record to gzipped WARC files in a new ``folder``.

    Among pages with identical html, the one with the largest ID (then url) becomes a response
    record that stores the payload in chunks of ``chunk_bytes``. The others become revisit records
    that refer to it. A response longer than ``segment_bytes`` is split using continuation records,
    which may span files because the writer rolls over at ``archive_bytes``. Returns the manifest
    (archive, n_records and n_bytes), which is written last.

    Null html is treated as empty, a null url becomes ``about:blank``, and a null ID sorts lowest.
    Spaces and control characters in a url are percent-encoded. Duplicate rows become revisits.
    Other columns are ignored, and empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    folder_uri = resolve_new_folder_uri(spark, folder)
    date = (
        (captured_at or dt.datetime.now())
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    layout = _RecordLayout(
        uuid.uuid5(uuid.NAMESPACE_URL, folder_uri), date, segment_bytes, chunk_bytes
    )

    def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        parts = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["payload"])
        )
        captures = enumerate(capture for part in parts for capture in part.to_pylist())
        records = chain.from_iterable(
            layout.records(row, (partition_id, i)) for i, row in captures
        )
        for file_index, first_record in enumerate(records):
            filename = f"pages-{partition_id:08}-{file_index:05}.warc.gz"
            n_records = 0
            n_bytes = 0
            with creating(child_path(folder_uri, filename)) as stream:
                for record in chain([first_record], records):
                    n_bytes += stream.write(
                        zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_MEMBER)
                    )
                    n_records += 1
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch([[filename], [n_records], [n_bytes]], _ARCHIVE_SCHEMA)

    manifest_path = child_path(folder, MANIFEST, "archives")
    map_batches(
        _prepare_captures(pages), write_archives, _ARCHIVE_SCHEMA
    ).write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def _prepare_captures(pages: DataFrame) -> DataFrame:
    """Deduplicate payloads, returning sha1, page, holder and payload for each input row.

    ``holder`` is the canonical page whose response stores the payload; revisits have a null
    payload. Rows are sorted within partitions so that task retries split them into the same files.
    """
    hashed = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns(
        {"sha1": F.unhex(F.sha1("payload")), "second_hash": F.xxhash64("payload")}
    )
    responses = hashed.groupBy(*_PAYLOAD_DEDUP_KEY).agg(
        F.max("page").alias("page"),
        F.max("page").alias("holder"),
        F.first("payload").alias("payload"),
    )

    page_counts = materialize(
        hashed.groupBy(*_PAYLOAD_DEDUP_KEY, "page").agg(F.count("*").alias("copies"))
    )
    duplicate_payloads = (
        page_counts.groupBy(*_PAYLOAD_DEDUP_KEY)
        .agg(F.max("page").alias("holder"), F.sum("copies").alias("visits"))
        .where(F.col("visits") > 1)
    )
    is_canonical = (F.col("page") == F.col("holder")).cast("int")
    revisits = (
        lookup(page_counts, duplicate_payloads, _PAYLOAD_DEDUP_KEY, "inner")
        .withColumn("copies", F.col("copies") - is_canonical)
        .where(F.col("copies") > 0)
    )
    responses = responses.sortWithinPartitions(*_PAYLOAD_DEDUP_KEY)
    revisits = repeat_rows(revisits, "copies").sortWithinPartitions(
        *_PAYLOAD_DEDUP_KEY, "page"
    )
    captures = responses.unionByName(revisits, allowMissingColumns=True)
    return captures.select("sha1", "page", "holder", "payload")


@dataclass(frozen=True)
class _RecordLayout:
    """Serializes captures as WARC records using the settings for one run."""

    namespace: uuid.UUID
    date: str
    segment_bytes: int
    chunk_bytes: int

    def records(self, capture: dict, place: tuple[int, int]) -> Iterator[bytes]:
        """Yield a capture's records. ``place`` (partition ID, row index) distinguishes duplicates."""
        digest = base64.b32encode(capture["sha1"]).decode()
        response_id = self._record_id(digest, *capture["holder"].values())
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": response_id,
            "WARC-Date": self.date,
            "WARC-Target-URI": _encode_target_uri(capture["page"]["url"]),
            "WARC-Page-ID": capture["page"]["page_id"],
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if capture["payload"] is None:
            fields |= {
                "WARC-Type": "revisit",
                "WARC-Record-ID": self._record_id(*place),
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": response_id,
                "WARC-Refers-To-Target-URI": _encode_target_uri(
                    capture["holder"]["url"]
                ),
                "WARC-Refers-To-Date": self.date,
            }
            yield format_record(fields, _HTTP_HEAD)
            return
        block = _HTTP_HEAD + encode_chunked(capture["payload"], self.chunk_bytes)
        if len(block) <= self.segment_bytes:
            yield format_record(fields, block)
        else:
            yield from self._segments(fields, block)

    def _segments(self, fields: dict, block: bytes) -> Iterator[bytes]:
        size = self.segment_bytes
        yield format_record(fields | {"WARC-Segment-Number": 1}, block[:size])
        for segment_number, start in enumerate(range(size, len(block), size), 2):
            continuation = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": self._record_id(
                    fields["WARC-Record-ID"], segment_number
                ),
                "WARC-Date": self.date,
                "WARC-Target-URI": fields["WARC-Target-URI"],
                "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if start + size >= len(block) else None
                ),
            }
            yield format_record(continuation, block[start : start + size])

    def _record_id(self, *key_parts: object) -> str:
        return f"<{uuid.uuid5(self.namespace, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or "about:blank"
    )
