"""Storage for a corpus as a single stream of token ids in compressed shard files.

A store is a folder of shards plus a Parquet ``manifest`` table, which is written last and records
each shard's offset in the stream. Documents never span shards. The shard format is little-endian:

    header      magic (8 bytes), body CRC-32 (4), document count (4), leading null doc_id count (8)
    documents   doc_ids (8 each), then each start offset and the final end offset (8 each)
    ids         token ids in the format of :mod:`careframe.llm.patched_blocks`
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.llm.files import creating, open_input_stream, resolve_new_folder_uri
from careframe.llm.patched_blocks import BlockReader, BlockWriter
from careframe.llm.pretokens import CachingEncoder
from careframe.llm.words import binary_array, sizes_to_offsets
from careframe.llm.workers import map_batches, slice_by_size, slice_texts
from careframe.operators.ordering import OrderedGroups, RunningSum
from careframe.settings import shuffle_partitions
from careframe.sources.storage import child_path, qualify_path, materialize

MANIFEST = "manifest"

_MAGIC = b"TOKPFOR1"
_HEADER = struct.Struct("<8sIIQ")
_TOKENS_PER_BATCH = 1 << 19

_SHARD_SCHEMA = pa.schema(
    {"shard": pa.string(), "n_documents": pa.int64(), "n_tokens": pa.int64()}
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class Shard:
    """A parsed shard file: ``doc_ids``, their token ``offsets``, and a reader for token ``ids``."""

    def __init__(self, content: bytes | memoryview) -> None:
        magic, checksum, n_documents, n_null_ids = _HEADER.unpack_from(content)
        body = memoryview(content)[_HEADER.size :]
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise ValueError("The file is not a token shard, or is damaged")
        doc_ids = np.frombuffer(body, "<i8", n_documents)
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < n_null_ids)
        self.offsets = np.frombuffer(body, "<i8", n_documents + 1, doc_ids.nbytes)
        self.ids = BlockReader(body[doc_ids.nbytes + self.offsets.nbytes :])


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    *,
    shard_tokens: int = 1 << 24,
    percentile: float = 90,
) -> DataFrame:
    """Encode each ``text``, append ``eos_token_id``, and write the tokens by ascending ``doc_id``.

    ``folder`` must be new. A shard is closed once it reaches ``shard_tokens`` tokens. Each block's
    bit width is chosen to fit ``percentile`` percent of its token ids. Returns the manifest, with
    columns shard, n_documents, n_tokens and start.

    A null or empty text is stored as just the EOS token, and long texts are never truncated. Every
    row is written: null doc_ids sort first, and rows with the same doc_id are ordered by text hash.
    Other columns are ignored. Empty input produces a store with no shards.
    """
    spark = documents.sparkSession
    folder_uri = resolve_new_folder_uri(spark, folder)
    encoder_bc = spark.sparkContext.broadcast(CachingEncoder.from_file(tokenizer_path))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows] for batch in batches for rows in slice_texts(batch["text"])
        )
        for shard_index, first_chunk in enumerate(chunks):
            writer = BlockWriter(percentile)
            doc_ids = []
            sizes = []
            for chunk in chain([first_chunk], chunks):
                token_ids, counts = encoder_bc.value.encode_texts(chunk["text"])
                writer.append(np.insert(token_ids, np.cumsum(counts), eos_token_id))
                doc_ids += chunk["doc_id"].to_pylist()
                sizes.append(counts + 1)
                if writer.count >= shard_tokens:
                    break
            name = f"shard-{TaskContext.get().partitionId():08}-{shard_index:06}.pfor"
            _write_shard(
                child_path(folder_uri, name), doc_ids, np.concatenate(sizes), writer
            )
            yield pa.record_batch(
                [[name], [len(doc_ids)], [writer.count]], _SHARD_SCHEMA
            )

    # The last two sort keys let range partitioning split skewed doc_ids and duplicate rows.
    sorted_df = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    ).orderBy("doc_id", "text_hash", "origin")
    shards_df = materialize(map_batches(sorted_df, write_shards, _SHARD_SCHEMA))
    offsets_df = OrderedGroups.of(shards_df, [], ["shard"]).annotate(
        shards_df, end=RunningSum("n_tokens")
    )
    manifest_df = offsets_df.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "end"
    )
    manifest_df.write.parquet(child_path(folder, MANIFEST))
    return spark.read.parquet(child_path(folder, MANIFEST))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token store as one row per document, with columns doc_id, start, n_tokens and ids.

    start is the document's offset in the token stream. ids holds its token ids, including the EOS
    token, as little-endian unsigned 32-bit integers. A corrupt shard fails the job.
    """
    folder_uri = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with open_input_stream(
                    child_path(folder_uri, entry["shard"])
                ) as stream:
                    shard = Shard(stream.read())
                yield from _read_shard_documents(shard, entry["start"])

    manifest_df = spark.read.parquet(child_path(folder, MANIFEST)).select(
        "shard", "start"
    )
    return map_batches(
        manifest_df.repartition(shuffle_partitions(spark)),
        read_shards,
        _DOCUMENT_SCHEMA,
    )


def _write_shard(
    uri: str, doc_ids: list[int | None], sizes: np.ndarray, writer: BlockWriter
) -> None:
    doc_id_array = np.array([doc_id or 0 for doc_id in doc_ids], "<i8")
    sections = [doc_id_array, sizes_to_offsets(sizes).astype("<i8"), *writer.sections()]
    checksum = 0
    for section in sections:
        checksum = zlib.crc32(section, checksum)
    with creating(uri) as stream:
        stream.write(_HEADER.pack(_MAGIC, checksum, len(doc_ids), doc_ids.count(None)))
        for section in sections:
            stream.write(section)


def _read_shard_documents(shard: Shard, start: int) -> Iterator[pa.RecordBatch]:
    sizes = np.diff(shard.offsets)
    for rows in slice_by_size(sizes, _TOKENS_PER_BATCH):
        token_ids = shard.ids.read(shard.offsets[rows.start], shard.offsets[rows.stop])
        packed = binary_array(
            token_ids.astype("<u4", copy=False), 4 * sizes_to_offsets(sizes[rows])
        )
        columns = [shard.doc_ids[rows], start + shard.offsets[rows], sizes[rows]]
        yield pa.record_batch([*columns, packed.cast(pa.binary())], _DOCUMENT_SCHEMA)
