"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum over its pre-tokens. Frequent pre-tokens are looked up in a
broadcast hash table; the rest are encoded by the tokenizer through a per-worker cache.
Neither texts nor their pre-tokens are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careframe.llm.piece_table import (
    KEY_BYTES,
    KEY_WORDS,
    PieceTable,
    encode_keys,
    decode_keys,
)
from careframe.llm.pretokens import CachingEncoder, split_pretokens
from careframe.llm.workers import map_batches, make_text_udf, slice_texts

_FREQUENCY_DTYPE = np.dtype([("key", np.uint64, KEY_WORDS), ("count", np.int64)])


def with_token_counts(
    documents: DataFrame, tokenizer_path: str, length_cache: PieceTable | None = None
) -> DataFrame:
    """Add n_tokens, the number of token ids in the full ``text``, without added tokens.

    ``length_cache`` only affects performance. Pass a cache built with the same tokenizer to skip
    the scan in :func:`build_token_length_cache`.

    Null and empty texts have 0 tokens, and long texts are never truncated. All rows and columns are
    preserved, including duplicate rows; an existing n_tokens column is overwritten. Empty input
    returns no rows.
    """
    spark = documents.sparkSession
    encoder_bc = spark.sparkContext.broadcast(CachingEncoder.from_file(tokenizer_path))
    cache_bc = spark.sparkContext.broadcast(
        length_cache or build_token_length_cache(documents, tokenizer_path)
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        pretokens = split_pretokens(texts)
        lengths = np.full(len(pretokens.distinct), -1, np.int64)
        short_indices, keys = encode_keys(pretokens.distinct)
        lengths[short_indices] = cache_bc.value.find(keys)
        cache_misses = np.flatnonzero(lengths < 0)
        lengths[cache_misses] = encoder_bc.value.lengths(
            pretokens.distinct.take(cache_misses)
        )
        return pa.array(pretokens.sum_per_text(lengths))

    return documents.withColumn(
        "n_tokens", make_text_udf(spark, count_tokens, pa.int64())("text")
    )


def build_token_length_cache(
    documents: DataFrame, tokenizer_path: str, entries: int = 40_000
) -> PieceTable:
    """Cache the token lengths of the ``entries`` most frequent short pre-tokens (2 MB by default).

    Each task reduces its partition to a frequency table capped at that size, and the tables are
    merged by tree aggregation. The selection of the rarest entries is therefore approximate, but
    the cached lengths are exact.
    """
    merge = partial(_merge_frequencies, entries)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = b""
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                frequencies = merge(frequencies, _count_pretokens(batch["text"][rows]))
        yield pa.record_batch({"tally": [frequencies]})

    schema = pa.schema({"tally": pa.binary()})
    counts_df = map_batches(documents.select("text"), count_partition, schema)
    totals = counts_df.rdd.treeAggregate(
        b"", lambda acc, row: merge(acc, row.tally), merge, depth=3
    )
    keys = np.frombuffer(totals, _FREQUENCY_DTYPE)["key"]
    cache = PieceTable(entries)
    cache.add(
        keys,
        CachingEncoder.from_file(tokenizer_path, capacity=0).lengths(decode_keys(keys)),
    )
    return cache


def _count_pretokens(texts: pa.Array) -> bytes:
    pretokens = split_pretokens(texts)
    counts = np.bincount(pretokens.codes)
    short_indices, keys = encode_keys(pretokens.distinct.filter(counts > 1))
    frequencies = np.empty(len(short_indices), _FREQUENCY_DTYPE)
    frequencies["key"], frequencies["count"] = keys, counts[counts > 1][short_indices]
    return frequencies.tobytes()


def _merge_frequencies(entries: int, first: bytes, second: bytes) -> bytes:
    records = np.frombuffer(first + second, _FREQUENCY_DTYPE)
    buffers = [None, pa.py_buffer(records["key"].tobytes())]
    keys = pa.Array.from_buffers(
        pa.binary(KEY_BYTES), len(records), buffers
    ).dictionary_encode()
    codes = keys.indices.to_numpy()
    merged = np.empty(len(keys.dictionary), _FREQUENCY_DTYPE)
    merged["key"][codes], merged["count"] = records["key"], np.bincount(
        codes, records["count"]
    )
    return merged[np.argsort(-merged["count"], kind="stable")[:entries]].tobytes()
