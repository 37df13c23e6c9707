"""Compute SHA-256 digests of texts that span any number of rows."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from careframe.llm.workers import map_batches

_ROWS_PER_BATCH = 10_000


def concat_sha256_by_key(
    df: DataFrame, key: str, order: Sequence[str], text: str, separator: str = ""
) -> DataFrame:
    """Return each key with ``sha256``, the hex digest of its non-null texts concatenated in order.

    Partial SHA-256 digests cannot be merged, so all rows for a key go through a single task. They
    are streamed in sorted order, so the task holds only one batch at a time.
    """
    schema = pa.schema(
        {key: to_arrow_type(df.schema[key].dataType), "sha256": pa.string()}
    )

    def hash_group(key_value: object, group: Iterator[tuple]) -> dict:
        digest = hashlib.sha256(next(group)[1].encode())
        for _, chunk in group:
            digest.update((separator + chunk).encode())
        return {key: key_value, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        digests = (hash_group(*group) for group in groupby(pairs, itemgetter(0)))
        while batch_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    sorted_df = (
        df.dropna(subset=[text]).repartition(key).sortWithinPartitions(key, *order)
    )
    return map_batches(sorted_df.select(key, text), hash_partition, schema)
