"""Running this package's Python code on the executors, a bounded amount of text at a time."""

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from careframe.sources.shipping import ship_library

# Splitting text into words takes some twenty times its size in working memory.
SLICE_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to ``limit`` at most; a larger item stands alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        fitting = np.searchsorted(
            ends, ends[start] - sizes[start] + limit, side="right"
        )
        stop = max(int(fitting), start + 1)
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts that are small enough to work on at once."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def make_text_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], result: pa.DataType
) -> Callable[..., Column]:
    """A column function that calls ``compute(texts, *others)`` on slices of its columns."""
    ship_library(spark)

    def by_slices(*columns):
        parts = [
            compute(*(c[rows] for c in columns)) for rows in slice_texts(columns[0])
        ]
        _release_memory()
        return pa.chunked_array(parts, result).combine_chunks()

    by_slices.__name__ = compute.__name__
    # Without this mark the optimizer evaluates a function again for every filter on its result.
    return F.arrow_udf(by_slices, from_arrow_type(result)).asNondeterministic()


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    result: pa.Schema,
) -> DataFrame:
    """``mapInArrow`` for a function of this package."""
    ship_library(rows.sparkSession)

    @wraps(transform)
    def then_release(batches):
        yield from transform(batches)
        _release_memory()

    return rows.mapInArrow(then_release, from_arrow_schema(result))


def map_groups(
    rows: DataFrame,
    key: str,
    transform: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    result: pa.Schema,
) -> DataFrame:
    """``applyInArrow`` for a function of this package, on groups whose size the caller bounds."""
    ship_library(rows.sparkSession)

    def whole_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(pa.concat_batches(list(batches)))
        _release_memory()

    return rows.groupBy(key).applyInArrow(whole_group, from_arrow_schema(result))


def _release_memory() -> None:
    """Hand freed memory back, which an idle worker would otherwise keep from later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
