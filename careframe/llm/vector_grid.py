"""A block nested loop join of query vectors with stored candidates, which are never shuffled.

Work is partitioned into a grid. Rows are blocks of queries, distributed by a shuffle; columns are
*stripes* (groups of candidate files), which tasks stream from shared storage. Each task holds one
query block and one *tile* (batch of candidates) at a time. A single job covers the whole grid, and
no vectors are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careframe.llm.files import open_seekable_file
from careframe.llm.workers import map_groups
from careframe.sources.storage import materialize_with_count

# Maximum vector components per stripe, which bounds the work lost when a task fails.
_STRIPE_VALUES = 1 << 28
_TILE_VALUES = 1 << 20
_TILE_ROWS = 1024

# Computes result rows from one query block and the tiles of one stripe.
CellFunction = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


@dataclass(frozen=True)
class VectorGrid:
    """The grid layout: candidate files per stripe, number of query blocks and rows per tile."""

    stripes: Sequence[Sequence[str]]
    blocks: int
    tile_rows: int

    @classmethod
    def store(
        cls, queries: DataFrame, candidates: DataFrame, block_rows: int
    ) -> "VectorGrid":
        """Materialize the candidates and plan a grid with about ``block_rows`` queries per block.

        Both inputs need a ``vector`` column, and the queries also need a unique vec_id.
        """
        stored_df, n_rows = materialize_with_count(
            candidates.withColumn("width", F.size("vector"))
        )
        dim = stored_df.agg(F.max("width")).first()[0] or 1
        files = sorted(stored_df.inputFiles())
        n_blocks = max(math.ceil(queries.count() / block_rows), 1)
        min_stripes = candidates.sparkSession.sparkContext.defaultParallelism / n_blocks
        n_stripes = min(
            math.ceil(max(n_rows * dim / _STRIPE_VALUES, min_stripes)), len(files)
        )
        tile_rows = min(math.ceil(_TILE_VALUES / dim), _TILE_ROWS)
        return cls(
            [files[stripe::n_stripes] for stripe in range(n_stripes)],
            n_blocks,
            tile_rows,
        )

    def scan(
        self, queries: DataFrame, cell_fn: CellFunction, schema: pa.Schema
    ) -> DataFrame:
        """Apply ``cell_fn`` to each grid cell. ``queries`` may be a subset of those planned for."""
        stripes_bc = queries.sparkSession.sparkContext.broadcast(self.stripes)
        tile_rows = self.tile_rows

        def scan_cell(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            return cell_fn(
                block,
                _read_tiles(stripes_bc.value[block["stripe"][0].as_py()], tile_rows),
            )

        block_id = F.pmod(F.xxhash64("vec_id"), F.lit(self.blocks))
        stripe_ids = F.sequence(F.lit(0), F.lit(len(self.stripes) - 1))
        cells_df = (
            queries.withColumn("stripe", F.explode(stripe_ids))
            .withColumn("cell", (F.col("stripe") * self.blocks + block_id).cast("int"))
            .repartitionById(len(self.stripes) * self.blocks, "cell")
        )
        return map_groups(cells_df, "cell", scan_cell, schema)


def _read_tiles(files: Sequence[str], tile_rows: int) -> Iterator[pa.RecordBatch]:
    for uri in files:
        with open_seekable_file(uri) as file:
            reader = pq.ParquetFile(file, buffer_size=1 << 20, pre_buffer=False)
            yield from reader.iter_batches(tile_rows, use_threads=False)
