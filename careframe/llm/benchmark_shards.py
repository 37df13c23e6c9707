"""Build sharded suffix automata for a benchmark in parallel and store them in a table."""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careframe.llm.suffix_automaton import ItemAutomaton
from careframe.llm.words import LETTER_OR_DIGIT, split_words
from careframe.llm.workers import map_groups
from careframe.operators.ordering import OrderedGroups, RunningSum
from careframe.sources.storage import materialize

_SHARD_SCHEMA = pa.schema({"shard": pa.int32(), "content": pa.binary()})


@dataclass(frozen=True)
class LeakLimits:
    """Length and coverage thresholds for a match, and the target size of each shard's item text.

    Matches shorter than ``min_words`` words are ignored, so shorter items are never detected.
    """

    max_words: int = 10
    item_coverage: float = 1.0
    shard_bytes: int = 4 << 20
    min_words: int = 1

    def window_words(self, word_count: int) -> int:
        """Return the match window size, in words, for an item with ``word_count`` words."""
        coverage_words = math.ceil(round(self.item_coverage * word_count, 9))
        return max(1, self.min_words, min(self.max_words, coverage_words))


@dataclass(frozen=True)
class Shard:
    """A suffix automaton over a subset of items, with their IDs in automaton order."""

    automaton: ItemAutomaton
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.RecordBatch, limits: LeakLimits) -> "Shard":
        """Build a shard from a batch with item_id and text columns."""
        items = items.filter(
            np.diff(split_words(items["text"], LETTER_OR_DIGIT).bounds)
            >= limits.min_words
        )
        automaton = ItemAutomaton(
            split_words(items["text"], LETTER_OR_DIGIT), limits.window_words
        )
        return cls(automaton, items["item_id"].to_pylist())


@dataclass(frozen=True)
class BenchmarkShards:
    """One or more shards. Each may exceed ``shard_bytes`` by less than its last item's size."""

    stored: DataFrame
    numbers: list[int]

    @classmethod
    def build(cls, benchmark: DataFrame, limits: LeakLimits) -> "BenchmarkShards":
        """Partition the distinct (item_id, text) rows by size and build all shards in one job."""

        def build_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            serialized = pickle.dumps(Shard.of(batch, limits))
            yield pa.record_batch([batch["shard"][:1], [serialized]], _SHARD_SCHEMA)

        items = benchmark.select(F.col("item_id").cast("string"), "text").where(
            "text != ''"
        )
        placeholder_df = benchmark.sparkSession.sql("SELECT NULL, ''")
        items = items.union(placeholder_df).distinct()
        items = materialize(items.withColumn("serial", F.monotonically_increasing_id()))
        item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
        num_shards = items.agg(F.sum(item_bytes)).first()[0] // limits.shard_bytes + 1
        sharded_items = (
            OrderedGroups.of(items, [], ["serial"])
            .annotate(items, end=RunningSum(item_bytes))
            .withColumn(
                "shard",
                F.floor((F.col("end") - item_bytes) / limits.shard_bytes).cast("int"),
            )
            .repartitionById(num_shards, "shard")
        )
        shards = materialize(
            map_groups(sharded_items, "shard", build_shard, _SHARD_SCHEMA)
        )
        return cls(
            shards, sorted(shard_id for (shard_id,) in shards.select("shard").collect())
        )

    def broadcast(self, shard_id: int) -> Broadcast[Shard]:
        """Broadcast one shard to the executors."""
        (row,) = self.stored.where(F.col("shard") == shard_id).collect()
        return self.stored.sparkSession.sparkContext.broadcast(
            pickle.loads(row.content)
        )
