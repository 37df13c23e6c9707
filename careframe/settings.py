"""Performance tuning settings, read from the Spark session config. They do not affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden with ``--conf``."""

    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the value from the session config, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Minimum row count for a key to be treated as a hot key and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.careframe.hotKeyRows", 10_000)

# Average row count below which the slices of a large ordered group are not split further.
SLICE_ROWS = Setting("spark.careframe.sliceRows", 500)

# Maximum rows for broadcasting a narrow intermediate table whose row count is known.
BROADCAST_ROWS = Setting("spark.careframe.broadcastRows", 1_000_000)

# Maximum number of files per streaming micro-batch.
FILES_PER_BATCH = Setting("spark.careframe.filesPerBatch", 1000)

# Below this size, fully scanning a streaming table's parts is cheaper than page-level filtering.
PAGE_FILTER_BYTES = Setting("spark.careframe.pageFilterBytes", 64 << 20)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fanout_partitions(spark: SparkSession) -> int:
    """Return the partition count for a small input that is about to fan out into many rows."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
