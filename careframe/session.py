"""SparkSession builders for the CLI and local development."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Lookup joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each application has one session, and isolation adds remote class lookups to each compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the explain output after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "careframe", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resource configuration is left to ``spark-submit``."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    memory: str = "4g",
    max_attempts: int = 2,
) -> SparkSession:
    """Start a local-mode session that tries each task up to ``max_attempts`` times."""
    return build_session(
        settings={
            "spark.master": f"local[{cores},{max_attempts}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
            # On small inputs, compiling a plan takes longer than running it.
            "spark.sql.codegen.cache.maxEntries": "4000",
            # Every sort and aggregation first zeroes a full memory page, up to 64 MB by default.
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        }
    )
