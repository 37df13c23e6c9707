"""Publish output tables and materialize intermediate results on shared storage."""

import datetime as dt
import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Hidden sibling folder where a table's previous versions are archived.
SUPERSEDED_FOLDER = "_superseded"

# Paths of the intermediate tables written inside the innermost ``temporary_steps`` block.
_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")


def child_path(folder: str, *segments: str) -> str:
    """Append path segments to a local path or a file system URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``), shared by all executors.

    It may be unset only in local mode, where it defaults to a temporary folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="careframe-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_folder = f"careframe-{spark.sparkContext.applicationId}"
    return child_path(shared_folder(spark), app_folder, f"{purpose}-{uuid.uuid4().hex}")


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch folder for a trial run."""
    return str(output) if output else scratch_folder(spark, "output")


def publish(
    rows: DataFrame,
    output: str,
    table: str,
    check: Callable[[DataFrame], None] | None = None,
    parts: Sequence[str] = (),
) -> DataFrame:
    """Write the Parquet table ``<output>/<table>``, partitioned by ``parts``, and read it back.

    Rows are staged in a hidden folder, which is promoted only after the write completes and
    ``check`` runs without raising. Any existing table stays in place until then and is archived.
    """
    spark = rows.sparkSession
    with staging(spark, output, table) as staging_path:
        rows.write.partitionBy(list(parts)).parquet(staging_path)
        if check:
            check(spark.read.schema(rows.schema).parquet(staging_path))
    return spark.read.schema(rows.schema).parquet(child_path(output, table))


@contextmanager
def staging(spark: SparkSession, output: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path and move it to ``<output>/<name>`` if the block succeeds.

    Any existing output stays in place until the block succeeds, and is then archived.
    """
    staging_folder = child_path(output, f".{name}-{uuid.uuid4().hex}")
    path = child_path(output, name)
    try:
        yield child_path(staging_folder, name)
        archive_existing(spark, path)
        _move(spark, child_path(staging_folder, name), path)
    finally:
        remove_owned_folder(spark, staging_folder)


def publish_all(tables: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """:func:`publish` several tables concurrently, so that small writes share the cluster."""
    futures = {}
    with ThreadPoolExecutor(len(tables)) as pool:
        for name, rows in tables.items():
            with_session_context = inheritable_thread_target(rows.sparkSession)
            futures[name] = pool.submit(
                with_session_context(publish), rows, output, name
            )
    return {name: future.result() for name, future in futures.items()}


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a copy on shared storage that survives executor loss.

    Unlike a checkpointed plan, a written table also gives the optimizer accurate size statistics,
    so estimation errors do not compound across iterations.
    """
    return materialize_all([rows])


def materialize_all(
    parts: Iterable[DataFrame], reader: SparkSession | None = None
) -> DataFrame:
    """:func:`materialize` one or more same-schema DataFrames sequentially and return their union.

    The result is read with the ``reader`` session if given, otherwise with the inputs' own session.
    """
    paths = []
    for rows in parts:
        paths.append(scratch_folder(rows.sparkSession, "step"))
        _temporary_paths.get([]).append(paths[-1])
        rows.write.parquet(paths[-1])
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(*paths)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """:func:`materialize` ``rows`` and also return the row count from the Parquet footers."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that :func:`materialize` wrote inside the block.

    A job's result may depend on them, so write or collect it inside the block.
    """
    created_paths: list[str] = []
    token = _temporary_paths.set(created_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in created_paths:
            remove_owned_folder(spark, path)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    file_system, hadoop_path = _locate(spark, folder)
    file_system.delete(hadoop_path, True)


def archive_existing(spark: SparkSession, path: str) -> None:
    """Move any existing data at ``path`` to the sibling archive folder, with a timestamp suffix."""
    if exists(spark, path):
        parent, _, name = path.rpartition("/")
        archive_name = f"{name}-{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S.%f}"
        _move(spark, path, child_path(parent, SUPERSEDED_FOLDER, archive_name))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def file_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's size and modification time, or None if the path is not a file."""
    file_system, hadoop_path = _locate(spark, path)
    if (
        file_system.exists(hadoop_path)
        and (status := file_system.getFileStatus(hadoop_path)).isFile()
    ):
        return status.getLen(), status.getModificationTime()
    return None


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder and its subfolders."""
    file_system, hadoop_path = _locate(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, child_path(folder, "_SUCCESS"))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path in this session to a fully qualified, machine-independent URI."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def uri_to_path(uri: str) -> str:
    """Decode a URI and escape glob characters so that Spark reads exactly that file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, which must not already exist."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    return json.loads(read_file(spark, path))


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file, which must not already exist."""
    write_new_file(spark, path, json.dumps(content).encode())


def list_subfolders(spark: SparkSession, parent: str) -> list[str]:
    """Return the non-hidden subfolder names of ``parent``, or an empty list if it is missing."""
    file_system, hadoop_path = _locate(spark, parent)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
    return [name for name in names if not name.startswith(("_", "."))]


def _move(spark: SparkSession, path: str, new_path: str) -> None:
    (file_system, source_path), (_, target_path) = _locate(spark, path), _locate(
        spark, new_path
    )
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {path} to {new_path}")


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
