"""Utilities for the cluster file system and the shared folder that holds intermediate job data."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

SHARED_FOLDER_KEY = "spark.checkpoint.dir"
_FINISHED = "_FINISHED"
_P = ParamSpec("_P")
_R = TypeVar("_R")

# Folders created by `materialise` during the innermost active call decorated with `releases_work_tables`.
_work_tables: ContextVar[dict[str, SparkSession] | None] = ContextVar(
    "work_tables", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # Look up the fully qualified name: chained attribute access searches the JVM classpath at each package level.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _new_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/liftwatch/{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, with mount points resolved, for use in Python tasks."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.resolvePath(file_system.makeQualified(hadoop_path))
        .toString()
        .rstrip("/")
    )


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the URIs of the folders matching a literal path or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = (
        [file_system.getFileStatus(hadoop_path)]
        if exists(spark, path)
        else file_system.globStatus(hadoop_path)
    )
    return [
        resolve_uri(spark, status.getPath().toString())
        for status in statuses or ()
        if status.isDirectory()
    ]


def register_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a data source and return its format name.

    Also makes ``spark`` the thread's active session, because that is where Spark looks up the format.
    """
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(source.name())
    ):
        spark.dataSource.register(source)
    return source.name()


def list_table_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of the tables' files without opening them."""
    patterns = [escape_glob(path) if exists(spark, path) else path for path in paths]
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(patterns)
        .drop("content")
    )


def fingerprint_files(files: DataFrame) -> int | None:
    """Hash a file listing. The result changes whenever a file is added, removed or rewritten."""
    return files.agg(bit_xor(xxhash64(*files.columns))).first()[0]


def write_success_marker(spark: SparkSession, folder: str, note: str = "") -> None:
    """Mark the folder as fully written, recording its lineage in ``note``."""
    write_file(spark, f"{folder}/{_FINISHED}", note.encode())


def read_success_marker(spark: SparkSession, folder: str) -> str | None:
    """Return the contents of the folder's success marker, or None if there is no marker."""
    marker = f"{folder}/{_FINISHED}"
    return read_file(spark, marker).decode() if exists(spark, marker) else None


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in ``parent`` that have a success marker."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{parent}/*/{_FINISHED}")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="liftwatch-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a new path for the job under the shared folder."""
    folder = output_dir.rstrip("/") if output_dir else _new_folder_path(spark, job)
    logger.info("Writing to %s", folder)
    return folder


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a placeholder for a table that hasn't been written. ``limit(0)`` tells the optimiser that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as a Parquet table in overwrite mode and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def deliver(rows: DataFrame, path: str, staging_dir: str, note: str = "") -> None:
    """Publish a table atomically via ``staging_dir`` and a rename, so that streams never see partial output."""
    spark = rows.sparkSession
    staged_path = f"{staging_dir}/_delivery-{uuid.uuid4().hex}"
    rows.write.parquet(staged_path)
    write_success_marker(spark, staged_path, note)
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, staged_path
    ), _resolve_hadoop_path(spark, path)
    if not file_system.rename(source, target):
        raise OSError(f"Can't move {staged_path} to {path}")


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame for reuse as a temporary table that survives executor loss.

    The table is written to a new folder, which `releases_work_tables` deletes once it is no longer needed.
    Otherwise it is deleted when the application exits.
    """
    path = _new_folder_path(rows.sparkSession, "work")
    materialised = store(rows, path)
    file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    if (temp_tables := _work_tables.get()) is not None:
        temp_tables[path] = rows.sparkSession
    return materialised


def releases_work_tables(job: Callable[_P, _R]) -> Callable[_P, _R]:
    """Decorate a job to delete its materialised tables when it returns, except those that its result reads."""

    @wraps(job)
    def wrapper(*args: _P.args, **kwargs: _P.kwargs) -> _R:
        outer_tables, temp_tables = _work_tables.get(), {}
        token = _work_tables.set(temp_tables)
        try:
            result = job(*args, **kwargs)
        finally:
            _work_tables.reset(token)
        input_files = (
            _input_files(result)
            if temp_tables and isinstance(result, DataFrame)
            else ()
        )
        referenced_folders = {file.split("/")[-2] for file in input_files}
        for path, spark in temp_tables.items():
            if path.rpartition("/")[2] not in referenced_folders:
                remove_temp_folder(spark, path)
            elif outer_tables is not None:
                outer_tables[path] = spark
        return result

    return wrapper


def _input_files(rows: DataFrame) -> list[str]:
    """Like `DataFrame.inputFiles`, without a JVM call per file. Joining on newlines is safe, as URIs contain none."""
    array_seq = getattr(rows.sparkSession._jvm, "scala.collection.immutable.ArraySeq")
    joined_uris = array_seq.unsafeWrapArray(rows._jdf.inputFiles()).mkString("\n")
    return joined_uris.split("\n") if joined_uris else []


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Only use this on folders that the caller created in the current run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


def write_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run independent writes concurrently, so that executors aren't idle while one is planned or committed."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(write))
            for write in writes
        ]
        return [future.result() for future in futures]
