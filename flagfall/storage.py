"""Shared storage helpers for output paths, checkpoints and marker files on any Spark-accessible file system."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from flagfall.frames import literal_table
from flagfall.schemas import PARQUET_OPTIONS

log = logging.getLogger(__name__)

T = TypeVar("T")

_CONCURRENT_JOBS = 8


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = ManagedFolder(spark, tempfile.gettempdir()).remove_at_exit().path
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new path in shared storage if it is ``None``."""
    if out_dir is None:
        out_dir = f"{shared_folder(spark)}/flagfall-{uuid.uuid4().hex}"
        log.info("No output folder was given; writing to %s", out_dir)
    return out_dir


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    return ManagedFolder(spark, shared_folder(spark)).remove_at_exit().path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet: more upfront overhead, and much cheaper reads for large DataFrames.

    Spark can use the table's size statistics when planning joins. The table is deleted when the application exits.
    """
    return replace_table(rows, f"{scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``materialize_as_parquet`` whose tables are deleted when the ``with`` block exits."""
    folder = ManagedFolder(spark, shared_folder(spark))
    try:
        yield lambda rows: replace_table(rows, f"{folder.path}/{uuid.uuid4().hex}")
    finally:
        folder.remove()


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` and read it back."""
    _overwrite(rows, path, partition_by, "static")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite the tables at ``<folder>/<name>`` concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(replace_table, rows, f"{folder}/{name}")
        for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _overwrite(rows, path, partition_by, "dynamic")


def read_or_empty(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    if path is None or not exists(spark, path):
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, since each alone would underutilize the cluster."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` in this session to a fully qualified, escaped URI for non-Spark readers."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names in ``folder`` that match a glob, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Unlike a rename, this is atomic on object stores too."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


class ManagedFolder:
    """A newly created folder with a random name. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"
        file_system, hadoop_path = _resolve_hadoop_path(spark, self.path)
        file_system.mkdirs(hadoop_path)

    def remove(self, child: str = "") -> None:
        """Recursively delete ``child``, or the whole folder if no child is given."""
        file_system, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self.path}/{child}"
        )
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> Self:
        """Schedule the folder for deletion at application exit, since lazy DataFrames may read it until then."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.deleteOnExit(hadoop_path)
        return self


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    rows.write.options(partitionOverwriteMode=mode, **PARQUET_OPTIONS).parquet(
        path, "overwrite", list(partition_by)
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
