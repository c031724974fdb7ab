"""Session settings and the shared working folder.

Jobs never create their own session: callers pass one in. ``prepare`` pins the
session time zone to UTC, because every calendar part in the warehouse is a UTC one.
``work_dir`` returns a folder inside the cluster's shared checkpoint location, which
holds written tables, checkpoints and stream state.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Make the session read and show times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset; a folder under its SQL warehouse
    location is used then. The folder is registered as the checkpoint folder, so
    ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_lottoflow_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder; ``parts`` name it."""
    return "/".join([checkpoint_root(spark), "lottoflow", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def _in_store(spark: SparkSession, path: str):
    """``path`` and its file system, in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly under ``path``; none if it does not exist."""
    target, store = _in_store(spark, path)
    found = store.listStatus(target) if store.exists(target) else []
    return sorted(f.getPath().getName() for f in found if f.isDirectory())


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder or file at ``path``."""
    target, store = _in_store(spark, path)
    return store.exists(target)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds. Only for folders made in this run."""
    target, store = _in_store(spark, path)
    store.delete(target, True)


_ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def set_arrow_batch(spark: SparkSession, rows: int) -> None:
    """From now on, pass at most so many rows at once to Python."""
    spark.conf.set(_ARROW_ROWS, rows)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """A block whose jobs pass at most so many rows at once to Python, for rows that are large."""
    before = spark.conf.get(_ARROW_ROWS)
    set_arrow_batch(spark, rows)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_ROWS, before)


_temporary: list[str] = []
_recording = False


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """A block whose ``saved`` tables last until the next such block begins.

    For long jobs in stages: each stage's result is written before the next stage starts, so
    only one stage's intermediate tables take up disk.
    """
    global _recording
    while _temporary:
        remove_folder(spark, _temporary.pop())
    _recording = True
    try:
        yield
    finally:
        _recording = False


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    Cuts the lineage: later reads need no earlier executor. Large tables take less disk with
    the slower ``compression`` zstd.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    if _recording:
        _temporary.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
