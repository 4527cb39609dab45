"""Where jobs put what they write.

Outputs and lineage cuts live under the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; only when it
is unset is a folder chosen, below ``spark.sql.warehouse.dir``. On a cluster that
folder must not be machine-local, as executors could not read each other's files.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders of the tables cut since the innermost ``finish`` began, if there is one.
_cut_folders: ContextVar[list[str] | None] = ContextVar("cut_folders", default=None)
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = posixpath.join(warehouse, "_tabforge_checkpoints")
        if not sc.master.startswith("local") and _is_machine_local(spark, configured):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def _is_machine_local(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for one job's outputs below the session's checkpoint folder.

    The checkpoint folder is unique per application, so two applications never
    share outputs, while reruns inside one application overwrite their own.
    """
    return posixpath.join(checkpoint_root(spark), "tabforge", job, *parts)


def fresh_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A new, never used folder for one run of a job."""
    return job_dir(spark, job, *parts, f"run-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever store the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(target) and store.getFileStatus(target).isDirectory()


def cut_lineage(df: DataFrame, label: str = "materialized") -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder under the shared
    checkpoint root and return it read back, without its lineage.

    One pass over the input (an eager ``checkpoint`` computes it twice unless
    it is persisted), and the files survive the loss of executors, unlike a
    local checkpoint or a cache.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "materialized", label)
    folders = _cut_folders.get()
    if folders is not None:
        folders.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def finish(spark: SparkSession, job: Callable[[], DataFrame], label: str = "finished") -> DataFrame:
    """The rows of ``job()``, written once and read back; the tables that the job cut
    on its way are deleted from shared storage, also if it fails.

    Jobs may nest. Nothing but the returned table can be read afterwards: a DataFrame
    that the job kept elsewhere may have lost its files.
    """
    folders: list[str] = []
    outer = _cut_folders.set(folders)
    try:
        try:
            result = job()
        finally:
            _cut_folders.reset(outer)
        return cut_lineage(result, label)
    finally:
        for path in folders:
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of each table as soon as it is written,
    not when its own garbage collection gets to them. The session's setting is put back
    at the end. A DataFrame that is run twice inside shuffles its rows twice."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
