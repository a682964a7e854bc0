"""Input tables and the scratch workspace jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Within this context, the session setting ``name`` is ``value``."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def many_folders(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, Spark lists nested folders in a task per core.

    By default it starts a task per folder, up to 10,000, which takes far
    longer than the listing itself where every run has its own folder.
    """
    return setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))


def shuffles_cleared(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, a finished query leaves no shuffle files.

    Spark keeps them until the driver happens to collect its garbage, so a job
    of many steps would hold the shuffles of all its steps on disk at once.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for the files a job writes: the session's checkpoint
    folder.  Only a local session without one falls back to a private
    temporary folder, since a cluster's executors could not see it."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="keyloom-")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


class Workspace:
    """A folder owned by one job run, holding its tables and side outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Workspace:
        """A new, empty folder under the session's scratch root."""
        return cls(spark, f"{scratch_root(spark).rstrip('/')}/keyloom/{label}-{uuid.uuid4().hex}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


class TableFolder:
    """Tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
