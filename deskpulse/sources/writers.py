"""Publishing: temporary views for staging, Parquet tables for marts."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Partitions that one task writes at once. Each takes over 1 MB for its open file. Tasks that rewrite
# stored months of large tables have only a few of them.
OPEN_PARTITIONS = 16


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staged relation under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def table_writer(df: DataFrame) -> DataFrameWriter:
    """A writer for stored tables, whose text repeats a lot and so packs well."""
    return df.write.option("compression", "zstd")


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Let tasks write several partitions at once, unless the session sets its own number.

    Otherwise each task sorts all its rows by partition first, and spills what
    its memory doesn't hold. Here only rows of further partitions are sorted.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    if before == "0":
        spark.conf.set(name, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_mart(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a job's own table, replacing it in full, and return it read back from storage.

    For tables that others read, see ``publish_mart``. Reading back cuts the lineage, so later marts start from stored rows
    instead of recomputing this one.
    """
    with open_partitions(df.sparkSession):
        table_writer(df).mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_mart(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace a published mart in full and return it read back.

    Each version has a folder of its own below ``path``. It becomes the live one
    with a row added to ``path/live`` once it is complete, so readers always find
    a whole mart: a write that stops leaves the version before. Versions that are
    no longer live stay until the operators' own rules remove them.
    """
    spark = df.sparkSession
    before = _live_version(spark, path)
    version = uuid.uuid4().hex
    with open_partitions(spark):
        table_writer(df).partitionBy(*partition_by).parquet(os.path.join(path, version))
    live = spark.createDataFrame([(before[0] + 1 if before else 1, version)], "number long, version string")
    live.coalesce(1).write.mode("append").parquet(os.path.join(path, "live"))
    return read_mart(spark, path, df.schema)


def _live_version(spark: SparkSession, path: str) -> tuple | None:
    path = os.path.join(path, "live")
    if not is_written(spark, path):
        return None
    return spark.read.parquet(path).orderBy(F.desc("number"), "version").first()


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a published mart with a complete version."""
    return _live_version(spark, path) is not None


def live_path(spark: SparkSession, path: str) -> str:
    """The folder of a published mart's live version."""
    live = _live_version(spark, path)
    if live is None:
        raise FileNotFoundError(f"no published mart at {path}")
    return os.path.join(path, live["version"])


def read_mart(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The live version of a published mart, with the columns of ``schema`` if given."""
    found = (spark.read if schema is None else spark.read.schema(schema)).parquet(live_path(spark, path))
    return found if schema is None else found.select(*schema.fieldNames())


def gathered_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rows of equal values together for a partitioned write, large groups split over several tasks.

    Without this, every task would write a small file for each value it meets.
    """
    return df.hint("rebalance", *columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    with open_partitions(df.sparkSession):
        table_writer(df).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def has_work_dir(spark: SparkSession) -> bool:
    """Whether the session names a shared folder for tables."""
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Jobs that must store intermediate tables write below it, so that every
    executor can read them and they survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return os.path.join(shared_work_dir(spark), "deskpulse", job, uuid.uuid4().hex)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was stored at ``path``; any fault other than its absence is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True
