"""Intermediate tables of one run, in a folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Without one, a local session gets a temporary folder; on a cluster the
    executors could not see that, so it is an error there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


class Scratch:
    """Parquet tables written and read back, so that a lost executor costs no more than a read.

    Each instance has a folder of its own. ``drop`` removes tables that this
    instance wrote, once nothing reads them any more.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
        self._tables = 0

    def save(self, table: DataFrame) -> DataFrame:
        self._tables += 1
        path = f"{self.folder}/{self._tables}"
        table.write.parquet(path)
        out = self.spark.read.schema(table.schema).parquet(path)
        out._scratch_path = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(table._scratch_path)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def id_hash(column: str) -> Column:
    """CRC-32 of an id written as text, by which rows are held out of training."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def uniform(*columns: Column) -> Column:
    """A number from 0 to 1 that depends on the given values only, for repeatable sampling."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / F.lit(float(1 << 40))
