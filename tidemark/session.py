"""Session settings the loaders are designed for."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings for a session that runs loads. Timestamps are written as
# TIMESTAMP_MICROS so that Parquet row-group statistics can skip data at or
# before a mark (INT96, Spark's default, has no usable statistics); AQE
# coalesces small shuffle partitions and splits skewed ones at run time. Opening a
# file counts as 64 KiB of reading (Spark's default is 4 MiB), so that a task reads
# hundreds of the small files that frequent exports leave, not a handful, and a load
# writes as many fewer files.
RECOMMENDED_CONF = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.files.openCostInBytes": "65536",
}


def configure(spark: SparkSession, **overrides: str) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` (plus ``overrides``) to a session."""
    for key, value in {**RECOMMENDED_CONF, **overrides}.items():
        spark.conf.set(key, value)
    return spark


def fixed(table: DataFrame) -> DataFrame:
    """``table`` computed once and kept in the checkpoint folder, which all executors share.

    A session without ``spark.checkpoint.dir`` gets a temporary folder if it is
    local; on a cluster executors could not see that, so it is an error there.
    """
    context = table.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = table.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tidemark-"))
    return table.checkpoint(eager=True)
