"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes becomes one small table of signed sums in a folder named
after the batch. The totals are the sums over all batches, so a commit never
rewrites earlier ones, and committing a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["source", "lang", "version"]
COUNTED = "struct<source: string, lang: string, version: string, n_tokens: bigint>"


def changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """``before`` and ``after`` of every document that was added, removed or counted anew.

    Both tables hold one row for each ``doc_id``, with source, lang, version and
    n_tokens. Without an earlier table, every document is new.
    """
    fields = F.struct(*KEYS, F.col("n_tokens").cast("long").alias("n_tokens")).cast(COUNTED)
    new = after.select("doc_id", fields.alias("after"))
    if before is None:
        return new.select(F.lit(None).cast(COUNTED).alias("before"), "after")
    both = before.select("doc_id", fields.alias("before")).join(new, "doc_id", "full")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select("before", "after")


def commit(changed: DataFrame, folder: str, batch: str) -> None:
    """Add a batch of changes to the totals in folder; a batch that is there already stays as it is."""
    spark = changed.sparkSession
    path = f"{folder}/batch={batch}"
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        return
    # Both sides come from one pass over the changes, which may have to count tokens first.
    sides = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(side).alias("doc")) for sign, side in ((-1, "before"), (1, "after"))])
    signed = changed.select(F.inline(sides)).where("doc is not null")
    sums = signed.groupBy(*[F.col(f"doc.{k}").alias(k) for k in KEYS]).agg(
        F.sum("sign").alias("docs"), F.sum(F.col("sign") * F.coalesce("doc.n_tokens", F.lit(0))).alias("tokens")
    )
    sums.write.mode("overwrite").parquet(path)


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """``source``, ``lang``, ``version``, ``docs`` and ``tokens`` over all committed batches; empty groups are left out."""
    schema = "source string, lang string, version string, docs long, tokens long, batch string"
    sums = spark.read.schema(schema).parquet(folder).groupBy(*KEYS)
    return sums.agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0 or tokens <> 0")
