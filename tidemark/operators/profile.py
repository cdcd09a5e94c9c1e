"""Profiles of entities for sizing, skew planning and data-quality checks.

Each profile is a single aggregation pass with map-side partial aggregation;
sketches (HyperLogLog, quantile summaries) keep per-group state bounded no
matter how many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import column, is_clean_code, normalized_code
from tidemark.functions.instants import EPOCH, instant_lit, instant_to_micros, later_than, seconds_between

# log2 of the HLL sketch size: 2^14 buckets give about 0.8% relative standard
# error, and small sets are kept as exact coupon lists.
HLL_LG_K = 14

# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000

# Groups with fewer distinct values than this are counted exactly.
EXACT_BELOW = 1_000


def column_profile(df: DataFrame, time_col: str = "landed_at") -> DataFrame:
    """Per top-level column: rows, NULL rows, and the first ``time_col`` at which
    the column carries a value (a struct is NULL only when it is NULL itself).

    One pass computes every column's counters, then a ``stack`` turns the
    single result row into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.when(column(c).isNull(), 1)).alias(f"_n{i}"))
        aggs.append(F.min(F.when(column(c).isNotNull(), column(time_col))).alias(f"_f{i}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{_sql_str(c)}', _n{i}, _f{i}" for i, c in enumerate(df.columns))
    return wide.selectExpr(
        f"stack({len(df.columns)}, {pairs}) AS (column_name, null_rows, first_filled_landed_at)", "_rows AS rows"
    ).select("column_name", "rows", F.col("null_rows").cast("long"), "first_filled_landed_at")


def _sql_str(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def approx_distinct(df: DataFrame, group: list[str], col: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact row count and distinct ``col`` per group, approximate from :data:`EXACT_BELOW` on.

    HLL sketches are mergeable, so partial sketches per task are combined
    after the shuffle. Groups whose estimate is below the limit, or above it by
    less than the sketch can err, are counted again exactly.
    """
    counted = df.groupBy(*[column(g) for g in group]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(column(col), lg_k)).alias("_estimate"),
    )
    keys = [f"_group{i}" for i in range(len(group))]
    named = [column(g).alias(k) for g, k in zip(group, keys)]
    small = counted.filter(F.col("_estimate") < EXACT_BELOW * 1.1).select(*[column(g).alias(f"_small{i}") for i, g in enumerate(group)])
    values = df.select(*named, column(col).alias("_value"))
    is_small = [F.col(k).eqNullSafe(F.col(f"_small{i}")) for i, k in enumerate(keys)]
    exact = values.join(small, is_small, "left_semi").groupBy(*keys).agg(F.count_distinct("_value").alias("_exact"))
    same = [column(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)]
    return counted.join(exact, same, "left").select(
        *[column(g) for g in group], "rows", F.coalesce("_exact", "_estimate").alias("distinct_records")
    )


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of all rows, with their counts.

    Counts are exact: a map-side partial count per value, one row per value
    after the shuffle. The total is a single scalar taken first.
    """
    total = df.count()
    counted = df.groupBy(column(col)).agg(F.count(F.lit(1)).alias("est_rows"))
    if total == 0:
        return counted.limit(0)
    return counted.filter(F.col("est_rows") >= F.lit(min_share * total))


def lag_quantiles(
    df: DataFrame,
    changed: str = "modified_at",
    landed: str = "landed_at",
    probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
) -> DataFrame:
    """Approximate quantiles of whole seconds from change to landing.

    Only rows changed after the epoch count. ``rows`` and ``max_lag`` are exact.
    """
    lag = seconds_between(changed, landed)
    dated = df.filter(F.col(changed) > instant_lit(EPOCH)).select(lag.alias("lag"))
    q = F.percentile_approx("lag", list(probabilities), QUANTILE_ACCURACY)
    names = [f"p{round(p * 100):d}" for p in probabilities]
    return dated.agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"), F.max("lag").alias("max_lag")).select(
        "rows", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)], F.col("max_lag").cast("long")
    )


def unclean_codes(df: DataFrame, col: str = "currency") -> DataFrame:
    """Distinct values of a code column that are not three capital ASCII letters
    (NULL included), with the normalized form and the row count."""
    counted = df.groupBy(column(col)).agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter(~is_clean_code(column(col))).select(
        column(col), normalized_code(column(col)).alias("normalized"), "rows"
    )


def freshness(df: DataFrame, as_of, changed: str = "modified_at", landed: str = "landed_at") -> DataFrame:
    """Latest change and landing time, and whole hours from the latest change to ``as_of``."""
    as_of_micros = instant_to_micros(as_of)
    return df.agg(F.max(changed).alias("latest_change"), F.max(landed).alias("latest_landing")).select(
        "latest_change",
        "latest_landing",
        F.floor((F.lit(as_of_micros) - F.unix_micros("latest_change")) / F.lit(3_600_000_000)).cast("long").alias(
            "change_age_hours"
        ),
    )


def increment_stats(df: DataFrame, changed: str, mark) -> DataFrame:
    """Size and largest value of the rows whose ``changed`` is past ``mark``, in
    one pass. The comparison follows the column's type (timestamp, wall-clock
    timestamp or date), as the loader's does."""
    inc = df.filter(later_than(changed, df.schema[changed].dataType, mark))
    return inc.agg(F.count(F.lit(1)).alias("rows"), F.max(column(changed)).alias("new_watermark")).withColumn(
        "has_new_rows", F.col("rows") > 0
    )
