"""Reports over change histories: every row of a change-feed entity is one
version of a source record, identified by ``(key, version)``.

Every grouping aggregates map-side before its shuffle, so copies of a row or
many versions of one record reach the shuffle as one row per task. Where a
report is keyed by something that can be hot (a journal number, an account),
rows are counted per key before any join, and ordered comparisons within a
record use range partitioning, which splits a hot record over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import column
from tidemark.functions.instants import EPOCH, instant_lit
from tidemark.session import fixed

KEY = "rec_id"
VERSION = "row_version"
CHANGED = "modified_at"
DELETED = "is_deleted"


def latest_versions(df: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """The row with the highest version of each key (copies of it count once).

    ``max_by`` over a struct of the row aggregates partially on the map side,
    so a record with many versions sends one row per task to the shuffle.
    """
    cols = df.columns
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*[column(c) for c in cols]), column(version)).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def current_state(df: DataFrame, key: str = KEY, version: str = VERSION, deleted: str | None = DELETED) -> DataFrame:
    """Current state of each record: its latest version, unless that is a delete.

    The change time plays no part, so versions with a NULL or sentinel change
    time still count.
    """
    latest = latest_versions(df, key, version)
    if deleted and deleted in df.columns:
        latest = latest.filter(~F.coalesce(F.col(deleted), F.lit(False)))
    return latest


def state_as_of(df: DataFrame, as_of, key: str = KEY, version: str = VERSION, changed: str = CHANGED) -> DataFrame:
    """Each record as it stood at ``as_of``: the latest version among those changed
    after the epoch and at or before ``as_of``. Versions without a usable
    change time cannot be placed in time and are left out."""
    dated = df.filter((F.col(changed) > instant_lit(EPOCH)) & (F.col(changed) <= instant_lit(as_of)))
    return latest_versions(dated, key, version)


def exact_duplicates(df: DataFrame, ids: tuple[str, ...] = (KEY, VERSION)) -> DataFrame:
    """Rows delivered more than once, identical in every column (NULL equals NULL).

    Rows are grouped on all their columns, counted map-side first, so they are
    shuffled once and copies that share a task travel as one.
    """
    return (
        df.groupBy(*[column(c) for c in df.columns])
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(*ids, "copies")
    )


def version_order_violations(
    df: DataFrame, key: str = KEY, version: str = VERSION, changed: str = CHANGED
) -> DataFrame:
    """Versions whose change time is earlier than that of the version just before.

    Copies are merged by a map-side partial aggregation on ``(key, version)``.
    The distinct versions are then range-partitioned on ``(key, version)``,
    which spreads even a record holding a large share of all versions over
    several balanced tasks; each task compares neighbours in order, and the
    first version of a task is compared with the last version of the
    preceding non-empty task, taken from a table with one row per task.
    Partition numbers are fixed by a checkpoint so both uses see the same
    split.
    """
    versions = df.groupBy(key, version).agg(F.max(changed).alias(changed))
    ranged = fixed(versions.repartitionByRange(F.col(key), F.col(version)).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part").orderBy(key, version)
    row = F.struct(F.col(key).alias("k"), F.col(version).alias("v"), F.col(changed).alias("c"))
    lasts = ranged.groupBy("_part").agg(F.max_by(row, F.struct(key, version)).alias("_last"))
    # One row per task: the last version of the preceding non-empty task.
    carried = lasts.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carry"))
    prev = F.lag(row).over(within)
    pred = F.coalesce(prev, F.col("_carry"))
    return (
        ranged.join(F.broadcast(carried), "_part", "left")
        .withColumn("_pred", pred)
        .filter((F.col("_pred.k") == F.col(key)) & (F.col(changed) < F.col("_pred.c")))
        .select(
            key,
            version,
            changed,
            F.col("_pred.v").alias("prev_row_version"),
            F.col("_pred.c").alias("prev_modified_at"),
        )
    )


def validity_periods(df: DataFrame, key: str = KEY, version: str = VERSION, changed: str = CHANGED) -> DataFrame:
    """From when to when each version of a record held, without the spans in which it was deleted.

    A version holds from its change time, ``valid_from``, until the first change
    time among the record's higher versions, ``valid_to`` (NULL if there is none); it
    never held if that comes no later. Versions without a usable change time are
    left out, and copies of a version count once.

    The minimum over all higher versions is taken on the three columns it needs,
    range-partitioned on ``(key, version)``, so a record with very many versions is
    split over several tasks. What later tasks hold of a task's last record comes
    from a table with one row per task. Only then do the periods meet the full rows.
    """
    dated = df.filter(F.col(changed) > instant_lit(EPOCH))
    versions = dated.groupBy(key, version).agg(F.min(changed).alias("valid_from"))
    ranged = fixed(versions.repartitionByRange(key, version).withColumn("_part", F.spark_partition_id()))
    edge = ranged.groupBy("_part").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    opening = ranged.join(F.broadcast(edge), "_part").where(F.col(key) == F.col("_first"))
    earliest = opening.groupBy("_part").agg(F.min("valid_from").alias("_earliest"))
    # Per task, the earliest change of its first record from there on, then the same of the task after it.
    onward = Window.partitionBy("_first").orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, 0)
    from_here = edge.join(earliest, "_part").withColumn("_onward", F.min("_earliest").over(onward))
    after = F.lead(F.struct("_first", "_onward")).over(Window.orderBy("_part"))
    carried = from_here.select("_part", "_last", after.alias("_after"))
    higher = Window.partitionBy("_part", key).orderBy(F.desc(version)).rowsBetween(Window.unboundedPreceding, -1)
    beyond = F.when((F.col(key) == F.col("_last")) & (F.col("_after._first") == F.col(key)), F.col("_after._onward"))
    periods = (
        ranged.join(F.broadcast(carried), "_part")
        .withColumn("valid_to", F.least(F.min("valid_from").over(higher), beyond))
        .where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
        .select(key, version, "valid_from", "valid_to")
    )
    rows = dated.where(~F.coalesce(DELETED, F.lit(False))).dropDuplicates([key, version])
    return rows.drop(changed, DELETED).join(periods, [key, version])


def unselectable_reason(changed: str = CHANGED) -> Column:
    """'null' or 'pre_epoch' for change times no mark-based load can select, else NULL."""
    c = F.col(changed)
    return F.when(c.isNull(), F.lit("null")).when(c <= instant_lit(EPOCH), F.lit("pre_epoch"))


def unselectable_rows(df: DataFrame, changed: str = CHANGED) -> DataFrame:
    """Rows with a missing or pre-epoch change time, with the reason."""
    return df.withColumn("reason", unselectable_reason(changed)).filter(F.col("reason").isNotNull())


def orphan_references(refs: DataFrame, parents: DataFrame, ref_key: str, parent_key: str | None = None) -> DataFrame:
    """Values of ``ref_key`` with no parent row, and how many rows carry each.

    Rows are counted per value first (partial aggregation absorbs hot values),
    so the anti-join compares one row per distinct value with the distinct
    parent keys.
    """
    parent_key = parent_key or ref_key
    counted = refs.groupBy(column(ref_key)).agg(F.count(F.lit(1)).alias("rows"))
    known = parents.select(column(parent_key).alias(ref_key)).distinct()
    return counted.join(known, ref_key, "left_anti")


def version_audit(raw: DataFrame, silver: DataFrame, ids: tuple[str, ...] = (KEY, VERSION)) -> DataFrame:
    """Silver checked against raw version by version, as one summary row.

    ``raw_versions`` and ``silver_versions`` count distinct version ids;
    ``missing_versions`` are in raw but not silver, ``extra_versions`` in silver
    but not raw, and ``over_copied_versions`` appear in silver more often than
    in raw (a batch loaded twice). Each side is counted per version map-side
    first, so the full outer join meets one row per version on each side.
    """
    r = raw.groupBy(*[column(c) for c in ids]).agg(F.count(F.lit(1)).alias("_raw"))
    s = silver.groupBy(*[column(c) for c in ids]).agg(F.count(F.lit(1)).alias("_silver"))
    joined = r.join(s, list(ids), "full_outer")
    return joined.agg(
        F.count(F.col("_raw")).alias("raw_versions"),
        F.count(F.col("_silver")).alias("silver_versions"),
        F.count(F.when(F.col("_silver").isNull(), 1)).alias("missing_versions"),
        F.count(F.when(F.col("_raw").isNull(), 1)).alias("extra_versions"),
        F.count(F.when(F.col("_silver") > F.col("_raw"), 1)).alias("over_copied_versions"),
    )
