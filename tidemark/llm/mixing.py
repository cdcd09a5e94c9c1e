"""Mix a corpus to target shares of tokens by iterative proportional fitting.

The tokens of every combination of the columns are raked until the sums over
each column's values meet their targets, which add up to a stated share of all
tokens. A document's chance to be sampled is its combination's raked weight over
what it holds, 1 at most.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import Scratch, uniform

BROADCAST_CELLS = 100_000
SWEEPS = 4  # between two looks at the deviation


def topic_of(text: Column) -> Column:
    """A coarse topic column for corpora that have none: the kind of text, by layout and length."""
    text = F.coalesce(text, F.lit(""))
    return (
        F.when(F.contains(text, F.lit(" | ")), "tables")
        .when(F.length(text) < 500, "notes")
        .when(F.length(text) < 5000, "articles")
        .otherwise("books")
    )


# Chinese and Japanese characters, and the letters of Thai, Lao, Tibetan, Burmese and Khmer.
UNSPACED = r"[\u0E00-\x{3FFFF}&&[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]]+"


def word_count(text: Column) -> Column:
    """Blanks plus one, and the characters of scripts that put no blanks between words: a cheap measure of tokens; 0 for null and empty."""
    blanks = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    unspaced = F.length(text) - F.length(F.regexp_replace(text, UNSPACED, ""))
    return F.when(text.isNull() | (text == ""), F.lit(0)).otherwise(blanks + unspaced + 1)


def _factor(rows: DataFrame, group: list[str], target: Column) -> DataFrame:
    """``ratio`` scaled in each group so that the tokens times the ratio, which counts as 1 at most, sum to the target."""
    whole = Window.partitionBy(*group)
    down = whole.orderBy(F.desc("ratio"))
    weight = F.col("tokens") * F.col("ratio")
    # What the group holds if this row's ratio is scaled to 1: the rows down to it in full, the others in part.
    reached = F.sum("tokens").over(down) + (F.sum(weight).over(whole) - F.sum(weight).over(down)) / F.col("ratio")
    rows = rows.withColumn("full", reached <= target * (1 + 1e-12))
    left = target - F.coalesce(F.sum(F.when(F.col("full"), F.col("tokens"))).over(whole), F.lit(0))
    factor = F.greatest(left / F.sum(F.when(~F.col("full"), weight)).over(whole), F.max(F.when(F.col("full"), 1 / F.col("ratio"))).over(whole))
    return rows.withColumn("ratio", F.col("ratio") * factor).drop("full")


def _stated(sums: DataFrame, column: str, shares: Mapping[str, float]) -> DataFrame:
    """``ratio`` so that the values get the stated shares; values without one divide what is left as they divide tokens now."""
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(column).cast("string")]
    left = max(0.0, 1 - sum(shares.values()))
    unlisted = F.sum(F.when(F.col("share").isNull(), F.col("tokens"))).over(Window.partitionBy())
    sums = sums.withColumn("share", share).withColumn("share", F.coalesce("share", left * F.col("tokens") / unlisted))
    return sums.where("share > 0").withColumn("ratio", F.col("share") / F.col("tokens")).drop("share")


def raked(
    cells: DataFrame,
    columns: list[str],
    power: float,
    share: float,
    scratch: Scratch,
    tolerance: float = 1e-3,
    most: int = 25,
    targets: Mapping[str, Mapping[str, float]] | None = None,
) -> DataFrame:
    """``chance`` of every cell's tokens to be sampled, a row for each combination of the columns.

    The chances sample the given share of all tokens. A value's target is its
    part of all tokens to the given power, scaled so that the targets sum to
    that share: below 1, small values gain and large ones lose. For columns in
    targets it is the share stated there instead. A value whose
    target is more than it holds is taken in full, and the others share the rest.
    Cells that reach a chance of 1 are held there while the others are raked on.
    Raking stops when no value is off by more than the tolerance, or when it no
    longer comes closer, as the targets of several columns can exclude each other.
    """
    cells = cells.where("tokens > 0")
    budget = F.lit(share) * F.sum("tokens").over(Window.partitionBy())
    fitted = cells.withColumn("ratio", F.lit(1.0))
    for c in columns:
        sums = cells.groupBy(c).agg(F.sum("tokens").alias("tokens"))
        sums = sums.withColumns({"ratio": F.pow("tokens", F.lit(power - 1.0)), "budget": budget})
        sums = _stated(sums, c, targets[c]) if targets and c in targets else sums
        target = F.col("tokens") * F.least("ratio", F.lit(1.0))
        aims = _factor(sums, [], F.col("budget")).select(F.col(c).alias("value"), target.alias(f"{c}_target"))
        fitted = fitted.join(aims, F.col(c).eqNullSafe(F.col("value"))).drop("value")
    fitted = scratch.save(fitted)
    few = fitted.count() <= BROADCAST_CELLS
    before = float("inf")
    for _ in range(most):
        start = fitted
        if few:
            fitted = fitted.coalesce(1)  # one task rakes them all without a shuffle
        for _ in range(SWEEPS):
            for c in columns:
                fitted = _factor(fitted, [c], F.col(f"{c}_target"))
        fitted = scratch.save(fitted)
        scratch.drop(start)
        held = F.sum(F.col("tokens") * F.least("ratio", F.lit(1.0)))
        off = [fitted.groupBy(c).agg(F.abs(held / F.first(f"{c}_target") - 1).alias("off")) for c in columns]
        worst = off[0]
        for other in off[1:]:
            worst = worst.union(other)
        deviation = worst.agg(F.max("off")).first()[0] or 0
        if deviation <= tolerance or deviation > 0.99 * before:
            break
        before = deviation
    return fitted.select(*columns, F.least("ratio", F.lit(1.0)).alias("chance"))


def mix(
    docs: DataFrame,
    columns: list[str],
    scratch: Scratch,
    power: float = 0.8,
    seed: int = 0,
    share: float = 0.5,
    targets: Mapping[str, Mapping[str, float]] | None = None,
) -> DataFrame:
    """All columns of docs, each row's ``probability`` to be sampled, and ``sampled``; columns of these names are replaced.

    docs has ``doc_id``, ``n_tokens`` and the columns to balance; their nulls are
    a value of their own. The sampled rows are expected to hold the given share of
    all tokens and to meet the targets of every column. ``targets`` states shares by column
    and value, such as ``{"source": {"web": 0.6, "books": 0.4}}``; values that it leaves out divide
    what remains of 1, and are not sampled if nothing does. Rows without tokens have probability 0 and are left out.
    The draw depends on doc_id and seed only, so it can be repeated.
    """
    keys = [f"_key{i}" for i in range(len(columns))]
    stated = {k: targets[c] for c, k in zip(columns, keys, strict=True) if targets and c in targets}
    named = [F.col(c).alias(k) for c, k in zip(columns, keys, strict=True)]
    cells = scratch.save(docs.groupBy(*named).agg(F.sum("n_tokens").alias("tokens")))
    chances = scratch.save(raked(cells, keys, power, share, scratch, targets=stated).withColumnRenamed("chance", "_chance"))
    if chances.count() <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    same = [docs[c].eqNullSafe(chances[k]) for c, k in zip(columns, keys, strict=True)]
    probability = F.when(docs["n_tokens"] > 0, F.coalesce("_chance", F.lit(0.0))).otherwise(0.0)
    kept = [docs[c] for c in docs.columns if c not in ("probability", "sampled")]
    out = docs.join(chances, same, "left").select(*kept, probability.alias("probability"))
    return out.withColumn("sampled", uniform("doc_id", F.lit(seed)) < F.col("probability"))
