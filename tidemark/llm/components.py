"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of the links ``a``, ``b``.

    Each pass points every node at one neighbour or itself and contracts the
    graph along the pointers. The first pass prefers small ids, which settles
    stars around their smallest member at once; later passes draw an order by
    hash, so that long chains shrink by a constant share in each.
    """
    edges = scratch.save(links.select("a", "b").where("a <> b").distinct())
    pointers: DataFrame | None = None
    turn = 0
    while not edges.isEmpty():
        near = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, to)")
        best = F.min_by("to", F.xxhash64("to", F.lit(turn))) if turn else F.min("to")
        step = scratch.save(near.groupBy("node").agg(best.alias("to")))
        on = [step.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab"]
        smaller = edges.join(on[0], "a").join(on[1], "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        contracted = scratch.save(smaller.where("a <> b").distinct())
        if pointers is None:
            pointers = step
        else:
            moved = step.select(F.col("node").alias("to"), F.col("to").alias("root"))
            joined = pointers.join(moved, "to", "left")
            new = scratch.save(joined.select("node", F.coalesce("root", "to").alias("to")))
            scratch.drop(pointers, step)
            pointers = new
        scratch.drop(edges)
        edges, turn = contracted, turn + 1
    if pointers is None:
        return scratch.save(edges.select(F.col("a").alias("node"), F.col("b").alias("component")))
    smallest = pointers.groupBy("to").agg(F.min("node").alias("component"))
    out = scratch.save(pointers.join(smallest, "to").select("node", "component"))
    scratch.drop(pointers, edges)
    return out
