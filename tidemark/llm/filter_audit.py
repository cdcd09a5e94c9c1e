"""What each of several document filters removes, in every order in which they can run.

A document that fails some filters is removed by the first of them in the order.
With a matrix of masks (0 where a group of documents fails a filter, infinity
elsewhere) and one of positions (each filter's place in each order), the step at
which the group goes is their product under minimum and plus. Groups of documents
that fail the same filters behave alike, so the product is taken over counts, and
Spark's part is to count.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Scratch

_BLANKS = r"[\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COPY = "E"

_RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_filters(words: Column, text: Column) -> dict[str, Column]:
    """Whether a text fails: too few words, too few different ones, too many capitals, signs of markup."""
    count = F.size(words)
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    return {
        "A": count < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * count,
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def _removal_steps(masks: np.ndarray, orders: list[str], names: str) -> np.ndarray:
    """The step (from 1) at which each mask is removed in each order; one more than there are filters if never.

    The min-plus product of the mask matrix and the matrix of positions, which
    holds each order's inverse permutation.
    """
    positions = np.array([[order.index(name) + 1 for name in names] for order in orders], float)
    fails = (masks[:, None] >> np.arange(len(names))) & 1
    costs = np.where(fails == 1, 0.0, np.inf)
    steps = np.full((len(masks), len(orders)), np.inf)
    for k in range(len(names)):
        steps = np.minimum(steps, costs[:, k, None] + positions[None, :, k])
    return np.minimum(steps, len(names) + 1).astype(int)


def audit_counts(counts: pd.DataFrame, names: str) -> pd.DataFrame:
    """One part's rows of the audit, from its documents counted by ``mask``, ``good`` and ``toxic``."""
    orders, size = ["".join(p) for p in permutations(names)], len(names)
    masks, n = counts["mask"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    steps = _removal_steps(masks, orders, names)
    slots = (np.arange(len(orders)) * (size + 2) + steps).ravel()

    def scattered(weights: np.ndarray) -> np.ndarray:
        """Weights summed by order and removal step."""
        sums = np.zeros(len(orders) * (size + 2), np.int64)
        np.add.at(sums, slots, np.repeat(weights, len(orders)))
        return sums.reshape(len(orders), size + 2)[:, 1 : size + 1]

    removed = scattered(n)
    fails = np.array([n[masks >> k & 1 == 1].sum() for k in range(size)])
    alone = np.array([n[masks == 1 << k].sum() for k in range(size)])
    at = np.array([[names.index(name) for name in order] for order in orders])
    shares = np.zeros(size, np.int64)
    np.add.at(shares, at.ravel(), removed.ravel())
    return pd.DataFrame({
        "filter_order": np.repeat(orders, size),
        "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
        "kept": (n.sum() - removed.cumsum(axis=1)).ravel(),
        "removed": removed.ravel(),
        "redundant": (fails[at] - removed).ravel(),
        "unique_fails": alone[at].ravel(),
        "good_lost": scattered(n * counts["good"].to_numpy(np.int64)).ravel(),
        "toxic_lost": scattered(n * counts["toxic"].to_numpy(np.int64)).ravel(),
        "shapley": shares[at].ravel(),
    })


def _checked(docs: DataFrame) -> DataFrame:
    """Per document its id, part, digest of the text and the mask of the filters that it fails by itself."""
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    named = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text)
    cut = named.withColumn("words", F.filter(F.split("text", _BLANKS), lambda w: w != ""))
    found = text_filters(F.col("words"), F.col("text"))
    mask = sum((F.when(failed, F.lit(1 << k)).otherwise(0) for k, failed in enumerate(found.values())), F.lit(0))
    return cut.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask"))


def audit_filters(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    """Per part (``lang``, null as empty), order of the filters and step: what is kept, removed and lost there.

    The filters A to D judge a text by itself, E fails copies of a text with a
    smaller id anywhere in the table. Null texts are empty. Rows that share an id are
    documents of their own, none of them a copy for that alone; a document without
    an id is no copy and has no labels. Of labels that share an id, any 1 counts.
    An empty table gives no rows.
    """
    names = "ABCD" + COPY
    marks = labels.groupBy("doc_id").agg(*[F.max((F.coalesce(c, F.lit(0)) == 1).cast("int")).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))])
    rows = scratch.save(_checked(docs))
    # The first document of each text, found without bringing its copies together.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("digest", "doc_id", F.lit(True).alias("first"))
    joined = rows.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), F.lit(1 << names.index(COPY))).otherwise(0)
    flags = [F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
    counts = joined.groupBy("part", (F.col("mask") + copy).alias("mask"), *flags).agg(F.count(F.lit(1)).alias("n"))

    def audited(key: tuple[str], group: pd.DataFrame) -> pd.DataFrame:
        out = audit_counts(group, names)  # 128 rows at most
        out.insert(0, "part", key[0])
        return out

    return counts.groupBy("part").applyInPandas(audited, _RESULT)
