"""Near-duplicate vectors by the signs of random projections, in several passes.

Each pass draws projections of its own and groups the vectors whose signs are
all equal into a window; all pairs in a window are compared exactly. A pair that
differs in a sign is left to the other passes, whose number is chosen so that
few pairs at the threshold are missed by all (``MISSED``). Windows
beyond a fixed size are cut into tiles, and pairs of tiles are compared apart,
so no task holds more than two tiles and no pair of the window is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.storage import Scratch

WINDOW = 512  # vectors that share a window on average
TILE = 2048
MISSED = 1e-3  # chance that no pass puts a pair at the threshold into one window


def passes(vectors: int, threshold: float) -> tuple[int, int]:
    """Signs that make a window, and passes needed for the wanted recall."""
    signs = min(60, max(1, round(log2(max(2, vectors / WINDOW)))))
    together = (1 - np.arccos(threshold) / np.pi) ** signs
    return signs, ceil(log(MISSED) / log(1 - together))


def _codes(signs: int, n_passes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(signs, dtype=np.int64)[::-1]
        for batch in batches:
            codes = []
            for vector in batch["embedding"].to_pylist():
                x = np.array(vector)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng([7, len(x)]).standard_normal((n_passes * signs, len(x)))
                above = (planes[len(x)] @ (x / np.abs(x).max()) > 0).reshape(n_passes, signs)
                codes.append(above @ weights)
            lists = pa.array(codes, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])

    return run


def _compare(threshold: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        turn, one, two = rows["turn"].iloc[0], rows["one"].iloc[0], rows["two"].iloc[0]
        rows = rows.sort_values("id")
        left = rows[rows["tile"] == one]
        right = rows[rows["tile"] == two]
        x, y = (np.array(side["embedding"].tolist(), dtype=np.float64) for side in (left, right))
        x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
        cosine = (x @ y.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1))
        linked = cosine >= threshold
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        linked &= ids[:, None] != others[None, :]
        found = linked.copy()  # links that no earlier pass has counted
        codes, other_codes = np.stack(left["codes"]), np.stack(right["codes"])
        for earlier in range(turn):
            found &= codes[:, earlier, None] != other_codes[None, :, earlier]
        label, other_label = ids.copy(), others.copy()  # smallest id reached inside these tiles
        some, other = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        inside, changed = linked[np.ix_(some, other)], bool(len(some))
        while changed:
            reached = np.minimum(label[some], np.where(inside, other_label[other], label.max()).min(axis=1))
            back = np.minimum(other_label[other], np.where(inside, reached[:, None], other_label.max()).min(axis=0))
            changed = bool((reached != label[some]).any() or (back != other_label[other]).any())
            label[some], other_label[other] = reached, back
        out = [pd.DataFrame({"id": ids, "n": found @ right["copies"].to_numpy(), "to": label})]
        if one != two:
            out.append(pd.DataFrame({"id": others, "n": found.T @ left["copies"].to_numpy(), "to": other_label}))
        out = pd.concat(out)
        return out[(out["n"] > 0) | (out["id"] != out["to"])]

    return run


def near_vectors(vectors: DataFrame, scratch: Scratch, threshold: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vec_id``, ``embedding``, ``label``.

    Vectors are linked if their labels are equal and their cosine reaches the
    threshold. n_links counts the other vectors linked directly, component_id is
    the smallest vec_id that links reach, and kept marks that vector. Null and
    zero vectors, those with null or non-finite components, rows without a label
    and vectors of different lengths are linked with nothing. Equal vectors are
    compared as one; a repeated row counts once.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    usable = F.expr(
        "label is not null and embedding is not null and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    )
    alike = ["label", "embedding"]
    classes = rows.where(usable).distinct().groupBy(*alike).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = scratch.save(classes)
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    signs, n_passes = passes(largest, threshold)
    schema = classes.select("*", F.expr("array(0L)").alias("codes")).schema
    coded = scratch.save(classes.mapInArrow(_codes(signs, n_passes), schema))
    window = ["label", "size", "turn", "code"]
    placed = coded.select("*", F.size("embedding").alias("size"), F.posexplode("codes").alias("turn", "code"))
    tiles = placed.groupBy(*window).count().where(F.col("count") > TILE).withColumn("tiles", F.ceil(F.col("count") / TILE))
    tiled = placed.join(tiles.drop("count"), window, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("id", "turn"), "tiles"))
    tiled = tiled.withColumn("with", F.explode(F.expr("sequence(0L, tiles - 1)")))
    tiled = tiled.withColumns({"one": F.least("tile", "with"), "two": F.greatest("tile", "with")})
    compared = tiled.select(*window, "one", "two", "tile", "id", "copies", "embedding", "codes").groupBy(*window, "one", "two")
    found = scratch.save(compared.applyInPandas(_compare(threshold), "id long, n long, to long"))
    labels = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")), scratch)
    links = found.groupBy("id").agg(F.sum("n").alias("n")).join(labels.withColumnRenamed("node", "id"), "id", "full")
    known = coded.drop("codes").join(links, "id", "left").select(
        *alike, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    out = rows.join(known, alike, "left")
    component = F.coalesce("component_id", "vec_id")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
    out = scratch.save(out)
    scratch.drop(classes, coded, found)
    return out
