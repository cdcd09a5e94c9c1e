"""Near-duplicate texts by the Jaccard similarity of their word shingles.

Every text gets a SetSketch: registers that hold the truncated logarithm of the
smallest of exponentially distributed hashes. Bands of equal registers propose
pairs, a likelihood estimate over all registers and the two set sizes rules out
most of them, and the full shingle sets of the texts confirm the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words
from tidemark.llm.components import components
from tidemark.llm.storage import Scratch

REGISTERS = 256
MISSED = 1e-5  # chance that a pair at the threshold shares no band, at most
TILE = 512  # documents of a bucket that are compared at once
TILE_SHINGLES = 1 << 20  # and their shingles, about
LOG_BASE = np.log(1.001)
RATE = 20.0


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's shingles of so many words, and each text's first one.

    A text with fewer words has one shingle, all of them; a text without words has none.
    """
    hashes, offsets = words.word_hashes(column)
    counts = np.diff(offsets)
    left = np.repeat(offsets[1:], counts) - np.arange(len(hashes))  # words from here to the end of the text
    combined = np.zeros(len(hashes), np.uint64)
    for k, factor in enumerate(words.powers(size, 0xD6E8FEB86659FD93)[1:]):
        next_word = np.zeros(len(hashes), np.uint64)
        next_word[: max(0, len(hashes) - k)] = hashes[k:]
        combined += np.where(left > k, next_word, np.uint64(k)) * factor
    first = np.zeros(len(hashes), bool)
    first[offsets[:-1][counts > 0]] = True
    kept = (left >= size) | first
    bounds = np.concatenate([[0], np.cumsum(kept)])[offsets]
    combined = words.mix(combined[kept])
    sets = [np.unique(combined[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    ends = np.cumsum([0, *map(len, sets)])
    return np.concatenate(sets) if sets else combined, ends


def sketch(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SetSketch registers of each set, one row for each.

    An element visits the registers in an order of its own, and its k-th visit
    draws from the k-th stratum of the exponential distribution. So a set whose
    registers are all below the next stratum is done, mostly after a few visits.
    """
    n = len(offsets) - 1
    least = np.full(n * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    stride, place = words.mix(elements ^ np.uint64(0xA5A5A5A5)) | np.uint64(1), elements >> np.uint64(17)
    for visit in range(REGISTERS):
        if not len(elements):
            break
        k = np.uint64(visit)
        register = (place + stride * k) % np.uint64(REGISTERS)
        draw = words.mix(elements + np.uint64(visit * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(8) | k << np.uint64(56)
        np.minimum.at(least, owner * REGISTERS + register.astype(np.int64), draw)
        if visit % 2:
            open_sets = (least.reshape(n, REGISTERS) >= (k + np.uint64(1)) << np.uint64(56)).any(axis=1) if visit < 255 else np.zeros(n, bool)
            still = open_sets[owner]
            elements, owner, stride, place = elements[still], owner[still], stride[still], place[still]
    exponential = -np.log1p(-np.minimum((least.astype(np.float64) + 1) / 2.0**64, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / LOG_BASE), 0, 65535).astype(np.uint16).reshape(n, REGISTERS)


def likelihood_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity, given registers (a row for each pair) and set sizes."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u
    base = np.exp(LOG_BASE)
    chance = lambda x: -np.log1p(-x * (base - 1) / base) / LOG_BASE
    slope = lambda x: (base - 1) / base / (1 - x * (base - 1) / base) / LOG_BASE
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(20):  # the likelihood is concave: halve by the sign of its slope
        j = (low + high) / 2
        x, y = np.maximum(u - v * j, 1e-12), np.maximum(v - u * j, 1e-12)
        p, q = chance(x), chance(y)
        rising = -above * slope(x) * v / p - below * slope(y) * u / q
        rising += equal * (slope(x) * v + slope(y) * u) / np.maximum(1 - p - q, 1e-12)
        low, high = np.where(rising > 0, j, low), np.where(rising > 0, high, j)
    return (low + high) / 2


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), REGISTERS)


def band_size(percent: int) -> int:
    """Registers in a band: the most that still find a pair at the threshold; 6 for 80 %."""
    fits = [n for n in range(1, 33) if (1 - (percent / 100) ** n) ** (REGISTERS // n) <= MISSED]
    return max(fits, default=1)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two sums that tell shingle sets apart, and the ``sketch`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.slices(batch["text"]):
                elements, offsets = shingles(batch["text"].slice(a, b - a), size)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(elements * np.uint64(f)))]) for f in (3, 5)]
                columns = [
                    batch["doc_id"].slice(a, b - a),
                    pa.array(np.diff(offsets)),
                    *[pa.array((x[offsets[1:]] - x[offsets[:-1]]).view(np.int64)) for x in sums],
                    pa.array([row.tobytes() for row in sketch(elements, offsets)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _buckets(band: int):
    """A row for each band of each sketch; equal bands share a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = REGISTERS // band
        factors, places = words.powers(band, 0xD6E8FEB86659FD93)[1:], words.powers(bands, 0x9E3779B97F4A7C15)[1:]
        for batch in batches:
            if len(batch):
                registers = _registers(batch["sketch"])[:, : bands * band].reshape(-1, bands, band).astype(np.uint64)
                buckets = words.mix((registers * factors).sum(axis=2, dtype=np.uint64) + places)
                ids = np.repeat(np.asarray(batch["doc_id"]), bands)
                yield pa.RecordBatch.from_arrays([pa.array(buckets.ravel().view(np.int64)), pa.array(ids)], ["bucket", "id"])

    return run


def _least(percent: int) -> float:
    """The lowest estimate that a pair at the threshold can have but for a chance of 1 in a million."""
    share = percent / 100
    return share - 4.9 * np.sqrt(share * (1 - share) / REGISTERS)


def _star_pairs(pairs: DataFrame, sketched: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose sketches allow the similarity."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                n = [np.asarray(batch[f"n_{c}"]).astype(float) for c in "ab"]
                similarity = likelihood_similarity(_registers(batch["sketch_a"]), _registers(batch["sketch_b"]), *n)
                yield batch.select(["a", "b"]).filter(pa.array(similarity >= least))

    for side in "ab":
        own = sketched.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        pairs = pairs.join(own, side)
    return pairs.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(likely, "a long, b long")


def _shingle_codes(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's shingle set, as numbers from 0 that equal shingles share."""
    parts = [shingles(texts.slice(a, b - a), size) for a, b in words.slices(texts)]
    codes = np.unique(np.concatenate([hashes for hashes, _ in parts]), return_inverse=True)[1]
    return np.split(codes, np.cumsum(np.concatenate([np.diff(ends) for _, ends in parts]))[:-1])


def _tile_links(least: float, size: int, percent: int):
    """Links between the components in a bucket, or in two tiles of it, as few as connect these.

    Sketches rule out most pairs and the full shingle sets confirm the others.
    Each link joins two components, so there are fewer links than documents.
    """

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        one, two, tile, ids = (rows[c].to_numpy() for c in ("one", "two", "tile", "id"))
        part, n = np.unique(rows["component"].to_numpy(), return_inverse=True)[1], rows["n_shingles"].to_numpy().astype(float)
        registers, sets, links = _registers(rows["sketch"]), None, []
        within, second = one[0] == two[0], np.flatnonzero(tile == two[0])
        for i in np.flatnonzero(tile == one[0]):
            others = second[(part[second] != part[i]) & ((second > i) | (not within))]
            others = others[(registers[others] == registers[i]).sum(axis=1) >= (least - 0.02) * REGISTERS]
            if len(others):
                similarity = likelihood_similarity(registers[others], registers[i], n[others], np.full(len(others), n[i]))
                others = others[similarity >= least]
            if not len(others):
                continue
            if sets is None:
                sets = _shingle_codes(rows["text"].chunk(0), size)
                own = np.zeros(1 + max(int(s.max(initial=0)) for s in sets), bool)
            own[sets[i]] = True
            for j in others:
                if part[j] != part[i]:
                    common = np.count_nonzero(own[sets[j]])
                    if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                        links.append((ids[i], ids[j]))
                        part[part == part[j]] = part[i]
            own[sets[i]] = False
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in words.slices(batch["text_b"]):
                (x, ends_x), (y, ends_y) = (shingles(batch[c].slice(start, stop - start), size) for c in ("text_a", "text_b"))
                linked = []
                for i in range(stop - start):
                    both = np.concatenate([x[ends_x[i] : ends_x[i + 1]], y[ends_y[i] : ends_y[i + 1]]])
                    both.sort(kind="stable")
                    common = int((both[1:] == both[:-1]).sum())
                    linked.append(common > 0 and 100 * common >= percent * (len(both) - common))
                yield batch.select(["a", "b"]).slice(start, stop - start).filter(pa.array(linked, pa.bool_()))

    for side in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long")


def near_duplicates(docs: DataFrame, scratch: Scratch, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Two texts are linked if their sets of shingles of so many words have at
    least percent of their union in common; component_id is the smallest doc_id
    that links reach, and kept marks that document. Null texts and texts without
    words are linked with nothing. Rows that repeat a doc_id each get a row. A row
    without a doc_id gets the component of an equal text, if any, and a null kept.

    Equal sets are settled first and go on as one document. In each bucket, all
    are compared with its smallest member. Buckets that still hold several
    components then look for links between these, in tiles of bounded size.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    least = _least(percent)
    sketched = scratch.save(sketches(docs, size))
    sets = ["set_a", "set_b", "n_shingles"]
    first = sketched.where("n_shingles > 0").groupBy(*sets).agg(F.min("doc_id").alias("first"))
    members = sketched.select("doc_id", *sets).join(first, sets, "left")
    members = scratch.save(members.select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")))
    alone = members.where("doc_id = first and n_shingles > 0").select("doc_id").distinct()
    rows = sketched.join(alone, "doc_id", "left_semi").select("doc_id", "sketch").mapInArrow(_buckets(band_size(percent)), "bucket long, id long")
    rows = scratch.save(rows)
    shared = rows.groupBy("bucket").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot <> last")
    buckets = scratch.save(rows.join(shared.drop("last"), "bucket"))
    scratch.drop(rows)

    involved = buckets.select(F.col("id").alias("doc_id")).distinct()
    distinct = scratch.save(sketched.join(involved, "doc_id", "left_semi").select("doc_id", "n_shingles", "sketch"))
    texts = scratch.save(docs.join(involved, "doc_id", "left_semi"))
    scratch.drop(sketched)
    pairs = buckets.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    links = scratch.save(_confirmed(_star_pairs(pairs, distinct, least), texts, size, percent))
    labels = components(links, scratch)

    sizes = distinct.groupBy(F.col("doc_id").alias("id")).agg(F.max("n_shingles").alias("size"))
    nodes = sizes.join(labels.withColumnRenamed("node", "id"), "id", "left").select("id", "size", F.coalesce("component", "id").alias("component"))
    labelled = buckets.where("id <> pivot").select("bucket", "id").join(nodes, "id")
    tiles = F.ceil(F.greatest(F.count("*") / TILE, F.sum("size") / TILE_SHINGLES)).alias("tiles")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), tiles)
    tiled = labelled.join(mixed.where("low <> high").select("bucket", "tiles"), "bucket").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
    tiled = tiled.withColumn("with", F.explode(F.expr("sequence(0L, tiles - 1)")))
    tiled = tiled.withColumns({"one": F.least("tile", "with"), "two": F.greatest("tile", "with")})
    tiled = tiled.join(distinct.withColumnRenamed("doc_id", "id"), "id").join(texts.withColumnRenamed("doc_id", "id"), "id")
    tiled = tiled.select("bucket", "one", "two", "tile", "id", "component", "n_shingles", "sketch", "text")
    between = tiled.groupBy("bucket", "one", "two").applyInArrow(_tile_links(least, size, percent), "a long, b long")
    found = scratch.save(links.union(between.distinct()))
    scratch.drop(links, labels)
    links, labels = found, components(found, scratch)
    out = members.join(labels.withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("component", "first")
    out = scratch.save(out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))
    scratch.drop(members, distinct, buckets, texts, links, labels)
    return out
