"""The trie of all conversations' opening turns, with what each shared opening saves.

A node is a distinct sequence of first turns, known by a 128-bit digest that
chains the digests of its turns. Conversations are dealt to shards by ranges of
their ids. A shard gives each of its distinct digests a slot by a minimal perfect
hash, checks every lookup against the digest stored in the slot, and keeps counts
and parents in flat arrays over the slots.

Openings that many conversations share occur in many shards, once in each. Their
counts are summed by Spark. What belongs to a node once, such as being a leaf, is
entered only in the shard of its smallest member, which holds all nodes above it.
So each shard can add up its subtrees, deepest nodes first, and the sums of all
shards are the subtree totals, however common an opening is.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Scratch
from tidemark.llm.words import mix

SHARD_TURNS = 200_000  # a shard holds whole families of conversations and is closed at this size
_ROOT = bytes(16)
_NODE = ["hi", "lo"]
_LOCAL = (
    "shard long, hi long, lo long, parent_hi long, parent_lo long, depth long, bytes long, convs long, first long, "
    "inner boolean, ends array<long>"
)
_TOTALS = "hi long, lo long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long"


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys: n keys take the slots 0 to n - 1.

    Keys that meet no other at a level take their place there, the others go on to
    the next level. A key's slot is the number of taken places before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = keys, 0
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            left = left[~alone[places]]
        self.keys = np.zeros_like(keys)
        self.keys[self._find(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] + mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (alone, ranks) in enumerate(self.levels):
            places = self._places(keys[open_], level, len(alone))
            here = alone[places]
            slots[open_[here]] = ranks[places[here]]
            open_ = open_[~here]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, or -1 for keys that are not in the table."""
        slots = self._find(keys)
        return np.where((slots >= 0) & (self.keys[slots] == keys).all(axis=1), slots, -1) if len(self.keys) else slots


def _distinct(keys: np.ndarray) -> np.ndarray:
    ordered = keys[np.lexsort((keys[:, 1], keys[:, 0]))]
    return ordered[np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)])[: len(ordered)]]


class _Paths:
    """The paths of a shard's conversations from the root down, one after another."""

    def __init__(self) -> None:
        self.digests, self.sizes = bytearray(), []
        self.convs: list[int] = []
        self.lengths: list[int] = []

    def add(self, conv: int, path: list[tuple[bytes, int]]) -> None:
        self.digests += _ROOT + b"".join(d for d, _ in path)
        self.sizes += [0, *(n for _, n in path)]
        self.convs.append(conv)
        self.lengths.append(len(path) + 1)

    def nodes(self, shard: int) -> pa.RecordBatch:
        """The shard's distinct nodes, with what its own conversations say about them."""
        keys = np.frombuffer(bytes(self.digests), "<u8").reshape(-1, 2)
        table = SlotTable(_distinct(keys))
        slots, n = table.slots(keys), len(table.keys)
        lengths, convs = np.array(self.lengths), np.array(self.convs, np.int64)
        tops = np.cumsum(lengths) - lengths
        depths = np.arange(len(keys)) - np.repeat(tops, lengths)
        depth, size, parent = (np.zeros(n, np.int64) for _ in range(3))
        depth[slots], size[slots] = depths, self.sizes
        parent[slots[1:]] = slots[:-1]
        parent[slots[0]] = slots[0]  # the root, which every path starts with
        first, inner = np.full(n, np.iinfo(np.int64).max), np.zeros(n, bool)
        np.minimum.at(first, slots, np.repeat(convs, lengths))
        inner[parent[depth > 0]] = True
        last = slots[tops + lengths - 1]
        order = np.lexsort((convs, last))
        ends = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(last, minlength=n))]), pa.int32()), pa.array(convs[order]))
        up = np.where((depth > 0)[:, None], table.keys[parent], 0).view(np.int64)
        own = table.keys.view(np.int64)
        columns = [np.full(n, shard), own[:, 0], own[:, 1], up[:, 0], up[:, 1], depth, size, np.bincount(slots, minlength=n), first, inner]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), ends], [c.split()[0] for c in _LOCAL.split(", ")])


def _path(turns: Iterable[tuple[str, str]], begun: list[tuple[bytes, int]], skipped: int) -> list[tuple[bytes, int]]:
    """Digest of each opening and bytes of its last text: those begun with, then the turns after the skipped ones."""
    path = list(begun)
    digest = path[-1][0] if path else _ROOT
    for n, (role, text) in enumerate(turns):
        if n >= skipped:
            name, said = role.encode(), text.encode()
            digest = hashlib.blake2b(digest + len(name).to_bytes(8, "little") + name + said, digest_size=16).digest()
            path.append((digest, len(said)))
    return path


def _shards(batches: Iterator[pa.RecordBatch], branching: bool) -> Iterator[pa.RecordBatch]:
    rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("family", "conv_id", "role", "text")), strict=True))
    shard, paths = TaskContext.get().partitionId() << 32, _Paths()
    for family, members in groupby(rows, key=lambda r: r[0]):
        stem: list[tuple[bytes, int]] = []
        for conv, turns in groupby(members, key=lambda r: r[1]):
            said = ((role, text) for _, _, role, text in turns)
            if conv == family or not branching:
                path = _path(said, [], 0)
                stem = path[:8] if conv == family else stem
            else:
                shared = zlib.crc32(str(conv).encode()) % 9
                path = _path(said, stem[:shared], shared)
            paths.add(conv, path)
        if len(paths.sizes) >= SHARD_TURNS:
            yield paths.nodes(shard)
            shard, paths = shard + 1, _Paths()
    if paths.convs:
        yield paths.nodes(shard)


def _subtrees(nodes: pa.Table) -> pa.Table:
    """A shard's part of every subtree total, added up through the parents' slots, deepest nodes first."""
    column = {c: nodes[c].to_numpy() for c in nodes.column_names if c not in ("ends",)}
    keys = np.stack([column["hi"], column["lo"]], axis=1).view(np.uint64)
    table = SlotTable(keys)
    slots, depth = table.slots(keys), column["depth"]
    parents = table.slots(np.stack([column["parent_hi"], column["parent_lo"]], axis=1).view(np.uint64))
    owned = column["first"] == column["conv_id"]
    leaves, saved, children, conv = (np.zeros(len(keys), np.int64) for _ in range(4))
    leaves[slots] = owned & ~column["branches"]
    saved[slots] = np.where(owned, (column["n_convs"] - 1) * column["bytes"], 0)
    conv[slots] = column["conv_id"]
    below = depth > 0
    np.add.at(children, parents[below], owned[below].astype(np.int64))
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        if depth[level[0]] > 0:
            for sums in (leaves, saved):
                np.add.at(sums, parents[level], sums[slots[level]])
    out = [column["hi"], column["lo"], column["conv_id"], depth, pa.array(conv[parents], mask=~below), column["n_convs"]]
    return pa.Table.from_arrays([*map(pa.array, [*out, children[slots], leaves[slots], saved[slots]])], [c.split()[0] for c in _TOTALS.split(", ")])


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ending conversations, fed list by list in the order of their ids."""
    key, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([digest.hexdigest()])], [*_NODE, "ends_sha256"])

    for batch in batches:
        done = []
        for hi, lo, ends in zip(*(batch[c].to_pylist() for c in (*_NODE, "ends")), strict=True):
            text = ",".join(map(str, ends)).encode()
            if (hi, lo) == key:
                digest.update(b"," + text)
                continue
            if key is not None:
                done.append(row())
            key, digest = (hi, lo), hashlib.sha256(text)
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if key is not None:
        yield row()


def prefix_trie(turns: DataFrame, scratch: Scratch, branching: bool = False) -> DataFrame:
    """One row per distinct opening of the conversations ``conv_id``, ``turn``, ``role``, ``text``.

    Turns without a number come first, and those that share one are ordered by role
    and text. Null roles and texts are empty, rows without a ``conv_id`` belong to no
    conversation, and an empty table has no nodes. ``conv_id`` is the smallest
    member, ``saved_tokens`` counts UTF-8 bytes that members share with another one.

    With ``branching``, conversations are first rebuilt as branches of their family,
    the five with ids from a multiple of five: a branch takes up to eight opening
    turns of the family's first conversation in the place of its own, how many
    depends on its id.

    One conversation's digests, 24 bytes a turn, are in a task's memory together.
    """
    family = (F.col("conv_id") - F.col("conv_id") % 5).alias("family")
    known = turns.where("conv_id is not null").select(
        family, F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    ordered = known.repartitionByRange("family").sortWithinPartitions("family", F.col("conv_id") != F.col("family"), "conv_id", "turn", "role", "text")
    local = scratch.save(ordered.drop("turn").mapInArrow(lambda batches: _shards(batches, branching), _LOCAL))
    shared = local.groupBy(*_NODE).agg(
        F.sum("convs").alias("n_convs"), F.min("first").alias("conv_id"), F.max("inner").alias("branches")
    )
    parts = local.drop("ends", "convs", "inner").join(shared, _NODE).groupBy("shard").applyInArrow(_subtrees, _TOTALS)
    same = [F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")]
    nodes = parts.groupBy(*_NODE).agg(*same, *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")])
    ending = local.where(F.size("ends") > 0).select(*_NODE, F.get("ends", F.lit(0)).alias("from"), "ends")
    digests = ending.repartition(*_NODE).sortWithinPartitions(*_NODE, "from").drop("from").mapInArrow(_joined_digests, "hi long, lo long, ends_sha256 string")
    return nodes.join(digests, _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
