"""The prefix trie against one built from Python tuples."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tidemark.llm import prefix_trie as trie
from tidemark.llm.queries import conversation_prefixes
from tidemark.llm.storage import Scratch


def brute_force(rows: list[tuple], branching: bool) -> Counter:
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    ends = defaultdict(list)
    for c, turns in own.items():
        shared = zlib.crc32(str(c).encode()) % 9 if branching else 0
        path = tuple(own.get(c - c % 5, [])[:shared] + turns[shared:])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, convs in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(convs) - 1) * len(p[-1][1].encode()) if p else 0
    return Counter(
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
         sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    )


@pytest.mark.parametrize("branching", [False, True])
@pytest.mark.parametrize("shard_turns", [30, 200_000])
def test_nodes_match_brute_force(spark, monkeypatch, branching, shard_turns):
    draw = random.Random(5)
    rows = []  # made-up conversations
    for conv in draw.sample(range(400), 150):
        for turn in range(draw.randrange(1, 12)):
            rows.append((conv, draw.choice([turn, turn, None]), draw.choice(["user", "user", None]), draw.choice(["a", "a", "a", "é", None])))
    rows += [(None, 1, "user", "nobody's"), *[(7, 3, "user", "same")] * 3]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS shard", "2 AS depth")
    real = trie._shards

    def small(batches, own):
        trie.SHARD_TURNS = shard_turns  # inside the Python worker
        return real(batches, own)

    monkeypatch.setattr(trie, "_shards", small)
    found = trie.prefix_trie(frame, Scratch(spark, "trie"), branching)
    assert Counter(map(tuple, found.collect())) == brute_force(rows, branching)
    assert trie.prefix_trie(frame.limit(0), Scratch(spark, "trie"), branching).count() == 0


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_all_conversations(spark, data):
    folder = f"{os.environ['TEST_DATA_DIR']}/{data}"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert Counter(map(tuple, conversation_prefixes(spark, folder).collect())) == brute_force(rows, True)


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 2**64, (5000, 2), np.uint64)
    table = trie.SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000])) == list(range(4000))
    assert (table.slots(keys[4000:]) == -1).all()
