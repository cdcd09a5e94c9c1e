"""Pack tokenized documents into sequences of one length by minimum bin slack.

Documents give as many full sequences as they hold; what remains of them is
packed together. For the longest remainder, subset sums over the counts of all
remaining lengths, kept as bits of one integer, find the lengths that fill the
sequence best, and the same filling is used again while the counts allow it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words
from tidemark.llm.tokens import TEXT_BYTES, encoder

WAITING = 8192  # remainders that a task holds at once
PIECES = "array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint>>"


def best_filling(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """How often to take each length so that the sum is as close to capacity as the counts allow, not above it."""
    reached, steps = 1, []
    for length in np.flatnonzero(counts[: capacity + 1])[::-1].tolist():
        steps.append((length, reached))
        left = min(int(counts[length]), capacity // length)
        part = 1
        while left:  # shifts by 1, 2, 4, ... times the length reach every count up to the limit
            part = min(part, left)
            reached |= reached << part * length
            left -= part
            part *= 2
        reached &= (1 << capacity + 1) - 1
        if reached >> capacity:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def fillings(counts: np.ndarray, size: int, until: int = 0) -> Iterator[tuple[dict[int, int], int]]:
    """Lengths to put together and how many times, until no more than so many pieces are left. Empties counts."""
    while (left := int(counts.sum())) > until:
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        filling = best_filling(counts, size - longest)
        counts[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(int(counts[length]) // n for length, n in filling.items())
        times = min(times, max(1, -(-(left - until) // sum(filling.values()))))
        for length, n in filling.items():
            counts[length] -= n * times
        yield filling, times


def pack(docs: DataFrame, tokenizer: str, end: int, size: int = 1024) -> DataFrame:
    """``sequence_id``, ``tokens`` (size at most) and ``pieces`` of every sequence.

    Pieces lie one after another from the sequence's first token; start counts
    the document's tokens before the piece, doc_tokens all of them, with end.
    Null and empty texts are one end token. Each task packs what it reads, so
    only its last sequences can have room left; no row is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = encoder(shared.value), TaskContext.get().partitionId() << 40
        waiting: list[list[tuple]] = [[] for _ in range(size)]

        def batch_of(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal number
            pieces = [p for s in sequences for p in s]
            ends = np.cumsum([0, *(len(s) for s in sequences)])
            ids = np.concatenate([p[2] for p in pieces])
            sizes = np.array([len(p[2]) for p in pieces])
            bounds = np.concatenate([[0], np.cumsum(sizes)])[ends]
            fields = [np.array([p[0] for p in pieces], object), np.array([p[1] for p in pieces]), sizes, np.array([p[3] for p in pieces])]
            struct = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["doc_id", "start", "length", "doc_tokens"])
            numbers = np.arange(number, number + len(sequences))
            number += len(sequences)
            lists = [pa.ListArray.from_arrays(o.astype(np.int32), v) for o, v in ((bounds, pa.array(ids)), (ends, struct))]
            return pa.RecordBatch.from_arrays([pa.array(numbers), *lists], ["sequence_id", "tokens", "pieces"])

        def packed(until: int) -> list[list[tuple]]:
            counts = np.array([len(w) for w in waiting])
            return [
                [waiting[length].pop() for length, n in filling.items() for _ in range(n)]
                for filling, times in fillings(counts, size, until)
                for _ in range(times)
            ]

        for batch in batches:
            for a, b in words.slices(batch["text"], TEXT_BYTES):
                ids, bounds = own.encode(batch["text"].slice(a, b - a), end)
                full = []
                for doc, first, last in zip(batch["doc_id"].slice(a, b - a).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    n = last - first
                    full += [[(doc, k, ids[first + k : first + k + size], n)] for k in range(0, n - size + 1, size)]
                    if n % size:
                        waiting[n % size].append((doc, n - n % size, ids[last - n % size : last].copy(), n))
                if sum(map(len, waiting)) > WAITING:
                    full += packed(WAITING // 2)
                if full:
                    yield batch_of(full)
        if rest := packed(0):
            yield batch_of(rest)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, f"sequence_id long, tokens array<int>, pieces {PIECES}")
