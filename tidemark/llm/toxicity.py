"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all their words. Words and word beginnings that
mark toxic examples weigh in full, all others little, so they decide only where
a text has no marking ones. The examples lie in an inverted index of blocks: the
largest weight of each term in each block bounds the cosine that any example of
the block can reach, so blocks that cannot hold one of the nearest examples are
skipped and the search stays exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words
from tidemark.llm.storage import Scratch, uniform

PREFIXES = (3, 4, 5, 6, 7, 8, 10)
BLOCK = 16
PLAIN = 0.01  # weight of terms that do not mark toxic examples, against those that do
LEAST = 0.3  # cosine from which an example is near enough to vote
PRIOR = 0.2  # votes for the share of toxic ones among labelled texts without a marking term
EVIDENCE = "array<struct<doc_id: bigint, similarity: double, toxic: int>>"


def terms(column: pa.Array, beginnings: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of every distinct term of each text, in that order.

    Of the word beginnings, only those in the given sorted ones are taken, if given.
    """
    hashes, offsets = words.word_hashes(column, words.NO_LETTER, PREFIXES)
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    found_text, found = [text], [hashes[0] | np.uint64(1)]  # odd: words, even: beginnings
    if beginnings is not None:
        likely = np.zeros(1 << 16, bool)  # spares most beginnings the search
        likely[beginnings >> np.uint64(48)] = True
    for row in hashes[1:]:
        if beginnings is None:
            used = np.flatnonzero(row)
            row = row & ~np.uint64(1)
        elif len(beginnings):
            used = np.flatnonzero(likely[row >> np.uint64(48)] & (row != 0))
            row = row & ~np.uint64(1)
            place = np.minimum(np.searchsorted(beginnings, row[used]), len(beginnings) - 1)
            used = used[beginnings[place] == row[used]]
        else:
            break
        found_text.append(text[used])
        found.append(row[used])
    texts, found = np.concatenate(found_text), np.concatenate(found)
    order = np.lexsort((found, texts))
    texts, found = texts[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (found[1:] != found[:-1])
    first = np.flatnonzero(new)
    return texts[first], found[first], np.diff(np.append(first, len(found)))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start to its end, one range after another."""
    size = ends - starts
    return np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)


class BlockMaxIndex:
    """Exact nearest neighbours by cosine among sparse unit vectors."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, n_rows: int, n_columns: int) -> None:
        self.n_rows, self.blocks = n_rows, -(-n_rows // BLOCK)
        weights = weights.astype(np.float32)
        order = np.lexsort((columns, rows))  # the examples' own vectors
        self.columns, self.weights = columns[order].astype(np.int32), weights[order]
        self.starts = np.searchsorted(rows[order], np.arange(n_rows + 1))
        order = np.lexsort((rows, columns))  # the postings of each term, cut into runs by block
        self.rows, self.posted = rows[order].astype(np.int32), weights[order]
        cell = columns[order] * self.blocks + rows[order] // BLOCK
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        self.runs = np.append(first, len(cell))
        self.most = np.maximum.reduceat(self.posted, first) if len(first) else self.posted
        self.block = (cell[first] % max(1, self.blocks)).astype(np.int32)
        self.terms = np.searchsorted(cell[first], np.arange(n_columns + 1) * self.blocks)
        self.query = np.zeros(n_columns, np.float32)  # weights of the text at hand

    def nearest(self, columns: np.ndarray, weights: np.ndarray, k: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the k nearest examples above 0 that reach least, ties by row.

        Terms that many examples hold and that weigh little are looked up only in
        the examples that the other terms leave open: together they are so short
        that they add a third of least at most.
        """
        size = self.terms[columns + 1] - self.terms[columns]
        order = np.argsort(size / weights**2, kind="stable")
        lengths = np.sqrt(np.append(np.cumsum(weights[order[::-1]] ** 2)[::-1], 0))  # of the terms from each one on
        order = order[: np.argmax(lengths <= least / 3)]
        spare = lengths[len(order)] + 1e-6
        runs = _ranges(self.terms[columns[order]], self.terms[columns[order] + 1])
        factor = np.repeat(weights[order], size[order])
        bound = np.bincount(self.block[runs], self.most[runs] * factor, self.blocks) + spare
        near = bound[self.block[runs]] >= least
        runs, factor = runs[near], factor[near]
        places = _ranges(self.runs[runs], self.runs[runs + 1])
        factor = np.repeat(factor, self.runs[runs + 1] - self.runs[runs])
        partial = np.bincount(self.rows[places], self.posted[places] * factor, self.n_rows)
        left = np.flatnonzero((partial > 0) & (partial + spare >= least))
        left = left[np.argsort(-partial[left], kind="stable")]
        self.query[columns] = weights
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        while len(left):
            new, left = left[: 2 * k], left[2 * k :]
            starts, ends = self.starts[new], self.starts[new + 1]
            places = _ranges(starts, ends)
            products = self.query[self.columns[places]] * self.weights[places]
            scored = np.bincount(np.repeat(np.arange(len(new)), ends - starts), products, len(new))
            rows, scores = np.append(rows, new[scored >= least]), np.append(scores, scored[scored >= least])
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            if len(rows) == k:
                left = left[partial[left] + spare >= scores[-1]]
        self.query[columns] = 0
        return rows, scores


@dataclass
class ToxicityModel:
    """Vocabulary, weights and index of the labelled examples."""

    vocabulary: np.ndarray  # sorted term hashes
    weights: np.ndarray  # of the vocabulary's terms, and a last one for words outside it
    beginnings: np.ndarray  # word beginnings in the vocabulary
    index: BlockMaxIndex | None
    ids: np.ndarray
    toxic: np.ndarray
    base: float  # share of toxic ones among labelled texts without a marking term

    def vectors(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, column and weight of the known terms of the texts' unit TF-IDF vectors."""
        text, term, count = terms(column, self.beginnings)
        if not len(self.vocabulary):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        place = np.minimum(np.searchsorted(self.vocabulary, term), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == term
        weight = (1 + np.log(count)) * self.weights[np.where(known, place, len(self.vocabulary))]
        norm = np.sqrt(np.bincount(text, weight**2, minlength=len(column)))
        return text[known], place[known], weight[known] / norm[text[known]]

    def score(self, column: pa.Array, neighbours: int) -> tuple[np.ndarray, list[list[dict]]]:
        """Toxicity and evidence of every text: votes of the nearest examples by the fourth power of their cosine, plus a weak prior."""
        text, place, weight = self.vectors(column)
        bounds = np.searchsorted(text, np.arange(len(column) + 1))
        scores, evidence = np.full(len(column), self.base), [[] for _ in range(len(column))]
        for i in np.flatnonzero(np.diff(bounds)):
            a, b = bounds[i : i + 2]
            rows, cosine = self.index.nearest(place[a:b], weight[a:b], neighbours, LEAST)
            votes = cosine**4
            scores[i] = ((votes * self.toxic[rows]).sum() + PRIOR * self.base) / (votes.sum() + PRIOR)
            evidence[i] = [
                {"doc_id": int(self.ids[r]), "similarity": min(1.0, float(c)), "toxic": int(self.toxic[r])}
                for r, c in zip(rows, cosine, strict=True)
            ]
        return np.clip(scores, 0, 1), evidence


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = np.asarray(batch["toxic"]) == 1
        for a, b in words.slices(batch["text"]):
            text, term, _ = terms(batch["text"].slice(a, b - a))
            known, place = np.unique(term, return_inverse=True)
            bad = np.bincount(place, toxic[a:b][text], minlength=len(known)).astype(np.int64)
            total = np.bincount(place, minlength=len(known))
            columns = [pa.array(known.view(np.int64)), pa.array(bad), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["term", "bad", "total"])


def fit(docs: DataFrame, labels: DataFrame, scratch: Scratch, per_class: int = 2500, least: float = 0.01) -> ToxicityModel:
    """Fit on the ``text`` of docs whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most about per_class examples of each label, chosen by their id, become
    the index, with all their words. A term marks toxic examples if it is in a
    share of least of them, and in three, or more, and over half of the labelled
    texts that hold it are toxic. The examples are chosen among the labels, so
    only their ids are sent to where the texts are.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_class / max(1, counts.get(1, 0))).otherwise(per_class / max(1, counts.get(0, 0)))
    chosen = F.broadcast(known.where(uniform("doc_id") < share))  # about two times per_class rows
    sample = scratch.save(docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id"))
    stands_for = {k: max(1.0, counts.get(k, 0) / per_class) for k in (0, 1)}  # labelled texts per example
    support = max(3, least * min(per_class, counts.get(1, 0)))
    bad = F.col("bad") * stands_for[1]
    marks = (F.col("bad") >= support) & ((bad + 0.2) / (bad + (F.col("total") - F.col("bad")) * stands_for[0] + 1) > 0.5)
    found = (
        sample.mapInArrow(_class_counts, "term long, bad long, total long")
        .groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("total").alias("total"))
        .select("term", "total", marks.alias("marks"))
        .where("marks or term % 2 <> 0")  # beginnings only if they mark
        .toArrow()
    )
    vocabulary = found["term"].to_numpy().view(np.uint64)
    order = np.argsort(vocabulary)
    vocabulary, marking = vocabulary[order], found["marks"].to_numpy()[order]
    n = sum(min(per_class, c) for c in counts.values())
    idf = np.log1p(n / np.append(found["total"].to_numpy()[order], 1))
    weights = idf * np.where(np.append(marking, False), 1, PLAIN)
    model = ToxicityModel(vocabulary, weights, vocabulary[vocabulary % 2 == 0], None, np.zeros(0), np.zeros(0), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(shared.value)
        for batch in batches:
            for a, b in words.slices(batch["text"]):
                text, place, weight = own.vectors(batch["text"].slice(a, b - a))
                cut = np.searchsorted(text, np.arange(b - a + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(cut, pa.array(x)) for x in (place.astype(np.int32), weight.astype(np.float32))]
                own_rows = [batch[name].slice(a, b - a) for name in ("doc_id", "toxic")]
                yield pa.RecordBatch.from_arrays(own_rows + lists, ["doc_id", "toxic", "place", "weight"])

    schema = "doc_id long, toxic int, place array<int>, weight array<float>"
    examples = sample.mapInArrow(vectors, schema).toArrow().sort_by([("toxic", "ascending"), ("doc_id", "ascending")])
    scratch.drop(sample)
    model.ids, model.toxic = examples["doc_id"].to_numpy(), examples["toxic"].to_numpy()
    size = np.array([n for chunk in examples["place"].chunks for n in np.diff(np.asarray(chunk.offsets))], np.int64)
    place, weight = (np.concatenate([np.zeros(0), *[c.flatten().to_numpy() for c in examples[name].chunks]]) for name in ("place", "weight"))
    rows, place = np.repeat(np.arange(len(size)), size), place.astype(np.int64)
    unmarked = np.bincount(rows, marking[place], len(size)) == 0
    bad, clean = ((unmarked & (model.toxic == k)).sum() * stands_for[k] for k in (1, 0))
    model.base = float(bad / max(1, bad + clean))
    model.index = BlockMaxIndex(rows, place, weight, len(size), len(vocabulary))
    return model


def score(docs: DataFrame, model: ToxicityModel, neighbours: int = 15) -> DataFrame:
    """``doc_id``, ``score`` and ``evidence`` (nearest examples) of every row's whole text.

    Texts that are null, empty or unlike every example get the share of toxic
    ones among labelled texts without a marking term, and no evidence.
    """
    session = docs.sparkSession
    shared = session.sparkContext.broadcast(pickle.dumps(model))  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(shared.value)
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
        for batch in batches:
            for a, b in words.slices(batch["text"]):
                scores, evidence = own.score(batch["text"].slice(a, b - a), neighbours)
                columns = [batch["doc_id"].slice(a, b - a), pa.array(scores), pa.array(evidence, kind)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "evidence"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, f"doc_id long, score double, evidence {EVIDENCE}")


def filtered(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, neighbours: int = 15) -> DataFrame:
    """The rows of docs, all columns as they are, whose text scores below the limit."""
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(shared.value)
        for batch in batches:
            for a, b in words.slices(batch["text"]):
                part = batch.slice(a, b - a)
                yield part.filter(pa.array(own.score(part["text"], neighbours)[0] < limit))

    return docs.mapInArrow(run, docs.schema)
