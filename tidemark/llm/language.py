"""Language identification: a language family first, then the language within it.

Between any two families, and between any two languages of one family, stands
a linear support vector machine over hashed word features. The machines are
fitted on a bounded sample of labelled texts; every text is scored whole.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words
from tidemark.llm.storage import uniform

FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk pl cs sk bg sr hr sl",
    "sinitic": "zh",
    "turkic": "tr az kk uz",
    "uralic": "fi et hu",
}
FAMILY = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}
DIMENSIONS = 2048
PREFIXES = (2, 3, 4)
UNDETERMINED = "und"


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of hashed words and word beginnings, and whether a text has any letter."""
    hashes, offsets = words.word_hashes(column, words.NO_LETTER, PREFIXES)
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    counts = np.zeros(len(column) * DIMENSIONS)
    for row in hashes:
        used = row != 0
        counts += np.bincount(text[used] * DIMENSIONS + (row[used] % DIMENSIONS).astype(np.int64), minlength=len(counts))
    vectors = np.sqrt(counts.reshape(len(column), DIMENSIONS)).astype(np.float32)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False)
    return vectors / np.maximum(norms, 1e-9), np.asarray(letters)


def linear_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights and a last one for the bias, for labels of -1 and 1: squared hinge loss, both classes of equal weight."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    rate = 1 / (2 * 2 + penalty)  # rows have a squared length of 2 with the bias
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * ((share * y * slack) @ x))
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


@dataclass
class LanguageModel:
    """One machine for each pair; positive margins speak for the first of the pair."""

    langs: dict[str, list[str]]  # by family
    machines: dict[tuple[str, str], np.ndarray]

    def _duel(self, x: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winner of all pairs, and how likely it beats its closest rival."""
        if len(names) == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        wins = np.zeros((len(x), len(names)))
        closest = np.full((len(x), len(names)), np.inf)
        for i, j in combinations(range(len(names)), 2):
            w = self.machines[names[i], names[j]]
            margin = x @ w[:-1] + w[-1]
            wins[:, i] += margin >= 0
            wins[:, j] += margin < 0
            closest[:, i] = np.minimum(closest[:, i], margin)
            closest[:, j] = np.minimum(closest[:, j], -margin)
        best = np.argmax(wins + np.tanh(closest) / 4, axis=1)
        return best, 1 / (1 + np.exp(-4 * closest[np.arange(len(x)), best]))

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of every text; ``und`` and 0 for null and texts without a letter."""
        x, known = features(column)
        langs = np.full(len(x), UNDETERMINED, object)
        scores = np.zeros(len(x))
        if not self.langs:
            return langs, scores
        families = sorted(self.langs)
        family, sure = self._duel(x, families)
        for k, name in enumerate(families):
            rows = np.flatnonzero(known & (family == k))
            if len(rows):
                best, score = self._duel(x[rows], self.langs[name])
                langs[rows] = np.array(self.langs[name], object)[best]
                scores[rows] = sure[rows] * score
        return langs, scores


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in words.slices(batch["text"]):
            x, known = features(batch["text"].slice(a, b - a))
            flat = pa.array(x[known].ravel())
            vectors = pa.ListArray.from_arrays(np.arange(known.sum() + 1, dtype=np.int32) * DIMENSIONS, flat)
            yield pa.RecordBatch.from_arrays([batch["lang"].slice(a, b - a).filter(pa.array(known)), vectors], ["lang", "x"])


def fit(labelled: DataFrame, per_language: int = 1000, least: int = 3, languages: int = 200) -> LanguageModel:
    """Fit on rows of ``doc_id``, ``text`` and ``lang``.

    About per_language texts of each language are used, chosen by their id;
    languages with fewer than least texts are not learned. Of more than the given
    number of languages, the most frequent are learned, as the machines grow with
    the square of that number; texts in others get one of the learned ones. Rows whose text or
    language is null are left out.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").count().where(F.col("count") >= least).orderBy(F.desc("count"), "lang").limit(languages).collect()
    if not counts:
        return LanguageModel({}, {})
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], per_language / r["count"]) for r in counts])
    sample = labelled.where(uniform("doc_id") < share).select("lang", "text")
    table = sample.mapInArrow(_vectors, "lang string, x array<float>").toArrow()
    langs = np.array(table["lang"].to_pylist(), object)
    x = table["x"].combine_chunks()
    x = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x).flatten().to_numpy().reshape(-1, DIMENSIONS)
    family = np.array([FAMILY.get(lang, lang) for lang in langs], object)
    by_family = {f: sorted(set(langs[family == f])) for f in sorted(set(family))}
    machines = {}
    for names, label in [(sorted(by_family), family), *[(langs_of, langs) for langs_of in by_family.values()]]:
        for first, second in combinations(names, 2):
            rows = (label == first) | (label == second)
            machines[first, second] = linear_svm(x[rows], np.where(label[rows] == first, 1, -1).astype(x.dtype))
    return LanguageModel(by_family, machines)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row's whole text.

    Texts that are null or have no letter are ``und`` with score 0; repeated
    rows are scored like any other, and other columns are ignored.
    """
    packed = pickle.dumps(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(packed)
        for batch in batches:
            for a, b in words.slices(batch["text"]):
                langs, scores = own.predict(batch["text"].slice(a, b - a))
                columns = [batch["doc_id"].slice(a, b - a), pa.array(langs, pa.string()), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, lang_pred string, score double")


def filtered(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of docs whose text has a letter, with a null ``lang`` filled in by the closest learned language.

    A ``lang`` that is there stays, also if the model predicts another one.
    """
    packed = pickle.dumps(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(packed)
        for batch in batches:
            for a, b in words.slices(batch["text"]):
                part = batch.slice(a, b - a)
                langs = pa.array(own.predict(part["text"])[0], pa.string())
                part = part.set_column(part.schema.get_field_index("lang"), "lang", pc.coalesce(part["lang"], langs))
                yield part.filter(pc.not_equal(langs, UNDETERMINED))

    return docs.mapInArrow(run, docs.schema)
