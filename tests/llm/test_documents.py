"""Near duplicates, toxicity, languages and mixing against brute force on made-up rows and on the tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root
from tidemark.llm import language, toxicity
from tidemark.llm.components import components
from tidemark.llm.mixing import mix, word_count
from tidemark.llm.near_duplicates import _tile_links, likelihood_similarity, near_duplicates, shingles, sketch
from tidemark.llm.queries import document_languages, document_toxicity
from tidemark.llm.storage import Scratch, id_hash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    if not found:
        return set()
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))}


def groups_by_comparison(rows: list[tuple[int, str | None]], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i, own in sets.items():
        shared = defaultdict(int)
        for s in own:
            for j in holders[s]:
                shared[j] += 1
            holders[s].append(i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_texts() -> list[tuple[int, str | None]]:
    draw = random.Random(5)
    base = [f"w{draw.randrange(900)}" for _ in range(120)]
    rows = [(10, None), (11, ""), (12, " \t\n"), (13, "One two"), (14, "one  TWO"), (15, "one two three"), (16, "É é"), (17, "é É")]
    for i in range(20, 80):  # a chain and a crowd of copies, each with a few words changed
        text = list(base)
        for _ in range(draw.randrange(9)):
            text[draw.randrange(120)] = f"x{draw.randrange(900)}"
        if i % 3 == 0:
            base = text
        rows.append((i, " ".join(text)))
    return rows + [(i, " ".join(f"v{draw.randrange(50)}" for _ in range(40))) for i in range(100, 130)] + [(200, "again " * 5000)]


def test_near_duplicates_are_those_of_comparing_all_sets(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept out", i) for i, t in rows], "doc_id long, text string, first string, component long")
    for size, percent in ((4, 80), (5, 60)):
        found = {r["doc_id"]: r for r in near_duplicates(docs, Scratch(spark, "test"), size, percent).collect()}
        assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == groups_by_comparison(rows, size, percent)
        assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())


def test_near_duplicates_of_the_tables(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = near_duplicates(docs, Scratch(spark, "test"), 4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups_by_comparison(rows, 4, 80)


def test_links_in_a_bucket_grow_with_its_documents():
    draw = random.Random(9)
    base = [f"w{draw.randrange(900)}" for _ in range(400)]
    for n in (40, 80):  # near copies, none of them linked so far, in two tiles
        texts = [" ".join(w if draw.random() > 0.005 else f"x{draw.randrange(900)}" for w in base) for _ in range(n)]
        elements, ends = shingles(pa.array(texts), 5)
        columns = {"one": [0] * n, "two": [1] * n, "tile": [i % 2 for i in range(n)], "id": range(n), "component": range(n)}
        columns |= {"n_shingles": np.diff(ends), "sketch": [r.tobytes() for r in sketch(elements, ends)], "text": texts}
        assert len(_tile_links(0.68, 5, 80)(pa.table({c: list(v) for c, v in columns.items()}))) == n - 1


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA), Scratch(spark, "test")).collect() == []


def test_sketches_merge_and_estimate_similarity():
    draw = np.random.default_rng(3)
    a, b = np.unique(draw.integers(0, 2**63, 900, dtype=np.uint64)), np.unique(draw.integers(0, 2**63, 100, dtype=np.uint64))
    one, two = np.union1d(a, b[:50]), np.union1d(a, b[50:])
    parts = sketch(np.concatenate([one, two, np.union1d(one, two)]), np.cumsum([0, len(one), len(two), len(one) + 50]))
    assert (np.maximum(parts[0], parts[1]) == parts[2]).all()
    estimate = likelihood_similarity(parts[:1], parts[1:2], np.array([len(one)]), np.array([len(two)]))
    assert abs(estimate[0] - 0.9) < 0.06
    assert len(shingles(pa.array(["a b", None]), 5)[0]) == 1


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1, 7)] + [(7, 7), (3, 3)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    found = {tuple(r) for r in components(links, Scratch(spark, "test")).collect()}
    assert found == {(i, 100) for i in range(100, 161)} | {(i, 1) for i in range(1, 8)}


@pytest.mark.parametrize("learned", [document_toxicity, document_languages])
def test_held_out_accuracy(spark, learned):
    folder = f"{data_root()}/sf0.1"
    truth, column = ("labels", "toxic") if learned is document_toxicity else ("documents", "lang")
    known = spark.read.parquet(f"{folder}/{truth}.parquet").select("doc_id", column)
    said = learned(spark, folder).where("held_out").withColumnsRenamed({"predicted": "said", "lang_pred": "said"})
    right = said.join(known, "doc_id").groupBy(column).agg(F.avg((F.col("said") == F.col(column)).cast("int")).alias("share"))
    assert min(r["share"] for r in right.collect()) > 0.8


def test_toxicity_search_is_exact():
    draw = np.random.default_rng(1)
    dense = np.where(draw.random((500, 30)) < 0.1, draw.random((500, 30)), 0)
    dense[:, 0] += 1e-3
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    rows, columns = np.nonzero(dense)
    index = toxicity.BlockMaxIndex(rows, columns, dense[rows, columns], 500, 30)
    for query in dense[:40]:
        used = np.flatnonzero(query)
        found, cosine = index.nearest(used, query[used], 9)
        assert np.allclose(cosine, np.sort(dense @ query)[::-1][:9])
        assert np.allclose(dense[found] @ query, cosine)
        for least in (0.3, 0.6):
            right = np.sort(dense @ query)[::-1][:9]
            assert np.allclose(index.nearest(used, query[used], 9, least)[1], right[right >= least])


def test_copies_of_examples_with_rare_words_are_found(spark):
    # made-up labels and texts: each text has words of its own, and few are toxic
    rows = [(i, " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + j)}" for j in range(20)), int(i % 10 == 0)) for i in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(known.select("doc_id", "text"), toxicity.fit(known, known, Scratch(spark, "test"))).collect()
    toxic = {i: label for i, _, label in rows}
    assert all((r["score"] >= 0.5) == (toxic[r["doc_id"]] == 1) for r in scored)
    assert all(r["evidence"][0]["doc_id"] == r["doc_id"] and r["evidence"][0]["similarity"] > 0.999 for r in scored)


def test_odd_texts_are_scored(spark):
    # made-up labels and texts
    rows = [(i, f"some words and {'nastyword' if i % 2 else 'others'} {i}", i % 2) for i in range(40)]
    model = toxicity.fit(known := spark.createDataFrame(rows, "doc_id long, text string, toxic int"), known, Scratch(spark, "test"))
    odd = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "12 ... 3"), (4, "NastyWord! " * 30000), (None, "x")], "doc_id long, text string")
    scores = [(r["doc_id"], r["score"]) for r in toxicity.score(odd, model).collect()]
    assert len(scores) == 6 and dict(scores)[4] > 0.5 and all(0 <= s < 0.5 for i, s in scores if i != 4)
    langs = language.fit(spark.createDataFrame([(i, t, k) for i in range(5) for k, t in (("en", "the cat is here"), ("de", "die katze ist da"))], "doc_id long, text string, lang string"))
    found = [(r["doc_id"], r["lang_pred"]) for r in language.identify(odd.union(spark.createDataFrame([(9, "die katze")], odd.schema)), langs).collect()]
    assert dict(found)[9] == "de" and [p for i, p in found if i in (1, 2, 3)] == ["und"] * 4
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    assert {r["lang_pred"] for r in language.identify(odd, language.fit(empty)).collect()} == {"und"}
    assert {r["score"] for r in toxicity.score(odd, toxicity.fit(empty, empty, Scratch(spark, "test"))).collect()} == {0.0}


def test_number_of_languages_is_a_parameter(spark):
    rows = [(i, f"word{i % 5} more{i % 5}", f"l{i % 5}") for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(language.fit(docs, languages=2).langs) == ["l0", "l1"]
    assert len(language.fit(docs).langs) == 5


def test_mixing_meets_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice("aaaab"), draw.choice(["x", "x", "y", None]), draw.randrange(0, 90)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, ratio string, n_tokens long")
    mixed = mix(docs, ["source", "ratio"], Scratch(spark, "test"), power=0.5).toPandas()
    assert len(mixed) == 4000 and list(mixed.columns) == [*docs.columns, "probability", "sampled"]
    mixed["expected"] = mixed["probability"] * mixed["n_tokens"]
    for column in ("source", "ratio"):
        sums = mixed.groupby(column, dropna=False)[["n_tokens", "expected"]].sum()
        target = sums["n_tokens"] ** 0.5
        assert np.allclose(sums["expected"] / sums["expected"].sum(), target / target.sum(), atol=2e-3)
    assert abs((mixed["sampled"] * mixed["n_tokens"]).sum() / mixed["expected"].sum() - 1) < 0.05
    assert mix(docs.limit(0), ["source"], Scratch(spark, "test")).collect() == []


def test_mixing_to_stated_shares(spark):
    rows = [(i, ["web", "books", "junk", None][i % 10 % 4], 50) for i in range(4000)]  # made-up sources
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")
    for shares, want in (
        ({"web": 0.6, "books": 0.4}, {"web": 0.6, "books": 0.4, "junk": 0, None: 0}),
        ({"books": 0.7}, {"books": 0.7, "web": 0.3 * 3 / 7, "junk": 0.3 * 2 / 7, None: 0.3 * 2 / 7}),
    ):
        mixed = mix(docs, ["source"], Scratch(spark, "test"), share=0.3, targets={"source": shares}).groupBy("source")
        found = {r.source: r.tokens for r in mixed.agg(F.sum(F.col("probability") * F.col("n_tokens")).alias("tokens")).collect()}
        assert all(abs(found[k] / (0.3 * 200_000) - v) < 2e-3 for k, v in want.items())


def test_texts_without_letters_have_no_language(spark):
    langs = language.fit(spark.createDataFrame([(i, t, k) for i in range(5) for k, t in (("en", "the cat is here"), ("de", "die katze ist da"))], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(0, "… — 。"), (1, "\U0001f600"), (2, "٣٤٥"), (3, "__12__"), (4, "é"), (5, "是")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, langs).collect()}
    assert [found[i] == "und" for i in range(6)] == [True] * 4 + [False] * 2


def test_mixing_stage_keeps_the_corpus_own_columns(spark):
    docs = spark.createDataFrame([(i, f"word {i}", "en", "web") for i in range(100)], "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({"probability": F.lit(7.0), "sampled": F.lit("own"), "_topic": F.lit(1)})
    found = corpus_pipeline.mix_to_targets(spark, docs, "").collect()
    assert found and {tuple(r)[4:] for r in found} == {(7.0, "own", 1)}


def test_a_rare_cell_does_not_lower_the_sampled_share(spark):
    rows = [(i, "ab"[i % 10 == 0], "xy"[i % 3 == 0], 50) for i in range(3000)] + [(3000, "a", "rare", 20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens long")
    for share in (0.5, 0.8):
        mixed = mix(docs, ["source", "lang"], Scratch(spark, "test"), share=share).toPandas()
        expected = mixed["probability"] * mixed["n_tokens"]
        assert abs(expected.sum() / mixed["n_tokens"].sum() - share) < 1e-3
        assert mixed["probability"].max() <= 1 and mixed.loc[3000, "probability"] > 0.999
        large = mixed["lang"] != "rare"
        sums, parts = mixed[large].groupby("lang")["n_tokens"].sum(), expected[large].groupby(mixed["lang"]).sum()
        if share == 0.5:
            assert np.allclose(parts / parts.sum(), sums**0.8 / (sums**0.8).sum(), atol=2e-3)


def test_near_duplicate_stage_keeps_other_texts(spark):
    # made-up texts: 1 and 2 are copies, 2 is also the id of another text, and some rows have no id
    one, two, three = ("".join(f"{c}{i} " for i in range(30)) for c in "abc")
    rows = [(1, one), (2, one), (2, two), (2, two), (3, three), (None, three), (None, "alone"), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, two), (3, three), (None, three), (None, "alone"), (4, None)], key=str)


def test_words_of_scripts_without_blanks(spark):
    texts = ["two words", "größer été", "我们今天去公园", "ひらがなとカタカナ", "ภาษาไทย", "한국어 문장", "", None]
    counts = spark.createDataFrame([(t,) for t in texts], "text string").select(word_count(F.col("text"))).collect()
    assert [r[0] for r in counts] == [2, 2, 8, 10, 8, 2, 0, 0]


def test_pipeline_stages_take_odd_rows(spark):
    folder = f"{data_root()}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("n_tokens", F.lit("own"))
    for name, stage in corpus_pipeline.STAGES:
        docs = Scratch(spark, "test").save(stage(spark, docs, folder))
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_tokens"]
            assert docs.count() > 150


def test_hold_out_hash(spark):
    import zlib

    rows = spark.range(50).select("id", id_hash("id").alias("h")).collect()
    assert all(r["h"] == zlib.crc32(str(r["id"]).encode()) for r in rows)
