"""Token files, packing, totals, vectors, chat texts and fingerprints: round trips and brute force."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidemark.llm import token_totals, tokens
from tidemark.llm.chat import format_conversations, read_turns, unescaped
from tidemark.llm.fingerprints import combined, fingerprint, likeness
from tidemark.llm.packing import best_filling, pack
from tidemark.llm.queries import near_duplicate_vectors, packed_pieces, token_file_contents, tokenizer
from tidemark.llm.storage import Scratch
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokens import Encoder, encoder
from tidemark.llm.vectors import near_vectors

# made-up texts with white space of all kinds, marks and accents
ODD = [None, "", " ", "   ", " a", "a ", "a  b", "a   b", "a \n b", "a\n  b", "x  ", "x \n", "\n\n x", "it's  'll  <|endoftext|> é  b",
       "　 x  ", "A  \tB", "é é ́x", "a \u0085 b", "a\x1c  b", "a   b", "word " * 20000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_whole_texts(name):
    own = encoder(tokenizer(name))
    ids, bounds = own.encode(pa.array(ODD, pa.string()), 5)
    for i, text in enumerate(ODD):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == [*own.tokenizer.encode(text or "", add_special_tokens=False).ids, 5]


def expected_ids(spark, folder: str, name: str, end: int) -> dict[int, list[int]]:
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    encoded = encoder(tokenizer(name)).tokenizer.encode_batch([r["text"] or "" for r in rows], add_special_tokens=False)
    return {r["doc_id"]: [*e.ids, end] for r, e in zip(rows, encoded, strict=True)}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_every_document(spark):
    folder = f"{data_root()}/sf0.001"
    want, start = expected_ids(spark, folder, "word_bpe_49k.json", 2), 0
    found = {r["doc_id"]: r for r in token_file_contents(spark, folder).collect()}
    for doc in sorted(want):
        assert (found[doc]["start"], found[doc]["n_tokens"], found[doc]["ids_crc32"]) == (start, len(want[doc]), crc(want[doc]))
        start += len(want[doc])


def test_token_files_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, "b"), (1, "b"), (0, "")], "doc_id long, text string").withColumn("part", F.lit("x"))
    path = f"{Scratch(spark, 'test').folder}/orc"
    write_token_files(docs, path, tokenizer("word_bpe_49k.json"))
    rows = sorted((r["doc_id"], r["start"], len(r["tokens"])) for r in read_token_files(spark, path).collect())
    assert rows == [(0, 0, 0), (1, 0, 0), (1, 0, 1), (1, 1, 1)]


def test_pieces_cover_every_token_once_with_little_padding(spark):
    folder = f"{data_root()}/sf0.01"
    want = expected_ids(spark, folder, "byte_bpe_50k.json", 0)
    pieces = packed_pieces(spark, folder).collect()
    sequences, docs = {}, {}
    for p in pieces:
        assert p["ids_crc32"] == crc(want[p["doc_id"]][p["start"] : p["start"] + p["length"]]) and p["doc_tokens"] == len(want[p["doc_id"]])
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        docs.setdefault(p["doc_id"], []).append((p["start"], p["length"]))
    for spans, ends in ((sequences, None), (docs, want)):
        for key, own in spans.items():
            own.sort()
            assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1].tolist()]
            assert sum(n for _, n in own) == len(ends[key]) if ends else sum(n for _, n in own) <= 1024
    assert docs.keys() == want.keys()
    assert sum(map(len, want.values())) / (1024 * len(sequences)) > 0.99


def test_fillings_are_the_best_there_are():
    draw = np.random.default_rng(4)
    for _ in range(60):
        counts = np.zeros(65, int)
        np.add.at(counts, draw.integers(1, 65, 9), 1)
        capacity = int(draw.integers(0, 64))
        sums = {0}
        for length in np.repeat(np.arange(65), counts).tolist():
            sums |= {s + length for s in sums}
        taken = best_filling(counts, capacity)
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= capacity)
        assert all(n <= counts[k] for k, n in taken.items())


def test_packing_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)] + [(None, None, 0)], "doc_id long, text string, tokens int")
    rows = pack(docs.coalesce(1), tokenizer("byte_bpe_50k.json"), 0, 64).collect()
    assert {p["doc_id"] for r in rows for p in r["pieces"]} == {None, *range(len(ODD))}
    assert all(len(r["tokens"]) == sum(p["length"] for p in r["pieces"]) for r in rows)
    assert pack(docs.limit(0), tokenizer("byte_bpe_50k.json"), 0).collect() == []


def test_totals_follow_signed_changes_and_ignore_repeated_commits(spark):
    schema = "doc_id long, source string, lang string, version string, n_tokens long"
    first = spark.createDataFrame([(1, "a", "en", "v1", 5), (2, "a", "en", "v1", 7), (3, "b", None, "v1", None)], schema)
    second = spark.createDataFrame([(1, "a", "en", "v2", 6), (3, "b", None, "v1", None), (4, "b", None, "v1", 2)], schema)
    folder = f"{Scratch(spark, 'test').folder}/totals"
    for batch in ("1", "1"):
        token_totals.commit(token_totals.changes(None, first), folder, batch)
    assert {tuple(r) for r in token_totals.totals(spark, folder).collect()} == {("a", "en", "v1", 2, 12), ("b", None, "v1", 1, 0)}
    for _ in range(2):
        token_totals.commit(token_totals.changes(first, second), folder, "2")
    assert {tuple(r) for r in token_totals.totals(spark, folder).collect()} == {("a", "en", "v2", 1, 6), ("b", None, "v1", 2, 2)}


def test_a_commit_counts_each_document_once(spark):
    """Changes that still have tokens to count are computed in one pass, though both of their sides are summed."""
    counted = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            counted.add(batch.num_rows)
            yield batch

    schema = "doc_id long, source string, lang string, version string, n_tokens long"
    before = spark.createDataFrame([(i, "a", "en", "v1", i) for i in range(40)], schema)
    after = spark.createDataFrame([(i, "a", "en", "v2", 2 * i) for i in range(30)], schema).mapInArrow(count, schema)
    folder = Scratch(spark, "totals").folder
    token_totals.commit(token_totals.changes(None, before), folder, "1")
    token_totals.commit(token_totals.changes(before, after), folder, "2")
    assert {tuple(r) for r in token_totals.totals(spark, folder).collect()} == {("a", "en", "v2", 30, 870)}
    assert counted.value == 30


def links_by_comparison(rows: list[tuple[int, list[float] | None, int | None]], threshold: float) -> dict[int, tuple[int, int]]:
    usable = [(i, np.array(v, float), k) for i, v, k in rows if k is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    near = {i: set() for i, *_ in rows}
    for n, (i, v, k) in enumerate(usable):
        for j, w, other in usable[:n]:
            if k == other and len(v) == len(w) and v @ w >= threshold * np.linalg.norm(v) * np.linalg.norm(w):
                near[i].add(j)
                near[j].add(i)
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen))
    return out


def test_near_vectors_are_those_of_comparing_all(spark, monkeypatch):
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + 0.06 * draw.standard_normal(16)).tolist(), i % 2) for i in range(240)]
    rows += [(300 + i, draw.standard_normal(16).tolist(), 0) for i in range(100)] + [(400, rows[7][1], 1), (401, rows[7][1], None)]
    rows += [(410, None, 1), (411, [0.0] * 16, 1), (412, [float("nan")] * 16, 1), (413, [None] * 16, 1), (414, [1.0, 2.0], 1), (415, [2.0, 4.0], 1), (416, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("tile", F.lit(1))
    want = links_by_comparison(rows, 0.98)
    for tile in (2048, 16):  # also with windows cut into many tiles
        monkeypatch.setattr("tidemark.llm.vectors.TILE", tile)
        found = near_vectors(table, Scratch(spark, "test")).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want
    assert len(near_duplicate_vectors(spark, f"{data_root()}/odd").collect()) == 500


def test_conversations_read_back_as_they_were(spark):
    # made-up turns with marks, backslashes and repeated roles
    texts = ["hi", "<|end|>", "\\<|next|>\\\\", "", None, "<", "|says|>", "<\\|turn|>", "a\nb", "\\"]
    rows = [(1, i, ("user", "assistant", "assistant", "a<|says|>b", None)[i % 5], t) for i, t in enumerate(texts * 3)]
    rows += [(2, None, "assistant", "x"), (2, None, "assistant", "x"), (3, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit(0))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    out = format_conversations(turns).select("conv_id", "formatted", F.array_join("segments.text", "").alias("joined"), read_turns(F.col("formatted")).alias("read"), learned.alias("learned"))
    found = {r["conv_id"]: r for r in out.collect()}
    for conv in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in found[conv]["read"]] == own and found[conv]["joined"] == found[conv]["formatted"]
        assert found[conv]["learned"] == [t for r, t in own if r == "assistant"]
    assert found[2]["formatted"] == "<|turn|>assistant<|says|>x<|next|>x<|end|>"


def test_fingerprints_add_up_over_paragraphs(spark):
    row = {"a": "one, two. three\nfour", "b": "five\n\nsix. one", "ab": "six. one\none, two. three\nfive\n\nfour", "near": "one, two. three\nfive", "none": None}
    f = {k: fingerprint(F.col(k)) for k in row}
    table = spark.createDataFrame([tuple(row.values())], ", ".join(f"{k} string" for k in row))
    got = table.select(*[f[k].alias(k) for k in f]).cache()
    c = F.col
    found = got.select(
        (combined(c("a"), c("b")) == c("ab")).alias("sum"), (combined(c("ab"), c("b"), -1) == c("a")).alias("rest"), (c("a") == c("b")).alias("same"),
        likeness(c("a"), c("near")).alias("near"), likeness(c("a"), c("none")).alias("far"), likeness(c("none"), c("none")).alias("self"),
    ).first()
    assert (found["sum"], found["rest"], found["same"], found["self"]) == (True, True, False, 1.0)
    assert found["near"] > 0.4 > found["far"]


def test_tokenizers_come_from_the_named_folder():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])


def test_token_cache_stays_small(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 1 << 20)
    own = Encoder(tokenizer("byte_bpe_50k.json"))
    for n in range(30):  # made-up texts without blanks, each a piece of its own
        text = "".join(chr(97 + (n * 7 + k * k) % 26) for k in range(100_000))
        ids, _ = own.encode(pa.array([text]))
        assert ids.tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
        assert own.held < 2 << 20


def counted(own: Encoder) -> list[str]:
    """Every piece that the encoder's tokenizer is given from now on."""
    given, library = [], own.tokenizer

    class Counting:
        def encode_batch_fast(self, pieces, **options):
            given.extend(pieces)
            return library.encode_batch_fast(pieces, **options)

    own.tokenizer = Counting()
    return given


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_punctuation_ends_it(name):
    own = Encoder(tokenizer(name))
    library, given = own.tokenizer, counted(own)
    texts = [f"a zorbel{end} zorbel{end}\nzorbel{end}" for end in ("", ",", "!!", "...", "###", "&&&", "?!", "$*%", "é!", "'s.", "<|endoftext|>", "|>")]  # made-up words
    ids, bounds = own.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids
    assert given.count(" zorbel") == 1 and not {" zorbel!!", " zorbel###", " zorbel?!"} & set(given)


def test_a_full_cache_keeps_the_words_that_come_again(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 1 << 18)
    own = Encoder(tokenizer("byte_bpe_50k.json"))
    given = counted(own)
    for i in range(20):  # made-up words, most of which come once
        own.encode(pa.array([" ".join(["the often", *(f"w{i}x{k}" for k in range(1000))])]))
    assert given.count(" often") == 1 and own.held < 1 << 19
