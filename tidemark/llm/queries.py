"""Jobs that apply the text and token operators to a folder of exported tables.

Each takes the session and the folder, which holds ``<table>.parquet``, reads
the whole table it is about and returns one row for each of the table's rows
(packing: for each piece). Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, toxicity
from tidemark.llm.filter_audit import audit_filters
from tidemark.llm.mixing import mix, topic_of, word_count
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack
from tidemark.llm.pieces import decode_pieces, encode_pieces
from tidemark.llm.prefix_trie import prefix_trie
from tidemark.llm.storage import Scratch, id_hash
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokens import definition
from tidemark.llm.vectors import near_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return definition(Path(os.environ["TOKENIZER_DIR"]) / name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % or more of their four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), Scratch(spark, "near-duplicates"), size=4, percent=80)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = id_hash("doc_id") % 5 == 0
    model = toxicity.fit(docs, labels.where(~held_out), Scratch(spark, "toxicity"))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = id_hash("doc_id") % 4 == 2
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of every document to be sampled so that sources, languages and kinds of text are evened out."""
    docs = _table(spark, folder, "documents")
    counted = docs.select("doc_id", "source", "lang", topic_of(F.col("text")).alias("topic"), word_count(F.col("text")).alias("n_tokens"))
    return mix(counted, ["source", "lang", "topic"], Scratch(spark, "mixing"))


def _crc32(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    data = memoryview(np.ascontiguousarray(values.to_numpy(), "<u4")).cast("B")
    return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.int64())


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Position, number and checksum of every document's token ids, as read back from the token files."""
    path = f"{Scratch(spark, 'token-files').folder}/orc"
    write_token_files(_table(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"), end=2)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.asarray(batch["tokens"].offsets).astype(np.int64)
            columns = [batch["doc_id"], batch["start"], pa.array(np.diff(bounds)), _crc32(batch["tokens"].flatten(), bounds - bounds[0])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, path).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of every document's SentencePiece ids and of the text they decode to."""
    model = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    read_back = decode_pieces(encode_pieces(_table(spark, folder, "documents"), model), model)
    decimals = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = [F.sha2(text, 256).alias(name) for text, name in ((decimals, "ids_sha256"), (F.col("text"), "decoded_sha256"))]
    return read_back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), *digests)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove per language, in each of the 120 orders they can run in."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"), Scratch(spark, "filter-audit"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct opening of the conversations, rebuilt as branches of their families, and what sharing it saves."""
    return prefix_trie(_table(spark, folder, "conversations"), Scratch(spark, "prefix-trie"), branching=True)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids there."""
    sequences = pack(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end=0)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch["pieces"].flatten()
            lengths = pieces.field("length").to_numpy()
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            per_sequence = np.diff(np.asarray(batch["pieces"].offsets))
            firsts = np.asarray(batch["tokens"].offsets).astype(np.int64)
            places = bounds[:-1] - np.repeat(firsts[:-1] - firsts[0], per_sequence)
            columns = [pieces.field(c) for c in ("doc_id", "start", "length", "doc_tokens")]
            columns += [_crc32(batch["tokens"].flatten(), bounds), pa.array(np.repeat(batch["sequence_id"].to_numpy(), per_sequence)), pa.array(places)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "sequence_id", "offset"])

    schema = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, sequence_id long, offset long"
    return sequences.mapInArrow(digest, schema)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more."""
    return near_vectors(_table(spark, folder, "embeddings"), Scratch(spark, "near-vectors"))
