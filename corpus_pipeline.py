"""Clean, deduplicate, mix and pack a corpus of documents.

Each stage takes the session, the documents its predecessor kept and the folder
of the exported tables. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, toxicity
from tidemark.llm.mixing import mix, topic_of, word_count
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack
from tidemark.llm.queries import tokenizer
from tidemark.llm.storage import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.5, by the labelled ones among all documents of the folder."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), Scratch(spark, "toxicity"))
    return toxicity.filtered(docs, model)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a letter; a missing ``lang`` is filled in by the closest of the labelled languages."""
    return language.filtered(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % or more of its five-word shingles, the one with the smallest id.

    Different texts with the same ``doc_id`` are documents of their own; rows without an id stay.
    """
    known = docs.where("doc_id is not null").withColumn("_row", F.xxhash64("doc_id", "text"))
    texts = known.select(F.col("_row").alias("doc_id"), "text")
    groups = near_duplicates(texts, Scratch(spark, "near-duplicates"), size=5, percent=80)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(known.select("_row", "doc_id").distinct(), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    kept = known.join(first, "_row", "left_semi").dropDuplicates(["_row", "doc_id", "text"])
    return kept.select(*docs.columns).union(docs.where("doc_id is null"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of the documents in which small sources, languages and kinds of text weigh more."""
    own = {c: f"_own_{c}" for c in ("n_tokens", "probability", "sampled", "_topic") if c in docs.columns}
    columns = {"_topic": topic_of(F.col("text")), "n_tokens": word_count(F.col("text"))}
    mixed = mix(docs.withColumnsRenamed(own).withColumns(columns), ["source", "lang", "_topic"], Scratch(spark, "mixing"))
    return mixed.where("sampled").select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1,024 tokens at most, with the documents' pieces in them."""
    return pack(docs, tokenizer("byte_bpe_50k.json"), end=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stage's result written before the next reads it."""
    docs, scratch, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch(spark, "pipeline"), None
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
        if before is not None:
            scratch.drop(before)
        before = docs
    return docs
