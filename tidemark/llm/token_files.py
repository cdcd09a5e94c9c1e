"""Token ids in ORC files: run-length coded, in order of the document id, with row indexes and Bloom filters.

The files are ranges of ids, so a reader that looks for some documents skips
files, stripes and row groups by their statistics, and a reader of everything
takes the stripes in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import words
from tidemark.llm.tokens import TEXT_BYTES, encoder

ORC = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
_FILE = "doc_id long, part int, part_start long, part_end long, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int | None = None) -> None:
    """Encode every whole text and write its ids, end last, to a new folder in ascending ``doc_id`` order.

    Null texts have no ids but end. Rows that repeat a doc_id follow each other
    in order of their texts. Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, before = encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in words.slices(batch["text"], TEXT_BYTES):
                ids, bounds = own.encode(batch["text"].slice(a, b - a), end)
                columns = [
                    batch["doc_id"].slice(a, b - a),
                    pa.array(np.full(b - a, part, np.int32)),
                    pa.array(before + bounds[:-1]),
                    pa.array(before + bounds[1:]),
                    pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids)),
                ]
                before += int(bounds[-1])
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "part_start", "part_end", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = rows.mapInArrow(run, _FILE)
    encoded.write.options(**ORC).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``tokens`` of every document."""
    rows = spark.read.schema(_FILE).orc(path)
    sizes = rows.groupBy("part").agg(F.max("part_end").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    bases = sizes.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "tokens")
