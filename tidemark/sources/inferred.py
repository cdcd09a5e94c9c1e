"""Schemas inferred from Parquet footers, without opening the same file twice.

An entity without a declared schema is read with the columns of all its files.
For folders that keep years of exports, the merged schema is saved together with
the files it covers, and each run merges the footers of the other files only.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources import fs
from tidemark.sources.entity import escape_glob, reader_options, unescape_glob

# With fewer files, reading all footers takes less time than keeping a record of them.
RECORD_FROM = 1_000

_FILE = "path string, length long, modificationTime timestamp"


def _merged(spark: SparkSession, paths: list[str], options: Mapping[str, str]) -> T.StructType:
    return spark.read.options(**reader_options("parquet", options, inferred=True)).parquet(*paths).schema


def _files(spark: SparkSession, source: str, options: Mapping[str, str]) -> DataFrame:
    """The folder's files as they are when this is called; none is opened."""
    known = {k: v for k, v in options.items() if k in ("recursiveFileLookup", "pathGlobFilter", "basePath")}
    return spark.read.format("binaryFile").options(**known).load(source).select("path", "length", "modificationTime")


def recorded_schema(
    spark: SparkSession, source: str, record: str, options: Mapping[str, str], record_from: int = RECORD_FROM
) -> T.StructType | None:
    """The schema merged over all files of ``source``, a reader path, kept in the folder ``record``.

    None means that the folder is small and needs no record. A file that was
    rewritten in place counts as a new one. Where new files and the saved schema
    disagree on a type, all footers are merged again, so that files which are no
    longer there do not decide.
    """
    listed = _files(spark, source, options)
    if len(listed._jdf.inputFiles()) < record_from:
        return None
    covered, saved_path = f"{record}/files", f"{record}/schema.json"
    saved = T.StructType.fromJson(json.loads(fs.read_text(spark, saved_path))) if fs.exists(spark, saved_path) else None
    if saved is None:
        new, schema = listed, _merged(spark, [source], options)
    else:
        new = listed.join(spark.read.schema(_FILE).parquet(covered), ["path", "length", "modificationTime"], "left_anti")
        paths = [escape_glob(r.path) for r in new.select("path").collect()]
        if not paths:
            return saved
        own = {"basePath": unescape_glob(source)} if str(options.get("recursiveFileLookup", "")).lower() != "true" else {}
        single = {k: v for k, v in options.items() if k != "recursiveFileLookup"}
        schema = _widened(saved, _merged(spark, paths, own | single)) or _merged(spark, [source], options)
    fs.write_text(spark, saved_path, schema.json())
    new.write.mode("append").parquet(covered)
    return schema


def _widened(saved: T.StructType, extra: T.StructType) -> T.StructType | None:
    """``saved`` and the columns only ``extra`` has; None if they differ within a column."""
    known = {f.name.lower(): f for f in saved.fields}
    if any(f.name.lower() in known and known[f.name.lower()].dataType != f.dataType for f in extra.fields):
        return None
    return T.StructType(saved.fields + [f for f in extra.fields if f.name.lower() not in known])
