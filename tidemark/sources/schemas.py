"""Declared schemas: ``<raw>/schemas/<entity>_schema.json`` files.

A schema file holds the JSON form of a Spark ``StructType``, on one line or
pretty-printed. The whole file is parsed. The outcome for an entity is one of

* ``declared``: the file parses to a struct with at least one field; the
  entity is read with exactly those columns;
* ``inferred``: there is no file, or it declares an empty struct; the entity
  is read with a schema merged from its data files;
* ``failed``: the file exists but is not a struct-type JSON; the entity is not
  loaded, because silently guessing a schema would hide a broken declaration.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import fs
from tidemark.sources.listing import SCHEMA_FOLDER

DECLARED = "declared"
INFERRED = "inferred"
FAILED = "failed"


class SchemaFileError(ValueError):
    """A schema file exists but does not describe a struct type."""


@dataclass(frozen=True)
class Resolution:
    source: str
    schema: T.StructType | None = None
    error: str | None = None


def parse_schema_text(text: str) -> T.StructType:
    """Parse the full text of a schema file; raise :class:`SchemaFileError` if malformed."""
    try:
        obj = json.loads(text)
    except (TypeError, ValueError) as exc:
        raise SchemaFileError(f"not JSON: {exc}") from exc
    if not isinstance(obj, dict) or obj.get("type") != "struct" or not isinstance(obj.get("fields"), list):
        raise SchemaFileError("not a struct-type JSON")
    try:
        return T.StructType.fromJson(obj)
    except Exception as exc:
        raise SchemaFileError(f"invalid struct type: {exc}") from exc


def resolve_text(text: str | None) -> Resolution:
    if text is None:
        return Resolution(INFERRED)
    try:
        schema = parse_schema_text(text)
    except SchemaFileError as exc:
        return Resolution(FAILED, error=str(exc))
    if not schema.fields:
        return Resolution(INFERRED)
    return Resolution(DECLARED, schema)


def schema_file_path(raw: str, entity: str) -> str:
    return f"{raw.rstrip('/')}/{SCHEMA_FOLDER}/{entity}_schema.json"


def resolve_schema(spark: SparkSession, raw: str, entity: str) -> Resolution:
    """Resolve the schema file of one entity in a raw zone."""
    path = schema_file_path(raw, entity)
    if not fs.exists(spark, path):
        return resolve_text(None)
    return resolve_text(fs.read_text(spark, path))


_RESOLUTION_TYPE = T.StructType(
    [T.StructField("schema_source", T.StringType()), T.StructField("declared_columns", T.IntegerType())]
)


def _resolve_contents(contents: pd.Series) -> pd.DataFrame:
    sources, counts = [], []
    for text in contents:
        r = resolve_text(text)
        sources.append(r.source)
        counts.append(len(r.schema.fields) if r.source == DECLARED else 0)
    return pd.DataFrame({"schema_source": sources, "declared_columns": pd.Series(counts, dtype="int32")})


def schema_files(spark: SparkSession, raw: str) -> DataFrame:
    """The schema folder of a raw zone as ``(entity, path, content)``, one row per file."""
    name = F.col("_metadata.file_name")
    return spark.read.text(f"{raw.rstrip('/')}/{SCHEMA_FOLDER}/*_schema.json", wholetext=True).select(
        F.regexp_extract(name, r"^(.*)_schema\.json$", 1).alias("entity"),
        F.concat(F.lit(f"{SCHEMA_FOLDER}/"), name).alias("path"),
        F.col("value").alias("content"),
    )


def schema_resolution(schema_files: DataFrame) -> DataFrame:
    """Resolve many schema files at once.

    Input: ``(entity, content)``, one row per file (for example the text of
    every file under the schema folder). Output: ``entity, schema_source,
    declared_columns``. Parsing runs in an Arrow-batched pandas UDF because a
    schema document has recursive, mixed-type JSON that SQL functions do not
    parse into a ``StructType``.
    """
    r = F.pandas_udf(_resolve_contents, _RESOLUTION_TYPE)(F.col("content"))
    return schema_files.select(
        F.col("entity"),
        r["schema_source"].alias("schema_source"),
        r["declared_columns"].alias("declared_columns"),
    )
