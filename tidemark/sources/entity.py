"""Reading one entity folder of the raw zone as a DataFrame."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Default reader options per input format. CSV exports carry a header row and
# may have line breaks inside quoted fields, whose quotes are doubled; surrounding
# blanks are data; with line breaks allowed a file is one task, so large files
# without them should be read with ``multiLine=false``;
# timestamps keep microseconds.
FORMAT_DEFAULTS: dict[str, dict[str, str]] = {
    "parquet": {},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}


def escape_glob(text: str) -> str:
    """``text`` with Hadoop glob characters escaped, so readers take it literally."""
    return _GLOB_CHARS.sub(r"\\\1", text)


def unescape_glob(path: str) -> str:
    """The literal path behind one that :func:`escape_glob` made."""
    return re.sub(r"\\([*?\[\]{}\\])", r"\1", path)


_GLOB_CHARS = re.compile(r"([*?\[\]{}\\])")


def entity_path(raw: str, entity: str) -> str:
    """The entity folder as a reader path: Spark's readers expand glob
    patterns, so characters such as ``[`` or ``{`` in a folder name are escaped."""
    return f"{raw.rstrip('/')}/{escape_glob(entity)}"


def reader_options(fmt: str, options: Mapping[str, str] | None = None, *, inferred: bool) -> dict[str, str]:
    opts = dict(FORMAT_DEFAULTS.get(fmt, {}))
    if inferred and fmt == "parquet":
        # Files of one entity may differ in columns; take their union.
        opts["mergeSchema"] = "true"
    if inferred and fmt == "csv":
        opts["inferSchema"] = "true"
    if not inferred and fmt in ("csv", "json"):
        opts["mode"] = "FAILFAST"  # a value that does not fit its column must not become NULL
    if not inferred and fmt == "csv":
        opts["enforceSchema"] = "false"  # a header in another order must not swap columns
    opts.update({k: str(v) for k, v in (options or {}).items()})
    return opts


def read_entity(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an entity folder.

    With ``schema`` the result has exactly the declared columns, in order and
    type: undeclared file columns are dropped and declared ones missing from a
    file read as NULL. Without it the schema is inferred and, for Parquet,
    merged over all files. Options pass through to the reader, for example
    ``recursiveFileLookup`` for files in dated subfolders.
    """
    reader = spark.read.format(fmt).options(**reader_options(fmt, options, inferred=schema is None))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
