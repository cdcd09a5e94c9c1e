"""Silver tables on plain Parquet: append with schema evolution, replace, compact, read.

Layout: every load owns one folder ``<table>/ingest_batch=<n>/``, written with
``overwrite``. A retried load gets the same ``n`` and replaces its own output,
so a crash between the data write and the mark commit never duplicates rows.
Readers merge the schemas of all batch folders, so a column added by a later
batch reads as NULL for earlier rows.

A full load and a compaction put one new folder in the place of many. They
write it in full under ``<table>/_rewritten/`` and then switch it in by creating
``<table>/_contents/<version>``, a small file that names the rewritten folders
in use and the folders they replace. Readers follow the newest version, so they
see all of the old rows or all of the new ones, whenever a writer stops. Folders
that were replaced stay on disk; :func:`replaced_folders` lists them for an
operator who wants the space back.

Before any write the incoming schema is checked against the table: new
columns (and new nested struct fields) are allowed, names match without
regard to case, and a changed type is refused. Parquet itself would accept a
conflicting file and fail only on a later read.

The table's merged schema is kept in a file beside the data. It is widened
before each batch is written, so it is always a superset of the data, and loads
and readers use it instead of merging the footers of every file the table ever
received. Tables without it are read with footer merging.
"""

from __future__ import annotations

import json
import threading
import uuid
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators.guard import unfenced
from tidemark.session import configure
from tidemark.sources import fs
from tidemark.sources.entity import escape_glob

BATCH_COLUMN = "ingest_batch"
SCHEMA_FILE = "_schema.json"
CONTENTS = "_contents"
REWRITTEN = "_rewritten"
NOTES = "_batches"

# Batch numbers of one entity and one kind of load start at a multiple of this.
_BATCHES = 1_000_000_000
_KINDS = ("batch", "stream", "full", "repair")


class SchemaConflict(ValueError):
    """An increment's column types do not fit the silver table."""


def _owner(entity: str, kind: str) -> int:
    return zlib.crc32(f"{kind}/{entity}".encode())


def owned_batch(entity: str, mode: str, number: int) -> int:
    """A batch number that no other entity or load mode uses, even in a shared table."""
    return _owner(entity, mode) * _BATCHES + int(number)


def batch_path(table: str, batch: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={int(batch)}"


def table_exists(spark: SparkSession, table: str) -> bool:
    return bool(live_folders(spark, table)) or fs.has_files(spark, table)


@dataclass(frozen=True)
class Contents:
    """What the newest version file of a table says; without one, every batch folder counts."""

    version: int = 0
    schema: str = SCHEMA_FILE
    rewritten: dict[str, int] = field(default_factory=dict)  # folder -> owner of its rows
    replaced: tuple[str, ...] = ()


def contents(spark: SparkSession, table: str) -> Contents:
    folder = f"{table.rstrip('/')}/{CONTENTS}"
    versions = [int(n) for n in fs.list_names(spark, folder) if n.isdigit()]
    if not versions:
        return Contents()
    saved = json.loads(fs.read_text(spark, f"{folder}/{max(versions)}"))
    return Contents(max(versions), saved["schema"], saved["rewritten"], tuple(saved["replaced"]))


def _batch_number(folder: str) -> int:
    return int(folder.split("=", 1)[1])


def live_folders(spark: SparkSession, table: str, now: Contents | None = None) -> dict[str, int]:
    """The folders that hold the table's rows, by name, each with the owner of its rows."""
    now = now or contents(spark, table)
    gone = set(now.replaced)
    names = [n for n in fs.list_names(spark, table) if n.startswith(f"{BATCH_COLUMN}=") and n not in gone]
    return {n: _batch_number(n) // _BATCHES for n in names} | dict(now.rewritten)


def replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders that no reader uses any more, as paths; they can be deleted while no load or query of the table runs."""
    now = contents(spark, table)
    root = table.rstrip("/")
    live = live_folders(spark, table, now)
    rewritten = [f"{REWRITTEN}/{n}" for n in fs.list_names(spark, f"{root}/{REWRITTEN}")]
    batches = [n for n in fs.list_names(spark, root) if n in set(now.replaced)]
    return [f"{root}/{n}" for n in batches + rewritten if n not in live]


def schema_path(table: str, now: Contents) -> str:
    return f"{table.rstrip('/')}/{now.schema}"


def saved_table_schema(spark: SparkSession, table: str, now: Contents | None = None) -> T.StructType | None:
    path = schema_path(table, now or contents(spark, table))
    if not fs.exists(spark, path):
        return None
    return T.StructType.fromJson(json.loads(fs.read_text(spark, path)))


def _read_folders(spark: SparkSession, table: str, folders: list[str], schema: T.StructType | None) -> DataFrame:
    paths = [escape_glob(f"{table.rstrip('/')}/{n}") for n in folders]
    if schema is not None:
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return spark.read.option("mergeSchema", "true").parquet(*(paths or [escape_glob(table)]))


def read_table(spark: SparkSession, table: str, *, without_batch: int | None = None, entity: str | None = None) -> DataFrame:
    """All rows of a silver table, schemas merged across batches, bookkeeping hidden.

    ``without_batch`` leaves one batch out, for a writer that is about to replace
    that batch and must not read its own output. ``entity`` keeps the rows that
    loads of this entity wrote, for a table that several entities share.
    """
    now = contents(spark, table)
    own = {_owner(entity, kind) for kind in _KINDS} if entity is not None else None
    skipped = None if without_batch is None else f"{BATCH_COLUMN}={int(without_batch)}"
    folders = [n for n, owner in live_folders(spark, table, now).items() if n != skipped and (own is None or owner in own)]
    return _read_folders(spark, table, folders, saved_table_schema(spark, table, now))


def table_schema(spark: SparkSession, table: str) -> T.StructType | None:
    saved = saved_table_schema(spark, table)
    if saved is not None:
        return saved
    if not table_exists(spark, table):
        return None
    return read_table(spark, table).schema


def merge_schemas(base: T.StructType | None, extra: T.StructType | None) -> T.StructType | None:
    """``base`` followed by the columns (and nested struct fields) only ``extra`` has.

    Names match without regard to case; a changed type raises :class:`SchemaConflict`.
    """
    if base is None:
        return None if extra is None else _nullable(extra)
    if extra is None:
        return base
    check_compatible(base, extra)
    return _merge_struct(base, extra)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def _merge_type(base: T.DataType, extra: T.DataType) -> T.DataType:
    """``base`` with the struct fields that only ``extra`` has, at any depth."""
    if isinstance(base, T.StructType) and isinstance(extra, T.StructType):
        return _merge_struct(base, extra)
    if isinstance(base, T.ArrayType) and isinstance(extra, T.ArrayType):
        return T.ArrayType(_merge_type(base.elementType, extra.elementType), True)
    if isinstance(base, T.MapType) and isinstance(extra, T.MapType):
        return T.MapType(_merge_type(base.keyType, extra.keyType), _merge_type(base.valueType, extra.valueType), True)
    return base


def _merge_struct(base: T.StructType, extra: T.StructType) -> T.StructType:
    known = {f.name.lower(): f for f in extra.fields}
    fields = []
    for f in base.fields:
        other = known.get(f.name.lower())
        if other is not None:
            f = T.StructField(f.name, _merge_type(f.dataType, other.dataType), True, f.metadata)
        fields.append(f)
    seen = {f.name.lower() for f in base.fields}
    fields += [T.StructField(f.name, f.dataType, True, f.metadata) for f in extra.fields if f.name.lower() not in seen]
    return T.StructType(fields)


def widen_saved_schema(spark: SparkSession, table: str, incoming: T.StructType) -> T.StructType:
    """Merge ``incoming`` into the table's saved schema and store it; return the result."""
    now = contents(spark, table)
    saved = saved_table_schema(spark, table, now)
    current = saved or table_schema(spark, table)
    merged = merge_schemas(current, incoming)
    if saved is None or merged.json() != saved.json():
        fs.write_text(spark, schema_path(table, now), merged.json())
    return merged


def _type_problems(path: str, target: T.DataType, incoming: T.DataType) -> list[str]:
    if isinstance(incoming, T.NullType) or target == incoming:
        return []
    if isinstance(target, T.StructType) and isinstance(incoming, T.StructType):
        known = {f.name.lower(): f for f in target.fields}
        out: list[str] = []
        for f in incoming.fields:
            t = known.get(f.name.lower())
            if t is not None:
                out += _type_problems(f"{path}.{f.name}", t.dataType, f.dataType)
        return out
    if isinstance(target, T.ArrayType) and isinstance(incoming, T.ArrayType):
        return _type_problems(f"{path}[]", target.elementType, incoming.elementType)
    if isinstance(target, T.MapType) and isinstance(incoming, T.MapType):
        return _type_problems(f"{path}{{key}}", target.keyType, incoming.keyType) + _type_problems(
            f"{path}{{value}}", target.valueType, incoming.valueType
        )
    return [f"{path}: table has {target.simpleString()}, increment has {incoming.simpleString()}"]


def schema_problems(target: T.StructType | None, incoming: T.StructType) -> list[str]:
    """Type conflicts between a table schema and an increment; empty if compatible."""
    if BATCH_COLUMN in {f.name.lower() for f in incoming.fields}:
        return [f"{BATCH_COLUMN}: reserved column name"]
    if target is None:
        return []
    return _type_problems("", target, incoming)


def check_compatible(target: T.StructType | None, incoming: T.StructType) -> None:
    problems = schema_problems(target, incoming)
    if problems:
        raise SchemaConflict("; ".join(p.lstrip(".") for p in problems))


def align_names(df: DataFrame, target: T.StructType | None) -> DataFrame:
    """Give incoming columns the spelling the table already uses."""
    if target is None:
        return df
    known = {f.name.lower(): f.name for f in target.fields}
    renames = {c: known[c.lower()] for c in df.columns if c.lower() in known and known[c.lower()] != c}
    return df.withColumnsRenamed(renames) if renames else df


def write_batch(df: DataFrame, table: str, batch: int) -> None:
    """Write ``df`` as batch ``batch`` of ``table``, replacing an earlier attempt of the same batch.

    The table's saved schema is widened first, so readers never meet a
    column the saved schema lacks.
    """
    spark = df.sparkSession
    if f"{BATCH_COLUMN}={int(batch)}" in contents(spark, table).replaced:
        raise ValueError(f"batch {batch} of {table} was replaced and cannot be written again")
    widen_saved_schema(spark, table, df.schema)
    df.write.mode("overwrite").parquet(batch_path(table, batch))


def note_batch(spark: SparkSession, table: str, batch: int, rows: int, at_micros: int) -> None:
    """Record how many rows a batch put into the table and when, as the name of a small file."""
    fs.create_new(spark, f"{table.rstrip('/')}/{NOTES}/{int(batch)}-{int(rows)}-{int(at_micros)}", "")


def rows_noted_since(spark: SparkSession, table: str, entity: str, mode: str, since_micros: int) -> int:
    """Rows that an entity's batches put into the table after an instant, from their notes; no data is opened.

    A batch that was written again counts as it was written last.
    """
    newest: dict[int, tuple[int, int]] = {}
    for name in fs.list_names(spark, f"{table.rstrip('/')}/{NOTES}"):
        if not name.startswith("_"):
            batch, rows, at = map(int, name.split("-"))
            if batch // _BATCHES == _owner(entity, mode):
                newest[batch] = max(newest.get(batch, (at, rows)), (at, rows))
    return sum(rows for at, rows in newest.values() if at > since_micros)


def append_batch(spark: SparkSession, df: DataFrame, table: str, batch: int) -> DataFrame:
    """Check, align and write one batch; return the aligned DataFrame that was written."""
    target = table_schema(spark, table)
    check_compatible(target, df.schema)
    aligned = align_names(df, target)
    write_batch(aligned, table, batch)
    return aligned


# Loads of one run that share a table switch their folders in one after another.
_SWITCH = threading.Lock()


def _switch(spark: SparkSession, table: str, change: Callable[[Contents, dict[str, int]], Contents]) -> None:
    """Make ``change(contents, live folders)`` the table's next version, in one step."""
    with _SWITCH:
        now = contents(spark, table)
        new = change(now, live_folders(spark, table, now))
        body = {"schema": new.schema, "rewritten": new.rewritten, "replaced": sorted(new.replaced)}
        if not fs.create_new(spark, f"{table.rstrip('/')}/{CONTENTS}/{now.version + 1}", json.dumps(body)):
            raise RuntimeError(f"another run has just changed what {table} holds")


def replace_table(df: DataFrame, table: str, entity: str | None = None, check: Callable[[], None] = unfenced) -> None:
    """Full load: ``df`` takes the place of all rows that loads of ``entity`` wrote, or of all rows without one.

    The export is written in full beside the rows in use and switched in at once,
    so they stay readable until then, whatever fails. ``check`` is called right
    before the switch. In a table that other entities share, their rows stay and
    ``df`` must fit their schema.
    """
    spark = df.sparkSession
    own = {_owner(entity, kind) for kind in _KINDS} if entity is not None else None

    def is_own(owner: int) -> bool:
        return own is None or owner in own

    shared = any(not is_own(owner) for owner in live_folders(spark, table).values())
    current = table_schema(spark, table) if shared else None
    check_compatible(current, df.schema)
    name = uuid.uuid4().hex
    align_names(df, current).write.parquet(f"{table.rstrip('/')}/{REWRITTEN}/{name}")
    schema = f"_schema-{name}.json"
    fs.write_text(spark, f"{table.rstrip('/')}/{schema}", merge_schemas(current, df.schema).json())

    def change(now: Contents, live: dict[str, int]) -> Contents:
        kept = {n: owner for n, owner in now.rewritten.items() if not is_own(owner)}
        gone = [n for n, owner in live.items() if is_own(owner) and n not in now.rewritten]
        return Contents(
            schema=schema,
            rewritten=kept | {f"{REWRITTEN}/{name}": _owner(entity or "", "full")},
            replaced=(*now.replaced, *gone),
        )

    check()
    _switch(spark, table, change)


def _newest_batches(live: dict[str, int]) -> set[str]:
    """Each owner's newest batch folder, which a retried load may still write again."""
    newest: dict[int, str] = {}
    for name, owner in live.items():
        if name.startswith(BATCH_COLUMN) and _batch_number(name) >= _batch_number(newest.get(owner, name)):
            newest[owner] = name
    return set(newest.values())


def compact_table(spark: SparkSession, table: str, file_bytes: int = 128 << 20, check: Callable[[], None] = unfenced) -> int:
    """Rewrite folders of small files into files of about ``file_bytes``; return how many files that saves.

    Rows keep all their values, and large files are left alone, so the cost follows
    what arrived since the last compaction. The scan packs small files into tasks
    by size and each task writes one file, without a shuffle. An owner's newest
    batch is left out, since a retried load may write it again. The new folders are
    switched in together; a compaction that stops before then changes nothing.
    """
    now = contents(spark, table)
    live = live_folders(spark, table, now)
    small: dict[int, dict[str, tuple[int, int]]] = {}
    for name in live.keys() - _newest_batches(live):
        size, files = fs.size_and_files(spark, f"{table.rstrip('/')}/{name}")
        if size < files * file_bytes // 2:
            small.setdefault(live[name], {})[name] = (size, files)
    schema = saved_table_schema(spark, table, now)
    session = configure(
        spark.newSession(),
        **{
            "spark.sql.files.maxPartitionBytes": str(file_bytes),
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.minPartitionNum": "1",
        },
    )
    added, gone, saved = {}, [], 0
    for owner, folders in small.items():
        size, files = map(sum, zip(*folders.values(), strict=True))
        if -(-size // file_bytes) >= files:
            continue
        name = f"{REWRITTEN}/{uuid.uuid4().hex}"
        _read_folders(session, table, sorted(folders), schema).write.parquet(f"{table.rstrip('/')}/{name}")
        added[name] = owner
        gone += folders
        saved += files - fs.size_and_files(spark, f"{table.rstrip('/')}/{name}")[1]

    def change(now: Contents, live: dict[str, int]) -> Contents:
        kept = {n: owner for n, owner in now.rewritten.items() if n not in gone}
        return Contents(schema=now.schema, rewritten=kept | added, replaced=(*now.replaced, *(n for n in gone if n not in now.rewritten)))

    if added:
        check()
        _switch(spark, table, change)
    return saved
