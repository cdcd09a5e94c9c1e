"""Move a batch-loaded entity over to stream loading, its files staying where they are.

A batch load leaves out rows without a usable change time and rows that landed
after the mark had passed them. A stream takes whole files, so it must neither
read the old files again nor lose those rows. The switch

1. lets the entity's stream checkpoint take note of every file now in the folder;
2. adds the rows of these files that silver lacks, counted with their repeats;
3. records stream mode, after which batch loads of the entity are refused.

A switch that fails before its last step can be repeated, and batch loads go on
until then.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import column, stamp
from tidemark.functions.instants import UTC, instant_to_micros
from tidemark.operators import control
from tidemark.operators.control import BATCH_MODE, STREAM_MODE
from tidemark.operators.guard import run_lock
from tidemark.operators.tables import align_names, check_compatible, note_batch, owned_batch, read_table, table_schema, write_batch
from tidemark.plans.batch import EntitySpec, read_source
from tidemark.plans.outcome import observation_name
from tidemark.sources.entity import escape_glob
from tidemark.streaming.load import checkpoint_dir, drain, new_files


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return isinstance(dtype, T.MapType) or (isinstance(dtype, T.ArrayType) and _has_map(dtype.elementType))


def rows_beyond(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows of ``source`` that ``loaded`` lacks; a row in both counts as often as it occurs more in ``source``.

    ``loaded`` may lack columns, which are NULL there, and its other columns play
    no part. Repeats are counted before the shuffle, so a row that occurs very
    often reaches it once per task.
    """
    if _has_map(source.schema):
        raise ValueError("rows with map columns cannot be compared")
    known = {c.lower(): c for c in loaded.columns}
    same = [
        (column(known[f.name.lower()]) if f.name.lower() in known else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in source.schema.fields
    ]
    return source.exceptAll(loaded.select(*same))


def switch_to_stream(
    spark: SparkSession,
    raw: str,
    silver: str,
    spec: EntitySpec,
    *,
    clock=None,
    after_write: Callable[[str], None] | None = None,
    break_lock: bool = False,
) -> int:
    """Switch one entity from batch to stream loading; return how many skipped rows were added.

    They carry ``clock`` (default: now) as their ingestion time, the rows that
    batch loads wrote have none.
    """
    with run_lock(spark, silver, break_lock=break_lock) as held:
        state = control.lookup(spark, silver, [spec.name])[spec.name]
        if state.mode != BATCH_MODE:
            raise ValueError(f"{spec.name} is not loaded in batch mode")
        target = spec.target_path(silver)
        listing = f"{checkpoint_dir(silver, spec.name)}/old_files"

        def note(files: DataFrame, batch_id: int) -> None:
            files.write.mode("overwrite").parquet(f"{listing}/run={batch_id}")

        held.check()
        drain(spark, silver, spec.name, new_files(spark, raw, spec), note)
        # Files that land from here on are left to the stream.
        seen = spark.read.schema("_file string").parquet(escape_glob(listing)).select("_file").distinct()

        def old_rows(df: DataFrame) -> DataFrame:
            path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
            kept = df.withColumn("_file", _bare(path)).join(seen.select(_bare(F.col("_file")).alias("_file")), "_file", "left_semi")
            kept = kept.drop("_file")
            return spec.transform(kept) if spec.transform is not None else kept

        source = read_source(spark, raw, replace(spec, transform=old_rows), silver)
        number = owned_batch(spec.name, STREAM_MODE, 0)
        missing = rows_beyond(source, read_table(spark, target, without_batch=number, entity=spec.name))
        at = instant_to_micros(clock if clock is not None else datetime.now(UTC))
        existing = table_schema(spark, target)
        stamped = stamp(align_names(missing, existing), at)
        check_compatible(existing, stamped.schema)
        obs = Observation(observation_name("switch", spec.name))
        held.check()
        write_batch(stamped.observe(obs, F.count(F.lit(1)).alias("rows")), target, number)
        rows = int(obs.get["rows"])
        note_batch(spark, target, number, rows, at)
        if after_write is not None:
            after_write(spec.name)
        held.check()
        control.record(spark, silver, [(spec.name, at, state.next_seq, STREAM_MODE)])
        return rows


def _bare(path):
    """A file path without its scheme's slashes, which listings and readers write differently."""
    return F.regexp_replace(path, "^([a-z0-9]+):/+", "$1:/")
