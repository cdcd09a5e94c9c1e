"""Folders of many small files are read by few tasks, so that a load does not write as many small files again."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

from tidemark import configure
from tidemark.operators.tables import read_table
from tidemark.sources import read_entity
from tidemark.streaming.load import stream_load


def test_stream_load_packs_small_files(spark, workdir):
    raw, silver = Path(workdir, "raw"), f"{workdir}/silver"
    (raw / "feed").mkdir(parents=True)
    for i in range(120):
        parquet.write_table(pa.table({"id": [i], "name": [f"n{i}"]}), raw / "feed" / f"{i}.parquet")
    session = configure(spark.newSession(), **{"spark.sql.files.maxPartitionBytes": "16m"})
    loaded = stream_load(session, str(raw), silver).collect()[0]
    assert (loaded.status, loaded.rows_loaded) == ("loaded", 120)
    assert sorted(r.id for r in read_table(session, f"{silver}/feed").collect()) == list(range(120))
    assert len(list(Path(silver, "feed").rglob("part-*.parquet"))) <= 8


def test_scan_of_dated_subfolders_packs_small_files(spark, workdir):
    for i in range(120):
        slot = Path(workdir, "feed", "2024", f"{i:04d}")
        slot.mkdir(parents=True)
        parquet.write_table(pa.table({"id": [i]}), slot / "part-0.parquet")
    session = configure(spark.newSession(), **{"spark.sql.files.maxPartitionBytes": "16m"})
    rows = read_entity(session, f"{workdir}/feed", options={"recursiveFileLookup": "true"})
    assert sorted(r.id for r in rows.collect()) == list(range(120))
    assert rows.rdd.getNumPartitions() <= 8


def test_scan_with_a_merged_schema_packs_small_files(spark, workdir):
    for i in range(120):
        late = {"tax_group": ["full"]} if i >= 60 else {}
        parquet.write_table(pa.table({"id": [i]} | late), Path(workdir, f"{i}.parquet"))
    session = configure(spark.newSession(), **{"spark.sql.files.maxPartitionBytes": "16m"})
    rows = read_entity(session, workdir)
    assert sorted((r.id, r.tax_group) for r in rows.collect() if r.id in (59, 60)) == [(59, None), (60, "full")]
    assert rows.count() == 120 and rows.rdd.getNumPartitions() <= 8
