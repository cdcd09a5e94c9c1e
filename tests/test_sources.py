"""Reader defaults, literal paths and JSON round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators.tables import read_table
from tidemark.plans.batch import EntitySpec, load_incremental
from tidemark.sources import reader_options
from tidemark.sources.entity import escape_glob


def test_reader_defaults():
    csv = reader_options("csv", None, inferred=False)
    assert csv["header"] == "true" and csv["multiLine"] == "true"
    assert csv["ignoreLeadingWhiteSpace"] == "false" and csv["ignoreTrailingWhiteSpace"] == "false"
    assert reader_options("parquet", None, inferred=True)["mergeSchema"] == "true"
    assert "mergeSchema" not in reader_options("parquet", None, inferred=False)
    assert reader_options("csv", {"header": "false"}, inferred=True)["header"] == "false"


def test_escape_glob():
    assert escape_glob("a[b]{c}*?.parquet") == r"a\[b\]\{c\}\*\?.parquet"
    assert escape_glob("plain/o'brien adj") == "plain/o'brien adj"


def test_json_entity_keeps_microsecond_instants_in_any_zone(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    df = spark.range(3).select(
        "id", F.timestamp_micros(F.lit(1_704_067_200_000_000) + F.col("id") * 1_000_001).alias("modified_at")
    )
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{raw}/ev")
        spec = {"ev": EntitySpec("ev", fmt="json", schema=df.schema)}
        r = load_incremental(spark, raw, silver, specs=spec).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert (r.status, r.rows_loaded) == ("loaded", 3)
    got = sorted(x.us for x in read_table(spark, f"{silver}/ev").select(F.unix_micros("modified_at").alias("us")).collect())
    assert got == [1_704_067_200_000_000 + i * 1_000_001 for i in range(3)]
