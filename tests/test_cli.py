"""The command-line entry and CSV stream loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.__main__ import main
from tidemark.operators.tables import read_table
from tidemark.plans.batch import EntitySpec
from tidemark.streaming.load import stream_load


def test_batch_and_stream_commands(spark, workdir, capsys):
    raw = f"{workdir}/raw"
    spark.range(3).withColumn("modified_at", F.timestamp_micros(F.col("id") + 1)).write.parquet(f"{raw}/ev")
    assert main(["batch", "--raw", raw, "--silver", f"{workdir}/silver"]) == 0
    assert main(["stream", "--raw", raw, "--silver", f"{workdir}/silver_s"]) == 0
    spark.range(1).write.parquet(f"{raw}/no_time")
    assert main(["batch", "--raw", raw, "--silver", f"{workdir}/silver"]) == 1
    assert "no_time" in capsys.readouterr().out
    assert main(["compact", "--silver", f"{workdir}/silver"]) == 0
    assert "generation 1" in capsys.readouterr().out


def test_csv_stream_load_keeps_text_and_types(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    # made-up rows with a comma, a quote, a line break and surrounding blanks
    df = spark.createDataFrame(
        [(1, 'a, "quoted"\nline', " padded "), (2, None, "")], "id long, txt string, other string"
    )
    (
        df.write.option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(f"{raw}/notes")
    )
    spec = {"notes": EntitySpec("notes", fmt="csv", schema=df.schema)}
    r = stream_load(spark, raw, silver, specs=spec).collect()[0]
    assert (r.status, r.rows_loaded) == ("loaded", 2)
    got = sorted((x.id, x.txt, x.other) for x in read_table(spark, f"{silver}/notes").collect())
    assert got == [(1, 'a, "quoted"\nline', " padded "), (2, None, None)]
