"""Command-line entry for load jobs.

    python -m tidemark batch  --raw s3a://lake/raw --silver s3a://lake/silver
    python -m tidemark stream --raw s3a://lake/raw --silver s3a://lake/silver
    python -m tidemark config --raw ... --silver ... --config s3a://lake/entity_config --as-of 2024-06-01T00:00:00Z
    python -m tidemark compact --silver s3a://lake/silver
    spark-submit --py-files tidemark.zip tidemark/__main__.py batch --raw ... --silver ...

Each command prints the run report and exits non-zero when an entity failed,
so a scheduler can alert and retry; retries are safe by construction.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tidemark.operators.control import compact_control
from tidemark.plans.batch import load_incremental
from tidemark.plans.config import config_driven_load
from tidemark.session import configure
from tidemark.streaming.load import stream_load


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    compact = sub.add_parser("compact", help="write the control table's current state as a new generation")
    compact.add_argument("--silver", required=True, help="silver zone root")
    helps = {
        "batch": "load rows changed after each entity's stored mark",
        "stream": "load every file not seen before, then stop",
        "config": "load the active, due entities of a configuration table as configured",
    }
    for name in ("batch", "stream", "config"):
        c = sub.add_parser(name, help=helps[name])
        c.add_argument("--raw", required=True, help="raw zone root")
        c.add_argument("--silver", required=True, help="silver zone root")
        c.add_argument("--entity", action="append", help="load only these entities (repeatable)")
        c.add_argument("--parallel", type=int, default=1, help="entities loaded at once")
        c.add_argument("--break-lock", action="store_true", help="take over a lock left by a run that is gone")
        if name == "config":
            c.add_argument("--stream", action="store_true", help="load incremental entities as streams of new files")
            c.add_argument("--config", required=True, help="entity configuration table (Parquet)")
            c.add_argument("--as-of", help="UTC instant deciding which entities are due (default: now)")
            c.add_argument("--config-out", help="where to write the configuration with updated run times")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate())
    if args.command == "compact":
        print(f"control table generation {compact_control(spark, args.silver)}")
        return 0
    if args.command == "batch":
        report = load_incremental(
            spark, args.raw, args.silver, args.entity, max_parallel=args.parallel, break_lock=args.break_lock
        )
    elif args.command == "stream":
        report = stream_load(
            spark, args.raw, args.silver, args.entity, max_parallel=args.parallel, break_lock=args.break_lock
        )
    else:
        as_of = args.as_of or datetime.now(timezone.utc).isoformat()
        config = spark.read.parquet(args.config)
        report = config_driven_load(
            spark, args.raw, args.silver, config, as_of, config_out=args.config_out, entities=args.entity,
            stream=args.stream, max_parallel=args.parallel, break_lock=args.break_lock,
        )
    rows = report.collect()
    report.show(len(rows) or 1, truncate=False)
    return 1 if any(r["status"] == "failed" for r in rows) else 0


if __name__ == "__main__":
    sys.exit(main())
