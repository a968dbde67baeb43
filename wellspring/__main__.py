"""Run a job from the command line.

    python -m wellspring list
    python -m wellspring run coverage_by_year --tables /data/water --show 20
    python -m wellspring run extremes_report --tables /data/water --out /data/reports/extremes
    python -m wellspring stream coverage --landing /data/landing/acc --out /data/live/coverage \
        --checkpoint /shared/checkpoints/coverage

``run`` reads the tables folder, runs the job and either prints its first
rows or writes the result as Parquet (``--out``), replacing nothing: the
output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wellspring.plans import deliveries, indicators, reports


def jobs() -> dict:
    """Every ``(spark, tables_dir)`` job of the batch plans, by name."""
    found = {}
    for module in (indicators, deliveries, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                found[name.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


# Streaming jobs by name: each takes the landing folder, output and checkpoint.
STREAMS = {
    "ingest": "start_ingest",
    "coverage": "start_coverage_by_year",
    "histogram": "start_level_histogram",
    "extremes": "start_extreme_members",
    "dedup": "start_dedup",
    "upsert": "start_upsert",
    "late": "start_late_arrivals",
}


def _stream(args) -> int:
    from pyspark.sql import SparkSession

    from wellspring.streaming import deliveries as S

    spark = SparkSession.builder.getOrCreate()
    start = getattr(S, STREAMS[args.job])
    live = not args.once
    every = args.compact_every
    if args.job == "ingest":
        S.start_ingest(spark, args.landing, args.source, args.out, args.checkpoint, available_now=not live).await_termination()
    elif args.job == "late":
        S.start_late_arrivals(spark, args.landing, S.LateArrivals(args.out), args.checkpoint, available_now=not live).awaitTermination()
    elif args.job == "upsert":
        S.start_upsert(
            spark, args.landing, args.source, S.UpsertTarget(args.out), args.checkpoint, available_now=not live, compact_every=every
        ).awaitTermination()
    else:
        start(spark, args.landing, args.out, args.checkpoint, available_now=not live, compact_every=every).awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wellspring")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    stream = sub.add_parser("stream", help="run one streaming job until stopped")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--landing", required=True, help="folder where delivered line files land")
    stream.add_argument("--out", required=True, help="output folder")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    stream.add_argument("--source", choices=["access", "supply"], default="access")
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    stream.add_argument("--compact-every", type=int, help="compact the output after N micro-batches, then each time their number doubles")
    args = parser.parse_args(argv)
    if args.command == "stream":
        return _stream(args)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    from wellspring.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    df = registry[args.job](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
