"""Command line for the batch and streaming jobs, for use with ``spark-submit``.

    spark-submit wakeline/cli.py features --input s3://b/raw/ --output s3://b/aggregated/
    spark-submit wakeline/cli.py train --features s3://b/aggregated/ --models s3://b/models/
    spark-submit wakeline/cli.py score --features s3://b/aggregated/ --models s3://b/models/ --output s3://b/out/
    spark-submit wakeline/cli.py explore --positions s3://b/positions/ --output s3://b/explore/
    spark-submit wakeline/cli.py explore-csv --input s3://b/raw/ --output s3://b/explore/
    spark-submit wakeline/cli.py stream-features --input s3://b/incoming/ --output s3://b/daily/ --checkpoint s3://b/ckpt/
    spark-submit wakeline/cli.py stream-requests --input s3://b/requests/ --models s3://b/models/ --output s3://b/scores/ --checkpoint s3://b/ckpt-req/
"""

from __future__ import annotations

import argparse
import logging
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wakeline", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    f = sub.add_parser("features", help="publish the daily feature table from raw CSV files")
    f.add_argument("--input", required=True)
    f.add_argument("--output", required=True)
    f.add_argument(
        "--part-files",
        action="store_true",
        help="publish the table as parallel part files under the same name, "
        "for daily tables too large for one writing task",
    )

    t = sub.add_parser("train", help="train and save a Random Cut Forest")
    t.add_argument("--features", required=True)
    t.add_argument("--models", required=True)
    t.add_argument("--trees", type=int, default=100)
    t.add_argument("--samples", type=int, default=256)
    t.add_argument("--seed", type=int, default=42)
    t.add_argument("--standardize", action="store_true")

    s = sub.add_parser("score", help="score vessel-days and write the flagged ones")
    s.add_argument("--features", required=True)
    s.add_argument("--models", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--k", type=float, default=3.0)

    v = sub.add_parser("evaluate", help="compare flags with reviewers' verdicts; record beside the forest")
    v.add_argument("--features", required=True)
    v.add_argument("--models", required=True)
    v.add_argument("--reviews", required=True, help="Parquet review verdicts")
    v.add_argument("--output", required=True)
    v.add_argument("--k", type=float, default=3.0)

    e = sub.add_parser("explore", help="compare groupings and write previews")
    e.add_argument("--positions", required=True, help="Parquet position reports")
    e.add_argument("--output", required=True)
    e.add_argument("--grid-size", type=float, default=1.0)

    c = sub.add_parser("explore-csv", help="compare groupings per raw CSV file and write previews")
    c.add_argument("--input", required=True, help="a CSV file, or a folder of them")
    c.add_argument("--output", required=True)
    c.add_argument("--grid-size", type=float, default=1.0)

    r = sub.add_parser("report", help="run one report over a folder of tables and save it as Parquet")
    r.add_argument("--name", required=True,
                   help="report as module.function of wakeline.plans, e.g. quality.daily_totals")
    r.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    r.add_argument("--output", required=True)

    for name, text in (
        ("stream-features", "keep the daily feature table up to date"),
        ("stream-cells", "keep the vessel-cell rollup up to date"),
        ("stream-quality", "keep the daily quality counts up to date"),
    ):
        q = sub.add_parser(name, help=text)
        q.add_argument("--input", required=True, help="folder receiving Parquet position files")
        q.add_argument("--output", required=True)
        q.add_argument("--checkpoint", required=True)
        q.add_argument("--continuous", action="store_true", help="keep running")

    for name, text, source in (
        ("stream-flags", "flag vessel-days in real time with a saved forest",
         "folder receiving Parquet position files"),
        ("stream-requests", "score incoming scoring requests with a saved forest",
         "folder receiving Parquet scoring-request files"),
    ):
        q = sub.add_parser(name, help=text)
        q.add_argument("--input", required=True, help=source)
        q.add_argument("--models", required=True, help="folder the train command saved to")
        q.add_argument("--output", required=True)
        q.add_argument("--checkpoint", required=True)
        q.add_argument("--continuous", action="store_true", help="keep running")
        if name == "stream-requests":
            q.add_argument(
                "--horizon",
                help="bound request-id state to this long after each request's earliest copy, "
                "e.g. '7 days'; only for feeds arriving in time order",
            )
    return p


REPORT_MODULES = ("rollups", "quality", "model", "ingest", "streams")


def report(name: str):
    """The report function ``module.function`` of ``wakeline.plans``, taking (spark, folder)."""
    import importlib

    module, _, func = name.partition(".")
    if module not in REPORT_MODULES or not func or func.startswith("_"):
        raise SystemExit(f"unknown report {name!r}; use one of {REPORT_MODULES} as module.function")
    target = getattr(importlib.import_module(f"wakeline.plans.{module}"), func, None)
    if not callable(target):
        raise SystemExit(f"unknown report {name!r}")
    return target


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    from pyspark.sql import SparkSession

    from wakeline.plans import jobs
    from wakeline.streaming import jobs as stream

    spark = SparkSession.builder.appName(f"wakeline-{args.command}").getOrCreate()
    if args.command == "features":
        jobs.daily_feature_job(spark, args.input, args.output, single_file=not args.part_files)
    elif args.command == "train":
        jobs.train_model_job(
            spark, args.features, args.models, args.trees, args.samples, args.seed, args.standardize
        )
    elif args.command == "score":
        jobs.batch_score_job(spark, args.features, args.models, args.output, args.k)
    elif args.command == "evaluate":
        reviews = spark.read.parquet(args.reviews)
        jobs.evaluate_model_job(
            spark, args.features, args.models, reviews, args.output, args.k
        ).show(truncate=False)
    elif args.command == "explore":
        positions = spark.read.parquet(args.positions)
        jobs.exploration_job(spark, positions, args.output, args.grid_size).show(truncate=False)
    elif args.command == "explore-csv":
        jobs.explore_csv_job(spark, args.input, args.output, args.grid_size).show(1000, truncate=False)
    elif args.command == "report":
        report(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.output)
    elif args.command in ("stream-flags", "stream-requests"):
        forest = jobs.load_model(args.models)
        if args.command == "stream-flags":
            q = stream.stream_flag_vessel_days(
                spark, args.input, args.output, args.checkpoint, forest,
                available_now=not args.continuous,
            )
        else:
            q = stream.stream_score_requests(
                spark, args.input, args.output, args.checkpoint, forest,
                available_now=not args.continuous, horizon=args.horizon,
            )
        if args.continuous:
            q.awaitTermination()
    else:
        run = {
            "stream-features": stream.stream_vessel_day_features,
            "stream-cells": stream.stream_vessel_cell_summary,
            "stream-quality": stream.stream_quality_monitor,
        }[args.command]
        q = run(spark, args.input, args.output, args.checkpoint, available_now=not args.continuous)
        if args.continuous:
            q.awaitTermination()


if __name__ == "__main__":
    main()
