"""Command line: ``python -m tidemark <command> ...``.

Commands:

- ``load``: one incremental run of a warehouse (created from a folder of
  tables on first use): optionally fetch each ``--url dataset=URL`` and land
  the pages, then log the run, purge finished stage batches, ingest the
  run's fetched pages, enrich and stage, merge snapshot and history, log
  the outcome. Exits 1 when the run fails.
- ``stage``: enrichment alone, appended to the stage as a run's batch.
- ``validate``: the health report of a warehouse or folder of tables.
- ``reconcile``: compare the tables of two folders by count and digest;
  exits 1 when any table fails.
"""

from __future__ import annotations

import argparse
import json
import os
import sys
import time

from pyspark.sql import functions as F

from tidemark.operators import audit, reconcile, runs
from tidemark.plans import load
from tidemark.plans.common import opened_database
from tidemark.session import build_session
from tidemark.sources.tables import REPLICATED_TABLES


def _load(spark, args) -> int:
    db = opened_database(spark, args.tables, args.warehouse)
    at_ms = args.at_ms if args.at_ms is not None else int(time.time() * 1000)
    if args.url:
        urls = dict(item.split("=", 1) for item in args.url)
        load.land_fetch(db, args.run_id, urls, token=os.environ.get(args.token_env) if args.token_env else None, timeout=args.timeout)
    result = load.incremental_run(db, args.run_id, at_ms)
    print(json.dumps({"run_id": result.run_id, "status": result.status, **result.counts, "message": result.message}))
    return 0 if result.status == "SUCCESS" else 1


def _stage(spark, args) -> int:
    db = opened_database(spark, args.tables, args.warehouse)
    at_ms = args.at_ms if args.at_ms is not None else int(time.time() * 1000)
    n = load.append_stage(db, load.stage_batch(db, args.run_id, at_ms), args.run_id)
    print(json.dumps({"run_id": args.run_id, "staged": n}))
    return 0


def _validate(spark, args) -> int:
    db = opened_database(spark, args.tables, args.warehouse)
    hist = db.read("post_history")
    report = audit.one_row(
        [
            ("snapshot_rows", db.read("post_snapshot").agg(F.count("*"))),
            ("history_rows", hist.agg(F.count("*"))),
            ("current_history_rows", hist.agg(F.count_if("is_current"))),
            ("stage_rows", db.read("stage_posts").agg(F.count("*"))),
            ("bad_current_posts", audit.bad_current_posts(hist)),
            ("incomplete_runs", runs.count_incomplete(db.read("run_log"))),
        ]
    ).first()
    print(json.dumps(report.asDict()))
    return 0 if report["bad_current_posts"] == 0 else 1


def _reconcile(spark, args) -> int:
    pairs = {
        name: (spark.read.parquet(f"{args.source}/{name}.parquet"), spark.read.parquet(f"{args.target}/{name}.parquet"))
        for name in (args.table or REPLICATED_TABLES)
    }
    rows = reconcile.reconcile_tables(pairs).collect()
    for r in rows:
        print(json.dumps(r.asDict()))
    return 0 if all(r["result"] == "PASS" for r in rows) else 1


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the command and return its exit status."""
    parser = argparse.ArgumentParser(prog="tidemark")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints (spark.checkpoint.dir)")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load", "stage", "validate"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder of <table>.parquet files the warehouse starts from")
        p.add_argument("--warehouse", required=True, help="folder holding what the loads have written")
        if name != "validate":
            p.add_argument("--run-id", required=True)
            p.add_argument("--at-ms", type=int, help="run time in epoch milliseconds (default: now)")
        if name == "load":
            p.add_argument("--url", action="append", help="dataset=URL to fetch before loading; repeat per dataset")
            p.add_argument("--token-env", help="environment variable holding a bearer token for the fetch")
            p.add_argument("--timeout", type=float, default=30.0, help="seconds per fetch (default 30)")
    p = sub.add_parser("reconcile")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--table", action="append", help="table name; repeat for several (default: the replicated tables)")
    args = parser.parse_args(argv)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, **conf)
    try:
        command = {"load": _load, "stage": _stage, "validate": _validate, "reconcile": _reconcile}[args.command]
        return command(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
