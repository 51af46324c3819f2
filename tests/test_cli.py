"""The command line runs an incremental load and reports the warehouse's health."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq


def _run(*args) -> tuple[int, dict]:
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-m", "tidemark", *args], cwd=repo, capture_output=True, text=True, timeout=600)
    lines = [line for line in out.stdout.splitlines() if line.startswith("{")]
    return out.returncode, json.loads(lines[-1])


def test_load_then_validate(small_dir):
    logged = {r["run_id"] for r in pq.read_table(os.path.join(small_dir, "run_log.parquet")).to_pylist()}
    fetched = pq.read_table(os.path.join(small_dir, "api_payloads.parquet")).to_pylist()
    run_id = max((r["fetched_at"], r["run_id"]) for r in fetched if r["run_id"] not in logged)[1]
    scratch = tempfile.mkdtemp(prefix="cli-")
    common = ["--checkpoint-dir", f"{scratch}/ck"]
    code, result = _run(*common, "load", "--tables", small_dir, "--warehouse", f"{scratch}/wh", "--run-id", run_id, "--at-ms", "1783206000000")
    assert code == 0 and result["status"] == "SUCCESS" and result["staged"] > 0
    code, report = _run(*common, "validate", "--tables", small_dir, "--warehouse", f"{scratch}/wh")
    assert report["current_history_rows"] == report["snapshot_rows"]
