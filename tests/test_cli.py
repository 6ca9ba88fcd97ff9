"""The command line lists the queries and runs one to a Parquet folder."""

import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def run(*args):
    return subprocess.run([sys.executable, "-m", "kiln", *args], cwd=ROOT, capture_output=True, text=True, timeout=600)


def test_list_names_every_job():
    out = run("list")
    assert out.returncode == 0
    names = {line.split(":")[0] for line in out.stdout.splitlines()}
    assert {"movies_with_rating_counts", "ratings_describe", "wiki_release_dates"} <= names


def test_query_writes_parquet(spark, data_root, scratch):
    out = run("query", "ratings_histogram", f"{data_root}/sf0.001", "--out", f"{scratch}/hist")
    assert out.returncode == 0, out.stderr[-2000:]
    assert spark.read.parquet(f"{scratch}/hist").count() == 10
