"""Every job over empty tables with the real schemas: no failures, and empty or zero results."""

import inspect

import pytest

from kiln.plans import jobs

JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
)


@pytest.fixture(scope="module")
def empty_dir(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in ["wiki_records", "movie_metadata", "movie_ratings", "rating_arrivals"]:
        spark.read.parquet(f"{sf001}/{t}.parquet").limit(0).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    counts = {
        "catalogue_null_profile": 24, "catalogue_schema_profile": 23, "films_fill_report": 9,
        "text_pattern_coverage": 10, "wiki_stage_row_counts": 5, "ratings_describe": 1,
        "films_null_profile": 31, "load_audit": 2, "source_box_plots": 8,
    }
    assert len(rows) == counts.get(name, 0)
    if name == "ratings_describe":
        assert rows[0].n == 0 and rows[0].mean is None
