"""Helpers for building small record tables in tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from kiln.plans import films


def raw_records(spark: SparkSession, docs: list) -> DataFrame:
    """A wiki_records-shaped table from Python objects (dicts are dumped to JSON text)."""
    rows = [(i, f"2024-01-{(i % 28) + 1:02d} 00:00:00", d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "seq bigint, fetched_at string, doc string").selectExpr(
        "seq", "cast(fetched_at as timestamp_ntz) as fetched_at", "doc"
    )


def parsed(spark: SparkSession, docs: list) -> DataFrame:
    return films.wiki_records(raw_records(spark, docs))


def film(**extra) -> dict:
    """A minimal film record; keyword arguments add or replace keys."""
    base = {"url": "u", "title": "T", "imdb_link": "https://x/title/tt0000001/", "Director": "D"}
    base.update(extra)
    return base
