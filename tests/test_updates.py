"""Updating loaded tables; all records and ratings are made up for the test."""

import json

from kiln.plans import loads, updates
from kiln.sources.tables import CATALOGUE_COLUMNS
from tests.helpers import film


def wiki(spark, rows):
    docs = [(seq, at, json.dumps(film(title=title, imdb_link=f"https://x/title/{key}/"))) for seq, at, key, title in rows]
    return spark.createDataFrame(docs, "seq bigint, fetched_at string, doc string").selectExpr("seq", "cast(fetched_at as timestamp_ntz) fetched_at", "doc")


def test_films_and_ratings_are_updated_once(spark, scratch):
    values = {"adult": "False", "budget": "0", "popularity": "1.5", "release_date": "2001-02-03", "video": "False"}
    rows = [tuple({**values, "id": str(i), "imdb_id": f"tt000000{i}", "title": f"K{i}"}.get(c) for c in CATALOGUE_COLUMNS) for i in (1, 2, 3)]
    catalogue = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CATALOGUE_COLUMNS))
    schema = "userId long, movieId long, rating double, timestamp long"
    ratings = spark.createDataFrame([(1, 1, 4.0, 10), (1, 1, 4.0, 10), (2, 1, None, 11)], schema)
    old = wiki(spark, [(1, "2024-01-01", "tt0000001", "one"), (2, "2024-01-01", "tt0000002", "two")])
    loads.run_etl(spark, old, catalogue, ratings, scratch)
    # The second title gets two new records, and the third one is new.
    new = wiki(spark, [(5, "2025-01-02", "tt0000002", "newest"), (6, "2025-01-01", "tt0000002", "older"), (7, "2025-01-01", "tt0000003", "three")])
    new = new.selectExpr("seq", "fetched_at", "replace(doc, '\"u\"', concat('\"', seq, '\"')) doc")
    feed = spark.createDataFrame([(1, 1, 4.0, 10), (2, 1, None, 11), (3, 3, 5.0, 12), (3, 3, 5.0, 12), (4, 1, None, 13)], schema)
    for _ in range(2):
        got = {r["imdb_id"]: (r["wikipedia_url"], r["rating_4_0"], r["rating_5_0"])
               for r in updates.update_tables(spark, scratch, new, catalogue, feed).collect()}
        assert got == {"tt0000001": ("u", 2, 0), "tt0000002": ("5", 0, 0), "tt0000003": ("7", 0, 1)}
        loaded = spark.read.parquet(f"{scratch}/ratings")
        assert loaded.count() == 5 and loaded.filter("rated_at is null").count() == 0
