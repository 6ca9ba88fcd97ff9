"""Loads: replace and append, create-once, the whole job, quarantine, resumable batches and merges."""

import pytest
from pyspark.sql import functions as F

from kiln.plans import films, loads
from kiln.sources.tables import read_catalogue, read_ratings, read_wiki_records
from tests.helpers import film, parsed


def multiset(df):
    return sorted(tuple(r) for r in df.fillna(-1).collect())


def test_bulk_load_replace_and_append(spark, sf001, scratch):
    ratings = read_ratings(spark, sf001)
    target = f"{scratch}/ratings"
    n = ratings.count()
    assert loads.bulk_load_ratings(ratings, target).rows_written == n
    loads.bulk_load_ratings(ratings, target, "append")
    assert spark.read.parquet(target).count() == 2 * n
    loads.bulk_load_ratings(ratings, target, "replace")
    back = spark.read.parquet(target)
    assert back.count() == n and back.columns == ["userId", "movieId", "rating", "timestamp", "rated_at"]


def test_create_once_fails_if_exists(spark, scratch):
    df = spark.createDataFrame([(1,)], "a int")
    loads.create_films_table(df, f"{scratch}/t")
    with pytest.raises(Exception):
        loads.create_films_table(spark.createDataFrame([(2,), (3,)], "a int"), f"{scratch}/t")
    assert [r.a for r in spark.read.parquet(f"{scratch}/t").collect()] == [1]


def test_run_etl_writes_tables_and_reruns_identically(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    args = (read_wiki_records(spark, folder), read_catalogue(spark, folder), read_ratings(spark, folder))
    first = multiset(loads.run_etl(spark, *args, scratch).drop(*[c for c in films.FILM_COLUMNS if c not in ("imdb_id", "kaggle_id")]))
    audit = {r.table_name: r.rows_written for r in spark.read.parquet(f"{scratch}/load_audit").collect()}
    assert audit == {"movies": len(first), "ratings": args[2].count()}
    assert spark.read.parquet(f"{scratch}/ratings").count() == args[2].count()
    again = multiset(loads.run_etl(spark, *args, scratch).drop(*[c for c in films.FILM_COLUMNS if c not in ("imdb_id", "kaggle_id")]))
    assert again == first


def test_run_etl_fails_before_writing_on_malformed_record(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    wiki, cat, ratings = read_wiki_records(spark, folder), read_catalogue(spark, folder), read_ratings(spark, folder)
    loads.run_etl(spark, wiki, cat, ratings, scratch)
    before = spark.read.parquet(f"{scratch}/movies").count()
    # A made-up truncated record appended to the real ones.
    broken = wiki.unionByName(spark.createDataFrame([(10**9, None, '{"title": "x"')], wiki.schema))
    with pytest.raises(Exception):
        loads.run_etl(spark, broken, cat, ratings.limit(10), scratch)
    assert spark.read.parquet(f"{scratch}/movies").count() == before
    assert spark.read.parquet(f"{scratch}/ratings").count() == ratings.count()


def test_quarantine_law(spark, odd_dir, scratch):
    ratings = read_ratings(spark, odd_dir)
    bad = loads.quarantine_ratings(ratings, f"{scratch}/good", f"{scratch}/bad")
    good = spark.read.parquet(f"{scratch}/good")
    assert good.count() + bad.count() == ratings.count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= set(loads.REASONS)
    assert good.filter(F.col("rating").isNull() | F.col("userId").isNull()).count() == 0


YEAR = 365 * 86400


def first_batches(ratings, n):
    """The ratings of the first ``n`` yearly batches: what a run that stopped there has loaded."""
    numbers = sorted(b for b in loads.batch_contents(ratings, YEAR) if b is not None)
    return ratings.filter(F.floor(F.col("timestamp") / YEAR).isin(numbers[:n])), numbers


def test_batched_load_follows_a_source_that_changes(spark, scratch):
    schema = "userId long, movieId long, rating double, timestamp long"
    rows = [(1, 2, 3.0, 10), (1, 2, 3.0, 10), (2, 2, None, YEAR + 5), (3, None, 1.0, None)]

    def load(some):
        source = spark.createDataFrame(some, schema)
        return multiset(loads.load_ratings_in_batches(source, scratch, YEAR)) == multiset(loads.ratings_table(source))

    assert load(rows[:1])  # a single batch
    assert load(rows)
    assert load([*rows, (9, 9, 5.0, 11), (9, 9, 5.0, None)])  # more rows for finished batches
    assert load([(2, 1, 3.0, 10), *rows[1:]])  # as many rows, one of them changed
    assert load(rows[2:])  # a batch that is gone
    assert load(rows)
    with pytest.raises(ValueError, match="another span"):
        loads.load_ratings_in_batches(spark.createDataFrame(rows, schema), scratch, 2 * YEAR)
    assert loads.read_batched_ratings(spark, scratch).count() == len(rows)


def test_batched_load_keeps_null_timestamps(spark, odd_dir, scratch):
    ratings = read_ratings(spark, odd_dir)
    loads.load_ratings_in_batches(first_batches(ratings, 2)[0], scratch, YEAR, batches_per_write=1)
    out = loads.load_ratings_in_batches(ratings, scratch, YEAR, batches_per_write=2)
    assert multiset(out) == multiset(loads.ratings_table(ratings))


def test_merge_latest_any_batching(spark):
    docs = [
        film(imdb_link="tt1000001", title="a", **{"Box office": "$1 million"}),
        film(imdb_link="tt1000001", title="b"),
        film(imdb_link="tt1000002", title="c"),
        film(imdb_link="nothing", title="d"),
        film(imdb_link="tt1000002", title="e"),
    ]
    records = parsed(spark, docs)
    fetched = [F.lit(t).cast("timestamp_ntz") for t in ["2024-01-01", "2025-01-01", "2024-06-01", "2024-01-01", "2024-06-01"]]
    records = records.withColumn(
        "fetched_at", F.coalesce(*[F.when(F.col("seq") == i, t) for i, t in enumerate(fetched)])
    )
    cands = loads.film_candidates(records)
    whole = {r.imdb_id: (r.seq, r.title) for r in loads.merge_latest(None, cands).collect()}
    assert whole == {"tt1000001": (1, "b"), "tt1000002": (4, "e")}
    step = None
    for s in [[1, 2], [0, 4], [3]]:
        step = loads.merge_latest(step, cands.filter(F.col("seq").isin(s)))
    step = loads.merge_latest(step, cands.filter(F.col("seq").isin([0, 4])))
    assert {r.imdb_id: (r.seq, r.title) for r in step.collect()} == whole


def test_versioned_upsert_is_idempotent(spark, scratch):
    records = parsed(spark, [film(imdb_link="tt1000001", title="a"), film(imdb_link="tt1000002", title="b")])
    table = loads.VersionedTable(spark, scratch)
    first = multiset(loads.upsert_films(table, records, 1))
    assert multiset(loads.upsert_films(table, records, 2)) == first
    assert multiset(loads.upsert_films(table, records, 2)) == first
    assert table.versions() == [1, 2]
