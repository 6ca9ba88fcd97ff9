"""Streaming jobs over a folder of arriving files, stopped and restarted midway."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.plans import films, jobs, loads, ratings_reports
from kiln.sources.tables import read_ratings, read_wiki_records
from kiln.streaming import jobs as streams


def split_into_files(df, folder, parts, order):
    """Write the rows as ``parts`` files in arrival order, one per call."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p:03d}")


def multiset(df):
    return sorted(tuple(r) for r in df.fillna(-1).collect())


def test_ratings_append_and_counts_survive_restart(spark, sf001, scratch):
    ratings = read_ratings(spark, sf001).withColumn("_pos", F.monotonically_increasing_id())
    staged = f"{scratch}/staged"
    split_into_files(ratings, staged, 4, ["_pos"])
    ratings = ratings.drop("_pos")
    source = f"{scratch}/source"
    os.makedirs(source)
    parts = sorted(os.listdir(staged))

    def arrive(names):
        for n in names:
            for f in os.listdir(f"{staged}/{n}"):
                if f.endswith(".parquet"):
                    os.link(f"{staged}/{n}/{f}", f"{source}/{n}-{f}")

    arrive(parts[:2])
    streams.ratings_append(spark, source, f"{scratch}/append", f"{scratch}/ck_append", files_per_batch=1)
    streams.rating_counts(spark, source, f"{scratch}/counts", f"{scratch}/ck_counts", files_per_batch=1)
    arrive(parts[2:])
    streams.ratings_append(spark, source, f"{scratch}/append", f"{scratch}/ck_append", files_per_batch=1)
    streams.rating_counts(spark, source, f"{scratch}/counts", f"{scratch}/ck_counts", files_per_batch=1)
    streams.ratings_append(spark, source, f"{scratch}/append", f"{scratch}/ck_append", files_per_batch=1)

    assert multiset(spark.read.parquet(f"{scratch}/append")) == multiset(loads.ratings_table(ratings))
    assert multiset(spark.read.parquet(f"{scratch}/counts")) == multiset(ratings_reports.rating_value_counts(ratings))


def test_daily_counts_include_late_rows(spark, sf001, scratch):
    got = {r.day: r.rows for r in jobs.stream_daily_rating_counts(spark, sf001).collect()}
    ratings = read_ratings(spark, sf001)
    day = F.to_date(F.timestamp_add("SECOND", F.col("timestamp"), F.lit("1970-01-01").cast("timestamp_ntz")))
    expected = {r.d: r.n for r in ratings.groupBy(day.alias("d")).agg(F.count("*").alias("n")).collect()}
    assert got == expected


def test_stream_films_upsert_matches_batch_merge(spark, sf001, scratch):
    raw = read_wiki_records(spark, sf001)
    staged = f"{scratch}/staged"
    split_into_files(raw, staged, 3, ["seq"])
    source = f"{scratch}/source"
    os.makedirs(source)
    for n in sorted(os.listdir(staged)):
        for f in os.listdir(f"{staged}/{n}"):
            if f.endswith(".parquet"):
                os.link(f"{staged}/{n}/{f}", f"{source}/{n}-{f}")
    streams.films_upsert(spark, source, f"{scratch}/films", f"{scratch}/ck", files_per_batch=1)
    got = loads.VersionedTable(spark, f"{scratch}/films").read()
    expected = loads.merge_latest(None, loads.film_candidates(films.wiki_records(raw)))
    assert multiset(got) == multiset(expected)


def _write_file(spark, rows, folder, name):
    spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint").coalesce(1).write.parquet(
        f"{folder}/_stage/{name}"
    )
    for f in os.listdir(f"{folder}/_stage/{name}"):
        if f.endswith(".parquet"):
            os.link(f"{folder}/_stage/{name}/{f}", f"{folder}/src/{name}-{f}")


def test_watermark_drops_rows_after_their_day_closes(spark, scratch):
    day = 86400
    os.makedirs(f"{scratch}/src")

    def run():
        streams.daily_counts_with_watermark(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)

    _write_file(spark, [(1, 1, 4.0, 1 * day + 5), (2, 1, 3.0, 1 * day + 9), (3, 2, 5.0, 2 * day + 1)], scratch, "a")
    _write_file(spark, [(4, 2, 1.0, 10 * day + 3)], scratch, "b")
    run()
    # Made-up rows arriving after a restart: day 1 is closed by then, day 10 is still open.
    _write_file(spark, [(5, 3, 2.0, 1 * day + 7), (6, 3, 2.0, 10 * day + 8)], scratch, "c")
    run()
    got = {(r.day - dt.date(1970, 1, 1)).days: r.rows for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {1: 2, 2: 1}


def test_movies_refresh_survives_restart(spark, sf001, scratch):
    ratings = read_ratings(spark, sf001).withColumn("_pos", F.monotonically_increasing_id())
    staged = f"{scratch}/staged"
    split_into_files(ratings, staged, 3, ["_pos"])
    source = f"{scratch}/source"
    os.makedirs(source)
    film_rows = jobs.reconcile_films(spark, sf001)
    film_rows.write.parquet(f"{scratch}/films")
    film_rows = spark.read.parquet(f"{scratch}/films")
    for i, n in enumerate(sorted(os.listdir(staged))):
        for f in os.listdir(f"{staged}/{n}"):
            if f.endswith(".parquet"):
                os.link(f"{staged}/{n}/{f}", f"{source}/{n}-{f}")
        if i == 0:
            streams.movies_refresh(spark, film_rows, source, f"{scratch}/movies", f"{scratch}/ck")
    streams.movies_refresh(spark, film_rows, source, f"{scratch}/movies", f"{scratch}/ck", files_per_batch=1)
    expected = films.movies_with_rating_counts(film_rows, ratings.drop("_pos"))
    key = ["imdb_id", "kaggle_id", "popularity", *films.RATING_COLUMNS]
    assert multiset(spark.read.parquet(f"{scratch}/movies").select(*key)) == multiset(expected.select(*key))


@pytest.mark.parametrize("files, order", [(5, ["received_at"]), (3, ["arrival_id"])])
def test_feed_is_taken_once_each_however_split(spark, sf001, scratch, files, order):
    arrivals = spark.read.parquet(f"{sf001}/rating_arrivals.parquet")
    staged, source = f"{scratch}/staged", f"{scratch}/source"
    split_into_files(arrivals, staged, files, order)
    os.makedirs(source)
    for n in sorted(os.listdir(staged)):
        for f in os.listdir(f"{staged}/{n}"):
            if f.endswith(".parquet"):
                os.link(f"{staged}/{n}/{f}", f"{source}/{n}-{f}")
        if n != "part-002":  # the second file waits for the next start
            streams.ratings_feed(spark, source, f"{scratch}/ratings", f"{scratch}/ck", files_per_batch=1)
    expected = loads.ratings_table(arrivals.select("userId", "movieId", "rating", "timestamp").distinct())
    assert multiset(spark.read.parquet(f"{scratch}/ratings")) == multiset(expected)
