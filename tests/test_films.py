"""Catalogue typing, reconciliation, fallback fills and rating counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kiln.operators.clean import dedup_keep_first, fill_from_fallback, prune_sparse_columns
from kiln.operators.reconcile import join_suffixed
from kiln.plans import films, jobs
from kiln.sources.tables import CATALOGUE_COLUMNS

CAT_SCHEMA = ", ".join(f"`{c}` string" for c in CATALOGUE_COLUMNS)


def catalogue(spark, rows):
    full = [{c: None for c in CATALOGUE_COLUMNS} | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in CATALOGUE_COLUMNS) for r in full], CAT_SCHEMA)


def good(**kw):
    base = {"id": "1", "adult": "False", "imdb_id": "tt0000001", "budget": "0", "popularity": "1.5",
            "release_date": "1999-03-04", "video": "False", "title": "T", "revenue": "0", "runtime": "0"}
    return base | kw


def test_adult_filter_and_types(spark):
    rows = [good(), good(id="2", adult="True"), good(id="3", adult="Some prose", budget="/x.jpg"),
            good(id="4", adult=None), good(id="5", video="True", vote_count="x", runtime="abc")]
    out = {r.id: r for r in films.clean_catalogue(catalogue(spark, rows)).collect()}
    assert sorted(out) == [1, 5]
    assert out[5].video is True and out[1].video is False
    assert out[5].vote_count is None and out[5].runtime is None
    assert out[1].release_date == dt.date(1999, 3, 4)
    assert films.clean_catalogue(catalogue(spark, rows)).columns[:3] == ["id", "imdb_id", "title"]


@pytest.mark.parametrize("bad", [{"budget": "1.5"}, {"id": "abc"}, {"popularity": "x"}, {"release_date": "1999-02-31"}])
def test_bad_kept_value_fails(spark, bad):
    with pytest.raises(Exception, match="cannot"):
        films.clean_catalogue(catalogue(spark, [good(), good(**bad)])).collect()


def test_dedup_keeps_first_with_null_group(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None)], "seq bigint, k string")
    assert sorted(r.seq for r in dedup_keep_first(df, "k", "seq").collect()) == [1, 3]


def test_prune_sparse_columns(spark):
    rows = [(i, None if i < 8 else 1, None if i < 9 else 1) for i in range(10)]
    df = spark.createDataFrame(rows, "k int, eight int, nine int")
    assert prune_sparse_columns(df).columns == ["k", "eight"]
    assert prune_sparse_columns(df, protected=["nine"]).columns == ["k", "eight", "nine"]


def test_fill_from_fallback_truth_table(spark):
    df = spark.createDataFrame([(0.0, 7.0), (5.0, 7.0), (None, 7.0), (0.0, None)], "p double, f double")
    assert [r[0] for r in df.select(fill_from_fallback(F.col("p"), F.col("f"))).collect()] == [7.0, 5.0, None, None]


def test_join_fans_out_and_skips_null_keys(spark):
    w = spark.createDataFrame([("a", "x"), (None, "y")], "k string, title string")
    c = spark.createDataFrame([("a", "p"), ("a", "q"), (None, "r")], "k string, title string")
    out = join_suffixed(w, c, "k", ("_wiki", "_kaggle")).collect()
    assert sorted((r.k, r.title_wiki, r.title_kaggle) for r in out) == [("a", "x", "p"), ("a", "x", "q")]


def test_date_rule_keeps_nulls(spark):
    rows = [("a", "2006-05-20", "1960-01-01"), ("b", "1996-01-01", "1960-01-01"), ("c", None, "1960-01-01"),
            ("d", "2006-05-20", None), ("e", "2006-05-20", "1970-01-01")]
    df = spark.createDataFrame(rows, "k string, w string, c string").select(
        "k", F.to_date("w").alias("release_date_wiki"), F.to_date("c").alias("release_date_kaggle")
    )
    assert sorted(r.k for r in films.kept_pairs(df).collect()) == ["b", "c", "d", "e"]


def test_rating_counts_attach_with_zeros(spark):
    film_rows = spark.createDataFrame([(1, "a"), (2, "b"), (1, "a2")], "kaggle_id bigint, imdb_id string")
    ratings = spark.createDataFrame(
        [(1, 1, 4.0), (2, 1, 4.0), (2, 1, 4.0), (3, 1, None), (4, 9, 5.0), (5, 1, 0.5)],
        "userId bigint, movieId bigint, rating double",
    )
    out = {(r.kaggle_id, r.imdb_id): r for r in films.movies_with_rating_counts(film_rows, ratings).collect()}
    assert len(out) == 3
    assert out[(1, "a")].rating_4_0 == 3 and out[(1, "a")].rating_0_5 == 1 and out[(1, "a2")].rating_4_0 == 3
    assert all(out[(2, "b")][c] == 0 for c in films.RATING_COLUMNS)


def test_movies_schema_and_count_law(spark, sf001):
    out = jobs.movies_with_rating_counts(spark, sf001)
    assert out.columns == films.FILM_COLUMNS + films.RATING_COLUMNS
    assert out.schema["country"].dataType.simpleString() == "array<string>"
    assert out.schema["kaggle_id"].dataType.simpleString() == "bigint"
    ratings = spark.read.parquet(f"{sf001}/movie_ratings.parquet").filter("rating is not null")
    per_film = {r.movieId: r.n for r in ratings.groupBy("movieId").agg(F.count("*").alias("n")).collect()}
    for r in out.collect():
        assert sum(r[c] for c in films.RATING_COLUMNS) == per_film.get(r.kaggle_id, 0)


def test_films_stable_under_repartitioning(spark, sf001):
    a = jobs.reconcile_films(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.reconcile_films(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = lambda r: (r.imdb_id, r.kaggle_id, r.popularity or 0)
    assert sorted(a.collect(), key=key) == sorted(b, key=key)


def test_pair_count_law(spark, sf001):
    pairs = jobs._pairs(spark, sf001).count()
    kept = jobs.reconcile_films(spark, sf001).count()
    outliers = jobs.films_date_outliers(spark, sf001).count()
    assert kept + outliers == pairs


def test_films_by_decade_consistent_with_counts(spark, sf001):
    movies = jobs.movies_with_rating_counts(spark, sf001).toPandas()
    got = {r.decade: r for r in jobs.films_by_decade(spark, sf001).collect()}
    movies["decade"] = movies["release_date"].map(lambda d: None if d is None else d.year // 10 * 10)
    for decade, group in movies.groupby("decade", dropna=False):
        key = None if decade != decade else int(decade)
        total = group[films.RATING_COLUMNS].sum(axis=1)
        weighted = sum(group[c] * v for c, v in zip(films.RATING_COLUMNS, films.RATING_VALUES))
        r = got[key]
        assert (r.films, r.rated_films, r.ratings) == (len(group), int((total > 0).sum()), int(total.sum()))
        assert abs(r.mean_rating - weighted.sum() / total.sum()) < 1e-12


def test_upsert_job_equals_one_merge(spark, sf001):
    from kiln.plans import loads

    got = sorted(tuple(r) for r in jobs.films_upsert_latest(spark, sf001).collect())
    whole = loads.merge_latest(None, loads.film_candidates(jobs._records(spark, sf001)))
    assert got == sorted(tuple(r) for r in whole.collect())


def test_top_rated_films_matches_pandas(spark, sf001):
    movies = jobs.movies_with_rating_counts(spark, sf001).toPandas()
    total = movies[films.RATING_COLUMNS].sum(axis=1)
    weighted = sum(movies[c] * v for c, v in zip(films.RATING_COLUMNS, films.RATING_VALUES))
    movies = movies.assign(ratings=total, mean_rating=weighted / total)
    eligible = movies[movies.ratings >= 50].sort_values(
        ["mean_rating", "ratings", "kaggle_id", "imdb_id"], ascending=[False, False, True, True]
    ).head(100)
    got = jobs.top_rated_films(spark, sf001).toPandas()
    assert list(got["rank"]) == list(range(1, len(eligible) + 1))
    assert list(zip(got.imdb_id, got.kaggle_id)) == list(zip(eligible.imdb_id, eligible.kaggle_id))
