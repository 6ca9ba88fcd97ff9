"""Predicted ratings on made-up tastes and on the tables."""

import numpy as np
import pytest

from kiln.plans import jobs

SCHEMA = "userId long, movieId long, rating double, timestamp long"


def error(rows, guess=None):
    return float(np.sqrt(np.mean([(r.rating - (r.predicted if guess is None else guess)) ** 2 for r in rows])))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_every_newest_rating_is_predicted(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/movie_ratings.parquet").collect()
    standing = {}
    for r in rows:
        if r.rating is not None:
            standing[r.userId, r.movieId] = max(standing.get((r.userId, r.movieId), (-1, 0)), (r.timestamp, r.rating))
    newest, films = {}, {}
    for (user, film), (at, rating) in standing.items():
        newest[user] = max(newest.get(user, (-1, 0, 0)), (at, film, rating))
        films[user] = films.get(user, 0) + 1
    asked = {(user, film, rating) for user, (_, film, rating) in newest.items() if films[user] > 1}
    left = [r for (user, film), (_, r) in standing.items() if (user, film) not in {a[:2] for a in asked}]
    got = jobs.rating_predictions(spark, f"{data_root}/{folder}").collect()
    assert {(r.userId, r.movieId, r.rating) for r in got} == asked and len(got) == len(asked)
    assert all(0.5 <= r.predicted <= 5.0 for r in got)
    assert error(got) <= 1.05 * error(got, np.mean(left))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommended_films(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/movie_ratings.parquet").collect()
    standing = {}
    for r in rows:
        if r.rating is not None:
            standing[r.userId, r.movieId] = max(standing.get((r.userId, r.movieId), -1), r.timestamp)
    newest, own = {}, {}
    for (user, film), at in standing.items():
        newest[user] = max(newest.get(user, (-1, 0)), (at, film))
        own.setdefault(user, set()).add(film)
    tested = {user: newest[user][1] for user in own if len(own[user]) > 1}
    counts = {}
    for user, film in standing:
        if tested.get(user) != film:
            counts[film] = counts.get(film, 0) + 1
    popular = sorted(counts, key=lambda film: (-counts[film], film))
    lists = {}
    for r in sorted(jobs.recommend_films(spark, f"{data_root}/{folder}").collect(), key=lambda r: r["rank"]):
        lists.setdefault(r["userId"], []).append(r["movieId"])
        assert r["hit"] == (tested.get(r["userId"]) == r["movieId"]) and r["rank"] == len(lists[r["userId"]])
    hits = plain = 0
    for user, films in own.items():
        known = films - {tested.get(user)}
        allowed = [film for film in popular[: len(known) + 10] if film not in known][:10]
        assert len(set(lists[user])) == len(lists[user]) == len(allowed)
        assert not known & set(lists[user]) and all(film in counts for film in lists[user])
        hits, plain = hits + (tested.get(user) in lists[user]), plain + (tested.get(user) in allowed)
    assert hits >= 0.7 * plain
