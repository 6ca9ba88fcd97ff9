"""Bring loaded films and ratings tables up to date with newly scraped records and newly received ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans import films
from kiln.plans.loads import ratings_table
from kiln.session import staged
from kiln.sources.sinks import write_table

RATING_KEY = ["userId", "movieId", "rating", "timestamp"]


def newest_records(records: DataFrame) -> DataFrame:
    """The newest parsed record of each title id that describes a film, ties to the greatest ``seq``."""
    found = films.with_title_id(films.present_films(records)).filter("imdb_id is not null")
    newest = F.max_by(F.struct("seq", "attrs", "kinds"), F.struct("fetched_at", "seq")).alias("newest")
    return found.groupBy("imdb_id").agg(newest).select("newest.*")


def missing_ratings(current: DataFrame, received: DataFrame) -> DataFrame:
    """Each different received rating that the table does not hold yet, nulls being equal.

    The large table is first reduced to what was received, which needs no shuffle of it when that is little.
    """
    new = received.select(*RATING_KEY).distinct()
    keys = new.select(*[F.col(c).alias(f"new_{c}") for c in RATING_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in RATING_KEY]
    held = current.select(*RATING_KEY).join(keys, same, "left_semi").distinct()
    return new.exceptAll(held)


def update_tables(spark: SparkSession, target: str, wiki_raw: DataFrame, catalogue_raw: DataFrame, received: DataFrame) -> DataFrame:
    """Update the ``movies`` and ``ratings`` tables below ``target``, as the film job wrote them; returns the films.

    Received ratings are added once each. A title id with a new record that describes a film gets its rows anew from the newest one,
    be it known or not; all other films keep theirs. Rating counts follow the updated ratings. Bad
    input fails the job before a table is touched, and the same update again, or after a failure between the two writes,
    ends with the same tables.
    """
    movies, ratings = f"{target.rstrip('/')}/movies", f"{target.rstrip('/')}/ratings"
    current = spark.read.parquet(ratings)
    added = staged(ratings_table(missing_ratings(current, received)), "added-ratings")
    renewed = staged(films.clean_wiki_films(newest_records(films.wiki_records(wiki_raw))), "renewed-films")
    kept = spark.read.parquet(movies).drop(*films.RATING_COLUMNS).join(renewed.select("imdb_id"), "imdb_id", "left_anti")
    rows = kept.unionByName(films.reconcile_films(renewed, films.clean_catalogue(catalogue_raw)))
    updated = staged(films.movies_with_rating_counts(rows, current.select(*RATING_KEY).unionByName(added.select(*RATING_KEY))), "updated-films")
    write_table(added, ratings, "append")
    write_table(updated, movies, "replace")
    return spark.read.parquet(movies)
