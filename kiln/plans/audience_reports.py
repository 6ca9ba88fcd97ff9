"""How raters received films, by what the films have in common: their genre, or a person credited on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.casts import epoch_to_timestamp

# A genre's name in the catalogue's list text, such as [{'id': 18, 'name': 'Drama'}].
GENRE_NAME = "'name': '([^']+)'"

CREDITED_ROLES = ["director", "starring", "producers", "writers", "composers", "cinematography", "editors"]


def film_genres(catalogue: DataFrame) -> DataFrame:
    """The distinct genre names of each cleaned catalogue id, over all its rows: ``id, genre``."""
    names = F.regexp_extract_all("genres", F.lit(GENRE_NAME), F.lit(1))
    return catalogue.select("id", F.explode(names).alias("genre")).distinct()


def genre_ratings_by_year(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and UTC year of rating: films rated, ratings and their mean. A rating counts fully in each genre of its film.

    Ratings are counted per film and year before they meet the genres, so a film's ratings are never multiplied.
    """
    year = F.year(epoch_to_timestamp(F.col("timestamp"))).alias("year")
    by_film = ratings.filter("rating is not null").groupBy("movieId", year).agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    joined = by_film.join(film_genres(catalogue), F.col("movieId") == F.col("id"))
    return joined.groupBy("genre", "year").agg(
        F.count("*").alias("films"), F.sum("n").alias("ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"))


def film_credits(films: DataFrame) -> DataFrame:
    """Who worked on each film in which role, once each: ``role, person, kaggle_id`` and the years of the rows naming them.

    Names lose outer spaces and are compared exactly; an entry that lists several names stays one person.
    """
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("people")) for r in CREDITED_ROLES])
    by_role = films.filter("kaggle_id is not null").select("kaggle_id", F.year("release_date").alias("year"), F.explode(roles).alias("r"))
    named = by_role.select("kaggle_id", "year", "r.role", F.explode("r.people").alias("name"))
    people = named.select("kaggle_id", "year", "role", F.trim("name").alias("person")).filter("person <> ''")
    return people.groupBy("role", "person", "kaggle_id").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def people_track_record(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per role and person: their films, the span of release years, and the number and mean of the films' ratings.

    Repeated film rows and names change nothing. Ratings are counted once per film before they meet its people.
    """
    by_film = ratings.filter("rating is not null").groupBy("movieId").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    joined = film_credits(films).join(by_film, F.col("kaggle_id") == F.col("movieId"), "left")
    return joined.groupBy("role", "person").agg(
        F.count("*").alias("films"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"))


# --- SQL stating the expected results (DuckDB, over the tables as views of the same names) ---

GENRE_RATINGS_BY_YEAR_SQL = """
WITH genres AS (
    SELECT DISTINCT CAST(id AS BIGINT) AS id, unnest(regexp_extract_all(genres, '''name'': ''([^'']+)''', 1)) AS genre
    FROM movie_metadata WHERE adult = 'False'
)
SELECT genre, year(make_timestamp(timestamp * 1000000))::INTEGER AS year, count(DISTINCT movieId) AS films, count(*) AS ratings,
       avg(rating) AS mean_rating
FROM movie_ratings JOIN genres ON id = movieId WHERE rating IS NOT NULL GROUP BY ALL
"""
