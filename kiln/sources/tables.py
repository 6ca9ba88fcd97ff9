"""Parquet tables of the three film sources, read by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The catalogue export's columns, all text, as named in its header.
CATALOGUE_COLUMNS = [
    "id", "adult", "belongs_to_collection", "budget", "genres", "homepage", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
]

RATING_COLUMNS = {"userId": "bigint", "movieId": "bigint", "rating": "double", "timestamp": "bigint"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``; a missing path fails at once."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_wiki_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped wiki records: ``seq``, ``fetched_at`` and the JSON text ``doc``."""
    df = read_table(spark, folder, "wiki_records")
    return df.select(F.col("seq").cast("bigint"), F.col("fetched_at").cast("timestamp_ntz"), F.col("doc").cast("string"))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue export, every column as text, selected by name."""
    df = read_table(spark, folder, "movie_metadata")
    return df.select(*[F.col(c).cast("string").alias(c) for c in CATALOGUE_COLUMNS])


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """User ratings with their declared types."""
    df = read_table(spark, folder, "movie_ratings")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in RATING_COLUMNS.items()])
