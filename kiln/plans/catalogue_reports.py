"""Reports over the catalogue: null and value profiles, flag checks and repeated ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.clean import filter_blank, filter_outside_domain
from kiln.operators.profile import null_profile, schema_profile, value_counts

# The two texts the catalogue's flags may hold.
FLAG_TEXTS = ["True", "False"]


def catalogue_null_profile(raw: DataFrame) -> DataFrame:
    """Null count per raw catalogue column with the table's row count."""
    return null_profile(raw)


def catalogue_adult_counts(raw: DataFrame) -> DataFrame:
    """Rows per exact ``adult`` text, with a null bucket."""
    return value_counts(raw, "adult")


def catalogue_flag_violations(raw: DataFrame) -> DataFrame:
    """Rows whose ``adult`` text is null or not exactly ``True`` or ``False``."""
    return filter_outside_domain(raw, "adult", FLAG_TEXTS).select("id", "adult")


def catalogue_blank_titles(raw: DataFrame) -> DataFrame:
    """Rows with a null or empty title."""
    return filter_blank(raw, "title").select("id", "title")


def catalogue_schema_profile(clean: DataFrame) -> DataFrame:
    """Name, type and non-null count of each cleaned catalogue column."""
    return schema_profile(clean)


def catalogue_repeated_ids(clean: DataFrame) -> DataFrame:
    """Ids on more than one cleaned row, with their rows and distinct rows (nulls equal).

    Ids occurring more than once are found first (a shuffle of ids only); only
    their rows are then grouped on all columns, so the wide rows of the other
    ids never cross the network.
    """
    repeated = clean.groupBy("id").agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1).select("id")
    candidates = clean.join(repeated, "id", "left_semi")
    distinct = candidates.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct.groupBy("id")
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
    )


# --- SQL stating the expected results (DuckDB, over the tables as views of the same names) ---

# The cleaned catalogue's columns with their Spark SQL types.
CLEAN_TYPES = {
    "id": "bigint", "imdb_id": "string", "title": "string", "original_title": "string", "tagline": "string",
    "belongs_to_collection": "string", "budget": "bigint", "revenue": "double", "runtime": "double",
    "release_date": "date", "popularity": "double", "vote_average": "double", "vote_count": "bigint",
    "video": "boolean", "genres": "string", "original_language": "string", "overview": "string",
    "spoken_languages": "string", "production_companies": "string", "production_countries": "string",
    "homepage": "string", "poster_path": "string", "status": "string",
}

CLEAN_CATALOGUE_SQL = """
SELECT CAST(id AS BIGINT) AS id, imdb_id, title, original_title, tagline, belongs_to_collection,
       CAST(budget AS BIGINT) AS budget, TRY_CAST(revenue AS DOUBLE) AS revenue, TRY_CAST(runtime AS DOUBLE) AS runtime,
       CAST(release_date AS DATE) AS release_date, CAST(popularity AS DOUBLE) AS popularity,
       TRY_CAST(vote_average AS DOUBLE) AS vote_average, TRY_CAST(vote_count AS BIGINT) AS vote_count,
       coalesce(video = 'True', false) AS video, genres, original_language, overview, spoken_languages,
       production_companies, production_countries, homepage, poster_path, status
FROM movie_metadata WHERE adult = 'False'
"""

CATALOGUE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL)::BIGINT AS nulls,"""
    f" count(*)::BIGINT AS rows FROM movie_metadata"
    for c in [
        "id", "adult", "belongs_to_collection", "budget", "genres", "homepage", "imdb_id",
        "original_language", "original_title", "overview", "popularity", "poster_path",
        "production_companies", "production_countries", "release_date", "revenue", "runtime",
        "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
    ]
)

CATALOGUE_ADULT_COUNTS_SQL = "SELECT adult, count(*)::BIGINT AS rows FROM movie_metadata GROUP BY adult"

CATALOGUE_FLAG_VIOLATIONS_SQL = """
SELECT id, adult FROM movie_metadata WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

CATALOGUE_BLANK_TITLES_SQL = "SELECT id, title FROM movie_metadata WHERE title IS NULL OR title = ''"

CATALOGUE_SCHEMA_PROFILE_SQL = f"WITH c AS ({CLEAN_CATALOGUE_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type, count("{c}")::BIGINT AS non_null FROM c"""
    for c, t in CLEAN_TYPES.items()
)

CATALOGUE_REPEATED_IDS_SQL = f"""
WITH c AS ({CLEAN_CATALOGUE_SQL}), d AS (SELECT *, count(*) AS n FROM c GROUP BY ALL)
SELECT id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows FROM d GROUP BY id HAVING sum(n) > 1
"""
