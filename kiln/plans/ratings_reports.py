"""Reports over the ratings table: counts, distributions, per-film and per-user summaries.

Every grouped report is a hash aggregate with map-side partial aggregation, so a
film or user holding a large share of all ratings is reduced to one row per
input partition before the shuffle. Distinct counts are planned by Spark as a
first aggregation on (group, distinct column), which spreads a hot group over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.casts import epoch_to_timestamp
from kiln.plans.arrival import newest_before
from kiln.operators.profile import describe_numeric, histogram
from kiln.operators.reconcile import count_values
from kiln.plans.films import RATING_VALUES

# 2^12 registers estimate distinct raters within about 2%; small films take far less room.
RATERS_SKETCH_BITS = 12
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _rated(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("rating").isNotNull())


def rating_value_counts(ratings: DataFrame) -> DataFrame:
    """Rows per (film, rating value) among rows with film, user and rating all present."""
    valid = ratings.filter(F.col("movieId").isNotNull() & F.col("userId").isNotNull() & F.col("rating").isNotNull())
    return valid.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("ratings"))


def rating_count_pivot(ratings: DataFrame) -> DataFrame:
    """One row per film with a count column per rating value, null where the film has none of it."""
    valid = ratings.filter(F.col("movieId").isNotNull() & F.col("userId").isNotNull())
    return count_values(valid, "movieId", "rating", RATING_VALUES, zero_as_null=True)


def ratings_describe(ratings: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of all ratings."""
    return describe_numeric(ratings, "rating")


def ratings_histogram(ratings: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of rating values from minimum to maximum."""
    return histogram(ratings, "rating", bins)


def most_rated_films(ratings: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` films with the most ratings, ties by smaller id, ranked 1, 2, ... (a top-k)."""
    counts = _rated(ratings).groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"))
    top = counts.orderBy(F.col("ratings").desc(), F.col("movieId").asc()).limit(n)
    order = Window.orderBy(F.col("ratings").desc(), F.col("movieId").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "movieId", "ratings")


def film_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per film: ratings, mean, distinct raters and first and last rating time."""
    return _rated(ratings).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("userId").alias("raters"),
        epoch_to_timestamp(F.min("timestamp")).alias("first_rated_at"),
        epoch_to_timestamp(F.max("timestamp")).alias("last_rated_at"),
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per rater: rows, mean rating, distinct films and first and last rating time."""
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("movieId").alias("films"),
        epoch_to_timestamp(F.min("timestamp")).alias("first_rated_at"),
        epoch_to_timestamp(F.max("timestamp")).alias("last_rated_at"),
    )


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month: rows, mean rating and distinct users."""
    month = F.trunc(F.to_date(epoch_to_timestamp(F.col("timestamp"))), "month")
    return ratings.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("userId").alias("users"),
    )


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows occurring more than once with identical values, nulls equal, with their copies."""
    keys = ["userId", "movieId", "rating", "timestamp"]
    return ratings.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def orphan_ratings(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per film id with no catalogue row: its rating rows, repeats and null ratings included.

    Ratings and catalogue rows are counted together by film id, so a task holds one table of ids and nothing is sorted or joined.
    """
    rated = ratings.select("movieId", F.lit(1).alias("rating_row"), F.lit(False).alias("known"))
    listed = catalogue.select("id", F.lit(0), F.col("id").isNotNull())  # a null id is no film's
    found = rated.union(listed).groupBy("movieId").agg(F.sum("rating_row").alias("ratings"), F.max("known").alias("known"))
    return found.filter("ratings > 0 and not known").select("movieId", "ratings")


def unrated_films(film_rows: DataFrame, ratings: DataFrame) -> DataFrame:
    """Film rows whose catalogue id received no non-null rating; repeated rows stay."""
    rated = _rated(ratings).select("movieId").distinct()
    return film_rows.join(rated, film_rows["kaggle_id"] == rated["movieId"], "left_anti").select(
        "imdb_id", "kaggle_id", "title"
    )


def approx_raters_per_film(ratings: DataFrame, sketch_bits: int = RATERS_SKETCH_BITS) -> DataFrame:
    """Estimated distinct raters per film from a HyperLogLog sketch that starts small, bounded by 1 and the film's rows."""
    return _rated(ratings).groupBy("movieId").agg(
        F.greatest(
            F.lit(1), F.least(F.hll_sketch_estimate(F.hll_sketch_agg("userId", F.lit(sketch_bits))), F.count(F.lit(1)))
        ).cast("bigint").alias("raters_estimate")
    )


def approx_rating_quartiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated quartiles per film from a mergeable quantile sketch; each is a value the film received."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return _rated(ratings).groupBy("movieId").agg(q.alias("q")).select(
        "movieId", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


LATE_SCHEMA = (
    "userId bigint, movieId bigint, rating double, timestamp bigint, file string, row bigint, "
    "max_seen_timestamp bigint, late_by_seconds bigint"
)


def late_ratings(ratings: DataFrame, lateness_seconds: int = 86400) -> DataFrame:
    """Ratings whose timestamp is more than ``lateness_seconds`` older than the newest one received before them.

    Arrival order is file order: file path, then row position in the file, so
    ``ratings`` must come straight from the file scan. The newest timestamp seen
    so far is a running maximum computed in two passes over the scan without a
    shuffle (see :mod:`kiln.plans.arrival`).
    """
    arrived = ratings.select(
        "userId", "movieId", "rating", "timestamp",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
    )

    def emit(batch, newest):
        late_by = newest - batch["timestamp"].to_numpy(dtype="float64")
        keep = late_by > lateness_seconds
        out = batch.loc[keep, ["userId", "movieId", "rating", "timestamp", "file_id", "row"]].copy()
        out["max_seen_timestamp"] = newest[keep].astype("int64")
        out["late_by_seconds"] = late_by[keep].astype("int64")
        return out[["userId", "movieId", "rating", "timestamp", "file_id", "row", "max_seen_timestamp", "late_by_seconds"]]

    return newest_before(arrived, LATE_SCHEMA, emit)


# --- SQL stating the expected results (DuckDB, over the tables as views of the same names) ---

_RATED_AT = """TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp")"""

RATING_VALUE_COUNTS_SQL = """
SELECT movieId, rating, count(*)::BIGINT AS ratings
FROM movie_ratings
WHERE movieId IS NOT NULL AND userId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId, rating
"""

RATING_COUNT_PIVOT_SQL = (
    "SELECT movieId, "
    + ", ".join(
        f"nullif(count_if(rating = {v}), 0)::BIGINT AS rating_{str(v).replace('.', '_')}" for v in RATING_VALUES
    )
    + " FROM movie_ratings WHERE movieId IS NOT NULL AND userId IS NOT NULL AND rating IS NOT NULL"
    + " GROUP BY movieId HAVING count_if(rating IN ("
    + ", ".join(str(v) for v in RATING_VALUES)
    + ")) > 0"
)

RATINGS_DESCRIBE_SQL = """
SELECT count(rating)::BIGINT AS n, avg(rating) AS mean, stddev_samp(rating) AS stddev, min(rating) AS min,
       quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS q50, quantile_cont(rating, 0.75) AS q75,
       max(rating) AS max
FROM movie_ratings
"""

RATINGS_HISTOGRAM_SQL = """
WITH r AS (SELECT rating AS v FROM movie_ratings WHERE rating IS NOT NULL),
     e AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                  CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
           FROM r HAVING count(*) > 0),
     w AS (SELECT lo, hi, (hi - lo) / 10 AS w FROM e),
     b AS (SELECT unnest(range(1, 11)) AS bin)
SELECT bin::INT AS bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high,
       (SELECT count(*) FROM r
        WHERE (v >= lo + (bin - 1) * w AND v < lo + bin * w) OR (bin = 10 AND v >= lo + 9 * w))::BIGINT AS ratings
FROM b, w
"""

MOST_RATED_FILMS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, movieId))::INT AS rank, movieId, count(*)::BIGINT AS ratings
FROM movie_ratings WHERE rating IS NOT NULL
GROUP BY movieId ORDER BY rank LIMIT 100
"""

FILM_RATING_SUMMARY_SQL = f"""
SELECT movieId, count(*)::BIGINT AS ratings, avg(rating) AS mean_rating, count(DISTINCT userId)::BIGINT AS raters,
       min({_RATED_AT}) AS first_rated_at, max({_RATED_AT}) AS last_rated_at
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movieId
"""

USER_ACTIVITY_SQL = f"""
SELECT userId, count(*)::BIGINT AS rows, avg(rating) AS mean_rating, count(DISTINCT movieId)::BIGINT AS films,
       min({_RATED_AT}) AS first_rated_at, max({_RATED_AT}) AS last_rated_at
FROM movie_ratings GROUP BY userId
"""

RATINGS_BY_MONTH_SQL = f"""
SELECT date_trunc('month', {_RATED_AT})::DATE AS month, count(*)::BIGINT AS rows, avg(rating) AS mean_rating,
       count(DISTINCT userId)::BIGINT AS users
FROM movie_ratings GROUP BY 1
"""

DUPLICATE_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp", count(*)::BIGINT AS copies
FROM movie_ratings GROUP BY userId, movieId, rating, "timestamp" HAVING count(*) > 1
"""

RATINGS_TABLE_SQL = f"""
SELECT userId, movieId, rating, "timestamp", {_RATED_AT} AS rated_at FROM movie_ratings
"""

DAILY_RATING_COUNTS_SQL = f"""
SELECT ({_RATED_AT})::DATE AS day, count(*)::BIGINT AS rows FROM movie_ratings GROUP BY 1
"""

ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*)::BIGINT AS ratings FROM movie_ratings r
WHERE NOT EXISTS (SELECT 1 FROM movie_metadata c WHERE c.adult = 'False' AND CAST(c.id AS BIGINT) = r.movieId)
GROUP BY movieId
"""

RATINGS_QUARANTINE_SQL = """
SELECT userId, movieId, rating, "timestamp",
       CASE WHEN userId IS NULL THEN 'null_user' WHEN movieId IS NULL THEN 'null_movie'
            WHEN "timestamp" IS NULL THEN 'null_timestamp' WHEN rating IS NULL THEN 'null_rating'
            ELSE 'bad_rating' END AS reason
FROM movie_ratings
WHERE userId IS NULL OR movieId IS NULL OR "timestamp" IS NULL OR rating IS NULL
   OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""
