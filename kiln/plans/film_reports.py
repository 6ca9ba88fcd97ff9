"""Reports over matched wiki and catalogue films: mismatches, outliers, fills and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.clean import filter_mismatch
from kiln.operators.profile import binned_pairs, constant_columns, null_profile, value_counts
from kiln.operators.quantiles import exact_quantiles
from kiln.session import staged

# Measures filled from the wiki where the catalogue holds 0: (measure, catalogue column, wiki column).
FILLED_MEASURES = [("runtime", "runtime", "running_time"), ("budget", "budget_kaggle", "budget_wiki"),
                   ("revenue", "revenue", "box_office")]
FILL_SOURCES = ["catalogue", "wiki", "none"]

# Upper bound of the box-office plot.
BOX_OFFICE_BOUND = 1_000_000_000


def films_title_mismatch(pairs: DataFrame) -> DataFrame:
    """Matched pairs whose wiki and catalogue titles differ exactly, a null counting as different."""
    return filter_mismatch(pairs, "title_wiki", "title_kaggle").select(
        "imdb_id", F.col("id").alias("kaggle_id"), "title_wiki", F.col("title_kaggle").alias("title_catalogue")
    )


def films_date_outliers(pairs: DataFrame, wrong_match) -> DataFrame:
    """Matched pairs removed as wrong matches by the release-date rule."""
    return pairs.filter(wrong_match).select(
        "imdb_id", F.col("id").alias("kaggle_id"), "release_date_wiki",
        F.col("release_date_kaggle").alias("release_date_catalogue"),
    )


def films_constant_columns(film_rows: DataFrame) -> DataFrame:
    """Film columns holding a single value in every row."""
    return constant_columns(film_rows)


def films_box_office_under_billion(pairs: DataFrame) -> DataFrame:
    """Matched pairs with a wiki box office below one billion, with the unfilled catalogue revenue."""
    bo = F.col("box_office")
    return pairs.filter(bo.isNotNull() & (bo < BOX_OFFICE_BOUND)).select("imdb_id", "box_office", "revenue")


def films_language_counts(pairs: DataFrame) -> DataFrame:
    """Kept pairs per wiki language list, whole lists compared in order, with a null bucket."""
    return value_counts(pairs, "language", name="films")


def films_fill_report(pairs: DataFrame) -> DataFrame:
    """Per filled measure, how many kept pairs took it from the catalogue, from the wiki, or have none."""
    aggs, entries = [], []
    for i, (measure, cat, wiki) in enumerate(FILLED_MEASURES):
        c, w = F.col(cat), F.col(wiki)
        conds = {
            "catalogue": c.isNotNull() & (c != 0),
            "wiki": (c == 0) & w.isNotNull(),
            "none": c.isNull() | ((c == 0) & w.isNull()),
        }
        for j, source in enumerate(FILL_SOURCES):
            aggs.append(F.count_if(conds[source]).alias(f"n{i}_{j}"))
            entries.append(F.struct(F.lit(measure).alias("measure"), F.lit(source).alias("source"),
                                    F.col(f"n{i}_{j}").alias("films")))
    return pairs.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def compare_sources_bins(pairs: DataFrame, bins: int = 10) -> DataFrame:
    """Per measure, a two-dimensional binned count of catalogue (x) against wiki (y) values.

    Runtime, budget and revenue count a null as 0; release dates are days since
    1970-01-01 and pairs missing either date are left out.
    """
    def zero(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    def days(c):
        return F.unix_date(F.col(c)).cast("double")

    measures = [
        ("runtime", zero("runtime"), zero("running_time")),
        ("budget", zero("budget_kaggle"), zero("budget_wiki")),
        ("revenue", zero("revenue"), zero("box_office")),
        ("release_date", days("release_date_kaggle"), days("release_date_wiki")),
    ]
    long = pairs.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), x.alias("x"), y.alias("y")) for m, x, y in measures])).alias("p")
    ).select("p.*")
    return binned_pairs(long, "measure", "x", "y", bins)


BOX_MEASURES = [*FILLED_MEASURES, ("release_date", "release_date_kaggle", "release_date_wiki")]
# Values further from the middle half than this many times its width are outliers.
WHISKER = 1.5


def source_box_plots(pairs: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outliers of each measure in both sources, over every matched pair.

    Nulls and zeros mean unknown and are left out, but a release date, in days since 1970-01-01, may be 0.
    """
    def value(measure, name):
        if measure == "release_date":
            return F.unix_date(name).cast("double")
        return F.nullif(F.col(name).cast("double"), F.lit(0.0))

    groups = {f"{m} {source}": (m, source, value(m, name)) for m, *names in BOX_MEASURES for source, name in zip(("catalogue", "wiki"), names)}
    cells = F.array(*[F.struct(F.lit(g).alias("grp"), v.alias("value")) for g, (_, _, v) in groups.items()])
    values = staged(pairs.select(F.explode(cells).alias("cell")).select("cell.*").filter(F.abs("value") < float("inf")), "measure-values")
    quartiles = exact_quantiles(values, "value", [0.25, 0.5, 0.75], "grp")
    rows = [(g, m, s, *((quartiles[g][0], *quartiles[g][1]) if g in quartiles else (0, None, None, None))) for g, (m, s, _) in groups.items()]
    boxes = values.sparkSession.createDataFrame(rows, "grp string, measure string, source string, n long, q25 double, q50 double, q75 double")
    reach = (F.col("q75") - F.col("q25")) * WHISKER
    inside = F.col("value").between(F.col("q25") - reach, F.col("q75") + reach)
    ends = values.join(F.broadcast(boxes), "grp").groupBy("grp").agg(
        F.min(F.when(inside, F.col("value"))).alias("low"), F.max(F.when(inside, F.col("value"))).alias("high"), F.count_if(~inside).alias("outliers"))
    return boxes.join(ends, "grp", "left").select(
        "measure", "source", "n", "low", "q25", "q50", "q75", "high", F.coalesce("outliers", F.lit(0).cast("long")).alias("outliers"))


def wiki_unmatched_films(wiki: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Wiki films whose title id is null or has no cleaned catalogue row."""
    ids = catalogue.select("imdb_id").filter(F.col("imdb_id").isNotNull()).distinct()
    return wiki.join(ids, "imdb_id", "left_anti").select("seq", "imdb_id", "title")


def films_by_decade(movies: DataFrame, rating_columns: list[str], rating_values: list[float]) -> DataFrame:
    """Per release decade of the films with rating counts: films, rated films, ratings and mean rating.

    The mean is weighted by the per-value counts, so it equals the mean over
    every rating of the decade's films. Films without a release date form the
    null decade.
    """
    total = sum((F.col(c) for c in rating_columns), F.lit(0))
    weighted = sum((F.col(c) * F.lit(v) for c, v in zip(rating_columns, rating_values)), F.lit(0.0))
    decade = (F.floor(F.year("release_date") / 10) * 10).cast("int")
    return movies.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if(total > 0).alias("rated_films"),
        F.sum(total).cast("bigint").alias("ratings"),
        (F.sum(weighted) / F.sum(total)).alias("mean_rating"),
    )


def films_null_profile(film_rows: DataFrame) -> DataFrame:
    """Missing values per column of the films table, to watch what each source leaves empty."""
    return null_profile(film_rows)


def top_rated_films(movies: DataFrame, rating_columns: list[str], rating_values: list[float],
                    min_ratings: int = 50, n: int = 100) -> DataFrame:
    """The ``n`` films with the highest mean rating among those with at least ``min_ratings`` ratings.

    The mean comes from the per-value counts of the films table; ties go to the
    film with more ratings, then the smaller catalogue id. An ordered limit, so
    only a top-k is kept per partition.
    """
    total = sum((F.col(c) for c in rating_columns), F.lit(0))
    weighted = sum((F.col(c) * F.lit(v) for c, v in zip(rating_columns, rating_values)), F.lit(0.0))
    scored = movies.select("imdb_id", "kaggle_id", "title", total.alias("ratings"), (weighted / total).alias("mean_rating"))
    order = [F.col("mean_rating").desc(), F.col("ratings").desc(), F.col("kaggle_id").asc(), F.col("imdb_id").asc()]
    top = scored.filter(F.col("ratings") >= min_ratings).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *scored.columns)
