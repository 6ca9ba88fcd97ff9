"""Profiling operators. Each returns a small DataFrame describing a table or column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from kiln.operators.quantiles import exact_quantiles


def value_counts(df: DataFrame, column: str, dropna: bool = False, name: str = "rows") -> DataFrame:
    """Frequency of each distinct value, with a null bucket unless ``dropna``; lists count as whole values."""
    src = df.filter(F.col(column).isNotNull()) if dropna else df
    return src.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def ranked(df: DataFrame, count: str, column: str) -> DataFrame:
    """A frequency table in display order: most frequent first, then by value."""
    return df.orderBy(F.col(count).desc(), F.col(column).asc_nulls_last())


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: ``nulls`` (empty strings are not null) and ``rows``, from a single aggregate."""
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(df.columns)])
    )
    return wide.select(stacked.alias("p"), F.col("__rows").alias("rows")).select(
        "p.column_name", "p.nulls", "rows"
    )


def _comparable(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = F.col(f"`{column}`")
    if isinstance(dtype, MapType) or (
        isinstance(dtype, (ArrayType, StructType)) and "map" in dtype.simpleString()
    ):
        return F.to_json(c)
    return c


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding one value in every row: all null, or none null and all equal. Empty input gives none."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        v = _comparable(df, c)
        aggs += [F.count(v).alias(f"c{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = F.col("__rows")
    flags = [
        F.struct(
            F.lit(c).alias("column_name"),
            ((rows > 0) & ((F.col(f"c{i}") == 0) | ((F.col(f"c{i}") == rows) & (F.col(f"lo{i}") == F.col(f"hi{i}"))))).alias("constant"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.explode(F.array(*flags)).alias("f")).filter("f.constant").select("f.column_name")


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: name, Spark SQL type name and non-null count, in column order."""
    wide = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("s")).select("s.*")


def frequencies(df: DataFrame, column: str) -> DataFrame:
    """Non-null values with their counts: a distributed pre-aggregation of one column."""
    return df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("freq")
    )


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of one column.

    Count, mean and deviation are one partial aggregate. The exact quartiles are found at once,
    in a few rounds of counts, so that no task holds all distinct values.
    """
    v = F.col(column).cast("double")
    stats = df.agg(
        F.count(v).cast("bigint").alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    _, quartiles = exact_quantiles(df, column, [0.25, 0.5, 0.75]).get("", (0, [None] * 3))
    return stats.select(
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        *[F.lit(q).cast("double").alias(name) for q, name in zip(quartiles, ["q25", "q50", "q75"])],
        "max",
    )


def bin_of(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Equal-width bin 1..``bins`` of ``x``: bin b covers [lo+(b-1)w, lo+bw), the last also its upper edge."""
    guess = F.least(F.greatest(F.floor((x - lo) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    low = lo + (guess - 1) * width
    high = lo + guess * width
    return (
        F.when((guess > 1) & (x < low), guess - 1)
        .when((guess < bins) & (x >= high), guess + 1)
        .otherwise(guess)
    )


def _edges(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def histogram(df: DataFrame, column: str, bins: int = 10, name: str = "ratings") -> DataFrame:
    """Equal-width histogram from minimum to maximum, every bin present, empty ones with 0.

    If minimum equals maximum the range is widened by 0.5 each way. The extremes
    come from one scalar subquery, computed once; values are then binned and counted in
    a partial aggregate, so only one row per bin reaches the final step. With
    no non-null value there are no rows.
    """
    values = df.select(F.col(column).cast("double").alias("value")).filter(F.col("value").isNotNull())
    extremes = values.select(F.struct(F.min("value").alias("lo"), F.max("value").alias("hi"))).scalar()
    lo, hi = _edges(extremes["lo"], extremes["hi"])
    width = (hi - lo) / bins
    counted = values.groupBy(bin_of(F.col("value"), lo, width, bins).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    per_bin = counted.agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("m")).filter(F.size("m") > 0)
    return per_bin.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "m").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_low"),
        (lo + F.col("bin") * width).alias("bin_high"),
        F.coalesce(F.col("m")[F.col("bin")], F.lit(0)).cast("bigint").alias(name),
    )


def binned_pairs(df: DataFrame, group: str, x: str, y: str, bins: int = 10) -> DataFrame:
    """Two-dimensional equal-width binned counts per group, bins ranging over each group's own extremes.

    Rows with a null x or y are left out. Only non-empty cells appear.
    """
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    cells = pairs.groupBy(group, x, y).agg(F.count(F.lit(1)).alias("n"))
    bounds = cells.groupBy(group).agg(
        F.min(x).alias("xlo"), F.max(x).alias("xhi"), F.min(y).alias("ylo"), F.max(y).alias("yhi")
    )
    # One row per group, so the broadcast side is bounded by the number of groups.
    joined = cells.join(F.broadcast(bounds), group)
    xlo, xhi = _edges(F.col("xlo"), F.col("xhi"))
    ylo, yhi = _edges(F.col("ylo"), F.col("yhi"))
    return (
        joined.select(
            group,
            bin_of(F.col(x), xlo, (xhi - xlo) / bins, bins).alias("x_bin"),
            bin_of(F.col(y), ylo, (yhi - ylo) / bins, bins).alias("y_bin"),
            "n",
        )
        .groupBy(group, "x_bin", "y_bin")
        .agg(F.sum("n").cast("bigint").alias("pairs"))
    )


def pattern_coverage(df: DataFrame, texts: Mapping[str, Column], forms: Mapping[str, Sequence[tuple[str, Column]]]) -> DataFrame:
    """Per field and form: texts present and texts the form matches, in one aggregate.

    ``texts`` maps a field to its prepared text; ``forms`` maps a field to
    ``(form name, match flag)`` pairs evaluated on that text.
    """
    aggs, entries = [], []
    for fi, (field, text) in enumerate(texts.items()):
        aggs.append(F.count(text).alias(f"t{fi}"))
        for gi, (form, flag) in enumerate(forms[field]):
            aggs.append(F.count_if(text.isNotNull() & flag).alias(f"m{fi}_{gi}"))
            entries.append(
                F.struct(
                    F.lit(field).alias("field"), F.lit(form).alias("form"),
                    F.col(f"t{fi}").alias("texts"), F.col(f"m{fi}_{gi}").alias("matches"),
                )
            )
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")
