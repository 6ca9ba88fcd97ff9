"""Reconciling sources: suffixed joins and per-key value counts attached to a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_suffixed(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str] = ("_left", "_right"),
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on one key; only names present on both sides get a suffix.

    Null keys never match unless ``null_safe``. Repeated keys on either side
    multiply rows, as an equi-join does.
    """
    common = (set(left.columns) & set(right.columns)) - {on}
    l = left.select(*[F.col(c).alias(c + suffixes[0] if c in common else c) for c in left.columns])
    r = right.select(*[F.col(c).alias(c + suffixes[1] if c in common else c) for c in right.columns])
    r = r.withColumnRenamed(on, "_right_key")
    cond = l[on].eqNullSafe(r["_right_key"]) if null_safe else l[on] == r["_right_key"]
    return l.join(r, cond, how).drop("_right_key")


def value_label(value: float) -> str:
    """Column label for a value, with an underscore for the point: 0.5 gives ``0_5``."""
    return f"{value:.1f}".replace(".", "_").replace("-", "minus_")


def count_values(
    df: DataFrame,
    key: str,
    value: str,
    values: Sequence[float],
    prefix: str = "rating_",
    zero_as_null: bool = False,
) -> DataFrame:
    """One row per key with a count column per listed value, in one aggregation.

    Each count is a ``count_if`` in a single hash aggregate, so map-side
    partial aggregation bounds the shuffle by keys per partition even when one
    key holds a large share of the rows. Rows with a null value count nowhere.
    Values outside the list are ignored. With ``zero_as_null`` an absent value
    gives null instead of 0 and keys with none of the values are dropped.
    """
    v = F.col(value)
    counts = [F.count_if(v == F.lit(x)).alias(prefix + value_label(x)) for x in values]
    grouped = df.filter(v.isNotNull()).groupBy(key).agg(*counts)
    if not zero_as_null:
        return grouped
    names = [prefix + value_label(x) for x in values]
    any_value = F.greatest(*[F.col(c) for c in names]) > 0
    return grouped.filter(any_value).select(key, *[F.nullif(F.col(c), F.lit(0)).alias(c) for c in names])


def attach_counts(
    df: DataFrame, counts: DataFrame, left_key: str, right_key: str, columns: Sequence[str]
) -> DataFrame:
    """Left-join per-key counts onto a table; keys without counts get 0, extra keys add no row."""
    right = counts.withColumnRenamed(right_key, "_count_key")
    joined = df.join(right, df[left_key] == right["_count_key"], "left").drop("_count_key")
    return joined.select(
        *[F.col(c) for c in df.columns], *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns]
    )
