"""Cleaning operators: keyed dedup, sparse-column pruning, row selection and fallback fills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_keep_first(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Keep the row with the smallest ``order`` per key; null keys form one group.

    Written as a grouped ``min_by`` so that map-side partial aggregation
    shrinks a hot key to one row per input partition before the shuffle.
    ``order`` should be unique, as a record position is.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col(order)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def first_order_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The smallest ``order`` per key, null keys forming one group."""
    return df.groupBy(key).agg(F.min(order).alias(order))


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, int]:
    """Null count per column and the row count (``"*"``) in one aggregate; a schema-sized result."""
    cols = list(columns) if columns is not None else df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("*"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols]
    ).first()
    return {k: int(row[k]) for k in ["*", *cols]}


def prune_sparse_columns(
    df: DataFrame, threshold: float = 0.9, protected: Sequence[str] = ()
) -> DataFrame:
    """Drop columns whose null count is not below ``threshold`` times the row count; keep ``protected`` ones."""
    counts = missing_counts(df)
    n = counts["*"]
    keep = [c for c in df.columns if c in protected or counts[c] < threshold * n]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def head_rows(df: DataFrame, n: int = 5, order: str = "seq") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` (a top-k, not a full sort)."""
    return df.orderBy(F.col(order).asc()).limit(n)


def tail_rows(df: DataFrame, n: int = 5, order: str = "seq") -> DataFrame:
    """The ``n`` rows with the largest ``order``, in ascending order."""
    return df.orderBy(F.col(order).desc()).limit(n).orderBy(order)


def slice_rows(df: DataFrame, start: int = 10, stop: int = 20, order: str = "seq") -> DataFrame:
    """Rows at 0-based positions ``start`` to ``stop - 1`` of the ``order``."""
    if start < 0 or stop < start:
        raise ValueError("need 0 <= start <= stop")
    return df.orderBy(F.col(order).asc()).offset(start).limit(stop - start)


def sample_rows(df: DataFrame, n: int = 100, seed: int = 0, key: str = "seq") -> DataFrame:
    """Exactly ``n`` distinct rows (all if fewer), the same for the same seed and data.

    Rows are ranked by a seeded hash of their unique ``key`` and the first ``n``
    taken, which is uniform without replacement and needs only a top-k.
    """
    rank = F.xxhash64(F.col(key), F.lit(seed))
    return df.withColumn("_rank", rank).orderBy("_rank", key).limit(n).drop("_rank")


def not_true(cond: Column) -> Column:
    """True where ``cond`` is false or null: the complement a pandas mask would give."""
    return ~F.coalesce(cond, F.lit(False))


def drop_rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` holds; rows where it is null stay."""
    return df.filter(not_true(cond))


def filter_outside_domain(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose value is not one of ``values``, nulls included."""
    return df.filter(not_true(F.col(column).isin(list(values))))


def filter_mismatch(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where two columns differ, a null on either side counting as different."""
    return df.filter(not_true(F.col(a) == F.col(b)))


def filter_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose text is null or empty (spaces are not blank)."""
    return df.filter(F.coalesce(F.col(column), F.lit("")) == "")


def filter_equals(df: DataFrame, column: str, value: str, drop: bool = True) -> DataFrame:
    """Keep rows whose text equals ``value`` exactly, then optionally drop the column."""
    kept = df.filter(F.col(column) == F.lit(value))
    return kept.drop(column) if drop else kept


def fill_from_fallback(primary: Column, fallback: Column) -> Column:
    """The primary value, or the fallback where the primary is exactly 0; a null primary stays null."""
    return F.when(primary == 0, fallback).otherwise(primary)
