"""Operators on sparse records held as ``attrs`` / ``kinds`` maps (see ``kiln.sources.records``)."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.text import ARRAY, NULL, STRING


def has_key(key: str, attrs: str = "attrs") -> Column:
    """Whether the record holds the key, whatever its value (JSON null counts as present)."""
    return F.map_contains_key(F.col(attrs), F.lit(key))


def has_any_key(keys: Sequence[str], attrs: str = "attrs") -> Column:
    """Whether the record holds at least one of the keys."""
    return F.arrays_overlap(F.map_keys(attrs), F.array(*[F.lit(k) for k in keys]))


def filter_key_presence(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
    attrs: str = "attrs",
) -> DataFrame:
    """Keep records holding at least one ``any_of`` key, every ``all_of`` key and no ``none_of`` key.

    Only presence counts, and keys match exactly (case-sensitive).
    """
    cond = F.lit(True)
    if any_of:
        anyc = F.lit(False)
        for k in any_of:
            anyc = anyc | has_key(k, attrs)
        cond = cond & anyc
    for k in all_of:
        cond = cond & has_key(k, attrs)
    for k in none_of:
        cond = cond & ~has_key(k, attrs)
    return df.filter(cond)


def fold_keys(df: DataFrame, keys: Sequence[str], into: str, attrs: str = "attrs") -> DataFrame:
    """Collect the listed keys of each record into one map column; null, never empty, when none is present."""
    wanted = F.array(*[F.lit(k) for k in keys])
    folded = F.map_filter(F.col(attrs), lambda k, _v: F.array_contains(wanted, k))
    return df.withColumn(into, F.when(F.size(folded) > 0, folded))


def first_present_key(keys: Sequence[str], attrs: str = "attrs") -> Column:
    """The first of ``keys`` that the record holds, or null."""
    return F.coalesce(*[F.when(has_key(k, attrs), F.lit(k)) for k in keys], F.lit(None).cast("string"))


def merge_alias_keys(
    df: DataFrame,
    rules: Mapping[str, Sequence[str]],
    attrs: str = "attrs",
    kinds: str | None = "kinds",
) -> DataFrame:
    """Resolve synonym keys onto standard fields.

    ``rules`` maps each output field to its source keys, strongest first. The
    field takes the value of the first key present (a present JSON null wins and
    gives null); with ``kinds`` a ``<field>_kind`` column gives that value's kind.
    """
    out = df
    for field, keys in rules.items():
        key = first_present_key(keys, attrs)
        out = out.withColumn(field, F.col(attrs)[key])
        if kinds is not None:
            out = out.withColumn(f"{field}_kind", F.col(kinds)[key])
    return out


def value_of(key: str, attrs: str = "attrs") -> Column:
    """The record's value text for one key."""
    return F.col(attrs)[F.lit(key)]


def kind_of(key: str, kinds: str = "kinds") -> Column:
    """The record's value kind for one key (null when the key is absent)."""
    return F.col(kinds)[F.lit(key)]


def record_keys(df: DataFrame, attrs: str = "attrs") -> list[str]:
    """The distinct keys over all records, sorted; a schema-sized result that reaches the driver."""
    rows = df.select(F.explode(F.map_keys(attrs)).alias("key")).distinct().orderBy("key").collect()
    return [r["key"] for r in rows]


def column_names_for(keys: Sequence[str]) -> dict[str, str]:
    """Snake-case column names for raw keys, unique even when compared ignoring case."""
    names: dict[str, str] = {}
    taken: set[str] = set()
    for key in keys:
        base = re.sub(r"[^0-9a-z]+", "_", key.lower()).strip("_") or "key"
        name, n = base, 2
        while name in taken:
            name, n = f"{base}_{n}", n + 1
        taken.add(name)
        names[key] = name
    return names


def widen_records(df: DataFrame, keep: Sequence[str] = ("seq",), attrs: str = "attrs",
                  keys: Sequence[str] | None = None) -> DataFrame:
    """One column per distinct key holding the value text; absent keys give null.

    Keys are discovered with one distributed ``distinct`` unless given, and
    become snake-case names that stay unique ignoring case.
    """
    found = list(keys) if keys is not None else record_keys(df, attrs)
    names = column_names_for(found)
    return df.select(*keep, *[F.col(attrs)[F.lit(k)].alias(names[k]) for k in found])


def record_entries(df: DataFrame, keep: Sequence[str] = ("seq",), attrs: str = "attrs",
                   kinds: str = "kinds") -> DataFrame:
    """One row per record and key: ``key``, ``value`` and ``kind``."""
    cells = F.map_zip_with(
        F.col(attrs), F.col(kinds), lambda _k, v, t: F.struct(v.alias("value"), t.alias("kind"))
    )
    return df.select(*keep, F.explode(cells).alias("key", "cell")).select(
        *keep, "key", F.col("cell.value").alias("value"), F.col("cell.kind").alias("kind")
    )


def key_inventory(df: DataFrame) -> DataFrame:
    """Per distinct key: records holding it, non-null ones, and how many are strings, lists or other values."""
    entries = record_entries(df, keep=())
    kind = F.col("kind")
    return entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(kind != NULL).alias("non_null"),
        F.count_if(kind == STRING).alias("string_values"),
        F.count_if(kind == ARRAY).alias("list_values"),
        F.count_if(~kind.isin(NULL, STRING, ARRAY)).alias("other_values"),
    )


def non_string_cells(df: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Per record and key, the values that are neither text nor null, with their kind and JSON text."""
    entries = record_entries(df, keep=keep)
    return entries.filter(~F.col("kind").isin(STRING, NULL)).select(
        *keep, "key", F.col("kind").alias("value_type"), "value"
    )
