"""Exact quantiles of any number of distinct values, by narrowing down the value at each rank in rounds of counts."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024


def values_at_ranks(values: DataFrame, ranks: dict[str, set[int]], spans: dict[str, tuple[float, float]], bins: int = BINS) -> dict[tuple[str, int], float]:
    """The value at each 0-based rank of each group in a table ``grp, value`` of finite numbers.

    ``spans`` has each group's extremes. Each round cuts the span that holds a rank into bins and counts them in one partial
    aggregate; the bin with the rank, narrowed to the extremes of its values, is the next span. A round
    sends at most ``bins`` rows per rank to the driver, whatever the number of values.
    """
    found: dict[tuple[str, int], float] = {}
    # The span that each rank is in, and how many values come before it.
    todo = {(g, r): (*spans[g], 0) for g, wanted in ranks.items() for r in wanted}
    while todo:
        for key in [k for k, (low, high, _) in todo.items() if low == high]:
            found[key] = todo.pop(key)[0]
        open_spans = sorted({(g, low, high) for (g, _), (low, high, _) in todo.items()})
        if not open_spans:
            break
        # Halves keep the width of the widest span finite.
        rows = [(g, low, high, max((high / 2 - low / 2) / bins, 5e-324)) for g, low, high in open_spans]
        table = values.sparkSession.createDataFrame(rows, "span_grp string, low double, high double, width double")
        inside = (F.col("grp") == F.col("span_grp")) & F.col("value").between(F.col("low"), F.col("high"))
        place = F.when(F.col("value") == F.col("high"), bins).otherwise(F.floor((F.col("value") / 2 - F.col("low") / 2) / F.col("width")))
        counted = values.join(F.broadcast(table), inside).groupBy("grp", "low", place.alias("bin")).agg(
            F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most")).collect()
        by_span: dict[tuple[str, float], list] = {}
        for row in sorted(counted, key=lambda r: r["least"]):
            by_span.setdefault((row["grp"], row["low"]), []).append(row)
        for (g, rank), (low, _, before) in list(todo.items()):
            for row in by_span[g, low]:
                if rank < before + row["n"]:
                    todo[g, rank] = (row["least"], row["most"], before)
                    break
                before += row["n"]
    return found


def exact_quantiles(df: DataFrame, value: str, probabilities: Sequence[float], group: str | None = None, bins: int = BINS) -> dict[str, tuple[int, list[float]]]:
    """Number of values and interpolated quantiles of each group, for a table with few groups.

    The p-quantile is the value at the 0-based position ``p * (n - 1)`` of the sorted values, between neighbours in
    proportion. Nulls, NaN and infinite values are left out; a group without any other value is missing. Without ``group``, all
    rows are one group with an empty name. The table is read once per round, so write it first if it is costly.
    """
    grp = F.lit("") if group is None else F.col(group).cast("string")
    number = F.col(value).cast("double")
    values = df.select(grp.alias("grp"), number.alias("value")).filter(F.abs("value") < float("inf")).filter("grp is not null")
    totals = values.groupBy("grp").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
    at = {r["grp"]: [p * (r["n"] - 1) for p in probabilities] for r in totals}
    ranks = {g: {edge(p) for p in places for edge in (floor, ceil)} for g, places in at.items()}
    found = values_at_ranks(values, ranks, {r["grp"]: (r["low"], r["high"]) for r in totals}, bins)

    def between(g: str, place: float) -> float:
        low, high, part = found[g, floor(place)], found[g, ceil(place)], place - floor(place)
        return low if low == high else low * (1 - part) + high * part

    return {r["grp"]: (r["n"], [between(r["grp"], p) for p in at[r["grp"]]]) for r in totals}
