"""Mix sources by temperature: raise token shares to an exponent, then draw documents by the new weights.

An exponent of 1 keeps the natural shares, 0 gives every source the same weight. The exponent is found
by bisection, so that the mix meets a target entropy, or so that no source repeats more often than a limit.
Each source is then read in epochs. An epoch runs through fixed blocks of the source in a permuted order
and stops when the source's token budget is used up, so only the last epoch of a source is a part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.shared import free_name, settled
from kiln.sources.tables import read_table

BLOCKS = 1024
BISECTIONS = 60


def _powers(shares: Column, exponent: Column) -> Column:
    return F.transform(shares, lambda p: F.pow(p, exponent))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _entropy(shares: Column, exponent: Column) -> Column:
    """Entropy in bits of the weights that an exponent gives."""
    powers = _powers(shares, exponent)
    return F.log2(_total(powers)) - _total(F.transform(powers, lambda q: q * F.log2(q))) / _total(powers)


def _most_repeats(shares: Column, exponent: Column) -> Column:
    """How often the most repeated source is read while the least repeated one is read once."""
    ratios = F.transform(shares, lambda p: F.pow(p, exponent - 1))
    return F.array_max(ratios) / F.array_min(ratios)


def source_weights(
    tokens_by_source: DataFrame, max_repeats: float | None = 2.0, target_entropy: float | None = None,
    budget: float | None = None,
) -> DataFrame:
    """Weights of a table ``source, tokens``: adds ``exponent``, ``weight`` and ``repeats``.

    The smallest exponent between 0 and 1 is taken at which no source repeats more than ``max_repeats`` times
    as often as the least repeated one; with ``target_entropy`` (bits), the exponent whose weights have that entropy,
    or the nearest possible. Without ``budget`` (tokens), the total is the least one that reads every source
    at least once, so no document is lost; with it, sources above their weight are read in part.
    """
    if target_entropy is None and max_repeats is None:
        raise ValueError("give max_repeats or target_entropy")
    # One row per source, a small table; its shares meet in one row for the bisection.
    listed = tokens_by_source.agg(F.array_sort(F.collect_list(F.struct("tokens", "source"))).alias("all"))
    total = _total(F.transform("all", lambda s: s["tokens"].cast("double")))
    listed = listed.withColumn("total", total).withColumn(
        "shares", F.transform("all", lambda s: s["tokens"] / F.col("total"))
    )

    def halve(span: Column, _: Column) -> Column:
        mid = (span["low"] + span["high"]) / 2
        if target_entropy is not None:
            too_low = _entropy(F.col("shares"), mid) > target_entropy
        else:
            too_low = _most_repeats(F.col("shares"), mid) > max_repeats
        return F.struct(F.when(too_low, mid).otherwise(span["low"]).alias("low"),
                        F.when(too_low, span["high"]).otherwise(mid).alias("high"))

    span = F.aggregate(F.sequence(F.lit(1), F.lit(BISECTIONS)),
                       F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high")), halve)
    solved = listed.withColumn("exponent", span["high"]).withColumn("norm", _total(_powers(F.col("shares"), F.col("exponent"))))
    each = solved.select("total", "exponent", "norm", F.explode("all").alias("s"))
    weight = F.pow(F.col("s.tokens") / F.col("total"), F.col("exponent")) / F.col("norm")
    each = each.select(F.col("s.source").alias("source"), F.col("s.tokens").alias("tokens"), "exponent", weight.alias("weight"))
    ratio = F.col("weight") / F.col("tokens")
    spent = F.lit(float(budget)) if budget is not None else 1 / F.min(ratio).over(Window.partitionBy("exponent"))
    # Rounding keeps a ratio that should be exactly 1 from falling a hair below it.
    return each.withColumn("repeats", F.round(ratio * spent, 9))


def _row_facts(id_col: str, source_col: str, text_col: str, blocks: int, seed: int) -> dict[str, Column]:
    """What a row's draw depends on: its source, its block and its place there, both by hashes of the id and the text."""
    return {
        "source": F.col(source_col).cast("string"),
        "block": F.pmod(F.xxhash64(id_col, text_col, F.lit(seed)), F.lit(blocks)).cast("int"),
        "place": F.xxhash64(id_col, text_col, F.lit(seed + 1)),
    }


def draw_plan(
    counted: DataFrame, max_repeats: float | None = 2.0, target_entropy: float | None = None, budget: float | None = None, seed: int = 17,
) -> DataFrame:
    """How often rows of a table ``source, block, place, tokens`` are drawn, in one row for each source and block.

    Each row is drawn ``full`` times, and once more if its place is at most ``last``. Blocks that the last epoch doesn't reach have no
    ``last``; only the block in which a source's budget ends needs its rows in order.
    """
    by_block = settled(counted.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens")), "source-blocks")
    weights = source_weights(by_block.groupBy("source").agg(F.sum("block_tokens").alias("tokens")), max_repeats, target_entropy, budget)

    # Fixed blocks keep this window small: at most `blocks` rows a source, whatever its documents.
    plan = by_block.alias("b").join(weights.alias("w"), F.col("b.source").eqNullSafe(F.col("w.source")))
    plan = plan.select("b.source", "block", "block_tokens", F.floor("repeats").alias("full"),
                       ((F.col("repeats") - F.floor("repeats")) * F.col("tokens")).alias("rest"))
    shuffled = F.xxhash64(F.col("block"), F.col("full"), F.lit(seed))
    before = F.sum("block_tokens").over(Window.partitionBy("source").orderBy(shuffled, "block")) - F.col("block_tokens")
    plan = settled(plan.select("source", "block", "block_tokens", "full", (F.col("rest") - before).alias("left")), "drawn-blocks")

    cut = plan.filter("left > 0 and left < block_tokens").select(F.col("source").alias("cut_source"), F.col("block").alias("cut_block"), "left")
    inside = counted.join(cut, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("cut_block")))
    used = F.sum("tokens").over(Window.partitionBy("source", "block").orderBy("place"))
    ends = inside.withColumn("used", used).filter("used <= left").groupBy("cut_source", "cut_block").agg(F.max("place").alias("end"))
    joined = plan.join(ends, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("cut_block")), "left")
    last = F.when(F.col("left") >= F.col("block_tokens"), F.lit((1 << 63) - 1)).otherwise(F.col("end"))
    return settled(joined.select("source", "block", "full", last.alias("last")), "draw-plan")


def _counted(docs: DataFrame, id_col: str, source_col: str, text_col: str, blocks: int, seed: int) -> DataFrame:
    words = F.greatest(F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")
    facts = [value.alias(name) for name, value in _row_facts(id_col, source_col, text_col, blocks, seed).items()]
    return settled(docs.select(F.col(id_col).alias("id"), *facts, words.alias("tokens")), "source-tokens")


def draw_mix(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", blocks: int = BLOCKS, seed: int = 17, **how,
) -> DataFrame:
    """Draw documents so that the sources meet their weights; one row per drawn copy.

    Returns the id, the source, ``epoch`` (from 0), ``block_order`` and ``place``; reading by these three gives
    the permuted order. Tokens are counted as words, at least one per document, so empty and null
    texts take part. A null source is a source of its own. An empty table gives an empty result.
    ``how`` takes the settings of :func:`draw_plan`.
    """
    counted = _counted(docs, id_col, source_col, text_col, blocks, seed)
    plan = draw_plan(counted, seed=seed, **how).select(F.col("source").alias("s"), F.col("block").alias("b"), "full", "last")
    joined = counted.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    times = F.col("full") + F.when(F.col("place") <= F.col("last"), 1).otherwise(0)
    epochs = joined.withColumn("times", times).filter("times > 0")
    return epochs.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1)).alias("epoch"), "block", "place",
    ).select(id_col, source_col, "epoch", F.xxhash64("block", "epoch", F.lit(seed)).alias("block_order"), "place")


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", blocks: int = BLOCKS, seed: int = 17, **how,
) -> DataFrame:
    """The documents themselves, each as often as the mix draws it, with their own columns only.

    The plan of the draw has one small row for each source and block. Rows meet it as they are read and repeat there, so
    no text is shuffled or written. Rows with a null or repeated id are drawn like any other.
    """
    plan = draw_plan(_counted(docs, id_col, source_col, text_col, blocks, seed), seed=seed, **how)
    own = {name: free_name(docs, f"own_{name}") for name in ("source", "block", "place", "again")}
    planned = {name: free_name(docs, f"planned_{name}") for name in plan.columns}
    rows = docs.withColumns({own[name]: value for name, value in _row_facts(id_col, source_col, text_col, blocks, seed).items()})
    drawn = plan.select(*[F.col(name).alias(other) for name, other in planned.items()])
    same = F.col(own["source"]).eqNullSafe(F.col(planned["source"])) & (F.col(own["block"]) == F.col(planned["block"]))
    times = F.col(planned["full"]) + F.when(F.col(own["place"]) <= F.col(planned["last"]), 1).otherwise(0)
    again = F.explode(F.when(times > 0, F.sequence(F.lit(1).cast("long"), times)))
    return rows.join(drawn, same).withColumn(own["again"], again).select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table mixed so that every document is read once and none over twice."""
    return draw_mix(read_table(spark, folder, "documents"))
