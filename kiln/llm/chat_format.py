"""Rebuild chats from event logs and format them for training.

A log holds one row per event of a conversation: ``delta`` appends to a message, ``edit`` replaces its
text so far, ``regenerate`` empties it and removes the later messages written before. The log is
partitioned by conversation, sorted by sequence and folded to the final messages, which are then rendered with
control strings around each turn. Control strings inside texts are escaped, so the output can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    """Put one more backslash into each ``<|``, ``<\\|``, ... so that no control string remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log with ``conv_id, seq, message, kind, role, text``.

    Returns ``conv_id, message, role, text``. A null kind counts as a delta, a null text as empty. The role is
    the first one that the message's standing events name, or empty. Events with equal ``seq`` are
    taken in the order of message, kind and text.
    """
    kind = F.coalesce("kind", F.lit("delta"))
    order = [F.col(c).desc() for c in ("seq", "message", "kind", "text")]
    later = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    undone_from = F.min(F.when(F.col("kind") == "regenerate", F.col("message"))).over(later)
    rows = events.select("conv_id", "seq", "message", kind.alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    standing = rows.withColumn("undone_from", undone_from).filter("undone_from is null or message < undone_from or message is null")
    folded = standing.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(F.struct("seq", "kind", "text", "role"))).alias("events")
    )
    # The last edit and what follows it; the events are in order, also those that share a `seq`.
    edited = F.array_max(F.transform("events", lambda e, at: F.when(e["kind"] == "edit", at + 1).otherwise(1)))
    kept = F.slice("events", edited, F.size("events"))
    roles = F.filter("events", lambda e: e["role"].isNotNull())
    return folded.select(
        "conv_id", "message", F.coalesce(F.get(roles, F.lit(0))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text"),
    )


def format_chats(events: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``, the same text cut by loss.

    Each segment has its ``text`` and whether it is under the ``loss``: only the texts of the learned role
    are, not the control strings around them. A conversation is one training text, so its turns meet in one row.
    """
    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text")))
    chats = fold_events(events).groupBy("conv_id").agg(turns.alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(START), escaped(t["role"]), F.lit(TEXT)), F.lit(False)),
        segment(escaped(t["text"]), t["role"] == learned_role),
        segment(F.lit(END), F.lit(False)),
    )))
    cut = chats.select("conv_id", segments.alias("segments"))
    return cut.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """Turns (``role``, ``text``) read back from a formatted chat."""
    parts = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda p: p != "")
    form = r"(?s)^<\|start\|>(.*?)<\|text\|>(.*)$"
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.regexp_extract(p, form, 1)).alias("role"), unescaped(F.regexp_extract(p, form, 2)).alias("text")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read formatted chats back: turn count, digests of all turns and of the learned text, and lengths."""
    read = chats.select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("learned"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
