"""Language identification with interpolated Kneser-Ney character models, one per language.

A text is given to the language whose model needs the fewest bits per character. Counts are taken over all labelled
texts, in a fixed number of hash slots, so the models have a bounded size. They are kept as sorted arrays of
hashes with one column per language; a text is scored by looking up all its character runs at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.shared import settled
from kiln.llm.words import chunks, code_points, mixed
from kiln.sources.tables import read_table

ORDER = 4
# Character runs are counted by this many bits of their hash. With the number of languages this bounds what is fetched:
# 26 million rows of 40 bytes, if every slot of every language is in use.
SLOT_BITS = 18
DISCOUNT = 0.75
UNKNOWN = "und"
# Languages the models may hold; more distinct labels than that are an error in the input.
MOST_LANGUAGES = 100
# Characters are far from independent, so for its score a text counts as this many of them.
SHARPNESS = 20.0
# Share of the labelled texts that the rejection may cost.
REJECTED = 0.0005
# Texts cost less by models that learned from them than new ones do; texts in another script cost far more than this on top.
REJECT_MARGIN = 1.5


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one blank for each stretch of other characters, and each one's text."""
    codes, starts = code_points(texts)
    kept = _is_letter()[codes]
    blank = ~kept & np.concatenate([[True], kept[:-1]])
    use = kept | blank
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    return np.where(kept, codes, 32)[use].astype(np.uint64), owner[use]


_LETTERS: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def run_slots(chars: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
    """Slots of the runs of 1, 2, ... ``ORDER`` characters that end at each character; runs start anew with each text."""
    total, slots = chars + np.uint64(1), []
    for order in range(1, ORDER + 1):
        back = order - 1
        if back:
            before = np.zeros_like(chars)
            before[back:] = np.where(owner[:-back] == owner[back:], chars[:-back] + np.uint64(1), np.uint64(0))
            total = total + before * np.uint64(0x1F123BB5**back % 2**64)
        slots.append((mixed(total + np.uint64(order)) >> np.uint64(64 - SLOT_BITS)).astype(np.uint32))
    return slots


def contexts(shorter: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Slot of the run before each character, from the slots of runs one character shorter; 0 at the start of a text."""
    before = np.zeros_like(shorter)
    before[1:] = np.where(owner[:-1] == owner[1:], shorter[:-1], 0)
    return before


def count_runs(labelled: DataFrame) -> DataFrame:
    """Occurrences of the longest character runs by language, over all labelled texts: ``lang, run4, ..., n``.

    ``run3`` to ``run1`` are the slots of the run's last characters, ``before4`` to ``before2`` those of what precedes
    the last character in a run of that length.
    """
    parts = [f"run{k}" for k in range(1, ORDER)] + [f"before{k}" for k in range(2, ORDER + 1)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                texts = rows["t"].tolist()
                for start, end in chunks(texts):
                    chars, owner = letters(texts[start:end])
                    slots = run_slots(chars, owner)
                    n = np.bincount(slots[-1], minlength=1 << SLOT_BITS)
                    one = np.zeros(1 << SLOT_BITS, np.int64)
                    one[slots[-1]] = np.arange(len(chars))
                    seen = np.flatnonzero(n)
                    values = slots[:-1] + [contexts(shorter, owner) for shorter in slots[:-1]]
                    yield pd.DataFrame({"lang": lang, f"run{ORDER}": seen, "n": n[seen], **{k: v[one[seen]] for k, v in zip(parts, values)}})

    schema = f"lang string, run{ORDER} int, n long, " + ", ".join(f"{k} int" for k in parts)
    counted = labelled.mapInPandas(count, schema)
    return counted.groupBy("lang", f"run{ORDER}").agg(F.sum("n").alias("n"), *[F.min(k).alias(k) for k in parts])


class Level:
    """Log-probabilities of the last character of runs of one length, and the weight that each context leaves to shorter runs.

    Both are sorted by slot, with one column per language.
    """

    def __init__(self, slots: np.ndarray, before: np.ndarray, counts: np.ndarray, shorter: np.ndarray):
        self.slots = slots.astype(np.uint32)
        known, at = np.unique(before, return_inverse=True)
        passed, kinds = np.zeros((len(known), counts.shape[1])), np.zeros((len(known), counts.shape[1]))
        np.add.at(passed, at, counts)
        np.add.at(kinds, at, counts > 0)
        weight = np.where(passed > 0, DISCOUNT * kinds / np.maximum(passed, 1), 1.0)
        self.p = np.maximum(counts - DISCOUNT, 0) / np.maximum(passed, 1)[at] + weight[at] * shorter
        self.values = np.log(self.p).astype(np.float32)
        self.contexts, self.back_off = known.astype(np.uint32), np.log(weight).astype(np.float32)


def _find(slots: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each asked slot in the sorted ones, and whether it is there."""
    at = np.minimum(np.searchsorted(slots, asked), len(slots) - 1)
    return at, slots[at] == asked


class Models:
    """Interpolated Kneser-Ney models of all languages: a level for each length of run.

    The longest runs count by how often they occur, shorter ones by how many different characters they were seen after.
    """

    def __init__(self, found: pd.DataFrame):
        self.languages = sorted(found["lang"].unique())
        number = found["lang"].map({lang: i for i, lang in enumerate(self.languages)}).to_numpy()
        slots, first, at = np.unique(found[f"run{ORDER}"], return_index=True, return_inverse=True)
        counts = np.zeros((len(slots), len(self.languages)))
        counts[at, number] = found["n"]
        rows, tables = first, []
        for order in range(ORDER, 0, -1):
            before = found[f"before{order}"].to_numpy()[rows] if order > 1 else np.zeros(len(rows), np.int64)
            if order == 1:
                tables.append((slots, before, counts, None))
                break
            lower, first, at = np.unique(found[f"run{order - 1}"].to_numpy()[rows], return_index=True, return_inverse=True)
            tables.append((slots, before, counts, at))
            fewer = np.zeros((len(lower), len(self.languages)))
            np.add.at(fewer, at, counts > 0)
            slots, rows, counts = lower, rows[first], fewer

        self.levels: list[Level] = []
        for slots, before, counts, at in reversed(tables):
            shorter = self.levels[-1].p[at] if self.levels else np.full(counts.shape, 1 / (1 << SLOT_BITS))
            self.levels.append(Level(slots, before, counts, shorter))
        for level in self.levels:
            del level.p

    def log_probabilities(self, chars: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Of each character after those before it, by language."""
        slots = run_slots(chars, owner)
        values, left = np.zeros((len(chars), len(self.languages)), np.float32), np.arange(len(chars))
        for order in range(ORDER, 0, -1):
            level = self.levels[order - 1]
            at, known = _find(level.slots, slots[order - 1][left])
            values[left[known]] += level.values[at[known]]
            left = left[~known]
            before = contexts(slots[order - 2], owner)[left] if order > 1 else np.zeros(len(left), np.uint32)
            at, known = _find(level.contexts, before)
            values[left[known]] += level.back_off[at[known]]
        values[left] -= np.float32(np.log(1 << SLOT_BITS))
        return values

    def costs(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy per character (natural units) of each text by language; NaN without a letter."""
        chars, owner = letters(texts)
        values = self.log_probabilities(chars, owner)
        length = np.bincount(owner, minlength=len(texts))
        lettered = np.bincount(owner, chars != 32, minlength=len(texts)) > 0
        sums = np.stack([np.bincount(owner, v, minlength=len(texts)) for v in values.T], axis=1)
        return np.where(lettered[:, None], -sums / np.maximum(length, 1)[:, None], np.nan)


def learn_models(labelled: DataFrame) -> Models | None:
    """Models of the labelled texts (``lang, t``), or none without any. What is fetched is bounded by slots and languages."""
    counts = settled(count_runs(labelled), "character-runs")
    if counts.select("lang").distinct().count() > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages are labelled")
    found = counts.toPandas()
    return Models(found) if len(found) else None


def identify_languages(
    docs: DataFrame, models: Models | None, id_col: str = "doc_id", text_col: str = "text", labelled: Column | None = None
) -> DataFrame:
    """Language of every whole text: the id, ``lang_pred``, ``score``, ``cost`` and ``rejected``.

    ``score`` is the probability of the chosen language among all, given the cost per character of each, from 0 to 1.
    Null texts and texts without a letter get ``und`` with score 0 and no cost, and so do all texts without models.
    ``rejected`` marks texts that are probably in none of the languages: they cost clearly more per character than all but
    a few of the ``labelled`` rows. Without labelled rows nothing is rejected. Rows with null or repeated ids are judged like any other.
    """
    held = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = held.value
        names = np.array(model.languages if model else [UNKNOWN], object)
        for batch in batches:
            texts = batch["t"].tolist()
            for start, end in chunks(texts, 1 << 19):
                cost = model.costs(texts[start:end]) if model else np.full((end - start, 1), np.nan)
                lost = np.isnan(cost[:, 0])
                cost = np.nan_to_num(cost)
                best = cost.argmin(axis=1)
                least = cost[np.arange(len(cost)), best]
                score = 1 / np.exp(-SHARPNESS * (cost - least[:, None])).sum(axis=1)
                yield pd.DataFrame({
                    "id": batch["id"].iloc[start:end].to_numpy(), "lang_pred": np.where(lost, UNKNOWN, names[best]),
                    "score": np.where(lost, 0.0, score), "cost": pd.array(np.where(lost, np.nan, least), "Float64"),
                    "labelled": batch["labelled"].iloc[start:end].to_numpy()})

    flag = F.lit(False) if labelled is None else F.coalesce(labelled, F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("t"), flag.alias("labelled"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, cost double, labelled boolean"
    found = settled(rows.mapInPandas(identify, schema), "languages")
    limit = found.filter("labelled").agg(F.percentile_approx("cost", 1 - REJECTED, 10_000)).first()[0]
    rejected = F.coalesce(F.col("cost") > F.lit(limit).cast("double") + REJECT_MARGIN, F.lit(False))
    return found.select(F.col("id").alias(id_col), "lang_pred", "score", "cost", rejected.alias("rejected"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from those outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labelled = ~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()
    models = learn_models(docs.filter(labelled).select("lang", F.col("text").alias("t")))
    found = identify_languages(docs, models, labelled=labelled)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cost", "rejected")
