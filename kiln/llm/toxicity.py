"""Toxic texts: a bidirectional gated recurrent network with attention pooling, trained and run in numpy.

Each word enters with numbers for the whole word and for its first and last characters: how much more often labelled
toxic texts hold them than clean ones. The network reads overlapping windows of every text in both directions,
attention picks the words that matter, and a text is as toxic as its worst window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.shared import settled, without_ids
from kiln.llm.words import chunks, code_points, mixed, span_hashes, word_bounds
from kiln.sources.tables import read_table

WINDOW, STRIDE = 96, 48  # words
HIDDEN = 8
SLOT_BITS = 18
TOXIC_FROM = 0.7
# Bounds of the labelled sample that the network learns from.
TOXIC_TEXTS, CLEAN_TEXTS, SAMPLE_CHARS = 2000, 3000, 20_000
STEPS, BATCH, RATE = 260, 256, 0.02


def word_slots(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of each word, its first 3, 4 and 5 and its last 3 characters, and the number of its text."""
    parts = [(start, *_chunk_slots(texts[start:end])) for start, end in chunks(texts, 1 << 20)]
    return np.concatenate([slots for _, slots, _ in parts]), np.concatenate([owner + start for start, _, owner in parts])


def _chunk_slots(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes, text_starts = code_points(texts)
    starts, ends = word_bounds(codes)
    spans = [(starts, ends)] + [(starts, np.minimum(starts + k, ends)) for k in (3, 4, 5)] + [(np.maximum(ends - 3, starts), ends)]
    slots = [mixed(span_hashes(codes, a, b) + np.uint64(kind)) >> np.uint64(64 - SLOT_BITS) for kind, (a, b) in enumerate(spans)]
    return np.stack(slots, axis=1).astype(np.int32), np.searchsorted(text_starts, starts, "right") - 1


def slot_odds(slots: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log-odds of each slot by the number of toxic and clean texts that hold it, drawn to 0 where few do."""
    bad, all_texts = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    for column in slots.T:
        held = np.unique(owner * (1 << SLOT_BITS) + column)
        text, slot = held >> SLOT_BITS, held & ((1 << SLOT_BITS) - 1)
        bad += np.bincount(slot, toxic[text], 1 << SLOT_BITS)
        all_texts += np.bincount(slot, minlength=1 << SLOT_BITS)
    share = toxic.mean()
    odds = np.log((bad + 4 * share) / (all_texts - bad + 4 * (1 - share)) * (1 - share) / share)
    return (odds * all_texts / (all_texts + 4)).astype(np.float32)


def window_words(owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of all overlapping windows, and so the text of each by its first word."""
    count = np.bincount(owner, minlength=texts)
    first = np.cumsum(count) - count
    windows = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(texts), windows)
    at = (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * STRIDE
    return first[text] + at, np.minimum(count[text] - at, WINDOW)


class Network:
    """Weights by name; the leading axis of the recurrent ones is the reading direction."""

    def __init__(self, inputs: int, seed: int = 3):
        draw = np.random.default_rng(seed).standard_normal
        self.w = {
            "in": draw((2, inputs, 3 * HIDDEN)) / np.sqrt(inputs), "bias": np.zeros((2, 1, 3 * HIDDEN)),
            "rec": draw((2, HIDDEN, 3 * HIDDEN)) / np.sqrt(HIDDEN), "look": draw(2 * HIDDEN) * 0.1,
            "out": draw(2 * HIDDEN) * 0.5, "shift": np.zeros(1),
        }
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}
        self.scale, self.offset = 1.0, 0.0

    def read(self, x: np.ndarray, length: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logits of windows ``x`` (window, word, input); words behind ``length`` are ignored."""
        w, h2 = self.w, 2 * HIDDEN
        n, steps, _ = x.shape
        inside = np.arange(steps) < length[:, None]
        order = np.where(inside, length[:, None] - 1 - np.arange(steps), np.arange(steps))  # each window read backwards
        both = np.stack([x, np.take_along_axis(x, order[:, :, None], axis=1)])
        given = (both.reshape(2, n * steps, -1) @ w["in"] + w["bias"]).reshape(2, n, steps, -1)
        state, states, past = np.zeros((2, n, HIDDEN), np.float32), np.empty((2, n, steps, HIDDEN), np.float32), []
        for t in range(steps):
            back = state @ w["rec"]
            gates = 0.5 + 0.5 * np.tanh(0.5 * (given[:, :, t, :h2] + back[..., :h2]))
            update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(given[:, :, t, h2:] + reset * back[..., h2:])
            if keep:
                past.append((state, update, reset, new, back[..., h2:]))
            state = new + update * (state - new)
            states[:, :, t] = state
        words = np.concatenate([states[0], np.take_along_axis(states[1], order[:, :, None], axis=1)], axis=2)
        look = np.where(inside, words @ w["look"], -1e9)
        look = np.exp(look - look.max(axis=1, keepdims=True))
        look /= look.sum(axis=1, keepdims=True)
        pooled = (look[:, None] @ words)[:, 0]
        return pooled @ w["out"] + w["shift"][0], {"both": both, "order": order, "words": words, "look": look, "pooled": pooled, "past": past}

    def gradients(self, x: np.ndarray, length: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss, by back-propagation through time."""
        w, h2 = self.w, 2 * HIDDEN
        logit, s = self.read(x, length, keep=True)
        error = ((1 / (1 + np.exp(-logit)) - toxic) / len(toxic)).astype(np.float32)
        grad = {"out": s["pooled"].T @ error, "shift": error.sum(keepdims=True)}
        pooled = error[:, None] * w["out"]
        each = (s["words"] @ pooled[:, :, None])[..., 0]
        look = s["look"] * (each - (s["look"] * each).sum(axis=1, keepdims=True))
        grad["look"] = np.einsum("nt,nth->h", look, s["words"])
        words = s["look"][..., None] * pooled[:, None] + look[..., None] * w["look"]
        states = np.stack([words[..., :HIDDEN], np.take_along_axis(words[..., HIDDEN:], s["order"][:, :, None], axis=1)])
        grad |= {k: np.zeros_like(w[k]) for k in ("in", "bias", "rec")}
        later = np.zeros_like(states[:, :, 0])
        for t in reversed(range(x.shape[1])):
            state, update, reset, new, back = s["past"][t]
            later = later + states[:, :, t]
            to_new = later * (1 - update) * (1 - new**2)
            gates = np.concatenate([later * (state - new) * update * (1 - update), to_new * back * reset * (1 - reset)], axis=2)
            given, to_back = np.concatenate([gates, to_new], axis=2), np.concatenate([gates, to_new * reset], axis=2)
            grad["in"] += s["both"][:, :, t].transpose(0, 2, 1) @ given
            grad["bias"] += given.sum(axis=1, keepdims=True)
            grad["rec"] += state.transpose(0, 2, 1) @ to_back
            later = later * update + to_back @ w["rec"].transpose(0, 2, 1)
        return grad

    def train(self, x: np.ndarray, length: np.ndarray, toxic: np.ndarray, steps: int = STEPS, seed: int = 4) -> None:
        """Adam over batches that hold as many toxic windows as clean ones."""
        pick, mean, square = np.random.default_rng(seed), {}, {}
        sides = [np.flatnonzero(toxic == side) for side in (0, 1)]
        for step in range(1, steps + 1):
            rows = np.concatenate([pick.choice(side, BATCH // 2) for side in sides])
            for k, g in self.gradients(x[rows], length[rows], toxic[rows]).items():
                mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
                square[k] = 0.99 * square.get(k, 0) + 0.01 * g**2
                rate = RATE * (1 - step / (steps + 1))
                self.w[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


def worst_windows(network: Network, odds: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Highest logit among all windows of each text; minus infinity without a word."""
    start, length = window_words(owner, texts)
    worst = np.full(texts, -np.inf)
    for at in range(0, len(start), 1024):
        first, some = start[at : at + 1024], length[at : at + 1024]
        index = np.minimum(first[:, None] + np.arange(min(WINDOW, some.max())), len(odds) - 1)
        np.maximum.at(worst, owner[first], network.read(odds[index], some)[0])
    return worst


def learn(texts: list[str], toxic: np.ndarray) -> tuple[Network, np.ndarray] | None:
    """Train on labelled texts; none if they do not hold both classes.

    Each half of the texts is described by the odds of the other half, so the network can't lean on words that it has
    seen in one text only. A text is learned by the window whose words have the highest odds, as it is judged later.
    """
    if len(texts) < 4 or not 0 < toxic.sum() < len(texts):
        return None
    slots, owner = word_slots(texts)
    half = np.arange(len(texts)) % 2 == 0
    values = np.zeros(slots.shape, np.float32)
    for side in (half, ~half):
        other = ~side[owner]
        if 0 < toxic[~side].sum() < (~side).sum():
            names = np.cumsum(~side) - 1
            odds = slot_odds(slots[other], names[owner[other]], toxic[~side])
            for column in range(slots.shape[1]):  # one at a time, to hold fewer copies
                values[~other, column] = odds[slots[~other, column]]
    start, length = window_words(owner, len(texts))
    sums = np.concatenate([[0], np.cumsum(values.sum(axis=1, where=values > 0) ** 2)])
    weight = sums[start + length] - sums[start]
    order = np.lexsort((weight, owner[start]))
    best = order[np.flatnonzero(np.diff(owner[start][order], append=-1))]
    index = np.minimum(start[best][:, None] + np.arange(WINDOW), len(values) - 1)
    network = Network(slots.shape[1])
    network.train(values[index], length[best], toxic[owner[start[best]]])

    # A logistic curve over the worst windows turns logits into probabilities of whole texts.
    worst = worst_windows(network, values, owner, len(texts))
    x, y = worst[np.isfinite(worst)], toxic[np.isfinite(worst)]
    features, line = np.stack([x, np.ones_like(x)], axis=1), np.array([1.0, 0.0])

    def loss(line: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, features @ line) - y * (features @ line)) + 0.05 * np.sum((line - [1.0, 0.0]) ** 2)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ line, -30, 30)))
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, features.T @ (p - y) + 0.1 * (line - [1.0, 0.0]))
        # A full step can overshoot where the curve is flat; it is halved until the loss falls.
        sizes = [0.5**k for k in range(40) if loss(line - 0.5**k * step) < loss(line)]
        if not sizes:
            break
        line = line - sizes[0] * step
    network.scale, network.offset = float(max(line[0], 1e-3)), float(line[1])
    return network, slot_odds(slots, owner, toxic)


def learn_from_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"):
    """Learn from a bounded sample of labelled texts, chosen by the hash of their ids.

    The fold with ``crc32(id) mod 3 = 1`` is never learned from. Texts above ``SAMPLE_CHARS`` are only left out of this sample.
    """
    known = labels.filter((F.crc32(F.col(id_col).cast("string")) % 3 != 1) & F.col("toxic").isin(0, 1)).select(id_col, "toxic")
    order = [F.xxhash64(id_col), id_col]
    picked = [known.filter(F.col("toxic") == side).orderBy(*order).limit(2 * most) for side, most in ((1, TOXIC_TEXTS), (0, CLEAN_TEXTS))]
    texts = docs.select(id_col, F.col(text_col).alias("t")).filter(F.length("t").between(1, SAMPLE_CHARS))
    rows = settled(texts.join(F.broadcast(picked[0].union(picked[1])), id_col), "labelled-texts")  # at most 10,000 ids
    sample = [rows.filter(F.col("toxic") == side).orderBy(*order).limit(most) for side, most in ((1, TOXIC_TEXTS), (0, CLEAN_TEXTS))]

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = pd.concat([pd.DataFrame({"h": [], "t": [], "toxic": []}), *batches]).sort_values("h")
        yield pd.DataFrame({"model": [pickle.dumps(learn(texts["t"].tolist(), texts["toxic"].to_numpy(np.float64)))]})

    # The sample is small and bounded; one task learns from it and sends back some 1 MB.
    together = sample[0].union(sample[1]).select(F.xxhash64(id_col).alias("h"), "t", "toxic").repartition(1)
    return pickle.loads(settled(together.mapInPandas(train, "model binary"), "toxicity-model").first()["model"])


def score_texts(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all windows of every whole text; returns the id, ``score`` (0 to 1) and ``predicted`` (1 if toxic).

    Texts without a word, nulls included, score 0, and so do all texts without a model.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["t"].tolist()
            for start, end in chunks(texts, 1 << 20):
                scores = np.zeros(end - start)
                if held.value:
                    network, odds = held.value
                    slots, owner = word_slots(texts[start:end])
                    worst = worst_windows(network, odds[slots], owner, end - start) if len(owner) else np.full(end - start, -np.inf)
                    scores = np.where(np.isfinite(worst), 1 / (1 + np.exp(-np.clip(network.scale * worst + network.offset, -30, 30))), 0.0)
                yield pd.DataFrame({"id": batch["id"].iloc[start:end].to_numpy(), "score": scores})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
    scored = rows.mapInPandas(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be toxic; rows and columns as they were."""
    scored = score_texts(docs, learn_from_labels(docs, labels))
    return without_ids(docs, settled(scored.filter("predicted = 1").select("doc_id"), "toxic-documents"), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from those outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs, learn_from_labels(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "score", "predicted")
