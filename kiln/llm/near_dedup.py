"""Near-duplicates by ProbMinHash: signatures from exponential arrivals, banding and exact verification.

Each run of five words is an element whose weight grows slowly with its number of occurrences. Its arrivals are a
Poisson process with that rate, and each arrival hits a random place of the signature; a place keeps the
element that came first. Two texts agree in a place with the probability Jaccard similarity of their weighted elements.
An element is dropped as soon as its next arrival is later than the last place's first one.

Texts that share a band of places are candidates, and are verified by the exact share of common elements. Only the
groups matter, so one verified link into a group is enough for each text. Most links are found by comparing each text
with one leader per band, then with other leaders among texts that share two bands. Last, each text that is still
outside its band's largest group is compared with all texts of the band that are in other groups, so no link between
candidates is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.components import components
from kiln.llm.shared import key_filter, may_hold, settled, without_ids
from kiln.llm.words import chunks, mixed, shingles
from kiln.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 26, 7
# Most rounds of leaders; each is linear in the documents and finds most of what the rounds before it left apart. They end
# early once a round links fewer than one in so many texts, since the last step finds all that is left.
STEPS, FEW = 4, 1000
# Characters of the texts that a worker turns into elements at once, to hold little beside the texts.
CHARS_AT_ONCE = 1 << 18
# Size of a block of texts that are compared with each other: their elements, and as many more for each text.
BLOCK_ELEMENTS, TEXT_ELEMENTS = 1 << 18, 64


def elements(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of each text: number of the text, 40-bit hash and number of occurrences."""
    hashes, owner = shingles(texts, words)
    key = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    first = np.flatnonzero(np.diff(key, prepend=~key[:1])) if len(key) else np.zeros(0, np.int64)
    counts = np.diff(first, append=len(key))
    return (key[first] >> np.uint64(40)).astype(np.int64), key[first] & np.uint64((1 << 40) - 1), counts


def signatures(n: int, owner: np.ndarray, element: np.ndarray, weight: np.ndarray, places: int) -> np.ndarray:
    """The first element to arrive at each place, for ``n`` texts; places of texts without elements are 0."""
    first = np.full(n * places, np.inf)
    holder = np.zeros(n * places, np.uint64)
    latest = np.full(n, np.inf)
    time, step = np.zeros(len(element)), 0
    while len(element):
        step += 1
        draw = mixed(element + np.uint64(step * 0xD1342543DE82EF95 % 2**64))
        time = time - np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / weight
        place = mixed(draw) % np.uint64(places)
        live = np.flatnonzero(time < latest[owner])
        owner, element, weight, time = owner[live], element[live], weight[live], time[live]
        slot = owner * places + place[live].astype(np.int64)
        np.minimum.at(first, slot, time)
        won = time == first[slot]
        holder[slot[won]] = element[won]
        latest = first.reshape(n, places).max(axis=1)
    return holder.reshape(n, places)


def sketch(texts: list[str], words: int = WORDS, bands: int = BANDS, rows: int = ROWS) -> pd.DataFrame:
    """For each text: number of distinct elements, a 128-bit digest of them in two parts, and band hashes."""
    found = []
    for start, end in chunks(texts, CHARS_AT_ONCE):
        n = end - start
        owner, element, counts = elements(texts[start:end], words)
        size = np.bincount(owner, minlength=n)
        places = signatures(n, owner, element, 1 + np.log(counts), bands * rows)
        factors = mixed(np.arange(1, rows + 1, dtype=np.uint64))
        joined = (mixed(places).reshape(n, bands, rows) * factors).sum(axis=2, dtype=np.uint64)
        band = mixed(joined + np.arange(bands, dtype=np.uint64)).view(np.int64)
        digest = []
        for salt in (1, 2):
            total = np.zeros(n, np.uint64)
            np.add.at(total, owner, mixed(element * np.uint64(64) + np.uint64(salt)))
            digest.append(total.view(np.int64))
        found.append(pd.DataFrame({"size": size, "digest1": digest[0], "digest2": digest[1],
                                   "bands": [b if s else b[:0] for b, s in zip(band, size)]}))
    return pd.concat(found, ignore_index=True)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield sketch(batch["t"].tolist(), words).assign(id=batch["id"].to_numpy())

    return docs.mapInPandas(make, "size int, digest1 long, digest2 long, bands array<long>, id long")


def _element_sets(docs: DataFrame, words: int) -> DataFrame:
    """Each text's distinct elements as 32-bit numbers."""

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["t"].tolist()
            for start, end in chunks(texts, CHARS_AT_ONCE):
                owner, element, _ = elements(texts[start:end], words)
                short = (element >> np.uint64(8)).astype(np.uint32).view(np.int32)
                cuts = np.searchsorted(owner, np.arange(1, end - start))
                yield pd.DataFrame({"id": batch["id"].iloc[start:end].to_numpy(), "elements": np.split(short, cuts)})

    return docs.mapInPandas(make, "id long, elements array<int>")


def _asked_sets(asked: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """Element sets of the texts whose ``id`` is asked for, and of the few that a bounded filter mistakes for them."""
    texts = may_hold(docs, F.col("id"), key_filter(asked, F.col("id")), "asked").filter("asked").select("id", "t")
    return settled(_element_sets(texts, words), "element-sets")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Those pairs ``a, b`` whose sets of elements are similar enough; only texts that occur in a pair are shuffled."""
    sets = _asked_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs, words)
    left = sets.select(F.col("id").alias("a"), F.col("elements").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("elements").alias("y"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(common >= similarity * (F.size("x") + F.size("y") - common)).select("a", "b")


def _tried_pairs(texts: DataFrame, labels: DataFrame | None, step: int, similarity: float) -> DataFrame:
    """Pair each text with one leader in each of its buckets, unless they are known to be in one group.

    A bucket of step 0 shares one band; one of a later step shares two, so its texts are much more alike.
    """
    bands = F.size("bands")
    near = F.transform("bands", lambda b, k: F.xxhash64(b, F.get("bands", (k + step) % bands)))
    placed = texts if labels is None else texts.join(labels, "id", "left")
    label = F.lit(None).cast("long") if labels is None else F.col("label")
    placed = placed.select("id", "size", F.coalesce(label, "id").alias("label"), F.explode(near if step else "bands").alias("bucket"))
    turn = F.xxhash64("id", F.lit(step)) if step else F.col("id")  # another leader in each step
    leads = placed.groupBy("bucket").agg(F.min_by(F.struct("id", "size", "label"), turn).alias("lead"), F.count("*").alias("n"))
    leads = settled(leads.filter("n > 1").drop("n"), "leaders")
    tried = placed.join(leads, "bucket").filter("label <> lead.label")
    low, high = F.least("size", "lead.size"), F.greatest("size", "lead.size")  # too unequal sets can't be similar
    return tried.filter(low >= similarity * high).select(F.col("lead.id").alias("a"), F.col("id").alias("b")).distinct()


def block_links(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Similar texts ``a, b`` of different groups, ``a`` from the block's ``outside`` rows and ``b`` from the others.

    One link is returned for each text and group that it is similar to.
    """
    outside, others = block[block["outside"]], block[~block["outside"]]
    links = []
    if len(outside) and len(others):
        ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
        sizes = others["elements"].map(len).to_numpy()
        element = np.concatenate(others["elements"].tolist())
        order = np.argsort(element, kind="stable")
        element, owner = element[order], np.repeat(np.arange(len(others)), sizes)[order]
        for a, label, own in zip(outside["id"], outside["label"], outside["elements"]):
            low, high = np.searchsorted(element, own, "left"), np.searchsorted(element, own, "right")
            held = high - low
            places = np.arange(held.sum()) + np.repeat(low - (np.cumsum(held) - held), held)
            common = np.bincount(owner[places], minlength=len(others))
            similar = np.flatnonzero((common >= similarity * (len(own) + sizes - common)) & (labels != label))
            links += [(a, ids[similar[k]]) for k in np.unique(labels[similar], return_index=True)[1]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _remaining_links(texts: DataFrame, labels: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links between texts that share a band but are in different groups.

    Of two such texts, at least one is outside the band's largest group. Those are compared with the whole band, in
    blocks of bounded size, so that a large band is the work of many tasks.
    """
    placed = texts.join(labels, "id", "left").select(
        "id", F.coalesce("label", "id").alias("label"), (F.col("size") + TEXT_ELEMENTS).alias("load"), F.explode("bands").alias("band"))
    groups = placed.groupBy("band", "label").agg(F.sum("load").alias("load"))
    bands = groups.groupBy("band").agg(
        F.max_by("label", F.struct("load", "label")).alias("main"), F.max("load").alias("most"), F.sum("load").alias("load"), F.count("*").alias("n"))
    parts = lambda load: F.ceil(load / BLOCK_ELEMENTS).cast("int")
    bands = bands.filter("n > 1").select("band", "main", parts(F.col("load")).alias("n_all"), parts(F.col("load") - F.col("most")).alias("n_outside"))
    members = settled(placed.drop("load").join(settled(bands, "open-bands"), "band"), "open-members")

    deal = lambda n: F.pmod(F.xxhash64("id", "band"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = ["band", "id", "label"]
    outside = members.filter("label <> main").select(*rows, F.lit(True).alias("outside"), deal("n_outside").alias("i"), every("n_all").alias("j"))
    others = members.select(*rows, F.lit(False).alias("outside"), every("n_outside").alias("i"), deal("n_all").alias("j"))
    blocks = outside.union(others).join(_asked_sets(members.select("id"), docs, words), "id")
    return blocks.groupBy("band", "i", "j").applyInPandas(lambda block: block_links(block, similarity), "a long, b long").distinct()


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, similarity: float = SIMILARITY,
    steps: int = STEPS,
) -> DataFrame:
    """Group documents that are linked by similar texts; one row per document.

    Returns the id, ``group_id`` (the smallest id of the group), ``group_size`` and ``kept``, true for the group's smallest
    id. A link is a similarity of at least ``similarity`` between the sets of word runs of two texts that share a band,
    and groups are what links connect. Texts without a word, nulls included, stay alone. Ids must be whole numbers and should be unique.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
    sketches = settled(_sketches(rows, words), "sketches")

    # Texts with the same elements are one for all that follows.
    alone = F.when(F.col("size") == 0, F.col("id"))
    keys = ["size", "digest1", "digest2", "alone"]
    sketches = sketches.withColumn("alone", F.coalesce(alone, F.lit(-1)))
    same = settled(sketches.groupBy(*keys).agg(F.min("id").alias("first"), F.first("bands").alias("bands")), "same-elements")

    texts = same.select(F.col("first").alias("id"), "size", "bands")
    labels = None
    for step in range(steps):
        pairs = settled(_tried_pairs(texts, labels, step, similarity), "pairs")
        if step == 0:
            # Texts that share no band with any other take no part in the later steps.
            banded = texts.select("id", F.explode("bands").alias("band"))
            shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
            texts = settled(texts.join(banded.join(shared, "band").select("id").distinct(), "id"), "banded-texts")
        found = settled(_verified(pairs, rows, words, similarity), "found-links")
        labels = components(found if labels is None else found.union(labels))
        if found.count() * FEW < texts.count():
            break
    more = settled(_remaining_links(texts, labels, rows, words, similarity), "remaining-links")
    if not more.isEmpty():
        labels = components(more.union(labels))

    known = same.drop("bands").join(labels, F.col("first") == F.col("id"), "left")
    known = settled(known.select(*keys, F.coalesce("label", "first").alias("group_id")), "groups-by-elements")
    grouped = sketches.select("id", *keys).join(known, keys).select("id", "group_id")
    counts = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    counts = settled(counts.filter("group_size > 1"), "group-sizes")
    return grouped.join(counts, "group_id", "left").select(
        F.col("id").alias(id_col), "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("id") == F.col("group_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near-duplicates; rows and columns as they were."""
    dropped = settled(near_groups(docs, id_col, text_col).filter("not kept").select(id_col), "dropped-near-copies")
    return without_ids(docs, dropped, id_col)


def document_near_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates in the documents table."""
    return near_groups(read_table(spark, folder, "documents"))
