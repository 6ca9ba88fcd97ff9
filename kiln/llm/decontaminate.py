"""Find passages of test items in training texts by suffix arrays, and remove the documents that hold one.

Every task turns its documents, shard by shard, into a suffix array: all places where a known word stands, sorted by
the words that follow. Each suffix of each test item is then looked up by binary search. The places whose suffixes start with
the same words stand together in the array, so one search gives every location of a passage, and narrowing the
range word by word gives how far each location agrees.

Words are runs of letters, digits and non-ASCII characters, with A to Z in lower case. A match has at least ``window``
words; an item with fewer words counts if all of them occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.shared import free_name, settled, table_parts
from kiln.llm.words import folded_words
from kiln.sources.tables import read_table

WINDOW = 10
# Words in one suffix array; a longer text has one of its own.
SHARD_WORDS = 1 << 20
# Characters of test items that tasks hold at once; with more, the documents are read again for each such part.
ITEM_CHARS = 1 << 25

FOUND = "struct<n_words:bigint,matches:array<struct<item_id:string,item_start:int,start:bigint,words:int>>>"


def suffix_array(codes: np.ndarray, depth: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places with a word other than 0, sorted by the next ``depth`` words up to the first 0, and each one's first words.

    ``codes`` has words of so many ``bits`` and ends in ``depth`` zeros. The first words are packed into
    one number to sort by. Then only groups of still equal suffixes are sorted anew, by what their
    suffixes further on are known to be, which doubles the words compared each time.
    """
    packed = 63 // bits
    first = np.zeros(len(codes), np.int64)
    for k in range(packed):
        first = (first << bits) | np.concatenate([codes[k:], np.zeros(k, codes.dtype)])
    order = np.flatnonzero(codes)
    order = order[np.argsort(first[order], kind="stable")]
    keys = first[order]
    zeros = np.flatnonzero(codes == 0)
    known = zeros[np.searchsorted(zeros, order)] - order  # words before the next 0

    group = np.flatnonzero(np.diff(keys, prepend=-1))
    rank = np.zeros(len(codes), np.int64)
    rank[order] = np.repeat(group, np.diff(group, append=len(order))) + 1
    compared = packed
    slots = np.arange(len(order))
    while compared < depth:
        own = rank[order[slots]]
        alike = np.zeros(len(slots), bool)
        alike[1:] = own[1:] == own[:-1]
        alike[:-1] |= alike[1:]
        alike &= known[slots] > compared
        slots = slots[alike]
        if not len(slots):
            break
        places = order[slots]
        both = rank[places] * (len(codes) + 1) + rank[np.minimum(places + compared, len(codes) - 1)]
        moved = np.argsort(both, kind="stable")
        order[slots], known[slots], both = places[moved], known[slots][moved], both[moved]
        starts = np.flatnonzero(np.diff(both, prepend=-1))
        rank[order[slots]] = np.repeat(slots[starts], np.diff(starts, append=len(slots))) + 1
        compared *= 2
    return order, keys


def _bound(codes: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each range of the suffix array, the first place in it whose word ``at`` words on is not below ``word``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        below = open_ & (codes[np.minimum(order[np.minimum(middle, len(order) - 1)] + at, len(codes) - 1)] < word)
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


class ItemSuffixes:
    """The words of all test items in a row, a 0 after each, and which suffixes can start a match."""

    def __init__(self, items: pa.Table, window: int):
        self.vocabulary: dict[bytes, int] = {}
        listed, self.names, starts = [], [], [0]
        for name, text in zip(items.column(0).to_pylist(), items.column(1).to_pylist()):
            words = folded_words((text or "").encode())
            if words:
                listed += [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words] + [0]
                self.names.append(name)
                starts.append(len(listed))
        self.codes = np.array(listed + [0], np.int64)
        self.starts = np.array(starts)
        self.bits = max(1, len(self.vocabulary).bit_length())
        length = np.diff(self.starts) - 1
        self.longest = int(length.max(initial=0))
        item = np.repeat(np.arange(len(length)), length + 1)
        needed = np.minimum(window, length)[item]
        left = self.starts[1:][item] - 1 - np.arange(len(item))
        self.places = np.flatnonzero(left >= np.maximum(needed, 1))
        self.needed = needed[self.places]

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All places of a shard where a window of an item starts: the place, and the window's place among the items' words.

        Also the number of words of each such window. ``codes`` is the shard with its words' numbers, ending in zeros.
        """
        order, keys = suffix_array(codes, self.longest, self.bits)
        packed = np.minimum(63 // self.bits, self.needed)
        value = np.zeros(len(self.places), np.int64)
        for k in range(63 // self.bits):
            word = self.codes[np.minimum(self.places + k, len(self.codes) - 1)]
            value = (value << self.bits) | np.where(k < packed, word, 0)
        low = np.searchsorted(keys, value)
        high = np.searchsorted(keys, value + (1 << (self.bits * (63 // self.bits - packed))))
        at = packed.copy()
        todo = np.flatnonzero((low < high) & (at < self.needed))
        while len(todo):
            word = self.codes[self.places[todo] + at[todo]]
            start = _bound(codes, order, low[todo], high[todo], at[todo], word)
            high[todo] = _bound(codes, order, start, high[todo], at[todo], word + 1)
            low[todo] = start
            at[todo] += 1
            todo = todo[(low[todo] < high[todo]) & (at[todo] < self.needed[todo])]
        count = np.maximum(high - low, 0)
        chosen = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(chosen)) - np.repeat(np.cumsum(count) - count, count)
        return order[low[chosen] + within], self.places[chosen], self.needed[chosen]

    def matches(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """The longest verbatim matches in a shard: number of the item, start in the item, start in the shard, words."""
        place, item_place, needed = self.occurrences(codes)
        # Windows that follow each other in both texts are one match.
        order = np.lexsort((place, place - item_place))
        place, item_place, needed = place[order], item_place[order], needed[order]
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(place) != 1) | (np.diff(item_place) != 1)
        first = np.flatnonzero(new)
        words = np.diff(first, append=len(place)) - 1 + needed[first]
        item = np.searchsorted(self.starts, item_place[first], "right") - 1
        return item, item_place[first] - self.starts[item], place[first], words


def _shards(texts: pa.Array, words: dict[bytes, int], pad: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbered words of consecutive texts with a 0 after each text, and where each text starts; 0 stands for other words."""
    parts, starts = [], [0]
    for text in texts:
        found = folded_words((text.as_py() or "").encode())
        parts.append(np.fromiter(map(words.get, found, repeat(0)), np.int64, len(found)))
        starts.append(starts[-1] + len(found) + 1)
        if starts[-1] > SHARD_WORDS:
            yield _joined(parts, pad), np.array(starts)
            parts, starts = [], [0]
    if parts:
        yield _joined(parts, pad), np.array(starts)


def _joined(parts: list[np.ndarray], pad: int) -> np.ndarray:
    gap = np.zeros(1, np.int64)
    return np.concatenate([piece for part in parts for piece in (part, gap)] + [np.zeros(pad, np.int64)])


def _finder(items: pa.Table, window: int):
    """A function of text columns that gives each text's number of words and matches with the items."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        suffixes = ItemSuffixes(items, window)
        names = pa.array(suffixes.names, pa.string())
        for texts in batches:
            sizes, counts, found = [], [], []
            for codes, starts in _shards(texts, suffixes.vocabulary, max(suffixes.longest, 1)):
                item, item_start, place, words = suffixes.matches(codes)
                text = np.searchsorted(starts, place, "right") - 1
                order = np.lexsort((item, place))
                found.append([x[order] for x in (item, item_start, place - starts[text], words)])
                counts.append(np.bincount(text, minlength=len(starts) - 1))
                sizes.append(np.diff(starts) - 1)
            item, item_start, start, words = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
            match = pa.StructArray.from_arrays(
                [names.take(pa.array(item)), pa.array(item_start.astype(np.int32)), pa.array(start), pa.array(words.astype(np.int32))],
                ["item_id", "item_start", "start", "words"])
            ends = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
            size = np.concatenate([np.zeros(0, np.int64), *sizes])
            yield pa.StructArray.from_arrays([pa.array(size), pa.ListArray.from_arrays(pa.array(ends), match)], ["n_words", "matches"])

    return find


def with_matches(
    docs: DataFrame, items: DataFrame, into: str = "found", text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", window: int = WINDOW, item_chars: int = ITEM_CHARS,
) -> DataFrame:
    """Add a column with each document's number of words and its ``matches`` with the items, by their start.

    A match is the longest verbatim run at its place: the item's id as text, where it starts in the item and in the
    document (in words, from 0), and its words. All rows and other columns stay as they are. A null or empty text, or one
    without any word, has no match, and such items match nothing. Items may repeat; each row of them is looked for.
    """
    wanted = items.select(F.col(item_id_col).cast("string").alias("name"), F.col(item_text_col).alias("text"))
    parts: list[str] = []
    for part in table_parts(wanted.filter("text is not null"), "text", item_chars):
        if parts:  # written first, so a task never holds two parts
            docs = settled(docs, "item-matches")
        name = free_name(docs, "matches_of_part")
        docs = docs.withColumn(name, F.arrow_udf(_finder(part, window), FOUND)(F.col(text_col)))
        parts.append(name)
    if not parts:
        nothing = pa.table({"name": pa.array([], pa.string()), "text": pa.array([], pa.string())})
        return docs.withColumn(into, F.arrow_udf(_finder(nothing, window), FOUND)(F.col(text_col)))
    if len(parts) == 1:
        return docs.withColumnRenamed(parts[0], into)
    every = F.array_sort(F.concat(*[F.col(p)["matches"] for p in parts]),
                         lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0))
    return docs.withColumn(into, F.struct(F.col(parts[0])["n_words"].alias("n_words"), every.alias("matches"))).drop(*parts)


def matched_words(matches: Column) -> Column:
    """Number of a document's words that are in at least one match; matches are in order of their start."""
    def add(seen: Column, match: Column) -> Column:
        end = match["start"] + match["words"]
        fresh = F.greatest(end - F.greatest(seen["end"], match["start"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["n"] + fresh).alias("n"))

    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(matches, none, add, lambda seen: seen["n"])


def drop_contaminated(docs: DataFrame, items: DataFrame, **how) -> DataFrame:
    """The documents without any match; rows and columns as they were. Takes the settings of :func:`with_matches`."""
    found = free_name(docs, "found")
    return with_matches(docs, items, found, **how).filter(F.size(F.col(found)["matches"]) == 0).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its words, those inside benchmark passages, and the benchmark items found in it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_matches(docs, read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("found.matches.item_id")))
    hit = matched_words(F.col("found.matches"))
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.size("found.matches") > 0).alias("contaminated"),
    )
