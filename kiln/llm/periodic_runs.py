"""Find runs of words that repeat themselves (one line over and over, a looping list) with suffix trees.

A run is a stretch of words with a smallest period ``q``: words ``q`` apart are the same, and no neighbouring word continues it.
Every run holds a Lyndon word of ``q`` words, one that is smaller than all its own suffixes, and which is the longest such word at its
place in the order of words or in the reverse order. So for each place and both orders that word is taken and extended
to both sides as far as the period holds. How far follows from two suffix trees, built by Ukkonen's method: the lowest common
ancestor of two leaves tells how far two places agree, to the right in the tree of the words and to the left in that of the
reversed words. A tour of the tree and a table of minima over it answer that at once, for all places together.

Most words can't be in a run: a run of at least ``least`` words repeats each of its passages of half that length.
Trees are built only for the stretches whose words all lie in such repeated passages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.shared import free_name
from kiln.llm.words import mixed

LEAST = 12
# Words looked at together; a longer text is looked at alone.
CHUNK_WORDS = 1 << 20

FOUND = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def suffix_tree(text: list[int], size: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's suffix tree of numbers below ``size``; the last one must be 0 and stand nowhere else.

    Returns the children by ``node * size + first number``, and where each node's edge starts and ends in the text.
    The root is node 0; leaves end at the text's end.
    """
    children: dict[int, int] = {}
    start, end, link = [0], [0], [0]
    node = edge = length = pending = 0
    for i, number in enumerate(text):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = i
            key = node * size + text[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(start)
                start.append(i)
                end.append(len(text))
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = start[child]
                span = end[child] - first
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                if text[first + length] == number:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                inner = len(start)
                start += (first, i)
                end += (first + length, len(text))
                link += (0, 0)
                children[key] = inner
                children[inner * size + number] = inner + 1
                start[child] = first + length
                children[inner * size + text[first + length]] = child
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return children, start, end


class Suffixes:
    """The suffixes of a row of numbers from 1 up, in order, with how far any two of them agree."""

    def __init__(self, codes: np.ndarray):
        text = [*codes.tolist(), 0]
        size = int(codes.max()) + 1
        children, start, end = suffix_tree(text, size)
        keys = np.fromiter(children.keys(), np.int64, len(children))
        order = np.argsort(keys)
        below = np.fromiter(children.values(), np.int64, len(children))[order]
        parents = keys[order] // size
        self.below = below.tolist()
        self.first = np.searchsorted(parents, np.arange(len(start) + 1)).tolist()
        self.ends_here = np.isin(np.arange(len(start)), parents[keys[order] % size == 0]).tolist()
        self.span = (np.array(end) - np.array(start)).tolist()
        self.length = len(text)
        self.leaves, between = self.tour()
        self.rank = np.empty(self.length, np.int64)
        self.rank[self.leaves] = np.arange(self.length)
        self.minima = [np.array(between, np.int32)]
        while 2 << (len(self.minima) - 1) < self.length:
            last, step = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def tour(self, backwards: bool = False) -> tuple[list[int], list[int]]:
        """Suffixes in the order of the leaves, and the depth of the highest node passed between each two of them.

        ``backwards`` takes larger numbers first; the end of the text comes before all of them either way.
        """
        below, first, span, length = self.below, self.first, self.span, self.length
        depth = [0] * len(span)
        leaves, between, todo = [], [], [0]
        while todo:
            node = todo.pop()
            if node < 0:
                between.append(depth[~node])
                continue
            low, high = first[node], first[node + 1]
            own = depth[node]
            if low == high:
                leaves.append(length - own)
                continue
            inner = below[low:high]
            if backwards:
                inner = inner[:1] + inner[:0:-1] if self.ends_here[node] else inner[::-1]
            for child in inner[:0:-1]:
                depth[child] = own + span[child]
                todo += (child, ~node)
            depth[inner[0]] = own + span[inner[0]]
            todo.append(inner[0])
        return leaves, between

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at two places have in common from their start; the places differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp(high - low)[1] - 1
        found = np.zeros(len(a), np.int64)
        for k, minima in enumerate(self.minima):
            here = np.flatnonzero(level == k)
            found[here] = np.minimum(minima[low[here]], minima[high[here] - (1 << k)])
        return found


def next_smaller(leaves: list[int]) -> np.ndarray:
    """For each place but the last, the next one whose suffix comes before its own in the given order."""
    rank = [0] * len(leaves)
    for number, place in enumerate(leaves):
        rank[place] = number
    following = list(range(1, len(leaves) + 1))
    for place in range(len(leaves) - 2, -1, -1):
        own, other = rank[place], place + 1
        while rank[other] > own:
            other = following[other]
        following[place] = other
    return np.array(following[:-1], np.int64)


def periodic_runs(codes: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Runs in a row of numbers from 1 up: rows of start, length and smallest period, by start and then period."""
    rightward, leftward = Suffixes(codes), Suffixes(codes[::-1])
    place, total, found = np.arange(len(codes)), len(codes), []
    for backwards in (False, True):
        leaves = rightward.tour(True)[0] if backwards else rightward.leaves
        other = next_smaller(leaves)
        period = other - place
        left = np.zeros(total, np.int64)
        left[1:] = leftward.agree(total - place[1:], total - other[1:])
        length = left + period + rightward.agree(place, other)
        run = length >= np.maximum(least, 2 * period)
        found.append(np.stack([place - left, period, length], axis=1)[run])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def stretches(codes: np.ndarray, owner: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches that can hold a run: all their words lie in passages that the stretch repeats.

    ``owner`` numbers the text of each word. A run of ``least`` words or more repeats every passage of half that length, so no run
    is outside of the stretches or reaches beyond one. They shrink until each repeats its passages within itself.
    """
    passage, place = (least + 1) // 2, np.arange(len(codes))
    while len(codes) >= passage:
        starts = np.flatnonzero(owner[: len(owner) - passage + 1] == owner[passage - 1 :])
        hashes = owner[starts].astype(np.uint64)
        for k in range(passage):
            hashes = mixed(hashes) + codes[starts + k].astype(np.uint64)
        order = np.argsort(hashes)
        same = np.flatnonzero(np.diff(hashes[order]) == 0)
        again = starts[np.union1d(order[same], order[same + 1])]
        edges = np.bincount(again, minlength=len(codes) + 1) - np.bincount(again + passage, minlength=len(codes) + 1)
        covered = np.cumsum(edges)[:-1] > 0
        if covered.all():
            break
        codes, place, owner = codes[covered], place[covered], owner[covered]
        owner = np.cumsum((np.diff(place, prepend=-1) != 1) | (np.diff(owner, prepend=-1) != 0))
    if len(codes) < passage:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return place[first], place[np.append(first[1:], len(place)) - 1] + 1


def text_runs(texts: list[list[bytes]], least: int = LEAST) -> list[np.ndarray]:
    """The runs of each text, given as words."""
    numbers = defaultdict(count(1).__next__)
    sizes = np.array([len(t) for t in texts], np.int64)
    codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    begins = np.cumsum(sizes) - sizes
    found: list[list[np.ndarray]] = [[] for _ in texts]
    owner = np.repeat(np.arange(len(texts)), sizes)
    for start, end in zip(*stretches(codes, owner, least)):
        if end - start >= least:
            own = np.unique(codes[start:end], return_inverse=True)[1] + 1
            runs = periodic_runs(own, least)
            runs[:, 0] += start - begins[owner[start]]
            found[owner[start]].append(runs)
    return [np.concatenate(runs) if runs else np.zeros((0, 3), np.int64) for runs in found]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """Texts as words, parted at white space, so many at a time that they have about ``CHUNK_WORDS`` words."""
    held, size = [], 0
    for text in texts.cast(pa.binary()):
        held.append((text.as_py() or b"").split())
        size += len(held[-1])
        if size >= CHUNK_WORDS:
            yield held
            held, size = [], 0
    yield held


def with_runs(docs: DataFrame, into: str = "found", text_col: str = "text", least: int = LEAST) -> DataFrame:
    """Add a column with each text's ``n_words``, its ``runs`` of at least ``least`` words, and the text ``collapsed``.

    Words are parted by ASCII white space and numbered from 0. A run has its ``start``, ``length`` and smallest ``period``; it counts
    if it holds its period at least twice. Runs come by start, then period. The collapsed text keeps the first period of each run and
    has one space between words. Null and empty texts have no words and collapse to an empty text. All rows and other columns stay.
    """

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, counts, runs, collapsed = [], [], [np.zeros((0, 3), np.int64)], []
            for chunk in _chunks(texts):
                for words, found in zip(chunk, text_runs(chunk, least)):
                    sizes.append(len(words))
                    counts.append(len(found))
                    runs.append(found)
                    collapsed.append(without_repeats(words, found))
            start, length, period = np.concatenate(runs).T
            run = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), run), pa.array(collapsed, pa.string())],
                ["n_words", "runs", "collapsed"])

    return docs.withColumn(into, F.arrow_udf(find, FOUND)(F.col(text_col)))


def describe_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST) -> DataFrame:
    """Per document: number of runs, the longest one (ties to the first, then the shorter period), and digests.

    ``exponent_milli`` is how often the longest run holds its period, in thousandths. ``runs_sha256`` is over a line
    ``start,length,period`` for each run, ``collapsed_sha256`` over the collapsed text.
    """
    found = free_name(docs, "found")
    runs = F.col(found)["runs"]
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], F.concat(r["period"].cast("string"), F.lit("\n")))), "")
    return with_runs(docs, found, text_col, least).select(
        id_col, F.size(runs).cast("long").alias("n_runs"), (-longest["s"]).alias("start"), longest["n"].alias("length"),
        (-longest["p"]).alias("period"), F.floor(longest["n"] * 1000 / -longest["p"]).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col(found)["collapsed"].cast("binary"), 256).alias("collapsed_sha256"),
    )
