"""Ranked search by words, with hashed sketches that bound every document's score before it is computed.

A word's impact on a document grows with its share of the text. Each document's impacts are folded into a short
sketch: every word has a slot, and a slot keeps the highest impact of its words. Looking up a query's words in a sketch
gives a score that the document can't exceed. All queries are looked up at once, as one product of matrices. For each
query, documents are then scored exactly in descending order of their bounds, until no bound reaches the
score that the last place of the ranking already has.

Words are runs of letters, digits and non-ASCII characters, with A to Z in lower case.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, count
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kiln.llm.shared import table_parts
from kiln.llm.words import folded_words
from kiln.sources.tables import read_table

SLOTS = 1024
# Documents whose sketches are held at once, and documents scored between two looks at the threshold.
SKETCHED, SCORED = 1024, 64
# Queries whose words meet the sketches in one product, and characters of queries that tasks hold at once.
QUERY_COLUMNS, QUERY_CHARS = 1024, 1 << 24
# How much a text's length counts in an impact, in hundredths.
LENGTH_WEIGHT = 75


def _utf8(texts: pa.Array) -> list[bytes]:
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def word_weight(documents: int, holding: int) -> int:
    """A word's weight, higher the fewer documents hold it, in thousandths."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


class Queries:
    """Query texts as numbered words with how often each occurs."""

    def __init__(self, texts: list[bytes]):
        self.vocabulary: dict[bytes, int] = {}
        self.words, self.times = [], []
        for text in texts:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in folded_words(text)]
            unique, times = np.unique(np.array(ids, np.int64), return_counts=True)
            self.words.append(unique)
            self.times.append(times)

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        """Set each query word's weight, times its occurrences in the query."""
        weight = np.array([word_weight(documents, holding.get(i, 0)) for i in range(len(self.vocabulary))], np.int64)
        self.weights = [weight[w] * t for w, t in zip(self.words, self.times)]
        self.slots = np.array([crc32(w) % SLOTS for w in self.vocabulary], np.int64)

    def lookup(self, first: int, last: int) -> np.ndarray:
        """Weights by slot (rows) for some of the queries (columns)."""
        table = np.zeros((SLOTS, last - first))
        for column in range(first, last):
            np.add.at(table[:, column - first], self.slots[self.words[column]], self.weights[column])
        return table


class Sketches:
    """Some documents' impacts, exact for the queries' words and folded into slots for all words."""

    def __init__(self, texts: list[bytes], vocabulary: dict[bytes, int], documents: int, all_words: int):
        seen = defaultdict(count().__next__)
        listed = [folded_words(t) for t in texts]
        sizes = np.array([len(w) for w in listed], np.int64)
        ids = np.fromiter(map(seen.__getitem__, chain.from_iterable(listed)), np.int64, sizes.sum())
        own = np.repeat(np.arange(len(texts)), sizes)
        pairs, times = np.unique(own * max(len(seen), 1) + ids, return_counts=True)
        doc, word = np.divmod(pairs, max(len(seen), 1))
        spread = 100 - LENGTH_WEIGHT + (LENGTH_WEIGHT * sizes * documents) // max(all_words, 1)
        impact = (1_000_000_000 * times) // (1000 * times + 8 * spread[doc])

        slot = np.fromiter((crc32(w) % SLOTS for w in seen), np.int64, len(seen))
        folded = np.zeros(len(texts) * SLOTS, np.int64)
        np.maximum.at(folded, doc * SLOTS + slot[word], impact)
        # Whole numbers below 2^53, so their products and sums are exact.
        self.highest = folded.reshape(len(texts), SLOTS).astype(np.float64)

        asked = np.fromiter((vocabulary.get(w, -1) for w in seen), np.int64, len(seen))[word]
        held = asked >= 0
        self.size = max(len(vocabulary), 1)
        keys = doc[held] * self.size + asked[held]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.impacts = np.append(impact[held][order], 0)

    def scores(self, docs: np.ndarray, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of the chosen documents for one query."""
        keys = docs[:, None] * self.size + words
        at = np.searchsorted(self.keys, keys)
        return (np.where(self.keys[at] == keys, self.impacts[at], 0) * weights).sum(axis=1)


class Ranking:
    """The best documents of one query so far, ties to smaller ids."""

    def __init__(self, places: int):
        self.places = places
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def threshold(self) -> int:
        """The score that a document needs to be ranked."""
        return int(self.scores[-1]) if len(self.scores) == self.places else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids[scores > 0]), np.append(self.scores, scores[scores > 0])
        best = np.lexsort((ids, -scores))[: self.places]
        self.ids, self.scores = ids[best], scores[best]


def _rank(ids: np.ndarray, sketches: Sketches, queries: Queries, rankings: list[Ranking]) -> None:
    """Let some documents into the rankings, exact scores only for those whose bound reaches the threshold."""
    for first in range(0, len(rankings), QUERY_COLUMNS):
        last = min(first + QUERY_COLUMNS, len(rankings))
        bounds = (sketches.highest @ queries.lookup(first, last)).T
        needed = np.array([r.threshold() for r in rankings[first:last]])
        for column in np.flatnonzero((bounds >= needed[:, None]).any(axis=1)):
            bound, ranking, number = bounds[column], rankings[first + column], first + column
            order = np.flatnonzero(bound >= needed[column])
            order = order[np.argsort(-bound[order], kind="stable")]
            at = 0
            while at < len(order) and bound[order[at]] >= ranking.threshold():
                chosen = order[at : at + SCORED]
                ranking.add(ids[chosen], sketches.scores(chosen, queries.words[number], queries.weights[number]))
                at += SCORED


def _statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Number of documents with a word, of all their words, and of the documents that hold each query word."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = words = 0
        holding = np.zeros(len(vocabulary), np.int64)
        asked = vocabulary.keys()
        for batch in batches:
            for text in _utf8(batch.column(1)):
                found = folded_words(text)
                documents, words = documents + bool(found), words + len(found)
                held = [vocabulary[w] for w in asked & set(found)]
                holding[held] += 1
        held = np.flatnonzero(holding)
        yield pa.record_batch([pa.array([-2, -1, *held]), pa.array([documents, words, *holding[held]])], ["word", "n"])

    counted = docs.mapInArrow(tally, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    totals = {r["word"]: r["n"] for r in counted}
    return totals.pop(-2, 0), totals.pop(-1, 0), totals


def _search(docs: DataFrame, asked: pa.Table, schema: StructType, places: int) -> DataFrame:
    """The best documents of each query in every partition, then of all partitions."""
    names, queries = asked.column(0).combine_chunks(), Queries(_utf8(asked.column(1).combine_chunks()))
    documents, words, holding = _statistics(docs, queries.vocabulary)
    queries.weigh(documents, holding)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(places) for _ in queries.words]
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            for first in range(0, batch.num_rows, SKETCHED):
                part = batch.slice(first, SKETCHED)
                sketches = Sketches(_utf8(part.column(1)), queries.vocabulary, documents, words)
                _rank(part.column(0).to_numpy(), sketches, queries, rankings)
        query = np.repeat(np.arange(len(rankings)), [len(r.ids) for r in rankings])
        ids, scores = np.concatenate([r.ids for r in rankings]), np.concatenate([r.scores for r in rankings])
        yield pa.record_batch([pa.array(query), names.take(pa.array(query)), pa.array(ids), pa.array(scores)], [f.name for f in schema])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    found = docs.mapInArrow(search, schema).withColumn("rank", F.row_number().over(best))
    return found.filter(F.col("rank") <= places).select("name", "rank", "doc", "score")


def search_texts(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id",
    query_text_col: str = "text", places: int = 10, query_chars: int = QUERY_CHARS,
) -> DataFrame:
    """The best documents of each query: the query's id, ``rank`` from 1, the document's id (a whole number) and ``score``.

    Only scores above 0 are ranked, equal ones by ascending id. Null, empty and wordless texts are never found and don't
    count in the statistics; such queries find nothing. Documents without an id count but are not ranked. Each row of ``queries`` is a
    query, also if several share an id; documents that share an id are ranked one by one. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("name"), F.col(query_text_col).alias("text")).filter("text is not null")
    schema = StructType([StructField("query", rows.schema["doc"].dataType), asked.schema["name"],
                         StructField("doc", rows.schema["doc"].dataType), StructField("score", rows.schema["doc"].dataType)])
    parts = [_search(rows, part, schema, places) for part in table_parts(asked, "text", query_chars)]
    found = reduce(DataFrame.unionAll, parts) if parts else docs.sparkSession.createDataFrame([], schema).select(
        "name", F.lit(0).alias("rank"), "doc", "score")
    return found.select(F.col("name").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
