"""Find secrets: fixed rules first, then everything that is written like a known credential.

The rules find values after words such as ``password``, access keys and long hexadecimal numbers. What they
find in the corpus are labelled examples, from which one probabilistic automaton per kind is learned. One more is learned from
ordinary tokens: those whose parts are plain words or numbers, which credentials are not. All other tokens outside of the
rules' spans are candidates. One is a secret if a credential's automaton explains it much better than the ordinary
one, and about as well as the examples that the automaton was learned from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import nsmallest
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.automata import Automaton
from kiln.llm.shared import settled
from kiln.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Runs of the characters that credentials are written in; a candidate is as long as the shortest value that a rule takes.
TOKEN, LEAST_CHARS = re.compile(r"[A-Za-z0-9+/_.=-]+"), 6
# What plain words and numbers don't hold: a digit beside a letter, or a capital after a small letter.
MIXED = re.compile(r"[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]")
# Shortest ordinary token that is learned from.
ORDINARY = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
KINDS = ["assign", "access", "hex", "format"]

# Examples per kind that the automata learn from, and the longest example that is used.
EXAMPLES, EXAMPLE_CHARS = 1000, 128
# Least log-odds of a credential's format, for each character, and how much less likely than its examples a credential may be.
LEAST_ODDS, SLACK = 0.35, 0.5

# Character classes: digits, letters that occur in hexadecimal numbers, other small and capital letters.
CLASSES = str.maketrans(
    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "0" * 10 + "a" * 6 + "z" * 20 + "Z" * 26
)
FOUND = "array<struct<kind string, start int, stop int, value string>>"


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """What the rules find: kind, start, end and the credential itself, by start and kind."""
    found = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, taken: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Tokens other than plain words and numbers that no rule's span touches; ``taken`` has those spans by their start."""
    found, end, span, reached = [], 0, 0, 0
    for mixed in MIXED.finditer(text):
        start = mixed.start()
        if start < end:  # in the token before
            continue
        while start > end and TOKEN.match(text[start - 1]):
            start -= 1
        end = TOKEN.match(text, start).end()
        while span < len(taken) and taken[span][1] < end:
            reached = max(reached, taken[span][2])
            span += 1
        if end - start >= LEAST_CHARS and reached <= start:
            found.append(("format", start, end, text[start:end]))
    return found


def ordinary_tokens(texts: Iterator[str], examples: int = EXAMPLES) -> list[str]:
    """Long tokens of plain words and numbers, no more than ``examples``: those with the lowest hashes."""
    tokens = {t for text in texts for t in ORDINARY.findall(text) if len(t) <= EXAMPLE_CHARS and not MIXED.search(t)}
    return nsmallest(examples, tokens, key=lambda t: (crc32(t.encode()), t))


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        base = [base_spans(t) for t in batch["t"]]
        more = [candidates(t, b) for t, b in zip(batch["t"], base)]
        ordinary = [ordinary_tokens(batch["t"])] + [[]] * (len(batch) - 1)  # of the whole batch, kept in its first row
        yield pd.DataFrame({"id": batch["id"], "base": base, "more": more, "ordinary": ordinary[: len(batch)]})


class Format:
    """How one kind of token is written, and how likely its least likely example is, per character."""

    def __init__(self, examples: list[str]):
        shapes = [e.translate(CLASSES) for e in examples]
        self.automaton = Automaton(shapes)
        self.least = min(self.likelihood(s) for s in set(shapes))

    def likelihood(self, shape: str) -> float:
        return self.automaton.log_likelihood(shape) / len(shape)


def learn_formats(found: DataFrame, examples: int = EXAMPLES) -> dict[str, Format]:
    """Formats by kind from a bounded number of distinct values of each, chosen by hash; ``format`` is the ordinary one."""
    labelled = found.select(F.explode("base").alias("s")).select("s.kind", "s.value")
    plain = found.select(F.lit("format").alias("kind"), F.explode("ordinary").alias("value"))
    values = labelled.union(plain).filter(F.length("value") <= EXAMPLE_CHARS).distinct()
    learned = {}
    for kind in KINDS:
        picked = values.filter(F.col("kind") == kind).orderBy(F.crc32("value"), "value").limit(examples).collect()
        if picked:
            learned[kind] = Format([r["value"] for r in picked])
    return learned


def format_odds(value: str, formats: dict[str, Format]) -> float | None:
    """Log-odds per character that a value is written like a credential and not like an ordinary token.

    None if no kind of credential is written like it.
    """
    shape = value.translate(CLASSES)
    likely = [(f.likelihood(shape), f.least) for kind, f in formats.items() if kind != "format"]
    fitting = [odds for odds, least in likely if odds >= least - SLACK]
    return max(fitting) - formats["format"].likelihood(shape) if fitting else None


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_odds: float = LEAST_ODDS) -> DataFrame:
    """Secrets of every whole text: the id and ``spans`` (``kind, start, stop, value, odds``) by start and kind.

    Positions count code points, ``stop`` is exclusive. ``odds`` is null for what the rules found. Null and empty
    texts have no spans. Without a labelled or an ordinary example to learn from, only the rules' spans are returned.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = settled(rows.mapInPandas(_search, f"id {id_type}, base {FOUND}, more {FOUND}, ordinary array<string>"), "secret-candidates")
    formats = learn_formats(found)
    able = "format" in formats and len(formats) > 1

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = []
            for base, more in zip(batch["base"], batch["more"]):
                all_spans = [{**s, "odds": None} for s in base]
                for s in more if able else []:
                    odds = format_odds(s["value"], formats)
                    if odds is not None and odds >= least_odds:
                        all_spans.append({**s, "odds": odds})
                spans.append(sorted(all_spans, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
            yield pd.DataFrame({"id": batch["id"], "spans": spans})

    schema = f"id {id_type}, spans array<struct<kind string, start int, stop int, value string, odds double>>"
    return found.mapInPandas(score, schema).withColumnRenamed("id", id_col)


def span_digests(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts by rule, a digest of the rules' spans and all spans as text (``kind:start:stop``)."""
    base = F.filter("spans", lambda s: s["odds"].isNull())
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return scanned.select(
        id_col, count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(told(base), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return span_digests(scan_secrets(read_table(spark, folder, "documents")))
