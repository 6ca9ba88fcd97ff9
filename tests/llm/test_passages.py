"""Passage search, ranked search and periodic runs against brute force on small tables; all texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from kiln.llm import decontaminate, lexical_search, periodic_runs

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
UPPER = str.maketrans({chr(c + 32): chr(c) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, found string, matches_of_part int, query int, name string, rank int"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def sentence(draw, n, letters="abcdeé"):
    return " ".join("".join(draw.choices(letters, k=2)) for _ in range(n))


@pytest.fixture(scope="module")
def items():
    draw = random.Random(7)
    return [(i, sentence(draw, n)) for i, n in enumerate([25, 14, 10, 3, 1])] + [(7, None), (8, ""), (9, "-- !"), (None, sentence(draw, 12))]


@pytest.fixture(scope="module")
def docs(items):
    draw = random.Random(8)
    texts = [sentence(draw, 80) for _ in range(60)] + [None, "", "?!", "É é İ\xa0ß 12", sentence(draw, 40_000)]
    for at, (item, length, first) in enumerate([(0, 25, 0), (0, 12, 5), (0, 9, 5), (1, 14, 0), (2, 10, 0), (8, 12, 0), (0, 25, 0)]):
        passage = items[item][1].translate(UPPER).split()[first : first + length]
        texts[at] = texts[at] + "\n" + ",  ".join(passage) + "; " + texts[at + 1]
    texts += [texts[0]] * 3
    return [(i, t, "x", 1, 2, "y", 3) for i, t in enumerate(texts)] + [(None, texts[0], "x", 1, 2, "y", 3)]


def matched(text, items, window):
    """Number of hit words and the found items, by comparing every window."""
    own, hit, found = words(text), set(), set()
    for name, item in items:
        asked = words(item)
        size = min(window, len(asked))
        windows = {tuple(asked[i : i + size]) for i in range(len(asked) - size + 1)} if asked else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(own), len(hit), found


@pytest.mark.parametrize("item_chars", [1 << 25, 60])
def test_passages_of_items(spark, docs, items, item_chars):
    table, tests = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.with_matches(table, tests, "hits", item_chars=item_chars)
    assert rows.columns == [*table.columns, "hits"]
    got = rows.select("text", "hits", decontaminate.matched_words(rows["hits.matches"])).collect()
    assert len(got) == len(docs)
    for text, hits, hit in got:
        n, n_hit, found = matched(text, items, 10)
        assert (hits["n_words"], hit, {str(m["item_id"]) for m in hits["matches"]}) == (n, n_hit, found)
        own = words(text)
        for m in hits["matches"]:
            assert any(str(name) == str(m["item_id"]) and words(item)[m["item_start"] :][: m["words"]] == own[m["start"] :][: m["words"]]
                       for name, item in items)
    longest = {m["words"] for text, hits, _ in got if text == docs[0][1] for m in hits["matches"] if m["item_id"] == "0"}
    assert longest == {25}


def test_contaminated_documents_go(spark, docs, items):
    table, tests = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    kept = decontaminate.drop_contaminated(table, tests)
    assert kept.columns == table.columns
    clean = [r for r in docs if not matched(r[1], items, 10)[2]]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, clean))
    assert decontaminate.drop_contaminated(table, tests.limit(0)).count() == len(docs)
    assert decontaminate.drop_contaminated(table.limit(0), tests).count() == 0


def ranked(docs, items, places):
    held = [(d, Counter(words(t))) for d, t, *_ in docs]
    held = [(d, c) for d, c in held if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    holding = Counter(w for _, c in held for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * k + 1))) for w, k in holding.items()}
    rows = []
    for name, item in items:
        scores = []
        for d, c in held:
            spread = 25 + 75 * sum(c.values()) * n // total
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * spread)) for w in words(item) if w in c)
            if score and d is not None:
                scores.append((-score, d))
        rows += [(name, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:places], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("query_chars", [1 << 24, 60])
def test_ranked_search(spark, docs, items, query_chars):
    table, tests = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search_texts(table, tests, places=7, query_chars=query_chars)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == ranked(docs, items, 7)


def test_ranked_search_of_nothing(spark, docs, items):
    table, tests = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    assert lexical_search.search_texts(table, tests.limit(0)).count() == 0
    assert lexical_search.search_texts(table.limit(0), tests).count() == 0


def runs_of(text, least):
    """Runs found by trying every period at every place."""
    own, found = text.split(), {}
    for period in range(1, len(own) // 2 + 1):
        start = 0
        while start + period < len(own):
            end = start
            while end + period < len(own) and own[end] == own[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_periodic_runs(spark):
    draw = random.Random(9)
    texts = [None, "", " \t", "one", "a " * 500, "a b " * 6, ("a b " * 6)[:-4], "x " + "la  la\nlo " * 9 + "y"]
    for _ in range(300):
        own = draw.choices("abcdefgh"[: draw.randint(1, 8)], k=draw.randint(1, 70))
        start, period = draw.randrange(len(own)), draw.randint(1, 20)
        texts.append(" ".join(own[:start] + (own[start : start + period] * 40)[: draw.randint(0, 60)] + own[start:]))
    rows = [(i, t, "x", 1, 2, "y", 3) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r["runs"] for r in periodic_runs.with_runs(table, "runs").collect()}
    for i, text in enumerate(texts):
        runs, own = runs_of(text or "", 12), (text or "").split()
        assert sorted((r["start"], r["length"], r["period"]) for r in got[i]["runs"]) == runs
        repeats = {at for s, n, p in runs for at in range(s + p, s + n)}
        assert got[i]["collapsed"] == " ".join(w for at, w in enumerate(own) if at not in repeats)
    told = {r["doc_id"]: r for r in periodic_runs.describe_runs(table).collect()}
    assert (told[0]["n_runs"], told[0]["start"], told[0]["exponent_milli"]) == (0, None, None)
    assert (told[7]["start"], told[7]["length"], told[7]["period"], told[7]["exponent_milli"]) == (1, 27, 3, 9000)
    assert periodic_runs.describe_runs(table.limit(0)).count() == 0
