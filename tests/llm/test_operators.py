"""Corpus operators on small tables with odd rows; all texts, chats and credentials are made up for the test."""

import hashlib
import os
import random
import time
import tracemalloc

import numpy as np
import pytest
import tiktoken

from kiln.llm import (
    byte_bpe, chat_format, components, exact_dedup, html_text, language_id, mix_sources, near_dedup, secret_scan, toxicity,
    vector_search,
)

SCHEMA = "doc_id long, text string, source string, filter_part int, band string"


def words(n, seed, letters="abcdefghij"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(200, 1)
    texts = [base, base, base.replace(base.split()[50], "changed", 1), words(200, 2), "", None, "", "short", "short ", words(30_000, 3)]
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i else None, i, "x") for i, t in enumerate(texts)], SCHEMA).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(docs):
    found = by_id(exact_dedup.copy_groups(docs, digest_all=True))
    assert {i: r["keep_id"] for i, r in found.items()} == {0: 1, 1: 1, 2: 2, 3: 3, 4: 6, 5: 6, 6: 6, 7: 7, 8: 8, 9: 9}
    assert found[7]["text_sha256"] == hashlib.sha256(b"short").hexdigest() and found[4]["group_size"] == 3
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(by_id(kept)) == [1, 2, 3, 6, 7, 8, 9]


def test_near_copies(docs):
    found = by_id(near_dedup.near_groups(docs))
    assert {i: r["group_id"] for i, r in found.items()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}
    assert sorted(by_id(near_dedup.drop_near_copies(docs))) == [0, 3, 4, 5, 6, 7, 9]


def test_near_copies_in_a_band_that_an_unlike_text_leads(spark):
    def changed(text, times, seed):
        parts, draw = text.split(), random.Random(seed)
        for at in draw.sample(range(5, len(parts) - 5, 6), times):
            parts[at] = f"new{draw.randrange(10**9)}"
        return " ".join(parts)

    base = words(100, 19)
    # The last two texts share a single band, and some of the others, which are like no other text, share it too.
    texts = [changed(base, 3, i) for i in range(40)] + [changed(base, 1, 1019), changed(base, 1, 2019)]
    found = by_id(near_dedup.near_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert found[41]["group_id"] == found[40]["group_id"] == 40


def test_components_write_little(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "settled", lambda df, purpose: written.append(purpose) or df.localCheckpoint())
    label = lambda edges: {r["id"]: r["label"] for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert label([(9, 4), (4, 7), (4, 4), (2, 3)]) == {9: 4, 7: 4, 4: 4, 2: 2, 3: 2}
    assert len(written) == 1  # edges that already lead to the labels need no round
    assert label([(i, i + 1) for i in range(60)]) == dict.fromkeys(range(61), 0)
    assert label([]) == {}


def test_workers_hold_little_beside_the_texts():
    texts = [words(1000, seed) for seed in range(300)]
    near_dedup.sketch(texts[:1])
    tracemalloc.start()
    near_dedup.sketch(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15e6


def test_mix_keeps_every_document_and_limits_repeats(spark, docs):
    drawn = mix_sources.draw_mix(docs).groupBy("doc_id").count().collect()
    assert {r["doc_id"] for r in drawn} == set(range(10)) and max(r["count"] for r in drawn) <= 2
    shares = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    weights = [r["weight"] for r in mix_sources.source_weights(shares, target_entropy=1.2).collect()]
    assert abs(sum(weights) - 1) < 1e-9 and abs(-sum(w * np.log2(w) for w in weights) - 1.2) < 1e-6
    assert mix_sources.mixed_documents(docs).columns == docs.columns


def test_mix_draws_rows_with_null_and_repeated_ids(spark):
    rows = [(None, "a"), (None, "b"), (7, "c"), (7, "d"), (7, "e"), (8, "f")]
    mixed = mix_sources.mixed_documents(spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string"))
    assert sorted((r["text"], r["doc_id"]) for r in mixed.collect()) == sorted((t, i) for i, t in rows)


def test_chat_log_is_folded_and_read_back(spark):
    events = [
        (1, 1, 1, "delta", "user", "hi <|end|>\n<\\|text|>"), (1, 2, 2, "delta", "assistant", "old"), (1, 3, 3, "delta", "user", "gone"),
        (1, 4, 2, "regenerate", "assistant", ""), (1, 5, 2, "delta", "assistant", "new "), (1, 6, 2, "delta", None, "answer"),
        (1, 7, 1, "edit", "user", "hello <|start|>"), (2, 1, 1, None, None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    chats = chat_format.format_chats(log)
    turns = {r[0]: [tuple(t) for t in r[1]] for r in chats.select("conv_id", chat_format.read_turns(chats["formatted"])).collect()}
    assert turns == {1: [("user", "hello <|start|>"), ("assistant", "new answer")], 2: [("", "")]}
    digests = {r["conv_id"]: r for r in chat_format.chat_digests(chats).collect()}
    assert digests[1]["loss_sha256"] == hashlib.sha256(b"new answer").hexdigest() and digests[2]["loss_chars"] == 0


def test_an_edit_replaces_what_comes_before_it_in_the_same_step(spark):
    events = [(1, 5, 1, "delta", "user", "old"), (1, 5, 1, "edit", "user", "new"), (2, 1, 1, "edit", "user", "A"), (2, 1, 1, "edit", "user", "B"),
              (2, 2, 1, "delta", "user", "!")]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    assert {r["conv_id"]: r["text"] for r in chat_format.fold_events(log).collect()} == {1: "new", 2: "B!"}


def test_bpe_equals_the_public_encoder_and_survives_edits(docs):
    lines = byte_bpe.rank_lines()
    ranks = byte_bpe.parse_ranks(lines)
    public = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for i, row in by_id(byte_bpe.encode_texts(docs, lines, decoded=True)).items():
        assert np.frombuffer(row["ids"], "<u4").tolist() == public.encode_ordinary(texts[i])
        assert bytes(row["decoded"]).decode() == texts[i]
    encoder = byte_bpe.PrefixEncoder(ranks)
    data = "überraschungen and ordinary things happen 漢字".encode() * 8
    table = encoder.extend(data, [])
    assert encoder.tokens(table) == byte_bpe.merged(data, ranks)
    changed, repaired = encoder.edit(data, table, 30, 41, b"extraordinary")
    assert repaired == encoder.extend(changed, [])


def test_secrets(spark):
    draw = random.Random(5)
    key = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    rows = [(i, f'{words(20, i)} token = "{key(40)}" internationalisierung{words(1, i)}') for i in range(200)]
    rows += [(900, f"note {key(20)} end"), (901, "secret:token:abcdefg"), (902, None), (903, "AKIA" + "A" * 15)]
    found = by_id(secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(s["kind"], s["start"]) for s in found[900]["spans"]] == [("format", 5)]
    assert all([s["kind"] for s in found[i]["spans"]] == ["assign", "hex"] for i in range(200))
    assert not found[901]["spans"] and not found[902]["spans"] and not found[903]["spans"]


@pytest.mark.parametrize("bare", [5, 600])
def test_bare_keys_are_found_however_common_they_are(spark, bare):
    draw = random.Random(6)
    signs = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)]))
    key = lambda: "".join(draw.choices(signs, k=20))
    plain = "see Internationalisation/2024-11-05 at www.example.com/archive.html, mail4.example.com or iPhone15 "
    rows = [(i, f"{plain}{words(20, i)} password: {key()}") for i in range(200)]
    rows += [(1000 + i, f"{plain}{key()} {words(9, i)}") for i in range(bare)]
    found = by_id(secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all([s["kind"] for s in found[i]["spans"]] == ["assign"] for i in range(200))
    assert np.mean([[s["start"] for s in found[1000 + i]["spans"]] == [len(plain)] for i in range(bare)]) > 0.95


def test_secrets_of_a_long_text_take_linear_time():
    text = f"token={'a1' * 20} b2c3d4e5f6 " * 40_000  # two million characters
    base = secret_scan.base_spans(text)
    assert len(base) == 80_000 and len(secret_scan.candidates(text, base)) == 40_000


def test_toxicity_curve_with_clear_classes():
    texts = [words(40, i) + (" zzqa zzqb " if i % 5 == 0 else " ") + words(40, -i) for i in range(300)]
    toxic = np.array([float(i % 5 == 0) for i in range(300)])
    network, _ = toxicity.learn(texts, toxic)
    assert network.scale > 0.1 and abs(network.offset) < 30


def test_languages(spark):
    rows = [(i, words(40, i, letters), lang) for i in range(60) for lang, letters in (("a", "abcdefg"), ("b", "efghijk"))]
    known = spark.createDataFrame(rows, "doc_id long, t string, lang string")
    models = language_id.learn_models(known)
    asked = [(1, words(9, 99, "abcdefg")), (2, words(9, 98, "efghijk")), (3, None), (4, "12 !"), (5, "漢字かな交じり文の例")]
    found = by_id(language_id.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), models))
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["a", "b", "und", "und"] and found[5]["lang_pred"] in ("a", "b")
    rows = [(i, t, True) for i, t, _ in rows] + [(900, asked[4][1], None), (None, asked[0][1], False), (None, words(99_999, 5, "efghijk"), None)]
    mixed = spark.createDataFrame(rows, "doc_id long, text string, labelled boolean")
    judged = language_id.identify_languages(mixed, models, labelled=mixed["labelled"]).collect()
    assert [r["doc_id"] for r in judged if r["rejected"]] == [900] and len(judged) == len(rows)
    assert sorted(r["lang_pred"] for r in judged if r["doc_id"] is None) == ["a", "b"]


def test_language_models_are_distributions(spark):
    """After any letters, the probabilities of all next signs add up to one, less what is kept for signs never seen."""
    signs = "abcdef"
    known = spark.createDataFrame([(words(300, i, signs), "a") for i in range(5)], "t string, lang string")
    models = language_id.learn_models(known)
    for start in ("ab", "cad", "fe"):
        last = [models.log_probabilities(*language_id.letters([start + sign]))[len(start), 0] for sign in signs + " "]
        assert 0.85 < sum(np.exp(last)) < 1.001


def test_toxicity(spark):
    texts = [(i, words(60, i) + (" zzqa" + "abcdefghij"[i % 10] if i % 3 == 0 else "") + " " + words(60, -i)) for i in range(1, 400)]
    docs = spark.createDataFrame(texts + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in texts], "doc_id long, toxic int")
    found = by_id(toxicity.score_texts(docs, toxicity.learn_from_labels(docs, labels)))
    right = np.mean([found[i]["predicted"] == (i % 3 == 0) for i, _ in texts])
    assert right > 0.95 and found[900]["score"] == found[901]["score"] == 0


def test_nearest_vectors_equal_brute_force(spark):
    points = np.random.default_rng(1).standard_normal((400, 16)).round(1)
    points[50:90] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), confidence=0.9999).collect()
    for q in range(0, 400, 50):
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(400), far)) if i != q][:10]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == expected


def test_page_text():
    page = "<title>no</title><p>One <b>two</b><p hidden>no<ul><li>a<li>b</ul><table><tr><th>Name<th>Age<tr><td>Al<td>5</table>x &amp; y"
    assert html_text.page_text(page) == "One two\n\n- a\n- b\n\nName  Age\nAl    5\n\nx & y"
    assert html_text.page_text("<div>" * 3000 + "deep") == "deep" and html_text.page_text("") == ""


def test_page_text_after_a_head_without_end_tag():
    head = "<html><head>\n<meta charset=utf-8><title>T</title><noscript><link href=a></noscript>\n"
    assert html_text.page_text(head + "<p>Text") == html_text.page_text(head + "Text") == "Text"
    assert html_text.page_text(head + "<style>p {}</style></head><body>Text") == "Text"


def test_page_text_of_styles_form_fields_and_tall_cells():
    style = "<style>.x, p#y {display: none} b {color: red} @media print {b {display: none}}</style>"
    assert html_text.page_text(style + "<p class='a x'>no<p id=y>no<b>no</b><p>yes <b>b</b>") == "yes b"
    assert html_text.page_text("<textarea>a &amp; b</textarea>") == "a & b"
    table = "<table><tr><td rowspan=2>A<td>b<td>c<tr><td>dd<td>e<tr><td>f<td>g<td>h</table>"
    assert html_text.page_text(table) == "A  b   c\n   dd  e\nf  g   h"


@pytest.mark.parametrize("part", ['<a "', '<a ">"', "<style ", "<!--", "<a <b "])
def test_odd_pages_take_linear_time(part):
    started = time.monotonic()
    html_text.page_text(part * 100_000)
    assert time.monotonic() - started < 10


def test_pages_with_null_and_repeated_ids(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (1, None), (None, "b"), (2, "")], "page_id long, html string")
    found = [(r["page_id"], r["text"]) for r in html_text.extract_text(pages).collect()]
    assert found == [(1, "a"), (1, ""), (None, "b"), (2, "")] and html_text.extract_text(pages.limit(0)).count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert os.environ["TOKENIZER_DIR"]
    results = [exact_dedup.copy_groups(none), near_dedup.near_groups(none), mix_sources.draw_mix(none), secret_scan.scan_secrets(none),
               byte_bpe.encode_texts(none, byte_bpe.rank_lines()), toxicity.score_texts(none, None), language_id.identify_languages(none, None)]
    assert [r.count() for r in results] == [0] * len(results)
