"""Plain versions of the text operators, and rows that rarely come: empty tables, repeats and clashing columns."""

import os
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import bpe, contamination, credentials, language, nearest, pages, passages, quality

KINDS = ["assign", "access", "hex"]


def base_spans(text):
    """Certain finds of a text, by Python's own matcher."""
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in sorted(found))


def test_certain_secrets_equal_plain_python(spark):
    draw = random.Random(3)
    # Invented pieces that form secrets, near misses and overlaps by chance.
    pieces = ["token", "API_key", "Secret", "passwd", "=", ": ", "'", '"', " ", "\n", "AKIA", "QX7" * 5, "0a1b2c" * 4, "abcdef", "short", "é", "😀", "-_."]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(400)] + ["token=abcdef1 " * 700]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(1)).withColumn("key", F.lit("x"))
    found = credentials.find_credentials(docs).select("doc_id", credentials.span_list(F.col("base")).alias("base")).collect()
    assert {r.doc_id: r.base for r in found} == {k: base_spans(t) for k, t in enumerate(texts)}


def test_many_secrets_in_one_text_are_masked(spark):
    text = " ".join(f"token={k:08d}é" for k in range(20_000))  # invented
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    begin = time.monotonic()
    assert [r.text for r in credentials.redact(docs).collect()] == [" ".join(["[secret]é"] * 20_000)] * 2
    assert time.monotonic() - begin < 60


def test_benchmark_items_equal_plain_containment(spark):
    draw = random.Random(4)
    words = [f"w{k}" for k in range(60)]
    items = {k: draw.choices(words, k=draw.randint(1, 40)) for k in range(40)}
    docs = {}
    for k in range(120):
        part = list(items[draw.randrange(40)])
        for _ in range(draw.randint(0, 3)):
            part[draw.randrange(len(part))] = "other"
        docs[k] = draw.choices(words, k=30) + part + draw.choices(words, k=30)

    def shingles(of, size):
        return {tuple(of[i : i + size]) for i in range(len(of) - size + 1)}

    want = set()
    for d, text in docs.items():
        for i, item in items.items():
            size = min(5, len(item))
            whole = shingles(item, size)
            if 100 * len(shared := whole & shingles(text, size)) >= 80 * len(whole):
                want.add((d, i, len(whole), len(shared)))
    rows = [(k, " ".join(t)) for k, t in docs.items()]
    frame = spark.createDataFrame([*rows, *rows[:9]], "doc_id long, text string").withColumn("item_id", F.lit("x")).withColumn("shingle", F.lit(0))
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id long, text string").withColumn("doc_id", F.lit(0))
    found = contamination.find_contamination(frame, benchmark).select("doc_id", "item_id", "n_item", "n_shared").collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_two_hundred_languages(spark):
    """Each invented language writes one word of its own."""
    names = [f"l{k:03d}" for k in range(200)]
    spoken = [" ".join([f"{chr(97 + k % 20)}{chr(97 + k // 20)}{chr(97 + k % 20)}"] * 30) for k in range(200)]
    docs = spark.createDataFrame(list(zip(range(200), spoken, names)), "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    found = language.label_languages(docs.unionAll(docs), language.learn(docs)).collect()
    assert len(found) == 400 and {(r.doc_id, r.lang_pred) for r in found} == set(enumerate(names))


def test_vectors_without_components_score_zero(spark):
    rows = spark.createDataFrame([(k, []) for k in range(4)], "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    assert {tuple(r) for r in nearest.nearest(rows, rows.where("vec_id = 2"), k=2).collect()} == {(2, 1, 0, 0), (2, 2, 1, 0)}


def test_names_inside_articles_must_be_the_sites_alone(spark):
    inside = "<div class='share-price'>Price {0}</div><section class='social-history'>Past {0}</section>"
    site = "<div class='related-posts'>See {0}</div><section class='responses'>Reader {0}</section><div class='ad'>Buy {0}</div>"
    html = f"<main><header><h1>Head {{0}}</h1></header>{inside}{site}</main>"
    rows = [(k, "http://a.example/", html.format(k)) for k in (1, 2, 2)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(0)).withColumn("host", F.lit(0)))
    assert sorted((r.page_id, r.text) for r in found.collect()) == [(k, f"Head {k} Price {k} Past {k}") for k in (1, 2, 2)]


def test_broken_pages_take_time_in_proportion_to_their_length():
    for piece in ("<a ", "<b '", "<div>", "</div>", "<div></p>", "<!"):
        begin = time.monotonic()
        pages._blocks("Start" + piece * (300_000 // len(piece)))
        assert time.monotonic() - begin < 10, piece


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert passages.remove_repeated_words(docs).count() == 0
    assert bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest(vectors, vectors).count() == 0
    assert pages.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert contamination.find_contamination(docs, items).count() == 0
    labels = spark.createDataFrame([], "doc_id long, label int")
    weights = quality.train(docs, labels)
    assert quality.score_quality(docs, weights).count() == 0
    # Without any label, a text is neither good nor bad.
    some = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, None)], "doc_id long, text string").withColumn("score", F.lit("x"))
    assert np.allclose([r.score for r in quality.score_quality(some, weights).collect()], 0.5)
