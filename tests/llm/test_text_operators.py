"""Text operators against brute-force versions on small invented rows, odd rows included."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import bpe, contamination, credentials, language, near_duplicates, nearest, pages, passages, quality, repeats

RANDOM = random.Random(11)
WORDS = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "su") for b in ("ra", "ten", "vo", "x")]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, shared passages, repeated rows, nulls and empty texts."""
    base, passage = [prose(RANDOM.randint(0, 150)) for _ in range(60)], prose(40)
    near = [t + " extra" for t in base[:10]]
    shared = [f"{prose(30)} {passage} {prose(9)}" for _ in range(15)]
    rows = [*base, *base[5:15], *near, *shared, None, "", " \n\t", "x", prose(20_000), "é漢 😀 " * 40]
    return [*enumerate(rows), (3, base[3])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return frame.withColumn("spans", F.lit("clash")).withColumn("doc", F.lit(None).cast("string"))


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_repeated_words(docs, texts):
    seen, want = set(), {}
    for doc_id, text in sorted(dict(texts).items()):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        want[doc_id] = (len(words), sum(gone), sha(b" ".join(w for w, g in zip(words, gone) if not g)))
    rows = passages.remove_repeated_words(docs).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows} == want


def test_repeated_bytes(docs, texts):
    seen, want = {}, {}
    for doc_id, text in sorted(dict(texts).items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k : k + 50], doc_id) < doc_id:
                gone[k : k + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[doc_id] = (len(data), sum(gone), spans, sha(bytes(b for b, g in zip(data, gone) if not g)))
    rows = passages.remove_repeated_bytes(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows} == want


def test_long_repeats_are_found_as_few_spans(spark):
    """A copied passage costs a record per some hundred bytes, also where its table rows are repeated."""
    passage = "".join(f"{k * 7919 % 10007} " for k in range(1000))  # made up for the test
    rows = [(1, f"first {passage} end"), (2, f"second {passage} stop"), (2, f"second {passage} stop")]
    units = repeats.Units(passages._byte_units, 50, 25, same_document=False)
    found = repeats.repeated_windows(spark.createDataFrame(rows, "doc long, text string"), units).collect()
    assert [r["doc"] for r in found] == [2]
    windows = sorted(k for span in found[0]["spans"] for k in range(span >> 8, (span >> 8) + (span & 255)))
    assert windows == list(range(6, 6 + len(passage) + 2 - 50 + 1))
    assert len(found[0]["spans"]) < len(passage) / 50


def test_near_duplicates(docs, texts):
    sets = {}
    for doc_id, text in dict(texts).items():
        words = (text or "").split()
        sets[doc_id] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    label = {k: k for k in sets}
    for _ in range(5):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    rows = near_duplicates.near_duplicates(docs, percent=85, shingle_words=3).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {k: (len(sets[k]), label[k]) for k in sets}


def test_tokens_match_the_library_and_decode(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        codec = bpe.BytePairCodec(file.read())
    # Invented strings with marks, scripts, white space and a special token's text.
    pieces = ["a", "the", " ", "  ", "\n", "'s", "é", "1", "!", "<|endoftext|>", "漢", "　", "😀", "=" * 700]
    odd = ["".join(RANDOM.choices(pieces, k=RANDOM.randint(0, 25))) for _ in range(300)]
    for text in [*odd, "".join(RANDOM.choices("etaoinshr", k=5000))]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)
    got = {r["doc_id"]: r["token_ids"] for r in bpe.encode_documents(docs, path).collect()}
    assert got == {k: library.encode(t or "", add_special_tokens=False).ids for k, t in texts}


def test_credentials(spark):
    key = "aB3" * 12  # invented, as are all credentials here
    rows = [
        (1, f"😀 password: hunter22 AKIA{'Q' * 16} then {key}"),
        (2, f"{key} alone, token: token: abcdefgh"),
        (3, f"{'0a' * 12} {'AKIA' * 3} api_key='short'"),
        (4, None),
        (4, None),
    ]
    found = credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: (r["base"], r["spans"]) for r in found.select("doc_id", *[credentials.span_list(F.col(c)).alias(c) for c in ("base", "spans")]).collect()}
    assert got[1] == ("assign:2:20,access:21:41", "assign:2:20,access:21:41,key:47:83")
    assert got[2] == ("", "")
    assert got[3] == ("hex:0:24", "hex:0:24")
    assert got[4] == ("", "")
    clean = {r["doc_id"]: r["text"] for r in credentials.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[1] == "😀 [secret] [secret] then [secret]" and clean[2] == rows[1][1] and clean[4] is None


def test_contamination(spark):
    items = [(k, prose(25)) for k in range(20)] + [(20, None), (21, "two words")]
    rows = [(k, f"{prose(300)} {items[k][1].upper()}! {prose(50)}" if k < 8 else prose(400)) for k in range(30)] + [(30, None)]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contamination.find_contamination(docs, benchmark).collect()}
    assert found == {(k, k) for k in range(8)}
    assert contamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_nearest(spark):
    data = np.random.default_rng(5).normal(size=(400, 6)).astype("float32")
    data[7] = data[3]
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest(frame, frame.where("vec_id % 50 = 0")).collect()
    whole = np.floor(data.astype(float) * 256)
    want = set()
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:5]
        want |= {(q, n + 1, int(k), int(scores[k])) for n, k in enumerate(order)}
    assert {tuple(r) for r in found} == want


def test_languages_of_mixed_text(spark):
    left, right = ["oro", "lapa", "mino", "sala"], ["grund", "schtel", "werk", "kraft"]
    rows = [(k, " ".join(RANDOM.choices(side, k=40)), name) for k in range(60) for side, name in ((left, "aa"), (right, "bb"))]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, " ".join(left * 5 + right * 3)), (2, None), (3, "12 !!"), (4, "Werk"), (5, "")]
    found = {r["doc_id"]: r for r in language.label_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert {k: r["lang_pred"] for k, r in found.items()} == {1: "aa", 2: "und", 3: "und", 4: "bb", 5: "und"}
    assert [tuple(s) for s in found[1]["spans"]] == [(0, 20, "aa"), (20, 32, "bb")]


def test_quality_on_held_out_texts(spark):
    rows = [(k, prose(60) if k % 3 else " ".join(w + "%%" for w in prose(60).split())) for k in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("label"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.train(docs, labels)).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] >= 0.5) == (k % 3 > 0) for k in range(200, 300)]) > 0.95


def test_page_text(spark):
    page = "<html><head><title>T</title></head><body><nav>Menu</nav><div class='side-bar'>S</div><div>Same for all</div><article><header><h1>A &amp; b</h1></header><p>One<br>two <b>th</b>ree<p>n {}</article><div id=comments>No</div><footer>F</footer></body></html>"
    rows = [(k, f"http://a.example/{k}", page.format(k)) for k in range(30)] + [(30, None, None), (31, "bad", "")]
    found = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"A & b One two three n {k}" for k in range(30)} | {30: "", 31: ""}


def extracted(spark, htmls):
    """Texts of invented pages of one host."""
    rows = [(k, f"http://a.example/{k}", page) for k, page in enumerate(htmls)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_pages_keep_their_text_where_a_site_repeats_an_article(spark):
    texts = ["Copy of one article"] * 85 + [f"Own text {k}" for k in range(15)]
    assert extracted(spark, [f"<body><div>{t}</div></body>" for t in texts]) == texts
    assert extracted(spark, ["<body><div>Copy</div></body>"] * 12) == ["Copy"] * 12


def test_only_repeated_contents_of_a_path_are_dropped(spark):
    htmls = [f"<body><div class=x>{'Same notice' if k else 'Own words'}</div><p>Text {k}</p></body>" for k in range(60)]
    assert extracted(spark, htmls) == ["Own words Text 0"] + [f"Text {k}" for k in range(1, 60)]


def test_page_names_around_the_main_text_do_not_drop_it(spark):
    htmls = [
        "<body class='has-sidebar comments-open'><div class=sidebar>S</div><article class='post tag-social'>One</article></body>",
        "<body class='page sidebar'><form><div class='notice'>N</div><main><p>Two</main></form></body>",
        "<div class='menu layout'><div>Three words here</div><div class=menu>M</div></div>",
        "<body><article>The longer text</article><div class=comments><article>Short</article></div></body>",
    ]
    assert extracted(spark, htmls) == ["One", "Two", "Three words here", "The longer text"]


def test_page_notices_inside_articles_and_on_small_sites_are_dropped(spark):
    article = "<body><article><p>Text {0}</p><div class=box>All rights reserved</div></article></body>"
    assert extracted(spark, [article.format(k) for k in range(20)]) == [f"Text {k}" for k in range(20)]
    plain = "<body><div>Our shop</div><div>Text {0}</div><div>Call us</div></body>"
    assert extracted(spark, [plain.format(k) for k in range(4)]) == [f"Text {k}" for k in range(4)]


def test_pipeline_judges_rows_without_an_id_or_with_a_repeated_one(spark, tmp_path):
    item, copied, own = prose(30), prose(60), prose(60)
    secret = f"AKIA{'Q' * 16} {'aB3' * 12}"  # invented
    # An item of one word that many documents hold drops none of them.
    spark.createDataFrame([(1, item), (2, own.split()[0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{prose(40)} {item}"), (None, own), (5, copied), (5, copied), (5, f"{item} {prose(40)}"), (5, secret), (None, secret), (7, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    named = docs.withColumn("_row", F.lit("kept"))
    assert {r["_row"] for r in corpus_pipeline.drop_benchmark_texts(spark, named, str(tmp_path)).collect()} == {"kept"}
    clean = corpus_pipeline.drop_benchmark_texts(spark, docs, str(tmp_path))
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.where(~F.col("text").contains(item)).collect()))
    single = corpus_pipeline.keep_one_of_each(spark, clean, str(tmp_path))
    assert {tuple(r) for r in single.collect()} == {(None, own), (5, copied), (5, secret)} and single.count() == 3
    masked = corpus_pipeline.mask_secrets(spark, docs, str(tmp_path)).where("text like '%[secret]%'")
    assert {tuple(r) for r in masked.collect()} == {(5, "[secret] [secret]"), (None, "[secret] [secret]")}


def test_repeats_of_one_text_are_not_cut_from_others_without_an_id_of_their_own(spark):
    passage = prose(60)
    rows = [(1, passage), *[(k, t) for k in (None, 5) for t in (f"{passage} end", prose(61))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for found in (passages.remove_repeated_words(docs), passages.remove_repeated_bytes(docs)):
        left = {r["kept_sha256"] for r in found.where("n_removed = 0").collect()}
        assert left == {sha(rows[k][1].encode()) for k in (0, 2, 4)}


def test_short_and_unspaced_benchmark_items_are_found(spark):
    items = [(1, "Who wrote it?"), (2, "水は何度で沸騰しますか"), (3, "...")]
    rows = [(1, f"{prose(50)} who wrote it {prose(9)}"), (2, "問題、水は何度で沸騰しますか。答え"), (3, "who wrote"), (4, "it wrote who"), (5, "wrote it"), (6, "who wrote it")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contamination.find_contamination(docs, benchmark).collect()}
    assert found == {(1, 1), (2, 2), (6, 1)}


def test_pairs_at_the_threshold_become_candidates(spark):
    """Invented words: each second text is the first 40 of the 50 shingles of the one before."""
    rows = []
    for k in range(4000):
        words = [f"w{k}x{i}" for i in range(54)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:44]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("kept").count() == 4000
    assert [near_duplicates.band_rows(s) for s in (0.8, 0.85)] == [5, 6]


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert passages.remove_repeated_bytes(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert credentials.find_credentials(none).count() == 0
    assert language.learn(none.withColumn("lang", F.lit("x"))).languages == []


def test_large_group_of_near_copies_is_linked_like_by_brute_force(spark):
    """Invented words: copies of one text with some words replaced or the end cut off, many of them just too different."""
    draw = random.Random(5)
    source = [f"w{k}" for k in range(100)]
    texts = []
    for k in range(150):
        words = source[: draw.choice((100, 100, 92, 84))]
        for at in draw.sample(range(len(words)), draw.choice((0, 1, 3, 5, 6))):
            words[at] = f"x{draw.randrange(40)}"
        texts.append(words)
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in texts]
    smallest = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and smallest[a] != smallest[b]:
                low, high = sorted((smallest[a], smallest[b]))
                smallest = [low if s == high else s for s in smallest]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, percent=85, shingle_words=3)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(smallest))
