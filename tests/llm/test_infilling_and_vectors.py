"""Infilling texts, vector codes and similar vectors against brute-force versions on small made-up rows."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import fill_in_middle, similar_vectors, vector_codes

TEXTS = ["", None, " ", "one", " one\n two\tthree ", "é漢 😀 b c d", "a <P> b c", "word " * 3000, "x  y", *(f"{k} w" * k for k in range(40))]


def cut_by_hand(doc_id, text, seed=42):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling(spark):
    rows = [*enumerate(TEXTS), (5, TEXTS[5]), (None, "no id at all"), (1_000_000_007, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("h1", F.lit("clash")).withColumn("n", F.lit(None).cast("int"))
    found = fill_in_middle.fill_in_middle(docs)
    found = found.withColumn("restored", fill_in_middle.original_text(F.col("text"), F.col("form"))).collect()
    assert sorted((repr(r[0]), r[1:6]) for r in found) == sorted((repr(i), cut_by_hand(i, t)) for i, t in rows)
    assert {(r.doc_id, r.restored) for r in found} == {(i, t or "") for i, t in rows}
    assert {r.form for r in found} == {"plain", "spm", "psm"}


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")


ODD = [(900, None, "a"), (901, [1.0, None], None), (902, [float("nan"), 1.0], None), (903, [float("inf")], None)]


def test_vector_codes(spark):
    draw = np.random.default_rng(5)
    values = np.round(draw.normal(size=(300, 8)), 2)
    values[200:] = values[7]  # one vector holds a third of all rows
    rows = [(i, v.tolist(), None if i % 3 else "x") for i, v in enumerate(values)]
    rows = [*rows, (3, rows[3][1], "again"), *ODD]
    codes, books = vector_codes.compress(vectors(spark, rows).withColumn("code", F.lit("clash")), parts=4, entries=16)

    clean = sorted((r for r in rows if r not in ODD), key=lambda r: (r[0], r[1]))
    whole = np.floor(np.array([r[1] for r in clean]) * 256).astype(int).reshape(-1, 4, 2)
    want = whole[:16].swapaxes(0, 1).copy()
    for step in range(3):
        apart = ((whole[:, :, None] - want[None]) ** 2).sum(3)
        best = apart.argmin(2)
        for part, entry in np.ndindex(4, 16) if step < 2 else ():
            mine = whole[best[:, part] == entry, part]
            if len(mine):
                want[part, entry] = mine.sum(0) // len(mine)
    assert (books == want).all()
    expected = [(r[0], r[2], "".join(f"{b:02x}" for b in code), int(e)) for r, code, e in zip(clean, best, apart.min(2).sum(1))]
    assert codes.columns == ["vec_id", "label", "code", "error"]
    assert sorted(map(repr, map(tuple, codes.collect()))) == sorted(map(repr, expected))


def test_cover_trees_hold_every_point_within_reach():
    points = np.random.default_rng(1).integers(-50, 50, (600, 3))
    trees = vector_codes.build_trees(points, 2)
    assert sorted(trees.order) == list(range(600))
    for start, size, centre, radius in zip(trees.start, trees.size, trees.centre, trees.radius):
        apart = np.sqrt(((points[trees.order[start : start + size]] - points[centre]) ** 2).sum(1))
        assert np.isclose(apart.max(), radius)


def test_similar_vectors(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 16))
    values = [c + 0.1 * draw.normal(size=16) for c in centres for _ in range(4)]
    values += [centres[0] + 0.12 * draw.normal(size=16) for _ in range(60)]  # a hot group of near copies
    values += [centres[1]] * 40 + [3 * centres[2], 1e-200 * centres[2], 1e200 * centres[2], -centres[2]]
    rows = [(int(i), list(map(float, v)), "x") for i, v in zip(draw.permutation(len(values)), values)]
    odd = [*ODD, (904, [0.0] * 16, None), (905, [], None)]
    monkeypatch.setattr(similar_vectors, "BLOCK", 25)  # so that small groups fill several blocks
    found = similar_vectors.similar_vectors(vectors(spark, rows + odd).withColumn("node", F.lit("clash"))).collect()

    units = np.array([np.array(v) / np.abs(v).max() for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.95
    group = np.array([i for i, _, _ in rows])
    links = near.sum(1) - 1
    while (lower := np.where(near, group, 10**9).min(1)).sum() != group.sum():
        group = lower
    want = {(i, int(n), int(g), i == g) for (i, _, _), n, g in zip(rows, links, group)} | {(i, 0, i, True) for i, _, _ in odd}
    assert len(found) == len(want) and set(map(tuple, found)) == want


@pytest.mark.parametrize("rows", [[], ODD])
def test_tables_without_vectors(spark, rows):
    codes, books = vector_codes.compress(vectors(spark, rows))
    assert codes.count() == 0 and books.size == 0
    assert similar_vectors.similar_vectors(vectors(spark, rows)).count() == len(rows)
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
