"""Text search, similar names and similar movies on small made-up rows, each with an answer worked out another way."""

import math
import random
import tempfile

import pytest

from marquee.operators import names, search
from marquee.plans import jobs


def test_search_ranks_by_bm25(spark):
    texts = [(1, "The Élan Wolf", "A wolf, a WOLF and 7 sheep."), (2, "Winter", None), (3, "wolf", "sheep"), (4, "...", ""), (5, "wolf", "sheep")]
    folder = tempfile.mkdtemp() + "/index"
    search.write_search_index(spark.createDataFrame(texts, "movie_id int, title string, overview string"), folder)
    found = search.search_movies(search.SearchIndex.read(spark, folder), ["wolf", "WOLF winter WINTER", "élan", "nothing here", "", "wolf"], count=3).collect()

    # By hand: words of each movie's text (title three times), of which 5 movies have 16, 3, 4, 0 and 4.
    mean = 27 / 5

    def score(uses, length, holders):
        return math.log(1 + (5 - holders + 0.5) / (holders + 0.5)) * 2.2 * uses / (uses + 0.3 + 0.9 * length / mean)

    wolf = {1: score(5, 16, 3), 3: score(3, 4, 3), 5: score(3, 4, 3)}
    ranked = sorted(wolf, key=lambda m: (-round(wolf[m], 6), m))
    want = {("wolf", n + 1, m, round(wolf[m], 6)) for n, m in enumerate(ranked)}
    assert {(r.search, r["rank"], r.movie_id, r.score) for r in found if r.search == "wolf"} == want
    assert [(r.movie_id, r.score) for r in found if r.search == "WOLF winter WINTER"][0] == (2, round(score(3, 3, 1), 6))
    assert [r.title for r in found if r.search == "élan"] == ["The Élan Wolf"]
    assert {r.search for r in found} == {"wolf", "WOLF winter WINTER", "élan"}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_similar_names_finds_every_pair(spark, most):
    draw = random.Random(4)
    people = {"", "é", "😀a", "Al", "Al ", "al", "Ann-Marié O'Dour", "Ann-Marie O'Dour", "AnnMarie ODour", "x" * 60, "x" * 58 + "yz"}
    people |= {"".join(draw.choices("ab é", k=draw.randint(3, 7))) for _ in range(120)}
    found = names.similar_names(spark.createDataFrame([(p,) for p in people], "name string"), most).collect()
    want = {(a, b, d) for a in people for b in people if a < b and (d := edit_distance(a, b)) <= most}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_similar_person_names_counts_movies_once(spark):
    cast = spark.createDataFrame([("Ada Lorn", 1), ("Ada Lorn", 1), ("Ada Lorn", 2), ("Ada Lorm", 2), (None, 2)], "name string, movie_id int")
    crew = spark.createDataFrame([("Ada Lorm", 3), ("Ada Lorn", 2), ("Bo", 3)], "name string, movie_id int")
    assert [tuple(r) for r in names.similar_person_names(cast, crew).collect()] == [("Ada Lorm", "Ada Lorn", 1, 2, 2, 1)]


def test_jobs_name_their_columns(spark, data_root):
    source = f"{data_root}/sf0.001"
    assert jobs.similar_movies(spark, source).columns == ["movie_id", "rank", "neighbour_id", "similarity"]
