"""Influence and cores of collaborators against small plain calculations."""

import random

import numpy as np
import pytest

from marquee import schemas
from marquee.operators import collaborators


@pytest.fixture(scope="module")
def credits():
    """Invented credits: a dense group, chance collaborations, repeated jobs, a loner and rows without a name."""
    draw = random.Random(8)
    rows = [(film, f"p{k}") for film in range(6) for k in range(5)]
    rows += [(draw.randrange(6, 40), f"p{draw.randrange(60)}") for _ in range(150)]
    return rows + [(99, "loner"), (99, "loner"), (3, None), (None, "p1")]


def tables(spark, credits):
    cast = [(film, 1, "role", "c", 0, name, 0, None) for film, name in credits[::2]]
    crew = [(film, "c", "Directing", 0, "Director", name, None) for film, name in credits[1::2]]
    return spark.createDataFrame(cast, schemas.MOVIE_CAST), spark.createDataFrame(crew, schemas.CREW)


def test_influence_equals_a_matrix_calculation(spark, credits):
    known = [(film, name) for film, name in credits if film is not None and name is not None]
    names, films = (sorted({row[k] for row in known}) for k in (1, 0))
    weight = np.zeros((len(names), len(films)))
    for film, name in known:
        weight[names.index(name), films.index(film)] += 1
    step = (weight / weight.sum(1, keepdims=True)) @ (weight / weight.sum(0)).T
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * step.T, np.full(len(names), 0.15 / len(names)))
    found = {r.name: (r.movies, r.influence) for r in collaborators.influential_people(*tables(spark, credits), tolerance=1e-5).collect()}
    assert sorted(found) == names and abs(sum(i for _, i in found.values()) - 1) < 1e-9
    for k, name in enumerate(names):
        assert found[name][0] == np.count_nonzero(weight[k]) and abs(found[name][1] - want[k]) < 1e-4


def test_cores_equal_peeling(spark, credits):
    links = {(film, name) for film, name in credits if film is not None and name is not None}
    want = dict.fromkeys({name for _, name in links}, 0)
    for k in range(1, 50):
        left = set(links)
        while True:
            films, names = [f for f, _ in left], [n for _, n in left]
            kept = {(f, n) for f, n in left if films.count(f) >= 2 and names.count(n) >= k}
            if kept == left:
                break
            left = kept
        want |= dict.fromkeys({n for _, n in left}, k)
    found = {r.name: r.core for r in collaborators.collaborator_cores(*tables(spark, credits)).collect()}
    assert found == want and want["loner"] == 0 and want["p0"] >= 6


def test_rounds_carry_numbers_instead_of_names(spark, credits, monkeypatch):
    """Names are numbered once, however many rounds the levels take to settle."""
    stored, checkpoint = [], collaborators._checkpoint
    monkeypatch.setattr(collaborators, "_checkpoint", lambda df: stored.append(df.columns) or checkpoint(df))
    chain = [(film, f"q{film + k}") for film in range(100, 104) for k in range(2)]  # settles from its ends, link by link
    found = {r.name: r.core for r in collaborators.collaborator_cores(*tables(spark, credits + chain)).collect()}
    assert found["q102"] == 1 and len(stored) > 3 and not any("name" in columns for columns in stored[1:])


def test_no_credits_give_no_people(spark):
    for job in (collaborators.influential_people, collaborators.collaborator_cores):
        assert job(*tables(spark, [])).count() == 0
