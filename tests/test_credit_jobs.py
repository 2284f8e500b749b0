"""Jobs over the parsed credit lists, against the plain-Python model."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from marquee.plans import jobs
from tests.brute import Model
from tests.compare import spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, Model(folder)


def bag(rows):
    return Counter(rows)


def test_explode_cast_and_crew(spark, case):
    folder, m = case
    cast = bag(spark_rows(jobs.explode_cast(spark, folder)))
    crew = bag(spark_rows(jobs.explode_crew(spark, folder)))
    # The exploded lists hold every member, oversize ones included.
    rejected_cast = sum(1 for r in m.member_rejects if r[1] == "cast")
    rejected_crew = sum(1 for r in m.member_rejects if r[1] == "crew")
    assert bag(m.cast) - cast == Counter()
    assert sum(cast.values()) == len(m.cast) + rejected_cast
    assert bag(m.crew) - crew == Counter()
    assert sum(crew.values()) == len(m.crew) + rejected_crew


def test_parse_rejects_and_member_rejects(spark, case):
    folder, m = case
    assert bag(spark_rows(jobs.credit_parse_rejects(spark, folder))) == bag(m.parse_rejects)
    assert bag(spark_rows(jobs.credit_member_rejects(spark, folder))) == bag(m.member_rejects)


def test_load_credits_counts(spark, case):
    folder, m = case
    got = dict(spark_rows(jobs.load_credits(spark, folder)))
    assert got == {"movies": len(m.credit_movies), "movie_cast": len(m.cast), "crew": len(m.crew)}


def _cast_key(r):
    # cast_order, name, character_name ascending, nulls last
    return tuple((v is None, v if v is not None else "") for v in (r[6], r[5], r[2]))


def test_cast_of_movie(spark, case):
    folder, m = case
    ids = m.titled(jobs.DEFAULT_TITLE)
    rows = sorted([r for r in m.cast if r[0] in ids], key=_cast_key)[:15]
    got = spark_rows(jobs.cast_of_movie(spark, folder))
    assert [(r[5], r[2], r[6]) for r in rows] == got or \
        [(r[6], r[5], r[2]) for r in rows] == [(g[2], g[0], g[1]) for g in got]


def test_director_of_movie(spark, case):
    folder, m = case
    ids = m.titled(jobs.DEFAULT_TITLE)
    want = bag((r[5], r[4]) for r in m.crew if r[0] in ids and r[4] == "Director")
    assert bag(spark_rows(jobs.director_of_movie(spark, folder))) == want


def test_movies_by_actor_sorted(spark, case):
    folder, m = case
    want = [(m.movies[r[0]], r[2]) for r in m.cast if r[5] == jobs.DEFAULT_PERSON]
    got = spark_rows(jobs.movies_by_actor(spark, folder))
    assert bag(got) == bag(want)
    titles = [g[0] for g in got]
    assert titles == sorted(titles, key=lambda t: (t is None, t.encode("utf-32-be") if t is not None else b""))


def test_movies_directed_by(spark, case):
    folder, m = case
    want = bag((m.movies[r[0]],) for r in m.crew if r[5] == jobs.DEFAULT_PERSON and r[4] == "Director")
    assert bag(spark_rows(jobs.movies_directed_by(spark, folder))) == want


def test_crew_job_counts(spark, case):
    folder, m = case
    groups = defaultdict(list)
    for r in m.crew:
        groups[(r[2], r[4])].append(r)
    want = bag((d, j, len(rs), len({r[5] for r in rs if r[5] is not None}), len({r[0] for r in rs}))
               for (d, j), rs in groups.items())
    assert bag(spark_rows(jobs.crew_job_counts(spark, folder))) == want


def test_filmography_counts(spark, case):
    folder, m = case
    acc = defaultdict(lambda: [0, 0, 0, set()])
    for r in m.cast:
        if r[5] is not None:
            acc[r[5]][0] += 1
            acc[r[5]][3].add(r[0])
    for r in m.crew:
        if r[5] is not None:
            acc[r[5]][1 if r[4] == "Director" else 2] += 1
            acc[r[5]][3].add(r[0])
    want = bag((n, a, d, o, len(mv)) for n, (a, d, o, mv) in acc.items())
    assert bag(spark_rows(jobs.filmography_counts(spark, folder))) == want


def test_actor_directors(spark, case):
    folder, m = case
    roles = Counter((r[5], r[0]) for r in m.cast if r[5] is not None)
    directed = {(r[5], r[0]) for r in m.crew if r[5] is not None and r[4] == "Director"}
    want = bag((n, mid, m.movies.get(mid), roles[(n, mid)]) for (n, mid) in directed if (n, mid) in roles)
    assert bag(spark_rows(jobs.actor_directors(spark, folder))) == want


def test_cast_of_all_movies(spark, case):
    folder, m = case
    by_movie = defaultdict(list)
    for r in m.cast:
        by_movie[r[0]].append(r)
    want = set()
    for mid, rs in by_movie.items():
        for i, r in enumerate(sorted(rs, key=_cast_key)[:15], start=1):
            want.add((mid, i, r[5], r[2], r[6]))
    got = spark_rows(jobs.cast_of_all_movies(spark, folder))
    # Rows equal in name, character and order may swap places; compare without billing, then billing sets.
    assert bag((g[0], g[2], g[3], g[4]) for g in got) == bag((w[0], w[2], w[3], w[4]) for w in want)
    assert {(g[0], g[1]) for g in got} == {(w[0], w[1]) for w in want}


def test_directors_of_all_movies(spark, case):
    folder, m = case
    names = defaultdict(list)
    for r in m.crew:
        if r[4] == "Director":
            names[r[0]].append(r[5])
    want = {(mid, m.movies.get(mid), tuple(sorted([n for n in ns if n is not None]) + [None] * ns.count(None)))
            for mid, ns in names.items()}
    assert set(spark_rows(jobs.directors_of_all_movies(spark, folder))) == want


def test_movie_profile(spark, case):
    folder, m = case
    got = {g[0]: g for g in spark_rows(jobs.movie_profile(spark, folder))}
    assert set(got) == set(m.movies)
    cast_n, crew_n = Counter(r[0] for r in m.cast), Counter(r[0] for r in m.crew)
    for mid, title in m.movies.items():
        g = got[mid]
        assert g[1] == title and g[2] == cast_n[mid] and g[3] == crew_n[mid]
        dirs = sorted({r[5] for r in m.crew if r[0] == mid and r[4] == "Director" and r[5] is not None})
        assert list(g[4]) == dirs
        billed = sorted(((r[6], r[5] is None, r[5] or "") , r[5]) for r in m.cast if r[0] == mid and r[6] is not None)
        assert g[5] == (billed[0][1] if billed else None)


def test_people_components(spark, case):
    folder, m = case
    want = {n: v for n, v in m.components().items()}
    got = {g[0]: (g[1], g[2]) for g in spark_rows(jobs.people_components(spark, folder))}
    assert got == want


def test_actor_separation(spark, case):
    folder, m = case
    want = m.separation(jobs.DEFAULT_PERSON)
    got = dict(spark_rows(jobs.actor_separation(spark, folder)))
    assert got == want and len(got) > 0


def test_genre_rating_summary(spark, case):
    import ast

    from tests.brute import MISSING, movie_id, rows
    folder, m = case
    winners = {}
    for line in sorted(rows(folder, "movie_metadata"), key=lambda x: x["line_no"]):
        mid = movie_id(line["id"])
        if mid is None or line["title"] is None or line["title"] in MISSING:
            continue
        winners.setdefault(mid, line["genres"])
    sums, counts = defaultdict(Decimal), Counter()
    for (_, mid, r, _) in m.ratings:
        if r is not None:
            sums[mid] += r
            counts[mid] += 1
    per_genre = defaultdict(lambda: [0, 0, Decimal(0)])
    for mid, cell in winners.items():
        if mid not in m.movies or counts[mid] == 0:
            continue
        try:
            genres = ast.literal_eval(cell) if cell is not None else None
        except (ValueError, SyntaxError):
            genres = None
        if not isinstance(genres, list) or not all(isinstance(g, dict) for g in genres):
            continue
        for name in {g.get("name") for g in genres if g.get("name") is not None}:
            per_genre[name][0] += 1
            per_genre[name][1] += counts[mid]
            per_genre[name][2] += sums[mid]
    want = {g: (n, c, round(float(s) / c, 9)) for g, (n, c, s) in per_genre.items()}
    got = {r[0]: (r[1], r[2], r[3]) for r in spark_rows(jobs.genre_rating_summary(spark, folder))}
    assert got == want and len(got) > 0


def test_check_column_limits(spark, case):
    import re

    from tests.brute import INT_MAX, INT_MIN, MISSING, _text, movie_id, parse_cell, rows, stored_rating
    folder, m = case

    def long(v):
        return _text(v) is not None and len(_text(v)) > 255

    def overflow(v):
        s = _text(v)
        return s is not None and re.fullmatch(r"-?[0-9]+", s) is not None and not INT_MIN <= int(s) <= INT_MAX

    want = Counter()
    for line in rows(folder, "movie_credits"):
        if movie_id(line["id"]) is None:
            continue
        for cell, texts, ints in [(line["cast"], [("character", "character_name"), ("credit_id", "credit_id"),
                                                  ("name", "name"), ("profile_path", "profile_path")],
                                   [("cast_id", "cast_id"), ("gender", "gender"), ("order", "cast_order")]),
                                  (line["crew"], [(k, k) for k in ("credit_id", "department", "job", "name",
                                                                   "profile_path")], [("gender", "gender")])]:
            for member in parse_cell(cell) or []:
                want.update(("movie_credits", c, "too_long") for k, c in texts if long(member.get(k)))
                want.update(("movie_credits", c, "overflow") for k, c in ints if overflow(member.get(k)))
    winners = {}
    for line in sorted(rows(folder, "movie_metadata"), key=lambda x: x["line_no"]):
        mid = movie_id(line["id"])
        if mid is not None and line["title"] is not None and line["title"] not in MISSING:
            winners.setdefault(mid, line["title"])
    want.update(("movie_metadata", "title", "too_long") for t in winners.values() if long(t))
    want.update(("email_changes", "new_email", "too_long") for r in rows(folder, "email_changes") if long(r["new_email"]))
    inserts = [r for r in rows(folder, "rating_changes") if r["op"] == "insert"]
    for source, rs, names in [("movie_ratings", rows(folder, "movie_ratings"), ("userId", "movieId")),
                              ("rating_changes", inserts, ("user_id", "movie_id"))]:
        for r in rs:
            if r["rating"] is not None and stored_rating(r["rating"]) is None:
                want[(source, "rating", "overflow")] += 1
            for n in names:
                if r[n] is None:
                    want[(source, n, "null_required")] += 1
                elif not INT_MIN <= r[n] <= INT_MAX:
                    want[(source, n, "overflow")] += 1
    got = {(r[0], r[1], r[2]): r[3] for r in spark_rows(jobs.check_column_limits(spark, folder))}
    assert got == dict(want) and got
