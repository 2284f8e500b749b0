"""Approximate answers within their stated error, and the rating predictor against a baseline."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from marquee.operators import learn
from marquee.plans import jobs
from tests.brute import stored_rating


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def raw(folder):
    return pq.read_table(f"{folder}/movie_ratings.parquet").to_pylist()


def test_catalog_counts(spark, folder):
    rows = raw(folder)
    exact = {"distinct_users": len({r["userId"] for r in rows}), "distinct_movies": len({r["movieId"] for r in rows}),
             "distinct_pairs": len({(r["userId"], r["movieId"]) for r in rows}), "rows": len(rows)}
    got = dict((r.metric, r.estimate) for r in jobs.approx_catalog_counts(spark, folder).collect())
    assert got["rows"] == exact["rows"]
    for k in ("distinct_users", "distinct_movies", "distinct_pairs"):
        assert abs(got[k] - exact[k]) <= 0.02 * exact[k]


def test_distinct_raters(spark, folder):
    users = defaultdict(set)
    for r in raw(folder):
        users[r["movieId"]].add(r["userId"])
    got = {r.movie_id: r.raters for r in jobs.approx_distinct_raters(spark, folder).collect()}
    assert set(got) == set(users)
    for mid, us in users.items():
        n = len(us)
        assert got[mid] == n if n < 100 else abs(got[mid] - n) <= 0.05 * n


def test_median_rating(spark, folder):
    values = defaultdict(list)
    for r in raw(folder):
        v = stored_rating(r["rating"])
        if v is not None:
            values[int(r["movieId"])].append(v)
    got = {r.movie_id: (r.num_ratings, r.median_rating) for r in jobs.approx_median_rating(spark, folder).collect()}
    assert set(got) == set(values)
    for mid, vs in values.items():
        vs.sort()
        n, med = got[mid]
        assert n == len(vs)
        positions = [i + 1 for i, v in enumerate(vs) if v == med]
        assert positions and min(abs(p - n / 2) for p in positions) <= 0.01 * n + 1


def test_most_active_users_estimate(spark, folder):
    rows = raw(folder)
    n = len(rows)
    counts = Counter(r["userId"] for r in rows)
    ranked = sorted(counts.values(), reverse=True)
    c10 = ranked[9]
    got = {r.user_id: r.est_count for r in jobs.approx_most_active_users(spark, folder).collect()}
    assert len(got) == 10
    for u, est in got.items():
        assert abs(est - counts[u]) <= 0.001 * n
        assert counts[u] >= c10 - 0.002 * n
    for u, c in counts.items():
        if c > c10 + 0.002 * n:
            assert u in got


def test_predictions_beat_the_mean_rating(spark, data_root):
    """On movies that members rated only later; the error must be at most 0.8 times that of the mean known rating."""
    folder = f"{data_root}/sf0.01"
    rows = pq.read_table(f"{folder}/panel_ratings.parquet").to_pylist()
    early = [r for r in rows if r["timestamp"] < learn.CUT]
    known = {(r["userId"], r["movieId"]) for r in early}
    values = [r["rating"] for r in early if r["rating"] is not None]
    mean = sum(values) / len(values)
    found = {(p.user_id, p.movie_id): p.prediction for p in jobs.predict_ratings(spark, folder).collect()}
    later = [r for r in rows if r["timestamp"] >= learn.CUT and (r["userId"], r["movieId"]) not in known]
    assert set(found) == {(r["userId"], r["movieId"]) for r in later}
    assert all(0.5 <= p <= 5 for p in found.values())
    scored = [(r["rating"], found[r["userId"], r["movieId"]]) for r in later if r["rating"] is not None]
    assert sum((r - p) ** 2 for r, p in scored) <= 0.8**2 * sum((r - mean) ** 2 for r, _ in scored)


def test_recommendations_leave_out_movies_with_a_row(spark):
    """Made-up ratings: user 3 has only a null rating, and user 1 has one open movie left."""
    rows = [(1, 1, 5.0, 1), (1, 2, 4.0, 1), (2, 1, 1.0, 1), (2, 3, 2.0, 1), (3, 2, None, 1)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, timestamp long")
    found = learn.recommend_movies(ratings, count=2).orderBy("user_id", "rank").collect()
    assert [(r.user_id, r["rank"]) for r in found] == [(1, 1), (2, 1), (3, 1), (3, 2)]
    assert [r.movie_id for r in found[:2]] == [3, 2] and {r.movie_id for r in found[2:]} == {1, 3}
    assert found[2].prediction >= found[3].prediction
    assert learn.recommend_movies(ratings.where("rating is null")).count() == 0


def test_recommendations_of_small_blocks_equal_those_of_all_pairs(spark, monkeypatch):
    """Made-up ratings with 32-bit ids, in blocks so small that most of them never meet."""
    rows = [(u, m, float(1 + (u * m + u % 3 * m) % 9) / 2, 1) for u in range(60) for m in range(90) if (u * 31 + m * 17) % 5 == 0]
    ratings = spark.createDataFrame(rows, "user_id int, movie_id int, rating double, timestamp long")
    model = learn.fit(ratings)
    monkeypatch.setattr(learn, "fit", lambda _: model)
    monkeypatch.setattr(learn, "_USERS", 4)
    monkeypatch.setattr(learn, "_MOVIES", 8)
    movies, rated = model.movies.collect(), {(u, m) for u, m, *_ in rows}
    want = {}
    for user in model.users.collect():
        scores = [(-sum(a * b for a, b in zip(user.user_vector, m.movie_vector)), m.movie_id) for m in movies if (user.user_id, m.movie_id) not in rated]
        want |= {(user.user_id, k + 1): (movie, pytest.approx(model.mean - score)) for k, (score, movie) in enumerate(sorted(scores)[:3])}
    assert {(r.user_id, r["rank"]): (r.movie_id, r.prediction) for r in learn.recommend_movies(ratings, count=3).collect()} == want
