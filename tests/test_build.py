"""The written catalogue: laws of one build, and resuming after a stop part-way."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators import credits as cr
from marquee.plans import store
from marquee.plans.build import build_from_dir
from marquee.plans.report import load_report
from marquee.sources import tables
from tests.compare import spark_rows


def inputs(spark, source):
    return tables.read_credits(spark, source), tables.read_ratings(spark, source), tables.read_metadata(spark, source)


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.01"


def test_build_laws(spark, source):
    root = tempfile.mkdtemp(prefix="marquee-build-")
    counts = dict(spark_rows(store.build_catalog(spark, *inputs(spark, source), root)))
    c = store.published_catalog(spark, root)
    assert counts["ratings"] == tables.read_ratings(spark, source).count()
    for name in ("movies", "users"):
        t = c.table(name)
        assert t.filter(F.col("id").isNull()).count() == 0
        assert t.select("id").distinct().count() == t.count()
    for child in ("movie_cast", "crew", "ratings"):
        assert c.table(child).join(c.movies, F.col("movie_id") == F.col("id"), "left_anti").count() == 0
    assert c.ratings.join(c.users, F.col("user_id") == F.col("id"), "left_anti").count() == 0
    assert c.movies.filter(F.col("title").isNull()).count() == 0
    report = dict(spark_rows(store.published_report(spark, root)))
    assert report["ratings_rows_read"] == counts["ratings"] and len(report) == 15
    assert report["cast_rows_loaded"] == counts["movie_cast"] and report["crew_rows_loaded"] == counts["crew"]
    assert report["ratings_users_distinct"] == counts["users"]
    # The same metrics computed from the delivered files, without the written tables.
    b = build_from_dir(spark, source)
    lazy = dict(spark_rows(load_report(spark, b, cr.parse_credit_text(cr.valid_lines(b.credits_input)))))
    assert lazy == report


def test_restart_after_a_stop_ends_like_one_run(spark, source, monkeypatch):
    full_root = tempfile.mkdtemp(prefix="marquee-build-")
    store.build_catalog(spark, *inputs(spark, source), full_root)
    want = store.published_catalog(spark, full_root)

    root = tempfile.mkdtemp(prefix="marquee-build-")
    real = store.refresh_titles

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "refresh_titles", stop)
    with pytest.raises(RuntimeError):
        store.build_catalog(spark, *inputs(spark, source), root)
    assert store.committed_attempt(spark, root, "ratings") is not None
    assert store.committed_attempt(spark, root, "published") is None
    monkeypatch.setattr(store, "refresh_titles", real)
    store.build_catalog(spark, *inputs(spark, source), root)
    got = store.published_catalog(spark, root)
    for name in ("movies", "movie_cast", "crew", "users", "ratings"):
        assert Counter(spark_rows(got.table(name))) == Counter(spark_rows(want.table(name))), name
    # Running again applies nothing twice.
    store.build_catalog(spark, *inputs(spark, source), root)
    assert got.ratings.count() == store.published_catalog(spark, root).ratings.count()


def test_parameterized_sql_binds_named_and_positional(spark, source):
    from marquee.operators import queries as q
    root = tempfile.mkdtemp(prefix="marquee-build-")
    store.build_catalog(spark, *inputs(spark, source), root)
    catalog = store.published_catalog(spark, root)
    named = q.parameterized_sql(spark, catalog, "SELECT count(*) FROM ratings WHERE user_id = :u", {"u": 1}).first()[0]
    positional = q.parameterized_sql(spark, catalog, "SELECT count(*) FROM ratings WHERE user_id = ?", [1]).first()[0]
    assert named == positional == catalog.ratings.filter("user_id = 1").count() > 0
    with pytest.raises(Exception):
        q.parameterized_sql(spark, catalog, "SELECT nope FROM ratings", None).collect()


def test_unloadable_rating_commits_nothing(spark, source):
    root = tempfile.mkdtemp(prefix="marquee-build-")
    credits, ratings, metadata = inputs(spark, source)
    # One made-up row with an overflowing rating among the real ones.
    bad = ratings.unionByName(spark.createDataFrame([(1, 1, 9.95, 1)], ratings.schema))
    with pytest.raises(Exception):
        store.build_catalog(spark, credits, bad, metadata, root)
    assert store.committed_attempt(spark, root, "credits") is not None
    assert store.committed_attempt(spark, root, "ratings") is None
    assert store.committed_attempt(spark, root, "published") is None


def test_rated_movies_need_no_parsed_credits(spark, source):
    root = tempfile.mkdtemp(prefix="marquee-build-")
    got = store.build_rated_movies(spark, *inputs(spark, source), root)
    assert store.committed_attempt(spark, root, "titles") is not None
    assert store.committed_attempt(spark, root, "parse") is None
    # The full build goes on from there, and keeps these tables.
    store.build_catalog(spark, *inputs(spark, source), root)
    want = store.published_catalog(spark, root)
    for name in ("movies", "users", "ratings"):
        assert Counter(spark_rows(got.table(name))) == Counter(spark_rows(want.table(name))), name
    assert want.movie_cast.count() > 0
