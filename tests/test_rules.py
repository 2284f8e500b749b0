"""Small hand-built cases for the catalogue's rules."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.catalog import Catalog
from marquee.functions.literals import literal_to_json
from marquee.operators import credits as cr
from marquee.operators import queries as q
from marquee.operators import ratings as ra
from marquee.operators import titles as ti
from marquee.plans.build import build_from_frames
from marquee.plans.report import load_report


def catalog(spark, movies=(), cast=(), crew=(), users=(), ratings=()):
    return Catalog(
        movies=spark.createDataFrame(list(movies), schemas.MOVIES),
        movie_cast=spark.createDataFrame(list(cast), schemas.MOVIE_CAST),
        crew=spark.createDataFrame(list(crew), schemas.CREW),
        users=spark.createDataFrame(list(users), schemas.USERS),
        ratings=spark.createDataFrame(list(ratings), schemas.RATINGS))


def d(x):
    return Decimal(x) if x is not None else None


def test_top_rated_pools_titles_and_threshold_is_strict(spark):
    c = catalog(spark, movies=[(1, "Echo"), (2, "Echo"), (3, "Solo")],
                ratings=[(1, 1, d("4.0"), 1), (2, 1, d("4.5"), 2), (1, 2, d("4.5"), 3), (3, 2, d("1.0"), 4),
                         (1, 3, d("5.0"), 5), (2, 3, d("5.0"), 6), (3, 3, d("5.0"), 7), (4, 3, None, 8)])
    rows = q.top_rated_movies(c, min_ratings=3).collect()
    assert [(r.title, r.num_ratings) for r in rows] == [("Echo", 4)]
    assert rows[0].avg_rating == 14.0 / 4


def test_exact_mean(spark):
    c = catalog(spark, movies=[(1, "A")], ratings=[(1, 1, d("4.0"), 1), (2, 1, d("4.5"), 2), (3, 1, d("4.5"), 3)])
    assert q.top_rated_movies(c, min_ratings=0).first().avg_rating == 13.0 / 3


def test_most_active_users_ties_by_id_and_twins_stay_two(spark):
    # Names run against the ids, and users 3 and 4 are twins.
    users = [(i, f"Name {20 - max(i, 4)}", "same@example.com") for i in range(1, 13)]
    ratings = [(i, 1, d("3.0"), -i) for i in range(11, 0, -1)] + [(12, 1, None, 0), (12, 2, None, 1)]
    got = q.most_active_users(catalog(spark, users=users[::-1], ratings=ratings)).collect()
    assert [(r.name, r.ratings_count) for r in got] == [("Name 8", 2)] + [(f"Name {20 - max(i, 4)}", 1) for i in range(1, 10)]


def test_stored_users_keep_name_and_email_through_a_load(spark):
    stored = catalog(spark, users=[(1, "Chosen Name", None), (5, None, "own@example.com")])
    raw = spark.createDataFrame([(1, 1, 3.0, 1), (2, 1, 3.0, 2), (5, 1, 3.0, 3)], schemas.RAW_RATINGS)
    got = {r.id: (r.name, r.email) for r in ra.load_ratings(raw, stored).catalog.users.collect()}
    assert sorted(got) == [1, 2, 5]
    assert got[1] == ("Chosen Name", None) and got[5] == (None, "own@example.com") and all(got[2])


def test_user_by_id_gives_one_row_or_none(spark):
    c = catalog(spark, users=[(1, "A", "a@example.com"), (11, "B", None)])
    assert [tuple(r) for r in q.user_by_id(c, 11).collect()] == [(11, "B", None)]
    assert q.user_by_id(c, 2).count() == 0


def test_credit_lists_are_typed(spark):
    cast = "[{'cast_id': 4, 'character': 'Cook', 'credit_id': 'c1', 'gender': 2, 'id': 9, 'name': \"O'Dell\", 'order': None, 'profile_path': '/a.jpg'}]"
    crew = "[{'credit_id': 'd1', 'department': 'Art', 'gender': 99999999999, 'id': 9, 'job': 'Painter', 'name': 'Bo', 'nickname': 'B'}]"
    credits = spark.createDataFrame([("3.0", cast, crew), ("4", "[]", None), ("none", cast, crew)], schemas.RAW_CREDITS)
    got = {r.movie_id: r for r in cr.parse_credit_lists(cr.filter_valid_movie_ids(credits)).collect()}
    assert sorted(got) == [3, 4]
    assert [m.asDict() for m in got[3].cast] == [
        {"cast_id": 4, "character": "Cook", "credit_id": "c1", "gender": 2, "name": "O'Dell", "order": None, "profile_path": "/a.jpg"}]
    assert [m.asDict() for m in got[3].crew] == [
        {"credit_id": "d1", "department": "Art", "gender": None, "job": "Painter", "name": "Bo", "profile_path": None}]
    assert got[4].cast == [] and got[4].crew is None


def test_load_report_counts_each_step(spark):
    cast = "[{'name': 'A'}, {'name': 'B', 'character': '" + "r" * 256 + "'}]"
    credits = spark.createDataFrame([("1", cast, "[{'name': 'C'}]"), ("2", "[{'cut", None), ("word", "[]", "[]")], schemas.RAW_CREDITS)
    ratings = spark.createDataFrame([(1, 1, 3.0, 1), (1, 7, 4.0, 2), (2, 7, None, 3), (2, 7, None, 3)], schemas.RAW_RATINGS)
    titles = [(1, "1", "One"), (2, "1", "Again"), (3, "7", "NA"), (4, "9", "Unknown"), (5, "x", "Lost")]
    metadata = spark.createDataFrame(titles, "line_no long, id string, title string")
    plan = build_from_frames(spark, credits, ratings, metadata)
    parsed = cr.parse_credit_text(cr.valid_lines(credits))
    assert {r.metric: r.value for r in load_report(spark, plan, parsed).collect()} == {
        "credits_rows_read": 3, "credits_rows_skipped": 1, "cast_cells_unparsable": 1, "crew_cells_unparsable": 1,
        "cast_rows_loaded": 1, "crew_rows_loaded": 1, "members_rejected": 1,
        "ratings_rows_read": 4, "ratings_movies_distinct": 2, "ratings_movies_missing": 1, "ratings_users_distinct": 2,
        "metadata_rows_read": 5, "metadata_rows_valid": 3, "metadata_ids_unique": 2, "titles_matched": 1}


def test_title_match_ignores_case_and_pools(spark):
    cast = [(1, i, f"r{i}", "c", 0, f"n{i:02d}", i, None) for i in range(10)] + \
           [(2, i, f"s{i}", "c", 0, f"m{i:02d}", i, None) for i in range(10)]
    c = catalog(spark, movies=[(1, "Echo"), (2, "ECHO"), (3, " echo")], cast=cast)
    got = q.cast_of_movie(c, "echo").collect()
    assert len(got) == 15
    assert [r.cast_order for r in got] == sorted(r.cast_order for r in got)


def test_cast_order_nulls_last(spark):
    cast = [(1, 1, "a", "c", 0, "x", 1, None), (1, 2, "b", "c", 0, "y", None, None), (1, 3, "c", "c", 0, "z", 0, None)]
    got = q.cast_of_movie(catalog(spark, movies=[(1, "T")], cast=cast), "t").collect()
    assert [r.cast_order for r in got] == [0, 1, None]


def test_director_job_is_exact(spark):
    crew = [(1, "a", "Directing", 0, "Director", "P", None), (1, "b", "Directing", 0, "Director", "P", None),
            (1, "c", "Directing", 0, "director", "P", None), (1, "d", "Directing", 0, "Assistant Director", "P", None)]
    c = catalog(spark, movies=[(1, "T")], crew=crew)
    assert q.director_of_movie(c, "t").count() == 2
    assert q.movies_directed_by(c, "P").count() == 2


def test_email_rule_keeps_punctuation(spark):
    from marquee.functions.people import email_for
    df = spark.createDataFrame([("Dr. Ada Vale", 7)], "name string, id int")
    assert df.select(email_for(F.col("name"), F.col("id"))).first()[0] == "dr..ada.vale7@example.com"


def test_derived_names_do_not_depend_on_partitioning(spark):
    raw = spark.range(0, 500).select(F.col("id").alias("userId"), F.lit(1).alias("movieId"),
                                     F.lit(3.0).alias("rating"), F.lit(1).cast("long").alias("timestamp"))
    a = {r.id: (r.name, r.email) for r in ra.derive_users(raw.repartition(1)).collect()}
    b = {r.id: (r.name, r.email) for r in ra.derive_users(raw.repartition(7)).collect()}
    assert a == b and all(0 < len(n) <= 200 for n, _ in a.values())


def test_rounding_and_overflow(spark):
    raw = spark.createDataFrame([(1, 1, 4.25, 1), (1, 1, 0.25, 2), (1, 1, 9.9, 3), (1, 1, -1.0, 4), (1, 1, None, 5)],
                                schemas.RAW_RATINGS)
    got = [r.rating for r in ra.append_ratings(Catalog.empty(spark).ratings, raw).orderBy("timestamp").collect()]
    assert got == [d("4.3"), d("0.3"), d("9.9"), d("-1.0"), None]
    bad = spark.createDataFrame([(1, 1, 9.95, 1)], schemas.RAW_RATINGS)
    with pytest.raises(Exception):
        ra.load_ratings(bad, Catalog.empty(spark)).catalog.ratings.collect()


def test_null_key_fails_the_ratings_load(spark):
    bad = spark.createDataFrame([(None, 1, 3.0, 1)], schemas.RAW_RATINGS)
    with pytest.raises(Exception):
        ra.load_ratings(bad, Catalog.empty(spark)).catalog.ratings.collect()


def test_reload_keeps_dimensions_and_doubles_facts(spark):
    raw = spark.createDataFrame([(1, 5, 3.0, 1), (2, 6, 4.0, 2)], schemas.RAW_RATINGS)
    once = ra.load_ratings(raw, Catalog.empty(spark)).catalog
    twice = ra.load_ratings(raw, once).catalog
    assert twice.movies.count() == 2 and twice.users.count() == 2 and twice.ratings.count() == 4


def test_valid_ids_are_judged_alone(spark):
    credits = spark.createDataFrame([("1", "[]", "[]"), ("abc", "[]", "[]"), ("2.0", "[]", "[]"), ("12.7", None, None),
                                     ("-3", "[]", "[]"), ("1e3", "[]", "[]"), ("99999999999", "[]", "[]"),
                                     (None, "[]", "[]")], schemas.RAW_CREDITS)
    assert sorted(r.movie_id for r in cr.filter_valid_movie_ids(credits).collect()) == [-3, 1, 2, 12]


def test_broken_cast_keeps_movie_and_crew(spark):
    credits = spark.createDataFrame([("7", "[{'name': 'A'", "[{'name': 'B', 'job': 'Director'}]")], schemas.RAW_CREDITS)
    load = cr.load_credits(credits, Catalog.empty(spark))
    assert load.catalog.movies.count() == 1
    assert load.catalog.movie_cast.count() == 0 and load.catalog.crew.count() == 1
    assert [r.problem for r in load.parse_rejects.collect()] == ["cast_unparsable"]


# Invented credit cells exercising quoting and escapes; the names are made up for the test.
AWKWARD_CELLS = [
    "[{'name': \"Ship's Cook\", 'character': 'say \"hi\"'}]",
    "[{'name': 'None', 'character': 'None of that'}]",
    "[{'name': 'back\\\\slash', 'character': 'caf\\xe9\\xa0'}]",
    "[{'name': 'tag\\U000e0001', 'character': ''}]",
    "[{'name': 'tab\\there', 'order': None, 'extra': 5}]",
    "[{'name': 'x', 'nested': [1, 2]}]",
    "[]",
    "nan",
    "[{'name': 'cut",
    "{'name': 'not a list'}",
    "[1, 2]",
]


def test_awkward_cells_parse_like_python(spark):
    import json
    credits = spark.createDataFrame([(str(i), cell, "[]") for i, cell in enumerate(AWKWARD_CELLS)],
                                    schemas.RAW_CREDITS)
    parsed = {r.movie_id: r.cast for r in cr.parse_credit_text(cr.valid_lines(credits)).collect()}
    for i, cell in enumerate(AWKWARD_CELLS):
        want = literal_to_json(cell)
        got = parsed[i]
        if want is None:
            assert got is None, cell
        else:
            w = [{k: m.get(k) for k in ("name", "character", "order")} for m in json.loads(want)]
            g = [{k: getattr(m, k) for k in ("name", "character", "order")} for m in got]
            assert g == w, cell


def test_member_limits(spark):
    long_role = "r" * 256
    cell = f"[{{'name': 'A', 'character': '{long_role}'}}, {{'name': 'B', 'order': 99999999999}}, {{'name': 'C'}}]"
    credits = spark.createDataFrame([("5", cell, "[]")], schemas.RAW_CREDITS)
    load = cr.load_credits(credits, Catalog.empty(spark))
    assert [r.name for r in load.catalog.movie_cast.collect()] == ["C"]
    rejects = sorted((r.field, r.length) for r in load.member_rejects.collect())
    assert rejects == [("cast_order", None), ("character_name", 256)]


def test_metadata_cleaning_and_first_line_wins(spark):
    md = spark.createDataFrame([(1, "12", None), (2, "12.7", "A"), (3, "12", "B"), (4, "2001-02-03", "C"),
                                (5, "13", "NA"), (6, "14", " NA")], "line_no long, id string, title string")
    got = sorted((r.id, r.title) for r in ti.dedup_keep_first(ti.clean_metadata(md)).collect())
    assert got == [(12, "A"), (14, " NA")]


def test_refresh_never_inserts_and_fails_whole_on_long_title(spark):
    c = catalog(spark, movies=[(1, "Title for movie 1"), (2, "Title for movie 2")])
    md = spark.createDataFrame([(1, "1", "Real"), (2, "99", "Unknown")], "line_no long, id string, title string")
    got = sorted(map(tuple, ti.refresh_titles(md, c).catalog.movies.collect()))
    assert got == [(1, "Real"), (2, "Title for movie 2")]
    too_long = spark.createDataFrame([(1, "1", "Real"), (2, "99", "x" * 256)], "line_no long, id string, title string")
    with pytest.raises(ti.TitleTooLongError):
        ti.refresh_titles(too_long, c)


def test_python_helper_is_only_for_unusual_cells(spark):
    from marquee.functions.literals import fast_json
    df = spark.createDataFrame([("[{'a': 'x', 'b': None, 'c': 5}]",), ("[{'a': 'tag\\U000e0001'}]",)], "c string")
    accepted = [r[0] for r in df.select(fast_json(F.col("c"))[0]).collect()]
    assert accepted == [True, False]


def test_common_cells_are_read_like_python_literals(spark):
    import json

    from marquee.functions.literals import JSON_OPTIONS, fast_json
    # Cells made up for this test: None and escapes inside strings, both quote styles, odd spaces, and a very long list.
    cells = ["[]", " [ { } , {'a': None} ] ", "[{'a': 'None, None', \"b\": \"it's None\", 'c': None}]", r"[{'a': '\x41\\x41\'', 'b': -7}]",
             "[" + ", ".join("{'a': 'None', 'b': None, 'c': 12}" for _ in range(20_000)) + "]"]
    other = ["[{'a': 'x'},]", "[{'a': 'x' 'y'}]", "[{'a': 'x'", "[{'a': 012}]", "[{'a': None1}]", "{'a': 1}", "[{'a': ['x']}]", None]
    df = spark.createDataFrame([(k, c) for k, c in enumerate(cells + other)], "k int, c string")
    accepted, text = fast_json(F.col("c"))
    rows = df.select(accepted, F.from_json(text, "array<map<string,string>>", JSON_OPTIONS)).collect()
    assert [bool(r[0]) for r in rows] == [True] * len(cells) + [False] * len(other)
    assert [r[1] for r in rows[:len(cells)]] == [json.loads(literal_to_json(c)) for c in cells]
    assert all(r[1] is None for r in rows[len(cells):])


def test_components_on_a_long_chain_and_separation_degrees(spark):
    from marquee.operators import graph
    # Invented names: person k and k+1 share movie k, so the chain is one group of 40.
    names = [f"p{k:02d}" for k in range(40)]
    cast = [(k, 1, "role", "c", 0, names[k], 0, None) for k in range(39)] + \
           [(k, 2, "role", "c", 0, names[k + 1], 1, None) for k in range(39)] + \
           [(100, 1, "role", "c", 0, "loner", 0, None)]
    c = catalog(spark, cast=cast)
    got = {r.name: (r.component, r.component_size) for r in graph.people_components(c.movie_cast, c.crew).collect()}
    assert got == {**{n: ("p00", 40) for n in names}, "loner": ("loner", 1)}
    degrees = {r.name: r.degree for r in graph.actor_separation(c.movie_cast, "p00").collect()}
    assert degrees == {n: k for k, n in enumerate(names)}
    assert graph.actor_separation(c.movie_cast, "nobody").count() == 0
