"""Catalogues from CSV files, new versions from change logs and deliveries, and reports on people. All rows are made up."""

import pytest

from marquee.operators.graph import repeat_collaborators
from marquee.operators.reports import person_rating_summary
from marquee.plans import deliveries


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    cast = "[{'cast_id': 1, 'character': 'A', 'credit_id': 'c%d', 'gender': 1, 'id': 1, 'name': 'Ann', 'order': 0, 'profile_path': None}]"
    crew = "[{'credit_id': 'd%d', 'department': 'Directing', 'gender': 1, 'id': 2, 'job': 'Director', 'name': 'Bea', 'profile_path': None}]"
    lines = [f'"{cast % k}",{k},"{crew % k}"' for k in (1, 2)]
    (folder / "credits.csv").write_text("\n".join(["cast,id,crew", *lines, "[],3,[],extra"]) + "\n")
    (folder / "ratings.csv").write_text("userId,movieId,rating,timestamp\n7,1,4.0,10\n7,1,3.0,11\n8,4,,12\n")
    (folder / "metadata.csv").write_text('id,title,overview\n1,First,"two\nlines"\n1,Second,x\n2,Other,y\n')
    root = str(folder / "catalog")
    return root, deliveries.build_catalog_from_csv(spark, *(str(folder / f"{n}.csv") for n in ("credits", "ratings", "metadata")), root)


def test_csv_files_answer_queries(built):
    found = {r.id: tuple(r)[1:] for r in deliveries.movie_counts(built[1]).collect()}
    assert found[1] == ("First", 1, 1, 2) and found[2] == ("Other", 1, 1, 0)
    assert set(found) == {1, 2, 4} and found[4][1:] == (0, 0, 1)


def test_people(built):
    people = {(r.name, r.role): tuple(r)[2:] for r in person_rating_summary(built[1]).collect()}
    assert people == {("Ann", "actor"): (2, 2, 3.5), ("Bea", "director"): (2, 2, 3.5)}
    assert [tuple(r) for r in repeat_collaborators(built[1].movie_cast, built[1].crew).collect()] == [("Ann", "Bea", 2, [1, 2])]


def test_changes_reach_later_queries_once(spark, built):
    root, _ = built
    emails = spark.sql("select 1L change_id, 7L user_id, 'new@example.com' new_email, timestamp'2020-01-01' requested_at")
    ratings = spark.createDataFrame(
        [(1, "delete", 7, 1, None, None), (2, "insert", 7, 2, 5.0, 20)],
        "change_id long, op string, user_id long, movie_id long, rating double, timestamp long").selectExpr("*", "timestamp'2020-01-01' as requested_at")
    for _ in range(2):
        deliveries.publish_changes(spark, root, emails, ratings)
        found = {r.id: r for r in deliveries.user_ratings(deliveries.current_catalog(spark, root)).collect()}
        assert (found[7].email, found[7].ratings_count, found[7].avg_rating) == ("new@example.com", 1, 5.0)
        assert (found[8].ratings_count, found[8].avg_rating) == (1, None)


CHANGES = "change_id long, op string, user_id long, movie_id long, rating double, timestamp long, requested_at timestamp"
EMAILS = "change_id long, user_id long, new_email string, requested_at timestamp"


def test_changes_and_deliveries_in_any_order(spark, tmp_path):
    """Made-up deliveries: changes outlive a newer delivery, wait for what it brings, and count when they come late."""
    def delivery(movies, raters):
        credits = spark.createDataFrame([(str(m), "[]", "[]") for m in movies], "id string, cast string, crew string")
        ratings = spark.createDataFrame([(u, 1, 4.0, 10 * u) for u in raters], "userId long, movieId long, rating double, timestamp long")
        titles = spark.createDataFrame([(m, str(m), f"Film {m}", None) for m in movies], "line_no long, id string, title string, overview string")
        return credits, ratings, titles

    emails = spark.createDataFrame([(1, 7, "seven@example.com", None), (2, 9, "nine@example.com", None)], EMAILS)
    changes = spark.createDataFrame([(5, "delete", 7, 1, None, None, None), (6, "insert", 7, 2, 5.0, 70, None), (8, "insert", 9, 1, 1.0, 90, None)], CHANGES)
    late = spark.createDataFrame([(4, "insert", 7, 1, 2.0, 1, None), (7, "insert", 8, 1, 3.5, 2, None)], CHANGES)
    first, second = delivery([1], [7, 8]), delivery([1, 2], [7, 8, 9])

    def state(root):
        found = deliveries.current_catalog(spark, root)
        ratings = sorted((r.user_id, r.movie_id, float(r.rating)) for r in found.ratings.collect())
        return {r.id: r.email for r in found.users.collect()}, ratings, sorted(map(tuple, found.movies.collect()))

    root = str(tmp_path / "changes-first")
    deliveries.st.build_catalog(spark, *first, root)
    deliveries.publish_changes(spark, root, emails, changes)
    assert state(root)[1] == [(8, 1, 4.0)]
    rejects = deliveries.rejected_changes(spark, root)
    assert {(r.change_id, r.reason) for r in rejects["ratings"].collect()} == {(6, "unknown_movie"), (8, "unknown_user")}
    assert [r.change_id for r in rejects["users"].collect()] == [2]
    counts = {r.table_name: tuple(r)[1:] for r in deliveries.sync_delivery(spark, root, *second).collect()}
    assert counts["ratings"] == (1, 3, 0) and counts["users"] == (2, 1, 0) and counts["movies"] == (1, 1, 0)
    users, ratings, movies = state(root)
    assert (users[7], users[9]) == ("seven@example.com", "nine@example.com")
    assert ratings == [(7, 2, 5.0), (8, 1, 4.0), (9, 1, 1.0), (9, 1, 4.0)] and movies == [(1, "Film 1"), (2, "Film 2")]
    assert deliveries.rejected_changes(spark, root)["ratings"].isEmpty()

    other = str(tmp_path / "delivery-first")
    deliveries.st.build_catalog(spark, *first, other)
    deliveries.sync_delivery(spark, other, *second)
    deliveries.publish_changes(spark, other, emails, changes)
    assert state(other) == state(root)

    # Change 4 comes late and was deleted by change 5; change 7 adds a rating.
    deliveries.publish_changes(spark, root, emails, late)
    assert state(root)[1] == [(7, 2, 5.0), (8, 1, 3.5), (8, 1, 4.0), (9, 1, 1.0), (9, 1, 4.0)]
    before = state(root)
    counts = deliveries.sync_delivery(spark, root, *second).collect()
    assert all(r.rows_added == r.rows_removed == 0 for r in counts) and state(root) == before


def test_a_bad_rating_does_not_stop_the_credits(spark, tmp_path, data_root):
    """Queries on credits need no loadable ratings, and those on ratings no credits."""
    from marquee.plans import jobs
    source = f"{tmp_path}/tables"
    spark.read.parquet(f"{data_root}/sf0.001/movie_credits.parquet").write.parquet(f"{source}/movie_credits.parquet")
    spark.createDataFrame([(1, 1, 99.0, 5)], "userId long, movieId long, rating double, timestamp long").write.parquet(f"{source}/movie_ratings.parquet")
    assert {r.table_name for r in jobs.load_credits(spark, source).collect() if r.rows_added} == {"movies", "movie_cast", "crew"}
    assert jobs.cast_of_all_movies(spark, source).count() > 0
    with pytest.raises(Exception, match="(?i)rating"):
        jobs.user_activity(spark, source).collect()

    only = f"{tmp_path}/ratings"
    spark.read.parquet(f"{data_root}/sf0.001/movie_ratings.parquet").write.parquet(f"{only}/movie_ratings.parquet")
    assert jobs.most_active_users(spark, only).count() == 10 and jobs.user_activity(spark, only).count() > 10
