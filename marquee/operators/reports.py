"""Whole-catalogue summaries: per movie, per user, per person, per job and per title."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.catalog import Catalog
from marquee.functions.literals import parse_literal_columns
from marquee.functions.values import PLACEHOLDER_PREFIX
from marquee.operators import catalogue_sql as rc
from marquee.operators.titles import clean_metadata, dedup_keep_first
from marquee.operators.queries import DIRECTOR, exact_mean, rating_tenths, rating_totals_by_movie


def movie_rating_summary(catalog: Catalog) -> DataFrame:
    """Per rated movie: title, rows, non-null ratings, exact mean, lowest and highest rating."""
    r = catalog.ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("num_rows"), F.count("rating").alias("num_ratings"),
        F.sum(rating_tenths(F.col("rating"))).alias("s"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
    m = catalog.movies.select(F.col("id").alias("movie_id"), "title")
    return r.join(m, "movie_id", "left").select(
        "movie_id", "title", "num_rows", "num_ratings", exact_mean(F.col("s"), F.col("num_ratings")).alias("avg_rating"),
        "min_rating", "max_rating")


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per rater: rows, distinct movies, exact mean rating, first and last timestamp.

    Rows are first reduced per (user, movie), which also yields the distinct
    movie count without a separate distinct aggregation.
    """
    pairs = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(rating_tenths(F.col("rating"))).alias("s"),
        F.count("rating").alias("c"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    per_user = pairs.groupBy("user_id").agg(
        F.sum("n").alias("ratings_count"), F.count(F.lit(1)).alias("movies_rated"),
        F.sum("s").alias("s"), F.sum("c").alias("c"), F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))
    return per_user.select("user_id", "ratings_count", "movies_rated",
                           exact_mean(F.col("s"), F.col("c")).alias("avg_rating"), "first_ts", "last_ts")


def movie_profile(catalog: Catalog) -> DataFrame:
    """One row per movie: credit counts, sorted distinct directors, top-billed actor, ratings."""
    cast = catalog.movie_cast.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("cast_count"),
        # Lowest non-null cast_order, then name ascending with a null name last.
        F.min(F.when(F.col("cast_order").isNotNull(),
                     F.struct("cast_order", F.col("name").isNull().alias("unnamed"), "name"))).alias("top"))
    crew = catalog.crew.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("crew_count"),
        F.array_sort(F.collect_set(F.when(F.col("job") == DIRECTOR, F.col("name")))).alias("directors"))
    rated = rating_totals_by_movie(catalog.ratings)
    m = catalog.movies.select(F.col("id").alias("movie_id"), "title")
    joined = m.join(cast, "movie_id", "left").join(crew, "movie_id", "left").join(rated, "movie_id", "left")
    return joined.select(
        F.col("movie_id").alias("id"), "title",
        F.coalesce("cast_count", F.lit(0)).alias("cast_count"),
        F.coalesce("crew_count", F.lit(0)).alias("crew_count"),
        F.coalesce("directors", F.array().cast("array<string>")).alias("directors"),
        F.col("top.name").alias("top_billed"),
        F.coalesce("num_ratings", F.lit(0)).alias("num_ratings"),
        exact_mean(F.col("rating_sum"), F.col("num_ratings")).alias("avg_rating"))


def person_rating_summary(catalog: Catalog) -> DataFrame:
    """Per name and role (actor or director): distinct movies, their non-null ratings and the exact mean of these.

    Ratings are summed per movie first, so a much rated movie costs one row per person and not one per rating.
    """
    actors = catalog.movie_cast.select("name", F.lit("actor").alias("role"), "movie_id")
    directors = catalog.crew.where(F.col("job") == DIRECTOR).select("name", F.lit("director").alias("role"), "movie_id")
    people = actors.unionByName(directors).where("name is not null").distinct()
    rated = people.join(rating_totals_by_movie(catalog.ratings), "movie_id", "left")
    totals = rated.groupBy("name", "role").agg(F.count(F.lit(1)).alias("movies"), F.coalesce(F.sum("num_ratings"), F.lit(0)).alias("num_ratings"),
                                               F.sum("rating_sum").alias("s"))
    return totals.select("name", "role", "movies", "num_ratings", exact_mean(F.col("s"), F.col("num_ratings")).alias("avg_rating"))


def crew_job_counts(crew: DataFrame) -> DataFrame:
    """Per (department, job): credits, distinct people and distinct movies."""
    return crew.groupBy("department", "job").agg(
        F.count(F.lit(1)).alias("credits"), F.count_distinct("name").alias("people"),
        F.count_distinct("movie_id").alias("movies"))


def filmography_counts(movie_cast: DataFrame, crew: DataFrame) -> DataFrame:
    """Per person name: acting, directing and other crew credits, and distinct movies."""
    acting = movie_cast.select("name", "movie_id", F.lit(1).alias("a"), F.lit(0).alias("d"), F.lit(0).alias("o"))
    is_dir = (F.col("job") == DIRECTOR)
    working = crew.select("name", "movie_id", F.lit(0).alias("a"),
                          F.when(is_dir, 1).otherwise(0).alias("d"),
                          F.when(is_dir, 0).otherwise(1).alias("o"))
    rows = acting.unionByName(working).filter(F.col("name").isNotNull())
    per_movie = rows.groupBy("name", "movie_id").agg(F.sum("a").alias("a"), F.sum("d").alias("d"),
                                                     F.sum("o").alias("o"))
    return per_movie.groupBy("name").agg(
        F.sum("a").cast("long").alias("acting_credits"), F.sum("d").cast("long").alias("directing_credits"),
        F.sum("o").cast("long").alias("other_crew_credits"),
        F.count("movie_id").alias("movies"))


def actor_directors(catalog: Catalog) -> DataFrame:
    """(name, movie) pairs where one exact name both acted and directed: name, movie_id, title, roles."""
    roles = catalog.movie_cast.filter(F.col("name").isNotNull()).groupBy("name", "movie_id").agg(
        F.count(F.lit(1)).alias("roles"))
    directed = catalog.crew.filter((F.col("job") == DIRECTOR) & F.col("name").isNotNull()) \
        .select("name", "movie_id").distinct()
    both = roles.join(directed, ["name", "movie_id"])
    m = catalog.movies.select(F.col("id").alias("movie_id"), "title")
    return both.join(m, "movie_id", "left").select("name", "movie_id", "title", "roles")


def cast_of_all_movies(movie_cast: DataFrame, limit: int = 15) -> DataFrame:
    """Every movie's first billed cast rows: movie_id, billing, name, character_name, cast_order.

    The ranking limit is applied per partition before the shuffle, so only the
    kept rows of each movie move.
    """
    w = Window.partitionBy("movie_id").orderBy(F.asc_nulls_last("cast_order"), F.asc_nulls_last("name"),
                                               F.asc_nulls_last("character_name"))
    ranked = movie_cast.withColumn("billing", F.row_number().over(w))
    return ranked.filter(F.col("billing") <= limit).select("movie_id", "billing", "name", "character_name",
                                                           "cast_order")


def directors_of_all_movies(catalog: Catalog) -> DataFrame:
    """Movies with director credits: movie_id, title, directors (sorted, repeats kept, nulls last)."""
    d = catalog.crew.filter(F.col("job") == DIRECTOR).groupBy("movie_id").agg(
        F.array_sort(F.collect_list("name")).alias("names"),
        F.count(F.lit(1)).alias("n"), F.count("name").alias("nn"))
    # collect_list drops nulls; put back one null per null name at the end.
    names = F.concat(F.col("names"), F.array_repeat(F.lit(None).cast("string"), (F.col("n") - F.col("nn")).cast("int")))
    m = catalog.movies.select(F.col("id").alias("movie_id"), "title")
    return d.join(m, "movie_id", "left").select("movie_id", "title", names.alias("directors"))


def title_collisions(movies: DataFrame) -> DataFrame:
    """Titles held by several movies, their sorted ids, and how many movies match ignoring case."""
    shared = movies.filter(F.col("title").isNotNull()).groupBy("title").agg(
        F.count(F.lit(1)).alias("movie_count"), F.array_sort(F.collect_list("id")).alias("ids")) \
        .filter(F.col("movie_count") > 1)
    lower = movies.filter(F.col("title").isNotNull()).groupBy(F.lower("title").alias("lt")).agg(
        F.count(F.lit(1)).alias("lower_count"))
    return shared.join(lower, F.lower(shared["title"]) == lower["lt"], "left").select(
        "title", "movie_count", "ids", "lower_count")


def placeholder_titles(catalog: Catalog) -> DataFrame:
    """Movies still titled with their placeholder, and their ratings rows (0 if none)."""
    held = catalog.movies.filter(F.col("title") == F.concat(F.lit(PLACEHOLDER_PREFIX), F.col("id").cast("string")))
    counts = catalog.ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_rows"))
    return held.join(counts, held["id"] == counts["movie_id"], "left").select(
        "id", F.coalesce("num_rows", F.lit(0)).alias("num_rows"))


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Pairs rated more than once: occurrences, distinct whole rows, distinct non-null ratings.

    A rating has few possible values, so a pair's set of them stays small.
    """
    rows = ratings.groupBy("user_id", "movie_id", "rating", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    return rows.groupBy("user_id", "movie_id").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"),
        F.size(F.collect_set("rating")).cast("long").alias("distinct_ratings")).filter(F.col("occurrences") > 1)


def yearly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per calendar year (UTC) of the rating time: rows, non-null ratings, distinct raters and movies, exact mean.

    Distinct counts come from per-(year, user) and per-(year, movie) reductions,
    so no year's rows are gathered in one place.
    """
    # Days since the epoch give a UTC date whatever the session time zone is.
    dated = ratings.withColumn("year", F.year(F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))))
    per_user = dated.groupBy("year", "user_id").agg(
        F.count(F.lit(1)).alias("num_rows"), F.count("rating").alias("num_ratings"),
        F.sum(rating_tenths(F.col("rating"))).alias("s"))
    totals = per_user.groupBy("year").agg(F.sum("num_rows").alias("num_rows"), F.sum("num_ratings").alias("num_ratings"),
                                          F.sum("s").alias("s"), F.count(F.lit(1)).alias("raters"))
    movies = dated.groupBy("year", "movie_id").agg(F.lit(1).alias("one")).groupBy("year").agg(
        F.count(F.lit(1)).alias("movies"))
    return totals.join(movies, "year").select(
        "year", "num_rows", "num_ratings", "raters", "movies", exact_mean(F.col("s"), F.col("num_ratings")).alias("avg_rating"))

# Reference SQL (DuckDB, over the delivered tables) for the tests of these reports.
MOVIE_RATING_SUMMARY_SQL = rc.CATALOG_CTE + """
SELECT r.movie_id, m.title, count(*) AS num_rows, count(r.rating) AS num_ratings,
       CASE WHEN count(r.rating) > 0 THEN CAST(sum(r.rating) AS DOUBLE) / count(r.rating) END AS avg_rating,
       min(r.rating) AS min_rating, max(r.rating) AS max_rating
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.id GROUP BY r.movie_id, m.title"""

USER_ACTIVITY_SQL = "WITH " + rc.RATINGS_CTE + """
SELECT user_id, count(*) AS ratings_count, count(DISTINCT movie_id) AS movies_rated,
       CASE WHEN count(rating) > 0 THEN CAST(sum(rating) AS DOUBLE) / count(rating) END AS avg_rating,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM ratings GROUP BY user_id"""

PLACEHOLDER_TITLES_SQL = rc.CATALOG_CTE + """
SELECT m.id, count(r.movie_id) AS num_rows
FROM movies m LEFT JOIN ratings r ON r.movie_id = m.id
WHERE m.title = 'Title for movie ' || CAST(m.id AS VARCHAR) GROUP BY m.id"""

TITLE_COLLISIONS_SQL = rc.CATALOG_CTE + """,
shared AS (
  SELECT title, count(*) AS movie_count, list_sort(list(id)) AS ids FROM movies
  WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1
)
SELECT s.title, s.movie_count, s.ids,
       (SELECT count(*) FROM movies m WHERE lower(m.title) = lower(s.title)) AS lower_count
FROM shared s"""

DUPLICATE_RATINGS_SQL = "WITH " + rc.RATINGS_CTE + """
SELECT user_id, movie_id, count(*) AS occurrences,
       count(DISTINCT (rating, "timestamp")) AS distinct_rows, count(DISTINCT rating) AS distinct_ratings
FROM ratings GROUP BY user_id, movie_id HAVING count(*) > 1"""


GENRE = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])


def genre_rating_summary(metadata: DataFrame, catalog: Catalog) -> DataFrame:
    """Per genre of the movies' metadata: movies with ratings, non-null ratings and exact mean.

    A movie's genres come from the same metadata line that gives its title (the
    first valid line of its id).  Ratings are reduced per movie before the
    join, and a movie counts once per distinct genre name.
    """
    winners = dedup_keep_first(clean_metadata(metadata)).select("id", "line_no")
    lines = metadata.select("line_no", "genres").join(winners, "line_no")
    parsed = parse_literal_columns(lines, ["genres"], [GENRE])
    genres = parsed.select(F.col("id").alias("movie_id"), F.explode("genres.name").alias("genre")) \
        .filter(F.col("genre").isNotNull()).distinct()
    rated = rating_totals_by_movie(catalog.ratings).filter(F.col("num_ratings") > 0)
    known = catalog.movies.select(F.col("id").alias("movie_id"))
    joined = genres.join(known, "movie_id").join(rated, "movie_id")
    per_genre = joined.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"),
                                            F.sum("num_ratings").alias("num_ratings"),
                                            F.sum("rating_sum").alias("s"))
    return per_genre.select("genre", "movies", "num_ratings",
                            exact_mean(F.col("s"), F.col("num_ratings")).alias("avg_rating"))


YEARLY_RATING_ACTIVITY_SQL = "WITH " + rc.RATINGS_CTE + """
SELECT CAST(year(DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)) AS INTEGER) AS year, count(*) AS num_rows, count(rating) AS num_ratings,
       count(DISTINCT user_id) AS raters, count(DISTINCT movie_id) AS movies,
       CASE WHEN count(rating) > 0 THEN CAST(sum(rating) AS DOUBLE) / count(rating) END AS avg_rating
FROM ratings GROUP BY 1"""
