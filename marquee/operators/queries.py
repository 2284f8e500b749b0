"""The catalogue's fixed questions, each a DataFrame plan over the five tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators import catalogue_sql as rc

DIRECTOR = "Director"


def rating_tenths(rating):
    """A decimal(2,1) rating as a whole number of tenths (4.5 is 45), for exact integer sums.

    Long sums keep the aggregation buffer fixed-width, so Spark uses its
    code-generated hash aggregate; sums stay exact up to about 10^17 ratings.
    """
    return (rating * 10).cast("long")


def rating_totals_by_movie(ratings: DataFrame) -> DataFrame:
    """movie_id, rating_sum (exact, in tenths), num_ratings (non-null), num_rows.

    Aggregating by movie before any join lets each map task pre-reduce its rows,
    so a movie holding a large share of all ratings never lands in one task.
    """
    return ratings.groupBy("movie_id").agg(
        F.sum(rating_tenths(F.col("rating"))).alias("rating_sum"),
        F.count("rating").alias("num_ratings"),
        F.count(F.lit(1)).alias("num_rows"))


def exact_mean(tenths_total, count):
    """The exact sum (given in tenths) as a double, divided by the count; null for no ratings."""
    return F.when(count > 0, (tenths_total.cast("double") / 10.0) / count)


def top_rated_movies(catalog: Catalog, min_ratings: int = 1000, limit: int = 10) -> DataFrame:
    """Titles with the best mean among titles with more than ``min_ratings`` ratings.

    Movies sharing a title pool their ratings, a null title is one group, and
    ties are broken by title ascending with nulls last.
    """
    per_movie = rating_totals_by_movie(catalog.ratings)
    joined = per_movie.join(catalog.movies, per_movie["movie_id"] == catalog.movies["id"])
    per_title = joined.groupBy("title").agg(F.sum("rating_sum").alias("s"),
                                            F.sum("num_ratings").alias("num_ratings"))
    return (per_title.filter(F.col("num_ratings") > min_ratings)
            .select("title", "num_ratings", exact_mean(F.col("s"), F.col("num_ratings")).alias("avg_rating"))
            .orderBy(F.desc("avg_rating"), F.asc_nulls_last("title")).limit(limit))


def most_active_users(catalog: Catalog, limit: int = 10) -> DataFrame:
    """Users with the most ratings rows (null ratings and repeats count), ties by id."""
    counts = catalog.ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings_count"))
    joined = counts.join(catalog.users, counts["user_id"] == catalog.users["id"])
    return (joined.orderBy(F.desc("ratings_count"), F.asc("user_id")).limit(limit)
            .select("name", "email", "ratings_count"))


def _movies_titled(movies: DataFrame, movie_title: str) -> DataFrame:
    """Ids of every movie whose title equals ``movie_title`` ignoring case (no trimming)."""
    return movies.filter(F.lower(F.col("title")) == F.lower(F.lit(movie_title))).select(
        F.col("id").alias("movie_id"))


def cast_of_movie(catalog: Catalog, movie_title: str, limit: int = 15) -> DataFrame:
    """The first billed cast rows of all movies with the title, pooled."""
    ids = _movies_titled(catalog.movies, movie_title)
    rows = catalog.movie_cast.join(ids, "movie_id")
    return (rows.orderBy(F.asc_nulls_last("cast_order"), F.asc_nulls_last("name"),
                         F.asc_nulls_last("character_name")).limit(limit)
            .select("name", "character_name", "cast_order"))


def director_of_movie(catalog: Catalog, movie_title: str) -> DataFrame:
    """Crew rows with job exactly 'Director' of the movies with the title: name, job."""
    ids = _movies_titled(catalog.movies, movie_title)
    return catalog.crew.filter(F.col("job") == DIRECTOR).join(ids, "movie_id").select("name", "job")


def movies_by_actor(catalog: Catalog, actor_name: str) -> DataFrame:
    """Every role of the exactly named actor with its title, sorted by title (nulls last)."""
    roles = catalog.movie_cast.filter(F.col("name") == actor_name)
    joined = roles.join(catalog.movies, roles["movie_id"] == catalog.movies["id"])
    return joined.select("title", "character_name").orderBy(F.asc_nulls_last("title"))


def movies_directed_by(catalog: Catalog, actor_name: str) -> DataFrame:
    """Titles of the movies where the exactly named person has a 'Director' crew row."""
    rows = catalog.crew.filter((F.col("job") == DIRECTOR) & (F.col("name") == actor_name))
    return rows.join(catalog.movies, rows["movie_id"] == catalog.movies["id"]).select("title")


def user_by_id(catalog: Catalog, user_id: int) -> DataFrame:
    return catalog.users.filter(F.col("id") == user_id).select("id", "name", "email")


def specific_rating(catalog: Catalog, user_id: int, movie_id: int) -> DataFrame:
    return catalog.ratings.filter((F.col("user_id") == user_id) & (F.col("movie_id") == movie_id))


def parameterized_sql(spark: SparkSession, catalog: Catalog, query: str, args=None) -> DataFrame:
    """Run SQL text over the five tables with bound parameters (``?`` or ``:name`` markers)."""
    catalog.register_views()
    return spark.sql(query, args=args)


# Reference SQL (DuckDB, over the delivered tables) for the tests of these queries.
TOP_RATED_MOVIES_SQL = rc.CATALOG_CTE + """,
per_title AS (
  SELECT m.title, sum(r.rating) AS s, count(r.rating) AS n
  FROM ratings r JOIN movies m ON r.movie_id = m.id GROUP BY m.title
)
SELECT title, n AS num_ratings, CAST(s AS DOUBLE) / n AS avg_rating
FROM per_title WHERE n > 1000
ORDER BY avg_rating DESC, title ASC NULLS LAST LIMIT 10"""

SPECIFIC_RATING_SQL = "WITH " + rc.RATINGS_CTE + """
SELECT user_id, movie_id, rating, "timestamp" FROM ratings WHERE user_id = 1 AND movie_id = 1"""
