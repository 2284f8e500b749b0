"""Ratings ingestion: missing movies, derived users and the bulk append."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.catalog import Catalog, conform
from marquee.functions.people import email_for, invented_name
from marquee.functions.values import outside_int, placeholder_title, rating_overflows, stored_rating
from marquee.operators import catalogue_sql as rc
from marquee.operators.tables import insert_if_absent


def ratings_problem(raw: DataFrame):
    """Why a raw ratings row cannot be loaded, or null when it can."""
    return (F.when(F.col("userId").isNull(), F.lit("null userId"))
            .when(F.col("movieId").isNull(), F.lit("null movieId"))
            .when(F.col("timestamp").isNull(), F.lit("null timestamp"))
            .when(outside_int(F.col("userId")), F.lit("userId outside 32 bits"))
            .when(outside_int(F.col("movieId")), F.lit("movieId outside 32 bits"))
            .when(rating_overflows(F.col("rating")), F.lit("rating overflows decimal(2,1)")))


def guard_ratings(raw: DataFrame) -> DataFrame:
    """The raw rows unchanged, but any job reading them fails on an unloadable row.

    The check rides along with the load's own scan instead of costing an extra pass.
    """
    problem = ratings_problem(raw)
    return raw.filter(F.when(problem.isNotNull(),
                             F.raise_error(F.concat(F.lit("ratings load refused: "), problem)))
                      .otherwise(F.lit(True)))


def find_missing_movies(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct rated movie ids that are not movies ids: movie_id."""
    rated = raw.select(F.col("movieId").cast("int").alias("movie_id")).distinct()
    return rated.join(movies.select(F.col("id").alias("movie_id")), "movie_id", "left_anti")


def backfill_missing_movies(movies: DataFrame, missing: DataFrame) -> DataFrame:
    """Movies plus a placeholder-titled row for each missing id."""
    rows = missing.select(F.col("movie_id").alias("id"), placeholder_title(F.col("movie_id")).alias("title"))
    return insert_if_absent(conform(movies, schemas.MOVIES), conform(rows, schemas.MOVIES), "id")


def derive_users(raw: DataFrame) -> DataFrame:
    """One user per distinct rater with an invented name and an email built from it."""
    ids = raw.select(F.col("userId").cast("int").alias("id")).distinct()
    named = ids.withColumn("name", invented_name(F.col("id")))
    return conform(named.withColumn("email", email_for(F.col("name"), F.col("id"))), schemas.USERS)


def insert_new_users(users: DataFrame, derived: DataFrame) -> DataFrame:
    """Stored users plus derived users whose id is new; stored users keep name and email."""
    return insert_if_absent(conform(users, schemas.USERS), conform(derived, schemas.USERS), "id")


def as_catalog_ratings(raw: DataFrame) -> DataFrame:
    """Raw ratings under the catalogue's names and types; the rating rounded half away from zero."""
    return raw.select(F.col("userId").cast("int").alias("user_id"),
                      F.col("movieId").cast("int").alias("movie_id"),
                      stored_rating(F.col("rating")).alias("rating"),
                      F.col("timestamp").cast("long").alias("timestamp"))


def append_ratings(ratings: DataFrame, raw: DataFrame) -> DataFrame:
    """Every raw row appended to ratings, repeats kept."""
    return conform(ratings, schemas.RATINGS).unionByName(as_catalog_ratings(raw))


@dataclass(frozen=True)
class RatingsLoad:
    catalog: Catalog
    missing_movies: DataFrame
    new_users: DataFrame
    new_ratings: DataFrame


def load_ratings(raw: DataFrame, catalog: Catalog) -> RatingsLoad:
    """Load a ratings file: backfill movies, add users, append every row; all or nothing.

    Every branch reads the guarded rows, so a null key or an overflowing rating
    fails whichever job runs first and nothing built from this load is written.
    """
    safe = guard_ratings(raw)
    missing = find_missing_movies(safe, catalog.movies)
    movies = backfill_missing_movies(catalog.movies, missing)
    users = insert_new_users(catalog.users, derive_users(safe))
    new_users = users.join(catalog.users.select("id"), "id", "left_anti")
    new_ratings = as_catalog_ratings(safe)
    return RatingsLoad(catalog.with_tables(movies=movies, users=users,
                                           ratings=catalog.ratings.unionByName(new_ratings)),
                       missing, new_users, new_ratings)


# Reference SQL (DuckDB, over the delivered tables) for the tests of these operators.
FIND_MISSING_MOVIES_SQL = "WITH " + rc.CREDIT_MOVIES_CTE + """
SELECT DISTINCT CAST(movieId AS INTEGER) AS movie_id FROM movie_ratings
WHERE CAST(movieId AS INTEGER) NOT IN (SELECT id FROM credit_movies)"""

BACKFILL_MISSING_MOVIES_SQL = "WITH " + rc.LOADED_MOVIES_CTE + """
SELECT id, title FROM loaded_movies"""

APPEND_RATINGS_SQL = "WITH " + rc.RATINGS_CTE + """
SELECT user_id, movie_id, rating, "timestamp" FROM ratings"""

LOAD_RATINGS_SQL = "WITH " + rc.CREDIT_MOVIES_CTE + """
SELECT 'movies' AS table_name, count(DISTINCT movieId) AS rows_added FROM movie_ratings
WHERE CAST(movieId AS INTEGER) NOT IN (SELECT id FROM credit_movies)
UNION ALL SELECT 'users', count(DISTINCT userId) FROM movie_ratings
UNION ALL SELECT 'ratings', count(*) FROM movie_ratings"""
