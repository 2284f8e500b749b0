"""Data-quality jobs: the declared keys and limits, checked as queries returning offenders.

Parquet tables accept any value, so the primary keys, foreign keys and column
limits of the catalogue are enforced by running these checks and by the loads'
own rejects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions.values import is_real_title, movie_id_from_text, outside_int, rating_overflows, too_long
from marquee.operators import credits as cr
from marquee.operators import catalogue_sql as rc
from marquee.operators.titles import clean_metadata, dedup_keep_first


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(keys: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated key values: table_name, key_value, occurrences.

    ``keys`` maps a table name to a one-column DataFrame of its key values.
    """
    tagged = [df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("long").alias("key_value"))
              for name, df in keys.items()]
    counted = _union(tagged).groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter(F.col("key_value").isNull() | (F.col("occurrences") > 1))


def catalogue_keys(catalog: Catalog, metadata: DataFrame) -> dict[str, DataFrame]:
    return {"movies": catalog.movies.select("id"), "users": catalog.users.select("id"),
            "staged_titles": clean_metadata(metadata).select("id")}


def check_foreign_keys(references: list[tuple[str, str, DataFrame, DataFrame]]) -> DataFrame:
    """Non-null references without a parent: child, column_name, value, occurrences.

    Each reference is (child name, column name, child values, parent keys), the
    values and keys as one-column DataFrames.
    """
    out = []
    for child, column, values, parents in references:
        v = values.select(F.col(values.columns[0]).cast("long").alias("value")).filter(F.col("value").isNotNull())
        p = parents.select(F.col(parents.columns[0]).cast("long").alias("value"))
        counted = v.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
        out.append(counted.join(p.distinct(), "value", "left_anti").select(
            F.lit(child).alias("child"), F.lit(column).alias("column_name"), "value", "occurrences"))
    return _union(out)


def _int_overflow(value) -> F.Column:
    """A value that reads as an integer but does not fit 32 bits."""
    return value.cast("string").rlike(r"^-?[0-9]+$") & outside_int(value)


def _problems(df: DataFrame, source: str, checks: list[tuple[str, str, F.Column]]) -> DataFrame:
    """One (source, column_name, problem) row per failed check of each row, in a single pass over ``df``."""
    found = F.array_compact(F.array(*[F.when(cond, F.struct(F.lit(column).alias("column_name"),
                                                               F.lit(problem).alias("problem")))
                                      for column, problem, cond in checks]))
    return df.select(F.explode(found).alias("p")).select(F.lit(source).alias("source"), "p.column_name", "p.problem")


def check_column_limits(credits: DataFrame, ratings: DataFrame, metadata: DataFrame, email_changes: DataFrame,
                        rating_changes: DataFrame, parsed_text: DataFrame | None = None) -> DataFrame:
    """Values that would not fit the declared columns: source, column_name, problem, occurrences.

    Each source is read once; every row contributes one row per failed check.
    """
    if parsed_text is None:
        parsed_text = cr.parse_credit_text(cr.valid_lines(credits))
    text = "too_long"
    cast_checks = [("character_name", text, lambda m: too_long(m["character"])),
                   ("credit_id", text, lambda m: too_long(m["credit_id"])),
                   ("name", text, lambda m: too_long(m["name"])),
                   ("profile_path", text, lambda m: too_long(m["profile_path"])),
                   ("cast_id", "overflow", lambda m: _int_overflow(m["cast_id"])),
                   ("gender", "overflow", lambda m: _int_overflow(m["gender"])),
                   ("cast_order", "overflow", lambda m: _int_overflow(m["order"]))]
    crew_checks = [(c, text, (lambda k: lambda m: too_long(m[k]))(c))
                   for c in ("credit_id", "department", "job", "name", "profile_path")]
    crew_checks.append(("gender", "overflow", lambda m: _int_overflow(m["gender"])))

    def member_problems(list_name, checks):
        # Per line: every failed check of every member, without exploding the members.
        per_member = F.transform(F.coalesce(F.col(list_name), F.array()), lambda m: F.array_compact(F.array(*[
            F.when(check(m), F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem")))
            for column, problem, check in checks])))
        return F.flatten(per_member)

    found = F.concat(member_problems("cast", cast_checks), member_problems("crew", crew_checks))
    parts = [
        parsed_text.select(F.explode(found).alias("p")).select(
            F.lit("movie_credits").alias("source"), "p.column_name", "p.problem"),
        _problems(dedup_keep_first(clean_metadata(metadata)), "movie_metadata",
                  [("title", text, too_long(F.col("title")))]),
        _problems(email_changes, "email_changes", [("new_email", text, too_long(F.col("new_email")))]),
    ]
    for source, frame, names in [("movie_ratings", ratings, ("userId", "movieId")),
                                 ("rating_changes", rating_changes.filter(F.col("op") == "insert"),
                                  ("user_id", "movie_id"))]:
        checks = [("rating", "overflow", rating_overflows(F.col("rating")))]
        checks += [(n, "overflow", _int_overflow(F.col(n))) for n in names]
        checks += [(n, "null_required", F.col(n).isNull()) for n in names]
        parts.append(_problems(frame, source, checks))
    return _union(parts).groupBy("source", "column_name", "problem").agg(F.count(F.lit(1)).alias("occurrences"))


def metadata_rejects(metadata: DataFrame, movies: DataFrame) -> DataFrame:
    """Every metadata line that supplies no title, with the first reason that applies."""
    lines = metadata.select("line_no", movie_id_from_text(F.col("id")).alias("mid"), "title")
    survivors = lines.filter(F.col("mid").isNotNull() & is_real_title(F.col("title")))
    first = survivors.groupBy("mid").agg(F.min("line_no").alias("first_line"))
    known = movies.select(F.col("id").alias("mid"), F.lit(True).alias("_known"))
    joined = lines.join(first, "mid", "left").join(known, "mid", "left")
    reason = (F.when(F.col("mid").isNull(), F.lit("bad_id"))
              .when(~is_real_title(F.col("title")), F.lit("no_title"))
              .when(F.col("line_no") > F.col("first_line"), F.lit("superseded"))
              .when(F.col("_known").isNull(), F.lit("unknown_movie")))
    return joined.select("line_no", reason.alias("reason")).filter(F.col("reason").isNotNull())


# Reference SQL (DuckDB, over the delivered tables) for the tests of these checks.
CHECK_PRIMARY_KEYS_SQL = rc.CATALOG_CTE + """,
keyed AS (
  SELECT 'movies' AS table_name, CAST(id AS BIGINT) AS key_value FROM movies
  UNION ALL SELECT DISTINCT 'users', CAST(userId AS BIGINT) FROM movie_ratings
  UNION ALL SELECT 'staged_titles', CAST(id AS BIGINT) FROM clean_metadata
)
SELECT table_name, key_value, count(*) AS occurrences FROM keyed
GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1"""

CHECK_FOREIGN_KEYS_SQL = rc.CATALOG_CTE + """,
users AS (SELECT DISTINCT CAST(userId AS BIGINT) AS id FROM movie_ratings),
refs AS (
  SELECT 'movie_ratings' AS child, 'movieId' AS column_name, movieId AS value,
         movieId IN (SELECT id FROM credit_movies) AS ok FROM movie_ratings
  UNION ALL SELECT 'email_changes', 'user_id', user_id, user_id IN (SELECT id FROM users) FROM email_changes
  UNION ALL SELECT 'rating_changes', 'user_id', user_id, user_id IN (SELECT id FROM users)
    FROM rating_changes WHERE op = 'insert'
  UNION ALL SELECT 'rating_changes', 'movie_id', movie_id, movie_id IN (SELECT id FROM movies)
    FROM rating_changes WHERE op = 'insert'
)
SELECT child, column_name, CAST(value AS BIGINT) AS value, count(*) AS occurrences FROM refs
WHERE value IS NOT NULL AND NOT ok GROUP BY child, column_name, value"""

METADATA_REJECTS_SQL = "WITH " + rc.LOADED_MOVIES_CTE + "," + rc.CLEAN_METADATA_CTE + rf""",
lines AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(id, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(id, '^(-?[0-9]+)', 1) AS INTEGER) END AS mid, title
  FROM movie_metadata
)
SELECT l.line_no,
       CASE WHEN l.mid IS NULL THEN 'bad_id'
            WHEN l.title IS NULL OR l.title IN ({rc.MISSING_WORDS_SQL}) THEN 'no_title'
            WHEN l.line_no > w.line_no THEN 'superseded'
            WHEN l.mid NOT IN (SELECT id FROM loaded_movies) THEN 'unknown_movie' END AS reason
FROM lines l LEFT JOIN winners w ON l.mid = w.id
WHERE l.mid IS NULL OR l.title IS NULL OR l.title IN ({rc.MISSING_WORDS_SQL}) OR l.line_no > w.line_no
   OR l.mid NOT IN (SELECT id FROM loaded_movies)"""
