"""Credits ingestion: valid ids, placeholder movies, parsed and exploded credit lists."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.catalog import Catalog, conform
from marquee.functions.literals import parse_literal_columns
from marquee.functions.values import movie_id_from_text, outside_int, placeholder_title, too_long
from marquee.operators import catalogue_sql as rc
from marquee.operators.tables import insert_if_absent

# Catalogue column name for each member key, in the catalogue's column order.
CAST_COLUMNS = [("cast_id", "cast_id"), ("character", "character_name"), ("credit_id", "credit_id"),
                ("gender", "gender"), ("name", "name"), ("order", "cast_order"),
                ("profile_path", "profile_path")]
CREW_COLUMNS = [("credit_id", "credit_id"), ("department", "department"), ("gender", "gender"),
                ("job", "job"), ("name", "name"), ("profile_path", "profile_path")]
INT_KEYS = {"cast_id", "gender", "order"}


def with_movie_id(credits: DataFrame) -> DataFrame:
    """Adds ``movie_id``: the id truncated to an integer, null when the id is unusable."""
    return credits.withColumn("movie_id", movie_id_from_text(F.col("id")))


def valid_lines(credits: DataFrame) -> DataFrame:
    """Credits lines with a numeric id, keeping the raw id text: id, movie_id, cast, crew."""
    return with_movie_id(credits).filter(F.col("movie_id").isNotNull()).select("id", "movie_id", "cast", "crew")


def filter_valid_movie_ids(credits: DataFrame) -> DataFrame:
    """Credits lines with a numeric id, as (movie_id, cast, crew); repeats kept."""
    return valid_lines(credits).select("movie_id", "cast", "crew")


def insert_placeholder_movies(movies: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Movies plus a placeholder-titled row for each new id; existing titles win."""
    candidates = movie_ids.select(F.col("movie_id").alias("id")).filter(F.col("id").isNotNull())
    candidates = candidates.distinct().withColumn("title", placeholder_title(F.col("id")))
    return insert_if_absent(conform(movies, schemas.MOVIES), conform(candidates, schemas.MOVIES), "id")


def parse_credit_text(valid: DataFrame) -> DataFrame:
    """Both cells parsed to arrays of members whose values are still text (null when unparsable)."""
    return parse_literal_columns(valid, ["cast", "crew"],
                                 [schemas.as_text(schemas.CAST_MEMBER), schemas.as_text(schemas.CREW_MEMBER)])


def _typed(member_schema):
    def convert(m):
        return F.struct(*[(m[f.name].try_cast("int") if f.dataType.typeName() == "integer" else m[f.name])
                          .alias(f.name) for f in member_schema.fields])
    return convert


def parse_credit_lists(valid: DataFrame) -> DataFrame:
    """(movie_id, cast, crew) with typed member arrays; a cell that cannot be read is null."""
    parsed = parse_credit_text(valid)
    return parsed.select("movie_id",
                         F.transform("cast", _typed(schemas.CAST_MEMBER)).alias("cast"),
                         F.transform("crew", _typed(schemas.CREW_MEMBER)).alias("crew"))


def _explode_members(parsed_text: DataFrame, list_name: str, columns) -> DataFrame:
    """One row per member with typed catalogue columns plus its first problem, if any."""
    m = parsed_text.select("movie_id", F.explode(list_name).alias("m"))
    typed = [F.col("movie_id")]
    problem = F.lit(None).cast("string")
    length = F.lit(None).cast("int")
    checks = []
    for key, column in columns:
        value = F.col("m")[key]
        if key in INT_KEYS:
            typed.append(value.try_cast("int").alias(column))
            checks.append((value.rlike(r"^-?[0-9]+$") & outside_int(value), column, F.lit(None).cast("int")))
        else:
            typed.append(value.alias(column))
            checks.append((too_long(value), column, F.char_length(value)))
    for cond, column, size in reversed(checks):
        problem = F.when(cond, F.lit(column)).otherwise(problem)
        length = F.when(cond, size).otherwise(length)
    return m.select(*typed, problem.alias("_problem"), length.alias("_length"))


def exploded_cast_checked(parsed_text: DataFrame) -> DataFrame:
    return _explode_members(parsed_text, "cast", CAST_COLUMNS)


def exploded_crew_checked(parsed_text: DataFrame) -> DataFrame:
    return _explode_members(parsed_text, "crew", CREW_COLUMNS)


def explode_cast(parsed_text: DataFrame) -> DataFrame:
    """One movie_cast row per member of every parsed cast list, values as parsed."""
    return conform(exploded_cast_checked(parsed_text), schemas.MOVIE_CAST)


def explode_crew(parsed_text: DataFrame) -> DataFrame:
    """One crew row per member of every parsed crew list, values as parsed."""
    return conform(exploded_crew_checked(parsed_text), schemas.CREW)


def member_rejects(parsed_text: DataFrame) -> DataFrame:
    """Members too large for the catalogue: movie_id, list, credit_id, field, length."""
    cast = exploded_cast_checked(parsed_text).filter(F.col("_problem").isNotNull()) \
        .select("movie_id", F.lit("cast").alias("list"), "credit_id", "_problem", "_length")
    crew = exploded_crew_checked(parsed_text).filter(F.col("_problem").isNotNull()) \
        .select("movie_id", F.lit("crew").alias("list"), "credit_id", "_problem", "_length")
    return cast.unionByName(crew).select("movie_id", "list", "credit_id", F.col("_problem").alias("field"),
                                         F.col("_length").alias("length"))


def unparsable(list_name: str) -> Column:
    """Whether a parsed list is missing. Asking for one small field spares reading the other columns of its members."""
    return F.col(f"{list_name}.gender").isNull()


def parse_rejects(credits: DataFrame, parsed_text: DataFrame | None = None) -> DataFrame:
    """Credits lines with an unusable id or an unreadable cell: raw_id, problem.

    ``parsed_text`` is :func:`parse_credit_text` over :func:`valid_lines`, reused when given.
    """
    invalid = with_movie_id(credits).filter(F.col("movie_id").isNull()).select(
        F.col("id").alias("raw_id"), F.lit("invalid_id").alias("problem"))
    parsed = parsed_text if parsed_text is not None else parse_credit_text(valid_lines(credits))
    problems = parsed.select(F.col("id").alias("raw_id"), F.explode(F.array_compact(F.array(
        F.when(unparsable("cast"), F.lit("cast_unparsable")),
        F.when(unparsable("crew"), F.lit("crew_unparsable"))))).alias("problem"))
    return invalid.unionByName(problems)


class CreditsLoad:
    """The outcome of one credits load: the new catalogue and what it added or set aside.

    Only the ids are planned up front; the parsed lists, credit rows and
    quarantines are planned when first used.
    """

    def __init__(self, credits: DataFrame, catalog: Catalog, parsed_text: DataFrame | None):
        self._credits = credits
        self._start = catalog
        self._parsed = parsed_text
        valid = valid_lines(credits)
        self.movies = insert_placeholder_movies(catalog.movies, valid.select("movie_id"))
        self.new_movies = self.movies.join(catalog.movies.select("id"), "id", "left_anti")
        self.catalog = catalog.with_tables(movies=self.movies,
                                           movie_cast=lambda: catalog.movie_cast.unionByName(self.cast_rows),
                                           crew=lambda: catalog.crew.unionByName(self.crew_rows))

    @cached_property
    def parsed_text(self) -> DataFrame:
        return self._parsed if self._parsed is not None else parse_credit_text(valid_lines(self._credits))

    @cached_property
    def cast_rows(self) -> DataFrame:
        return conform(exploded_cast_checked(self.parsed_text).filter(F.col("_problem").isNull()), schemas.MOVIE_CAST)

    @cached_property
    def crew_rows(self) -> DataFrame:
        return conform(exploded_crew_checked(self.parsed_text).filter(F.col("_problem").isNull()), schemas.CREW)

    @cached_property
    def member_rejects(self) -> DataFrame:
        return member_rejects(self.parsed_text)

    @cached_property
    def parse_rejects(self) -> DataFrame:
        return parse_rejects(self._credits, self.parsed_text)


def load_credits(credits: DataFrame, catalog: Catalog, parsed_text: DataFrame | None = None) -> CreditsLoad:
    """Load a credits file into movies, movie_cast and crew.

    Bad ids are skipped, each new id gets one placeholder movie, every member of
    every readable list is appended (so a repeated id gets both sets), an
    unreadable cell loses only its own list, and oversize members are set aside.
    ``parsed_text`` may carry an already materialised parse of the valid lines.
    """
    return CreditsLoad(credits, catalog, parsed_text)


# Reference SQL (DuckDB, over the delivered tables) for the tests of these operators.
FILTER_VALID_MOVIE_IDS_SQL = "WITH " + rc.VALID_CREDIT_LINES_CTE + """
SELECT movie_id, "cast", crew FROM valid_credit_lines"""

INSERT_PLACEHOLDER_MOVIES_SQL = "WITH " + rc.CREDIT_MOVIES_CTE + """
SELECT id, title FROM credit_movies"""
