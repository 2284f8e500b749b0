"""Title refresh: clean the metadata lines, keep the first per id, update movies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.catalog import Catalog
from marquee.functions.values import is_real_title, movie_id_from_text, too_long
from marquee.operators import catalogue_sql as rc


class TitleTooLongError(ValueError):
    """A winning metadata title does not fit the catalogue's title column."""


def clean_metadata(metadata: DataFrame) -> DataFrame:
    """Lines with a numeric id and a real title: line_no, id (truncated), title unchanged."""
    return (metadata.select("line_no", movie_id_from_text(F.col("id")).alias("id"), "title")
            .filter(F.col("id").isNotNull() & is_real_title(F.col("title"))))


def dedup_keep_first(clean: DataFrame) -> DataFrame:
    """Per id, the surviving line with the lowest line_no: id, title, line_no.

    An aggregate of (line_no, title) pairs rather than a window, so each map
    task pre-reduces its lines and no id's lines are gathered in one place.
    """
    first = F.min(F.struct("line_no", "title")).alias("w")
    return clean.groupBy("id").agg(first).select("id", F.col("w.title").alias("title"),
                                                  F.col("w.line_no").alias("line_no"))


def update_titles(movies: DataFrame, winners: DataFrame) -> DataFrame:
    """Movies with matched ids retitled from the winners: id, title, matched."""
    w = winners.select(F.col("id").alias("_id"), F.col("title").alias("_title"))
    joined = movies.join(w, movies["id"] == w["_id"], "left")
    return joined.select(movies["id"], F.when(F.col("_id").isNotNull(), F.col("_title"))
                         .otherwise(movies["title"]).alias("title"),
                         F.col("_id").isNotNull().alias("matched"))


@dataclass(frozen=True)
class TitlesRefresh:
    catalog: Catalog
    clean: DataFrame
    winners: DataFrame
    updated: DataFrame


def oversize_winners(winners: DataFrame) -> DataFrame:
    return winners.filter(too_long(F.col("title")))


def refresh_titles(metadata: DataFrame, catalog: Catalog, check: bool = True) -> TitlesRefresh:
    """Give existing movies the first valid title of their id; never add movies.

    All or nothing: one winning title over the column limit, even for an id that
    is not a movie, raises :class:`TitleTooLongError` before anything changes.
    """
    clean = clean_metadata(metadata)
    winners = dedup_keep_first(clean)
    if check and not oversize_winners(winners).isEmpty():
        raise TitleTooLongError("a winning metadata title is longer than the title column allows")
    updated = update_titles(catalog.movies, winners)
    return TitlesRefresh(catalog.with_tables(movies=updated.select(*schemas.MOVIES.fieldNames())),
                         clean, winners, updated)


# Reference SQL (DuckDB, over the delivered tables) for the tests of these operators.
CLEAN_METADATA_SQL = "WITH " + rc.CLEAN_METADATA_CTE + """
SELECT line_no, id, title FROM clean_metadata"""

DEDUP_KEEP_FIRST_SQL = "WITH " + rc.CLEAN_METADATA_CTE + """
SELECT id, title, line_no FROM winners"""

UPDATE_TITLES_SQL = "WITH " + rc.LOADED_MOVIES_CTE + "," + rc.CLEAN_METADATA_CTE + """
SELECT m.id, coalesce(w.title, m.title) AS title, w.id IS NOT NULL AS matched
FROM loaded_movies m LEFT JOIN winners w ON m.id = w.id"""

REFRESH_TITLES_SQL = "WITH " + rc.MOVIES_CTE + """
SELECT id, title FROM movies"""
