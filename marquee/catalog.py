"""The catalogue: five tables held together as one immutable bundle.

Loads and changes return a new bundle; only sources and sinks touch storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas

TABLE_NAMES = ("movies", "movie_cast", "crew", "users", "ratings")


def empty_table(spark: SparkSession, schema) -> DataFrame:
    """A table with no rows that the optimizer knows is empty.

    Joins and unions with it are removed from plans, so loading onto an empty
    catalogue costs no shuffle for the missing side.
    """
    return spark.range(1).select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]) \
        .where(F.lit(False))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select a table's columns in declared order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Catalog:
    """The five tables.  A table may be given as a zero-argument function, planned on first use.

    Deferring the plans means a query that reads only ``movies`` never plans the
    credit parsing behind ``movie_cast`` and ``crew``.
    """

    def __init__(self, movies, movie_cast, crew, users, ratings):
        self._tables = {"movies": movies, "movie_cast": movie_cast, "crew": crew, "users": users,
                        "ratings": ratings}

    @staticmethod
    def empty(spark: SparkSession) -> "Catalog":
        return Catalog(**{name: empty_table(spark, schemas.TABLES[name]) for name in TABLE_NAMES})

    @staticmethod
    def read(spark: SparkSession, path: str) -> "Catalog":
        """Read a catalogue written as one Parquet folder per table."""
        return Catalog(**{name: spark.read.schema(schemas.TABLES[name]).parquet(f"{path}/{name}")
                          for name in TABLE_NAMES})

    def table(self, name: str) -> DataFrame:
        value = self._tables[name]
        if callable(value):
            value = value()
            self._tables[name] = value
        return value

    @property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @property
    def movie_cast(self) -> DataFrame:
        return self.table("movie_cast")

    @property
    def crew(self) -> DataFrame:
        return self.table("crew")

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    def with_tables(self, **tables) -> "Catalog":
        """A new catalogue with some tables replaced (DataFrames or functions returning one)."""
        merged = dict(self._tables)
        for name, value in tables.items():
            merged[name] = _conformed(value, schemas.TABLES[name])
        return Catalog(**merged)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}

    def register_views(self, prefix: str = "") -> None:
        """Expose the five tables to Spark SQL as temporary views."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


def _conformed(value, schema):
    if callable(value):
        return lambda: conform(value(), schema)
    return conform(value, schema)
