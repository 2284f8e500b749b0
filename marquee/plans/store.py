"""Writing the catalogue: staged, all-or-nothing loads that a restart can resume.

Each stage (ids, parse, credits, raters, ratings, titles, report) writes its tables into a
fresh attempt folder and then writes a small commit record naming that folder.
A restart reads the commit records, skips finished stages and redoes the
rest, so a run stopped part-way ends with the tables of one full run and no
load is applied twice or in part.  Nothing is overwritten or deleted: an
abandoned attempt folder is simply never named by a commit record.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.catalog import TABLE_NAMES, Catalog
from marquee.operators import credits as cr
from marquee.operators import ratings as ra
from marquee.operators.titles import TitleTooLongError, refresh_titles
from marquee.plans.build import build_from_frames
from marquee.plans.report import load_report

COMMIT = "commit-"


COMMIT_SCHEMA = "attempt string, stage string, version bigint"


def commits(spark: SparkSession, root: str, stage: str) -> DataFrame | None:
    """The commit records of a stage (attempt, stage, version), or None if there are none."""
    try:
        df = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/{stage}/{COMMIT}*")
        df.schema  # resolves the path now
        return df
    except AnalysisException:
        return None


def committed_attempt(spark: SparkSession, root: str, stage: str) -> str | None:
    """The attempt folder a finished stage committed, or None if the stage is unfinished."""
    c = commits(spark, root, stage)
    rows = c.take(1) if c is not None else []
    return rows[0]["attempt"] if rows else None


def commit(spark: SparkSession, root: str, stage: str, attempt: str, version: int | None = None) -> None:
    """Record that ``attempt`` holds the finished output of ``stage``.

    The record is the last thing written; its folder only appears once Spark
    has committed the write job, so a stop before that leaves no record.
    """
    spark.createDataFrame([(attempt, stage, version)], COMMIT_SCHEMA).coalesce(1) \
        .write.mode("errorifexists").json(f"{root}/{stage}/{COMMIT}{uuid.uuid4().hex}")


def new_attempt(root: str, stage: str) -> str:
    return f"{root}/{stage}/attempt-{uuid.uuid4().hex}"


def run_stage(spark: SparkSession, root: str, stage: str, write) -> str:
    """Run ``write(folder)`` into a fresh attempt folder unless the stage already committed."""
    done = committed_attempt(spark, root, stage)
    if done is not None:
        return done
    attempt = new_attempt(root, stage)
    write(attempt)
    commit(spark, root, stage, attempt)
    return attempt


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    if sort_by:
        # Clustering rows by key inside each file lets Parquet statistics skip
        # row groups for key lookups, without a global sort.
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("errorifexists").parquet(path)


def _parsed_credits(spark: SparkSession, credits: DataFrame, root: str) -> DataFrame:
    """The parsed credit cells, written once and reused by every later step."""
    def parse(folder):
        parsed = cr.parse_credit_text(cr.valid_lines(credits))
        parsed.write.mode("errorifexists").parquet(f"{folder}/parsed")

    return spark.read.parquet(f"{run_stage(spark, root, 'parse', parse)}/parsed")


def _ids_stage(spark: SparkSession, root: str, credits: DataFrame) -> Catalog:
    """Write the movies of the credits load, which need only the lines' ids and no parsed cell, and read them back."""
    def write(folder):
        write_table(cr.insert_placeholder_movies(Catalog.empty(spark).movies, cr.valid_lines(credits)), f"{folder}/movies")

    at = run_stage(spark, root, "ids", write)
    return Catalog.empty(spark).with_tables(movies=spark.read.parquet(f"{at}/movies"))


def _credits_stage(spark: SparkSession, root: str, credits: DataFrame) -> tuple[str, Catalog]:
    """Write the credits load's tables, and read them back."""
    loaded = _ids_stage(spark, root, credits)
    parsed = _parsed_credits(spark, credits, root)

    def write(folder):
        c = cr.load_credits(credits, Catalog.empty(spark), parsed)
        write_table(c.catalog.movie_cast, f"{folder}/movie_cast", ["movie_id"])
        write_table(c.catalog.crew, f"{folder}/crew", ["movie_id"])
        write_table(c.member_rejects, f"{folder}/member_rejects")
        write_table(c.parse_rejects, f"{folder}/parse_rejects")

    at = run_stage(spark, root, "credits", write)
    return at, loaded.with_tables(movie_cast=spark.read.parquet(f"{at}/movie_cast"), crew=spark.read.parquet(f"{at}/crew"))


def build_credits(spark: SparkSession, credits: DataFrame, root: str) -> Catalog:
    """Write only the credits load under ``root`` (a later full build goes on from there) and return its tables."""
    return _credits_stage(spark, root, credits)[1]


def _raters_stage(spark: SparkSession, root: str, ratings: DataFrame) -> tuple[str, Catalog]:
    """Write the ratings and their users, which need no other table, and read them back."""
    def write(folder):
        # The delivered rows are read once. The guard fails this write on an
        # unloadable row before the other table exists.
        write_table(ra.as_catalog_ratings(ra.guard_ratings(ratings)), f"{folder}/ratings", ["user_id", "movie_id"])
        ids = spark.read.parquet(f"{folder}/ratings").select(F.col("user_id").alias("userId"))
        write_table(ra.insert_new_users(Catalog.empty(spark).users, ra.derive_users(ids)), f"{folder}/users", ["id"])

    at = run_stage(spark, root, "raters", write)
    return at, Catalog.empty(spark).with_tables(
        users=spark.read.parquet(f"{at}/users"), ratings=spark.read.parquet(f"{at}/ratings"))


def build_raters(spark: SparkSession, ratings: DataFrame, root: str) -> Catalog:
    """Write only the ratings and users under ``root`` (a later full build goes on from there) and return them."""
    return _raters_stage(spark, root, ratings)[1]


def _backfilled(spark: SparkSession, root: str, loaded: Catalog, rated: Catalog) -> Catalog:
    """Write the movies with a row for each rated id that the credits load lacks; returns them with users and ratings."""
    def write(folder):
        # Only the movie ids of the written table are needed.
        missing = ra.find_missing_movies(rated.ratings.select(F.col("movie_id").alias("movieId")), loaded.movies)
        write_table(ra.backfill_missing_movies(loaded.movies, missing), f"{folder}/movies")

    at = run_stage(spark, root, "ratings", write)
    return loaded.with_tables(movies=spark.read.parquet(f"{at}/movies"), users=rated.users, ratings=rated.ratings)


def _titled(spark: SparkSession, root: str, metadata: DataFrame, loaded: Catalog) -> tuple[str, Catalog]:
    """Write the movies with their titles, and read them back."""
    def write(folder):
        try:
            refreshed = refresh_titles(metadata, loaded)
            write_table(refreshed.catalog.movies, f"{folder}/movies")
        except TitleTooLongError:
            # All or nothing: the movies of the ratings load stay as they are.
            write_table(loaded.movies, f"{folder}/movies")

    at = run_stage(spark, root, "titles", write)
    return at, loaded.with_tables(movies=spark.read.parquet(f"{at}/movies"))


def build_rated_movies(spark: SparkSession, credits: DataFrame, ratings: DataFrame, metadata: DataFrame, root: str) -> Catalog:
    """Write only the movies, users and ratings of the full build under ``root``, and return them.

    No cast or crew cell is parsed, which is most of a build's work. A later full build goes on from there.
    """
    loaded = _ids_stage(spark, root, credits)
    return _titled(spark, root, metadata, _backfilled(spark, root, loaded, build_raters(spark, ratings, root)))[1]


def build_catalog(spark: SparkSession, credits: DataFrame, ratings: DataFrame, metadata: DataFrame,
                  root: str) -> DataFrame:
    """Build and write the five tables under ``root``; returns (table_name, row_count).

    Loads run in the order credits, ratings, titles, each all or nothing.
    Quarantined members and lines and the load report are written beside the
    tables.
    """
    parsed_text = _parsed_credits(spark, credits, root)
    build = build_from_frames(spark, credits, ratings, metadata, parsed_text=parsed_text)
    credits_at, after_credits = _credits_stage(spark, root, credits)
    rated_at, rated = _raters_stage(spark, root, ratings)
    after_ratings = _backfilled(spark, root, after_credits, rated)
    titles_at, _ = _titled(spark, root, metadata, after_ratings)

    def report_stage(folder):
        written = {"movie_cast": after_credits.movie_cast, "crew": after_credits.crew,
                   "member_rejects": spark.read.parquet(f"{credits_at}/member_rejects"),
                   "credits_movies": after_credits.movies, "ratings_movies": after_ratings.movies,
                   "users": after_ratings.users, "ratings": after_ratings.ratings}
        write_table(load_report(spark, build, parsed_text, written), f"{folder}/load_report")

    run_stage(spark, root, "report", report_stage)

    locations = {"movies": f"{titles_at}/movies", "movie_cast": f"{credits_at}/movie_cast",
                 "crew": f"{credits_at}/crew", "users": f"{rated_at}/users", "ratings": f"{rated_at}/ratings"}

    def publish(folder):
        # The catalogue is a manifest naming each table's stage folder: nothing
        # is copied, so publishing costs the same at any size.
        write_manifest(spark, folder, locations)

    run_stage(spark, root, "published", publish)
    written = published_catalog(spark, root)
    counts = [written.table(n).select(F.lit(n).alias("table_name")) for n in TABLE_NAMES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


MANIFEST = "table string, path string"


def write_manifest(spark: SparkSession, folder: str, locations: dict[str, str]) -> None:
    """Name the folder of each table."""
    spark.createDataFrame(sorted(locations.items()), MANIFEST).coalesce(1) \
        .write.mode("errorifexists").json(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> dict[str, str]:
    return {r["table"]: r["path"] for r in spark.read.schema(MANIFEST).json(f"{folder}/manifest").collect()}


def read_manifest_tables(spark: SparkSession, folder: str) -> Catalog:
    paths = read_manifest(spark, folder)
    return Catalog(**{name: spark.read.schema(schemas.TABLES[name]).parquet(paths[name]) for name in TABLE_NAMES})


def published_locations(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each table that a finished :func:`build_catalog` published under ``root``."""
    at = committed_attempt(spark, root, "published")
    if at is None:
        raise FileNotFoundError(f"no finished catalogue under {root}")
    return read_manifest(spark, at)


def published_catalog(spark: SparkSession, root: str) -> Catalog:
    """The catalogue a finished :func:`build_catalog` published under ``root``."""
    at = committed_attempt(spark, root, "published")
    if at is None:
        raise FileNotFoundError(f"no finished catalogue under {root}")
    return read_manifest_tables(spark, at)


def published_report(spark: SparkSession, root: str) -> DataFrame:
    at = committed_attempt(spark, root, "report")
    if at is None:
        raise FileNotFoundError(f"no load report under {root}")
    return spark.read.parquet(f"{at}/load_report")


def stage_table(spark: SparkSession, root: str, stage: str, name: str) -> DataFrame:
    at = committed_attempt(spark, root, stage)
    if at is None:
        raise FileNotFoundError(f"stage {stage} has not finished under {root}")
    return spark.read.parquet(f"{at}/{name}")

