"""Catalogues from delivered files: a first build from CSV, and later deliveries and change logs as new versions.

A version is a small manifest that names the folder of each table. It is written last, so readers see all tables of a
version or none of them, and a job that fails leaves the version before it in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import TABLE_NAMES, Catalog
from marquee.operators.queries import exact_mean, rating_tenths
from marquee.plans import changes as pc
from marquee.plans import store as st
from marquee.sources import csv

_VERSIONS = "versions"
# The entry of a version that names the build it goes back to.
_DELIVERY = "delivery"
# The table that each change log alters.
_CHANGED = {"users_email": "users", "ratings_delete_insert": "ratings"}


def current_catalog(spark: SparkSession, root: str) -> Catalog:
    """The newest version of the catalogue under root; at first, the one that its build published."""
    at, _ = pc.current_version(spark, root, _VERSIONS)
    return st.read_manifest_tables(spark, at) if at else st.published_catalog(spark, root)


def publish_version(spark: SparkSession, root: str, locations: dict[str, str]) -> None:
    """Make these table folders the current version, unless they already are."""
    at, number = pc.current_version(spark, root, _VERSIONS)
    if at and st.read_manifest(spark, at) == locations:
        return
    folder = st.new_attempt(root, _VERSIONS)
    st.write_manifest(spark, folder, locations)
    st.commit(spark, root, _VERSIONS, folder, (number or 0) + 1)


def build_catalog_from_csv(spark: SparkSession, credits: str, ratings: str, metadata: str, root: str) -> Catalog:
    """Build the catalogue under root from three CSV files or folders.

    Each file is read once and kept as a table. Credits lines with too many fields are left out and kept beside it, as
    skipped_lines. A record's position in the metadata file decides which title of an id comes first.
    """
    def read(folder: str) -> None:
        lines = csv.scan_credits_csv(spark, credits)
        st.write_table(lines.rows, f"{folder}/credits")
        st.write_table(lines.skipped, f"{folder}/skipped_lines")
        st.write_table(csv.scan_ratings_csv(spark, ratings), f"{folder}/ratings")
        st.write_table(csv.scan_metadata_csv(spark, metadata).withColumnRenamed("position", "line_no"), f"{folder}/metadata")

    at = st.run_stage(spark, root, "delivered", read)
    st.build_catalog(spark, *(spark.read.parquet(f"{at}/{name}") for name in ("credits", "ratings", "metadata")), root)
    return st.published_catalog(spark, root)


def movie_counts(catalog: Catalog) -> DataFrame:
    """Rows that each movie has in the other tables: id, title, cast_count, crew_count, ratings_count."""
    found = catalog.movies
    for table, name in ((catalog.movie_cast, "cast_count"), (catalog.crew, "crew_count"), (catalog.ratings, "ratings_count")):
        counts = table.groupBy(F.col("movie_id").alias("id")).agg(F.count("*").alias(name))
        found = found.join(counts, "id", "left").fillna(0, [name])
    return found


def _delivery(spark: SparkSession, root: str) -> str:
    """The folder of the build behind the current version: that of the newest delivery."""
    at, _ = pc.current_version(spark, root, _VERSIONS)
    return st.read_manifest(spark, at).get(_DELIVERY, root) if at else root


def _publish_with_changes(spark: SparkSession, root: str, delivery: str, email_changes: DataFrame | None, rating_changes: DataFrame | None) -> Catalog:
    """Apply changes to a delivery's build, and publish its tables as the current version."""
    base = st.published_catalog(spark, delivery)
    if email_changes is not None:
        pc.apply_email_changes(spark, delivery, base, email_changes)
    if rating_changes is not None:
        pc.apply_rating_change_log(spark, delivery, base, rating_changes)
    locations = st.published_locations(spark, delivery) | {_DELIVERY: delivery}
    for stage, table in _CHANGED.items():
        at, _ = pc.current_version(spark, delivery, stage)
        if at:
            locations[table] = f"{at}/{table}"
    publish_version(spark, root, locations)
    return current_catalog(spark, root)


def publish_changes(spark: SparkSession, root: str, email_changes: DataFrame, rating_changes: DataFrame) -> Catalog:
    """Apply both change logs to the current delivery of the catalogue under root, and publish them as one version.

    Changes that were applied before are left out, so publishing the same logs again changes nothing. One that arrives
    late takes its place in the order of change_id.
    """
    return _publish_with_changes(spark, root, _delivery(spark, root), email_changes, rating_changes)


def rejected_changes(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The changes of users and of ratings that the current version rejects, with their reasons."""
    delivery = _delivery(spark, root)
    versions = {table: pc.current_version(spark, delivery, stage)[0] for stage, table in _CHANGED.items()}
    return {table: spark.read.parquet(f"{at}/rejects") for table, at in versions.items() if at}


def user_ratings(catalog: Catalog) -> DataFrame:
    """Every user with the number and the mean of their ratings: id, name, email, ratings_count, avg_rating."""
    totals = catalog.ratings.groupBy(F.col("user_id").alias("id")).agg(
        F.count("*").alias("ratings_count"), F.count("rating").alias("c"), F.sum(rating_tenths(F.col("rating"))).alias("s"))
    return catalog.users.join(totals, "id", "left").select(
        "id", "name", "email", F.coalesce("ratings_count", F.lit(0)).alias("ratings_count"), exact_mean(F.col("s"), F.col("c")).alias("avg_rating"))


def sync_delivery(spark: SparkSession, root: str, credits: DataFrame, ratings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Bring the catalogue under root up to a newer full delivery: table_name, rows_kept, rows_added, rows_removed.

    The delivery is built beside the current version and then takes its place, with all changes that were published so
    far. Those that were rejected for lack of a user or movie are judged anew. Rows are compared over all columns and
    counted with their repeats.
    """
    before = current_catalog(spark, root)
    older, newer = _delivery(spark, root), f"{root}/deliveries/{uuid.uuid4().hex}"
    st.build_catalog(spark, credits, ratings, metadata, newer)
    after = _publish_with_changes(spark, root, newer, *(pc.received_changes(spark, older, stage) for stage in _CHANGED))
    compared = [_compare(before.table(name), after.table(name), name) for name in TABLE_NAMES]
    found = compared[0]
    for one in compared[1:]:
        found = found.unionByName(one)
    return found


def _compare(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    both = before.withColumn("_change", F.lit(-1)).unionByName(after.withColumn("_change", F.lit(1)))
    old, new = (F.count(F.when(F.col("_change") == sign, 1)) for sign in (-1, 1))
    rows = both.groupBy(*before.columns).agg(old.alias("_old"), new.alias("_new"))

    def total(column) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return rows.agg(total(F.least("_old", "_new")).alias("rows_kept"), total(F.greatest(F.col("_new") - F.col("_old"), F.lit(0))).alias("rows_added"),
                    total(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))).alias("rows_removed")).select(F.lit(name).alias("table_name"), "*")
