"""Applying change logs to a written catalogue, as new table versions.

A version is worked out from the delivered table and every change received so far, in change_id order, and it keeps
those changes and the rejected ones (with their reason) beside the table. So a change that arrives late still takes its
place, a repeated one has no effect, and the same changes can be applied again to a newer delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators import changes as ch
from marquee.plans.store import commit, commits, new_attempt, write_table


def current_version(spark: SparkSession, root: str, stage: str) -> tuple[str | None, int | None]:
    """(attempt folder, version number) of the newest committed version."""
    c = commits(spark, root, stage)
    if c is None:
        return None, None
    rows = c.orderBy(F.desc_nulls_last("version")).take(1)
    return (rows[0]["attempt"], rows[0]["version"]) if rows else (None, None)


def received_changes(spark: SparkSession, root: str, stage: str) -> DataFrame | None:
    """All changes behind the newest version, or None if there are none yet."""
    attempt, _ = current_version(spark, root, stage)
    return spark.read.parquet(f"{attempt}/changes") if attempt else None


def _apply(spark: SparkSession, root: str, stage: str, table: str, base: DataFrame, changes: DataFrame,
           step) -> DataFrame:
    """Apply ``step(delivered table, all changes) -> (new table, rejects)`` and commit the new version."""
    attempt, version = current_version(spark, root, stage)
    changes = ch.once_per_change(changes)
    if attempt:
        before = spark.read.parquet(f"{attempt}/changes")
        new = changes.join(before.select("change_id"), "change_id", "left_anti").select(*before.columns)
        if new.isEmpty():
            return spark.read.parquet(f"{attempt}/{table}")
        changes = before.unionByName(new)
    elif changes.isEmpty():
        return base
    folder = new_attempt(root, stage)
    write_table(changes, f"{folder}/changes")
    new_table, rejects = step(base, spark.read.parquet(f"{folder}/changes"))
    write_table(new_table, f"{folder}/{table}")
    write_table(rejects, f"{folder}/rejects")
    commit(spark, root, stage, folder, (version or 0) + 1)
    return spark.read.parquet(f"{folder}/{table}")


def apply_email_changes(spark: SparkSession, root: str, catalog: Catalog, changes: DataFrame) -> DataFrame:
    """Write the users table after the e-mail change log; returns the new users table."""
    def step(users, received):
        u = ch.update_user_email(users, received)
        return u.users, u.rejects
    return _apply(spark, root, "users_email", "users", catalog.users, changes, step)


def apply_rating_change_log(spark: SparkSession, root: str, catalog: Catalog, changes: DataFrame,
                            ops: tuple[str, ...] = ("insert", "delete")) -> DataFrame:
    """Write the ratings table after the rating change log; returns the new ratings table.

    ``ops`` selects which kinds of change this job applies (both by default).
    """
    stage = "ratings_" + "_".join(sorted(ops))

    def step(ratings, received):
        r = ch.apply_rating_changes(catalog.with_tables(ratings=ratings), received.filter(F.col("op").isin(*ops)))
        return r.ratings, r.rejects
    return _apply(spark, root, stage, "ratings", catalog.ratings, changes, step)
