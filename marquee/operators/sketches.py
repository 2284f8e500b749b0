"""Approximate answers in one bounded-memory pass, using Spark's built-in sketches.

Each aggregate keeps a fixed-size sketch per group and merges sketches across
tasks, so a hot movie or user costs no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog register count for catalogue-wide distinct counts:
# 2^16 registers give about 0.4% relative standard error in a 64 KiB sketch.
CATALOG_LG_K = 16
# Theta sketch size (log2 of nominal entries): exact below 2^14 distinct values,
# about 0.8% relative standard error above.
RATERS_LG_K = 14
# Rank accuracy of the approximate median (relative rank error about 1/accuracy).
MEDIAN_ACCURACY = 10000
# Items tracked by the frequent-items sketch behind the top-k estimate.
TOP_K_TRACKED = 65536


def approx_catalog_counts(raw: DataFrame) -> DataFrame:
    """Estimated distinct users, movies and (user, movie) pairs, plus the exact row count."""
    def hll(col):
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, CATALOG_LG_K)).cast("double")
    agg = raw.agg(
        hll(F.col("userId")).alias("distinct_users"),
        hll(F.col("movieId")).alias("distinct_movies"),
        hll(F.xxhash64("userId", "movieId")).alias("distinct_pairs"),
        F.count(F.lit(1)).cast("double").alias("rows"))
    names = ["distinct_users", "distinct_movies", "distinct_pairs", "rows"]
    return agg.select(F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("estimate"))
                                          for n in names])).alias("m")).select("m.*")


def approx_distinct_raters(raw: DataFrame) -> DataFrame:
    """Per rated movie, the estimated number of distinct raters (exact for small counts)."""
    return raw.groupBy(F.col("movieId").alias("movie_id")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("userId", RATERS_LG_K)).cast("double").alias("raters"))


def approx_median_rating(ratings: DataFrame) -> DataFrame:
    """Per movie with ratings: exact count of non-null ratings and an approximate median."""
    return ratings.filter(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count("rating").alias("num_ratings"),
        F.percentile_approx("rating", 0.5, MEDIAN_ACCURACY).cast("decimal(2,1)").alias("median_rating"))


def approx_most_active_users(raw: DataFrame, k: int = 10) -> DataFrame:
    """The estimated k heaviest raters and their estimated row counts.

    A sketch of fixed size may drop users when very many are equally active.
    Such users are interchangeable within its error, so missing places go to
    the smallest other ids, with their exact counts.
    """
    top = raw.agg(F.expr(f"approx_top_k(userId, {int(k)}, {TOP_K_TRACKED})").alias("top"))
    found = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").cast("long").alias("user_id"), F.col("t.count").cast("double").alias("est_count"))
    rows = found.collect()  # k rows at most
    missing = int(k) - len(rows)
    if not missing:
        return found
    known = raw.filter(F.col("userId").isNotNull() & ~F.col("userId").isin([r["user_id"] for r in rows]))
    others = known.groupBy(F.col("userId").cast("long").alias("user_id")).agg(
        F.count(F.lit(1)).cast("double").alias("est_count"))
    return found.unionByName(others.orderBy("user_id").limit(missing))
