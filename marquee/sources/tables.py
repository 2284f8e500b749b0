"""Readers of the delivered inputs when they are stored as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("movie_credits", "movie_ratings", "movie_metadata", "email_changes", "rating_changes")


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One delivered table, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "movie_credits").select("id", "cast", "crew")


def read_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "movie_ratings").select("userId", "movieId", "rating", "timestamp")


def read_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "movie_metadata")


def read_email_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "email_changes")


def read_rating_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "rating_changes")


def read_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The viewer panel's ratings, under the catalogue's column names."""
    return read_input(spark, source_dir, "panel_ratings").select(
        F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating", "timestamp")
