"""Readers of the delivered CSV files.

Columns are found by header name.  Malformed lines are judged by counting the
fields of the raw line (separators outside quotes), so short lines are padded
with nulls and over-long ones are told apart exactly.  CSV column pruning is
turned off for these scans: with it on, Spark only tokenises the selected
columns and stops seeing malformed lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
# Possessive, so that a very long cell needs no stack.
_QUOTED = r'"(?:[^"]++|"")*+"'


def _csv_reader(spark: SparkSession, multi_line: bool):
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", multi_line).option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("columnNameOfCorruptRecord", CORRUPT).option("columnPruning", False))


def header_names(spark: SparkSession, path: str, multi_line: bool = False) -> list[str]:
    """Column names from the file's header line."""
    return _csv_reader(spark, multi_line).csv(path).columns


def field_count(line) -> F.Column:
    """Number of fields in a raw CSV line: separators outside quoted sections, plus one."""
    unquoted = F.regexp_replace(line, _QUOTED, "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def _scan(spark: SparkSession, path: str, types: dict[str, T.DataType], multi_line: bool) -> DataFrame:
    names = header_names(spark, path, multi_line)
    schema = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names]
                          + [T.StructField(CORRUPT, T.StringType())])
    df = _csv_reader(spark, multi_line).schema(schema).csv(path)
    # A well-formed line has as many fields as the header.  The expression also
    # reads the first data column: Spark refuses plans over raw CSV whose only
    # input is the corrupt-record column, which a bare count would otherwise be.
    well_formed = F.when(F.length(F.coalesce(F.col(names[0]).cast("string"), F.lit(""))) >= 0, F.lit(len(names)))
    return df.withColumn("_fields", F.when(F.col(CORRUPT).isNotNull(), field_count(F.col(CORRUPT)))
                         .otherwise(well_formed))


def _empty_as_null(name: str) -> F.Column:
    """A cell's text; an empty cell, quoted or not, is null."""
    return F.nullif(F.col(name), F.lit("")).alias(name)


@dataclass(frozen=True)
class CsvScan:
    rows: DataFrame
    skipped: DataFrame

    def skipped_count(self) -> int:
        """Number of over-long lines that the scan left out."""
        return self.skipped.count()


def scan_credits_csv(spark: SparkSession, path: str) -> CsvScan:
    """Tolerant credits scan: id, cast, crew as text; over-long lines skipped (and returned)."""
    df = _scan(spark, path, {}, multi_line=False)
    width = len(df.columns) - 2  # the header's fields, without the two helper columns
    ok = df.filter(F.col("_fields") <= width)
    skipped = df.filter(F.col("_fields") > width).select(F.col(CORRUPT).alias("line"))
    return CsvScan(ok.select(*[_empty_as_null(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                               for c in ("id", "cast", "crew")]), skipped)


RATINGS_TYPES = {"userId": T.LongType(), "movieId": T.LongType(), "rating": T.DoubleType(),
                 "timestamp": T.LongType()}


def scan_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Strict ratings scan: any malformed line, or an empty or non-integer key, fails the read."""
    df = _scan(spark, path, RATINGS_TYPES, multi_line=False)
    bad = (F.col(CORRUPT).isNotNull() | F.col("userId").isNull() | F.col("movieId").isNull()
           | F.col("timestamp").isNull())
    guarded = df.filter(F.when(bad, F.raise_error(F.concat(F.lit("bad ratings line: "),
                                                           F.coalesce(F.col(CORRUPT), F.lit("empty key")))))
                        .otherwise(F.lit(True)))
    return guarded.select("userId", "movieId", "rating", "timestamp")


def scan_metadata_csv(spark: SparkSession, path: str) -> DataFrame:
    """Multi-line metadata scan: position (record number from 1), id, title; over-long records fail.

    Positions follow file order: files by path, records by their order inside a
    file (a multi-line file is read whole by one task, so its ids increase).
    Only one row per file is gathered to compute file offsets.
    """
    df = _scan(spark, path, {}, multi_line=True)
    df = df.filter(F.when(F.col("_fields") > len([c for c in df.columns if not c.startswith("_")]),
                          F.raise_error(F.concat(F.lit("metadata record with extra fields: "), F.col(CORRUPT))))
                   .otherwise(F.lit(True)))
    df = df.select(_empty_as_null("id"), _empty_as_null("title"), F.col("_metadata.file_path").alias("_file"),
                   F.monotonically_increasing_id().alias("_mid"))
    files = df.groupBy("_file").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    files = files.withColumn("_offset", F.sum("_n").over(Window.orderBy("_file").rowsBetween(
        Window.unboundedPreceding, -1))).fillna(0, ["_offset"])
    joined = df.join(files, "_file")
    return joined.select((F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias("position"), "id", "title")
