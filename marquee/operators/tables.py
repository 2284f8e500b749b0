"""Generic table changes: insert-if-absent, update-from, delete-matching, append."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_if_absent(existing: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Existing rows plus one candidate per key value not yet present; existing rows win.

    Callers pass candidates whose rows agree per key (placeholder titles and
    derived users are functions of the id), so a plain ``distinct`` removes
    repeats with a map-side hash aggregate.
    """
    new_rows = candidates.distinct().join(existing.select(key), key, "left_anti")
    return existing.unionByName(new_rows)


def delete_matching(table: DataFrame, requests: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``table`` whose key tuple equals no request's; null keys never match."""
    return table.join(requests.select(keys).dropDuplicates(), keys, "left_anti")


def append(table: DataFrame, rows: DataFrame) -> DataFrame:
    return table.unionByName(rows)


def update_from(table: DataFrame, updates: DataFrame, key: str, column: str) -> DataFrame:
    """Set ``column`` from ``updates`` (one row per key) where the key matches.

    A matched update wins even when its new value is null.
    """
    u = updates.select(F.col(key).alias("_k"), F.col(column).alias("_new"), F.lit(True).alias("_hit"))
    joined = table.join(u, table[key] == u["_k"], "left")
    cols = [F.when(F.col("_hit"), F.col("_new")).otherwise(table[c]).alias(c) if c == column else table[c]
            for c in table.columns]
    return joined.select(cols)
