"""Credited names that may be misspellings of each other: a similarity join through a deletion index.

Two names are within k edits only if deleting at most k characters from each can give the same text. So each name is
filed under all texts that such deletions give, and only names that meet in that index are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import memberships


def _shorter(text: Column) -> Column:
    """All texts with one character less."""
    places = F.sequence(F.lit(1), F.length(text))
    cut = F.transform(places, lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))
    return F.when(F.length(text) > 0, cut).otherwise(F.array().cast("array<string>"))


def deletions(name: Column, most: int) -> Column:
    """The distinct texts that deleting up to so many characters gives, the name itself included."""
    layers = [F.array(name)]
    for _ in range(most):
        layers.append(F.array_distinct(F.flatten(F.transform(layers[-1], _shorter))))
    return F.array_distinct(F.concat(*layers))


def similar_names(names: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of different names (column name, each once) within max_edits edits: name_a, name_b, edits.

    An edit inserts, deletes or replaces one character. name_a comes first in code-point order.
    """
    filed = names.select("name", F.explode(F.transform(deletions(F.col("name"), max_edits), lambda t: F.xxhash64(t))).alias("filed"))
    pairs = filed.withColumnRenamed("name", "name_a").join(filed.withColumnRenamed("name", "name_b"), "filed")
    pairs = pairs.where((F.col("name_a") < F.col("name_b")) & (F.abs(F.length("name_a") - F.length("name_b")) <= max_edits))
    edits = F.levenshtein("name_a", "name_b", max_edits)  # -1 beyond the limit
    return pairs.select("name_a", "name_b").distinct().withColumn("edits", edits).where("edits >= 0")


def similar_person_names(movie_cast: DataFrame, crew: DataFrame, max_edits: int = 2) -> DataFrame:
    """Similar credited names with their movies: name_a, name_b, edits, movies_a, movies_b, shared_movies.

    Movies count once per name, however often a credits line was loaded. Movies that share both names speak for two
    people, and few movies under one of them for a misspelling.
    """
    credited = memberships(movie_cast, crew)
    totals = credited.groupBy("name").agg(F.count("*").alias("movies"))
    pairs = similar_names(totals.select("name"), max_edits)
    both = pairs.join(credited.withColumnRenamed("name", "name_a"), "name_a").join(credited.withColumnRenamed("name", "name_b"), ["name_b", "movie_id"])
    found = pairs.join(both.groupBy("name_a", "name_b").agg(F.count("*").alias("shared_movies")), ["name_a", "name_b"], "left")
    for side in ("a", "b"):
        found = found.join(totals.select(F.col("name").alias(f"name_{side}"), F.col("movies").alias(f"movies_{side}")), f"name_{side}")
    return found.select("name_a", "name_b", "edits", "movies_a", "movies_b", F.coalesce("shared_movies", F.lit(0)).alias("shared_movies"))
