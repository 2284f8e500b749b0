"""People graphs: connected groups of collaborators and degrees of separation.

Both run as iterative Spark jobs over the (name, movie) membership table: each
round is a pair of joins and aggregates, and lineage is cut every round with a
reliable checkpoint in the session's checkpoint folder, so a lost executor
recomputes one round, not the whole history.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import work_dir


def memberships(*credit_tables: DataFrame) -> DataFrame:
    """Distinct (name, movie_id) pairs of non-null names over the given credit tables."""
    frames = [t.select("name", "movie_id") for t in credit_tables]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows.filter(F.col("name").isNotNull() & F.col("movie_id").isNotNull()).distinct()


def repeat_collaborators(movie_cast: DataFrame, crew: DataFrame) -> DataFrame:
    """Pairs of names that share two or more movies: person_a, person_b, movies, movie_ids.

    Only names with several movies are paired, which leaves out most members of large casts.
    """
    rows = memberships(movie_cast, crew)
    busy = rows.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    rows = rows.join(busy, "name")
    pairs = rows.select("movie_id", F.col("name").alias("person_a")).join(rows.select("movie_id", F.col("name").alias("person_b")), "movie_id")
    shared = pairs.where("person_a < person_b").groupBy("person_a", "person_b").agg(F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
    return shared.where(F.size("movie_ids") > 1).select("person_a", "person_b", F.size("movie_ids").cast("long").alias("movies"), "movie_ids")


def _checkpoint(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def people_components(movie_cast: DataFrame, crew: DataFrame) -> DataFrame:
    """Per name: component (smallest name of its connected group) and component_size.

    Minimum-label propagation over the bipartite name-movie graph: every round
    each movie takes the smallest label of its names and each name the smallest
    label of its movies.  A name's label is always a name of its own group, so
    each round also lets a name take its label's label (pointer jumping), which
    shortens long chains to a logarithmic number of rounds.  It stops when no
    label changes.
    """
    m = _checkpoint(memberships(movie_cast, crew))
    labels = _checkpoint(m.select("name").distinct().withColumn("label", F.col("name")))
    while True:
        movie_label = m.join(labels, "name").groupBy("movie_id").agg(F.min("label").alias("label"))
        spread = _checkpoint(m.join(movie_label, "movie_id").groupBy("name").agg(F.min("label").alias("label")))
        # Only names in use as labels are looked up: the more names share one, the fewer there are.
        hop = spread.select(F.col("name").alias("label"), F.col("label").alias("label_of_label")) \
            .join(spread.select("label").distinct(), "label")
        new_labels = spread.join(hop, "label", "left").select(
            "name", F.least(F.col("label"), F.coalesce(F.col("label_of_label"), F.col("label"))).alias("label"))
        new_labels = _checkpoint(new_labels)
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), "name") \
            .filter(F.col("label") < F.col("old"))
        done = changed.isEmpty()
        labels = new_labels
        if done:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("name", F.col("label").alias("component"), "component_size")


def actor_separation(movie_cast: DataFrame, actor_name: str) -> DataFrame:
    """Per cast name reachable from ``actor_name``: the least number of shared-cast links.

    Breadth-first search, one round per degree: the frontier's movies not yet
    expanded give the names reached next.  Each round checkpoints the newly
    reached names, the expanded movies and the visited names.
    """
    m = _checkpoint(memberships(movie_cast))
    visited = _checkpoint(m.filter(F.col("name") == actor_name).select("name").distinct()
                          .withColumn("degree", F.lit(0)))
    frontier = visited.select("name")
    seen_movies = m.select("movie_id").where(F.lit(False))
    for degree in count(1):
        movies = m.join(frontier, "name").select("movie_id").distinct().join(seen_movies, "movie_id", "left_anti")
        reached = _checkpoint(m.join(movies, "movie_id").select("name").distinct()
                              .join(visited.select("name"), "name", "left_anti"))
        if reached.isEmpty():
            break
        seen_movies = _checkpoint(seen_movies.unionByName(movies))
        visited = _checkpoint(visited.unionByName(reached.withColumn("degree", F.lit(degree))))
        frontier = reached
    return visited.select("name", F.col("degree").cast("int").alias("degree"))
