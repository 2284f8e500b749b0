"""Who stands at the centre of the film world: influence and dense cores among people who share movies.

Both walk between people and movies. A table of all pairs of collaborators is never formed, so a movie with very many
people costs as many rows as it has people. Lineage is cut with a checkpoint in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.session import work_dir

#: Rounds between two checkpoints of the influence walk.
_ROUNDS = 4


def _checkpoint(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def influential_people(movie_cast: DataFrame, crew: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Share of a long random walk that each name takes: name, movies, influence.

    The walk goes from a person to one of their credits, and from that movie to one of its credits, each credit being
    as likely as the next. So two jobs on one movie count twice. With probability 1 - damping it starts again at any
    name. Rounds go on until the shares together move by less than the tolerance; they add up to 1. Credits without a
    name or a movie are left out, and no credits give no rows.
    """
    credits = movie_cast.select("name", "movie_id").unionAll(crew.select("name", "movie_id")).dropna()
    weights = _checkpoint(credits.groupBy("name", "movie_id").agg(F.count("*").alias("weight")))
    people = weights.groupBy("name").agg(F.count("*").alias("movies"), F.sum("weight").alias("credits"))
    films = weights.groupBy("movie_id").agg(F.sum("weight").alias("credits"))
    leave = (F.col("weight") / F.col("credits")).alias("share")
    to_movie = _checkpoint(weights.join(people, "name").select("name", "movie_id", leave))
    to_name = _checkpoint(weights.join(films, "movie_id").select("name", "movie_id", leave))
    count = people.count()
    if not count:
        return people.select("name", "movies", F.lit(0.0).alias("influence"))
    ranks = people.select("name", F.lit(1 / count).alias("influence"))
    moved = None
    while moved is None or moved >= tolerance:
        for _ in range(_ROUNDS):
            before = ranks
            reached = to_movie.join(ranks, "name").groupBy("movie_id").agg(F.sum(F.col("influence") * F.col("share")).alias("reached"))
            arrived = F.sum(F.col("reached") * F.col("share"))
            ranks = to_name.join(reached, "movie_id").groupBy("name").agg((F.lit((1 - damping) / count) + damping * arrived).alias("influence"))
        ranks = _checkpoint(ranks.join(before.withColumnRenamed("influence", "before"), "name"))
        moved = ranks.agg(F.sum(F.abs(F.col("influence") - F.col("before")))).first()[0]
        ranks = ranks.select("name", "influence")
    return people.join(ranks, "name").select("name", "movies", "influence")


def _settle(links: DataFrame, levels: DataFrame, least_people: int) -> DataFrame:
    """One round of :func:`collaborator_cores` over links (person, movie_id) and levels: person, level, before.

    Neither a movie nor a person needs all its rows in one place: a movie's highest levels are picked before its rows
    meet, and a person's movies are counted by level, with all that reach the person's own level as one.
    """
    known = links.join(levels, "person")
    place = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("level")))
    films = known.select("movie_id", F.col("level").alias("shared"), place.alias("place")).where(F.col("place") == max(1, least_people))
    counts = known.join(films, "movie_id").groupBy("person", F.least("level", "shared").alias("k")).agg(F.count("*").alias("n"))
    higher = Window.partitionBy("person").orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counts.withColumn("n", F.sum("n").over(higher)).groupBy("person").agg(F.max(F.least("k", "n")).alias("reached"))
    return levels.join(reached, "person", "left").select("person", F.coalesce("reached", F.lit(0)).alias("level"), F.col("level").alias("before"))


def collaborator_cores(movie_cast: DataFrame, crew: DataFrame, least_people: int = 2) -> DataFrame:
    """How deep each name lies in the dense part of the film world: name, movies, core.

    A name has core k if it belongs to a group in which everyone has at least k movies that are shared by least_people
    or more of the group, and to no such group for k + 1. A name that never works with enough others has core 0.

    Instead of peeling the graph level by level, all levels settle together: each name starts with its number of
    movies, a movie takes the level that least_people of its names reach, and a name the largest k for which k of its
    movies reach k. Levels only fall, and stop at the cores.

    Names are numbered first, so the rounds join and sort numbers only.
    """
    credits = movie_cast.select("name", "movie_id").unionAll(crew.select("name", "movie_id")).dropna()
    people = _checkpoint(credits.select("name").distinct().withColumn("person", F.monotonically_increasing_id()))  # fixes the numbers
    links = _checkpoint(credits.join(people, "name").select("person", "movie_id").distinct())
    movies = links.groupBy("person").agg(F.count("*").alias("movies"))
    levels, falls = movies.withColumnRenamed("movies", "level"), True
    while falls:
        settled = _checkpoint(_settle(links, levels, least_people))
        levels, falls = settled.select("person", "level"), not settled.where("level < before").isEmpty()
    return people.join(movies, "person").join(levels, "person").select("name", "movies", F.col("level").alias("core"))
