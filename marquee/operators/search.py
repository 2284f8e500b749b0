"""Ranked text search over movie titles and plot summaries, from an inverted index that is written once.

The index lists, for every word, the movies that hold it. Searches read only the rows of their own words: the lists are
sorted by word, so Parquet's statistics skip the rest, and the texts are not read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import catalogue_sql as rc
from marquee.operators.titles import clean_metadata, dedup_keep_first

# The longest runs of letters and digits.
WORD = r"[\p{L}\p{Nd}]+"
# A word in the title counts as often as this.
TITLE_WEIGHT = 3
# BM25: how soon repeats of a word stop to count, and how much the length of the text does.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words(text: Column) -> Column:
    """The lower-cased words of a text, in order; none for a null text."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), F.lower)


@dataclass(frozen=True)
class SearchIndex:
    """postings: word, movie_id, uses, length; frequencies: word, movies; titles: movie_id, title; size: movies, mean_length."""

    postings: DataFrame
    frequencies: DataFrame
    titles: DataFrame
    size: DataFrame

    @staticmethod
    def read(spark: SparkSession, folder: str) -> SearchIndex:
        return SearchIndex(*(spark.read.parquet(f"{folder}/{name}") for name in SearchIndex.__dataclass_fields__))


def movie_texts(metadata: DataFrame) -> DataFrame:
    """Title and plot summary of each movie's winning metadata line: movie_id, title, overview."""
    winners = dedup_keep_first(clean_metadata(metadata))
    return winners.join(metadata.select("line_no", "overview"), "line_no").select(F.col("id").alias("movie_id"), "title", "overview")


def write_search_index(texts: DataFrame, folder: str) -> SearchIndex:
    """Index movie_id, title and overview under a new folder.

    A movie without words is still counted among all movies. The lists of very common words span several files, so no
    task writes one alone.
    """
    spark = texts.sparkSession
    texts.select("movie_id", "title").write.parquet(f"{folder}/titles")

    def weighed(column: str, weight: int) -> Column:
        return F.transform(words(F.col(column)), lambda w: F.struct(w.alias("word"), F.lit(weight).alias("n")))

    found = texts.select("movie_id", F.concat(weighed("title", TITLE_WEIGHT), weighed("overview", 1)).alias("words"))
    found = found.withColumn("length", F.aggregate("words", F.lit(0), lambda total, w: total + w["n"]))
    uses = found.select("movie_id", "length", F.inline("words")).groupBy("word", "movie_id").agg(F.sum("n").alias("uses"), F.first("length").alias("length"))
    uses.repartitionByRange("word", "movie_id").sortWithinPartitions("word", "movie_id").write.parquet(f"{folder}/postings")

    postings = spark.read.parquet(f"{folder}/postings")
    postings.groupBy("word").agg(F.count("*").alias("movies")).sortWithinPartitions("word").write.parquet(f"{folder}/frequencies")
    lengths = postings.select("movie_id", "length").distinct().agg(F.sum("length").alias("length"))
    movies = spark.read.parquet(f"{folder}/titles").agg(F.count("*").alias("movies"))
    movies.crossJoin(lengths).select("movies", (F.col("length") / F.col("movies")).alias("mean_length")).write.parquet(f"{folder}/size")
    return SearchIndex.read(spark, folder)


def search_movies(index: SearchIndex, searches: list[str], count: int = 10) -> DataFrame:
    """The best matches of each search: search, rank, movie_id, title, score.

    The score is BM25 over the distinct words of the search, so neither case nor order matters. A tie goes to the lower
    movie_id, and movies that hold none of the words are left out.
    """
    spark = index.postings.sparkSession
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    # The words of the searches come as values, which Spark can push down into the scan.
    wanted = [r.word for r in asked.select("word").distinct().collect()]
    movies, mean_length = index.size.first()
    n, f = F.col("movies"), F.col("uses")
    rarity = F.log(1 + (movies - n + 0.5) / (n + 0.5))
    length = F.col("length") / (mean_length or 1.0)
    part = rarity * (SATURATION + 1) * f / (f + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length))
    rare = F.broadcast(asked.join(index.frequencies.where(F.col("word").isin(wanted)), "word"))
    scores = index.postings.where(F.col("word").isin(wanted)).join(rare, "word").groupBy("search", "movie_id").agg(F.round(F.sum(part), 6).alias("score"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "movie_id")
    best = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return best.join(index.titles, "movie_id").select("search", "rank", "movie_id", "title", "score").orderBy("search", "rank")


# Reference SQL (DuckDB, over the delivered tables) for the tests, with the default searches of the job.
SEARCH_MOVIES_SQL = "WITH " + rc.CLEAN_METADATA_CTE + r""",
texts AS (
  SELECT w.id AS movie_id, w.title, w.title || ' ' || w.title || ' ' || w.title || ' ' || coalesce(m.overview, '') AS text
  FROM winners w JOIN movie_metadata m USING (line_no)
),
tokens AS (SELECT movie_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS word FROM texts),
lengths AS (SELECT movie_id, count(*) AS length FROM tokens GROUP BY 1),
size AS (SELECT (SELECT count(*) FROM texts) AS movies, (SELECT sum(length) FROM lengths) / (SELECT count(*) FROM texts) AS mean_length),
uses AS (SELECT word, movie_id, count(*) AS f FROM tokens GROUP BY 1, 2),
frequencies AS (SELECT word, count(*) AS n FROM uses GROUP BY 1),
searches AS (SELECT unnest(['The Glass Orchard', 'secret island letter', 'winter wolf']) AS search),
asked AS (SELECT DISTINCT search, lower(unnest(regexp_extract_all(search, '[\p{L}\p{Nd}]+'))) AS word FROM searches),
scores AS (
  SELECT search, movie_id, round(sum(ln(1 + (movies - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)), 6) AS score
  FROM asked JOIN frequencies USING (word) JOIN uses USING (word) JOIN lengths USING (movie_id), size GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, movie_id) AS rank FROM scores)
SELECT search, CAST(rank AS INTEGER) AS rank, movie_id, title, score
FROM ranked JOIN texts USING (movie_id) WHERE rank <= 10 ORDER BY search, rank"""
