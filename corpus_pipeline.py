"""From raw documents to training tokens: five stages, each written as Parquet and read again by the next.

Each stage takes (spark, docs, source_dir) and works on all rows that the stage before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, contamination, credentials, jobs, near_duplicates, quality
from marquee.llm.checkpoints import save
from marquee.session import fresh_path

#: Words that a benchmark item must have to drop a document. Shorter ones, such as "Yes", stand in many texts by chance;
#: contamination.find_contamination still reports them.
LEAST_ITEM_WORDS = 5


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of docs but for those that find returns by doc_id. Each row is judged by itself.

    Where ids are missing or repeated, find gets the rows under numbers of their own, in the order of the ids.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.join(find(docs).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    row = "_row" + "_" * max(map(len, docs.columns))  # longer than any other name
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    numbered = save(ordered.withColumn(row, F.monotonically_increasing_id()))
    found = find(numbered.withColumn("doc_id", F.col(row))).select(F.col("doc_id").alias(row)).distinct()
    return numbered.join(found, row, "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = jobs.quality_weights(spark, source_dir)
    return _without(docs, lambda rows: quality.score_quality(rows, weights).where(F.col("score") < quality.THRESHOLD))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; one without an id comes last."""
    return _without(docs, lambda rows: near_duplicates.near_duplicates(rows).where(~F.col("kept")))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items of at least LEAST_ITEM_WORDS words."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    benchmark = benchmark.where(contamination.count_words(F.col("text")) >= LEAST_ITEM_WORDS)
    return _without(docs, lambda rows: contamination.find_contamination(rows, benchmark))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace the secrets in each text by a mark; no document is dropped."""
    return credentials.redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each text: doc_id, token_ids."""
    return bpe.encode_documents(docs, jobs.tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in source_dir. Each run writes to a new folder under spark.checkpoint.dir."""
    folder = fresh_path(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
