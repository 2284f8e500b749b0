"""Jobs over a folder of tables: each takes (spark, source_dir) and returns one row per document, page or link."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, contamination, credentials, fill_in_middle, language, near_duplicates, nearest, pages, passages, quality, similar_vectors, vector_codes
from marquee.llm.checkpoints import save


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a row is kept out of training, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def remove_repeated_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 20-word passages that stand earlier in the corpus."""
    return passages.remove_repeated_words(_table(spark, source_dir, "documents"), window=20).drop("text")


def remove_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier documents."""
    return passages.remove_repeated_bytes(_table(spark, source_dir, "documents"), window=50).drop("kept")


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_text(_table(spark, source_dir, "pages"))


def encode_and_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded text."""
    return bpe.token_digests(_table(spark, source_dir, "documents"), tokenizer_path())


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document, as counts and spans."""
    found = credentials.find_credentials(_table(spark, source_dir, "documents"))
    base = F.sha2(credentials.span_list(F.col("base")), 256)
    return found.select("doc_id", "n_assign", "n_access", "n_hex", base.alias("base_sha256"), credentials.span_list(F.col("spans")).alias("spans"))


def detect_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    held_out = _held_out(4, 2)
    model = language.learn(docs.where(~held_out))
    found = language.label_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"), percent=85, shingle_words=3)


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item."""
    return contamination.find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def quality_weights(spark: SparkSession, source_dir: str) -> np.ndarray:
    """Quality model learned from four fifths of the labels."""
    labels = _table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~_held_out(5, 0))
    return quality.train(_table(spark, source_dir, "documents"), labels)


def classify_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; 1 is predicted from the model's threshold on."""
    scored = quality.score_quality(_table(spark, source_dir, "documents"), quality_weights(spark, source_dir))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def rearrange_for_infilling(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document was cut for infilling, with digests of the new text and of the old one rebuilt from it."""
    found = fill_in_middle.fill_in_middle(_table(spark, source_dir, "documents"))
    restored = fill_in_middle.original_text(F.col("text"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def compress_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 16-byte code of every vector, with its error and that of all vectors with the same label."""
    codes, books = vector_codes.compress(_table(spark, source_dir, "embeddings").select("vec_id", "embedding", "label"))
    codes = save(codes)
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = codes.join(labels, F.col("label").eqNullSafe(F.col("same")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def group_similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, whatever their labels."""
    return similar_vectors.similar_vectors(_table(spark, source_dir, "embeddings"), cosine=0.95)
