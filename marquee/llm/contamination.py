"""Benchmark items inside long documents: size-partitioned MinHash containment search in DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.checkpoints import save

#: Signature rows that every executor may hold at once; a larger benchmark is joined by shuffling instead.
BROADCAST_ROWS = 500_000


#: Characters of scripts that put no spaces between words; each counts as a word.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _with_words(text: Column, use: Callable[[Column], Column]) -> Column:
    """What use makes of the words of a text: letters and digits, in lower case."""
    words = F.filter(F.split(F.regexp_replace(F.lower(text), _UNSPACED, " $1 "), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # As an argument of a function, the words are found once and not once per shingle.
    return F.get(F.transform(F.array(words), use), 0)


def count_words(text: Column) -> Column:
    """Number of words of a text as this search counts them; null for a null text."""
    return _with_words(text, F.size)


def _runs(words: Column, size: int) -> Column:
    """Hashes of all runs of size words, or null if there are fewer words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
    return F.transform(starts, lambda k: F.xxhash64(*[F.get(words, k + i) for i in range(size)]))


def shingle_hashes(text: Column, sizes: list[int]) -> Column:
    """Hashes of all runs of words of each of the sizes."""
    none = F.array().cast("array<long>")
    return _with_words(text, lambda words: F.concat(*[F.coalesce(_runs(words, size), none) for size in sizes]))


def item_shingles(text: Column, size: int) -> Column:
    """The size of an item's shingles and their hashes. An item with fewer words has one shingle: all its words."""
    return _with_words(text, lambda words: F.struct(F.least(F.size(words), F.lit(size)).alias("size"), F.coalesce(*[_runs(words, n) for n in range(size, 0, -1)]).alias("hashes")))


def _signatures(items: DataFrame, percent: int) -> DataFrame:
    """The smallest hashes of each item, as many as its size class needs: item_id, shingle.

    An item of n shingles that lies in a text to the given percentage misses at most n * (100 - percent) / 100 of
    them. So one hash more than that, taken in hash order, always has a member in the text. Items are partitioned by
    size in powers of two, and all items of a partition use the number that its largest possible item needs.
    """
    largest = F.pow(F.lit(2), F.floor(F.log2("n_item")) + 1) - 1
    needed = F.floor(largest * (100 - percent) / 100).cast("int") + 1
    return items.select("item_id", F.explode(F.slice(F.array_sort("shingles"), F.lit(1), needed)).alias("shingle"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, n_item, n_shared.

    A pair is returned if at least percent of the item's distinct word shingles occur in the document. Null and
    blank texts hold nothing. An item with fewer words than a shingle is found where all its words stand in a
    row. Rows that repeat one doc_id or item_id are judged as one text. If either table is empty, nothing is found.
    Other columns are not looked at.
    """
    found = benchmark.select("item_id", item_shingles(F.col("text"), shingle_words).alias("found"))
    found = found.select("item_id", "found.size", F.explode("found.hashes").alias("shingle")).dropna()
    items = found.groupBy("item_id").agg(F.collect_set("shingle").alias("shingles"), F.collect_set("size").alias("sizes"))
    items = save(items.withColumn("n_item", F.size("shingles")))
    size, sizes = items.agg(F.sum("n_item"), F.array_distinct(F.flatten(F.collect_set("sizes")))).first()
    size, sizes = size or 0, sizes or [shingle_words]

    def small(frame: DataFrame) -> DataFrame:
        return F.broadcast(frame) if size <= BROADCAST_ROWS else frame

    texts = docs.select("doc_id", "text").where("doc_id is not null")
    shingles = texts.select("doc_id", F.explode(shingle_hashes(F.col("text"), sizes)).alias("shingle"))
    candidates = save(shingles.join(small(_signatures(items, percent)), "shingle").select("doc_id", "item_id").distinct())
    # Only documents with a candidate are read again, and all shingles of their candidate items are counted.
    again = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    shingles = again.select("doc_id", F.explode(F.array_distinct(shingle_hashes(F.col("text"), sizes))).alias("shingle"))
    whole = items.select("item_id", "n_item", F.explode("shingles").alias("shingle"))
    shared = shingles.join(small(whole), "shingle").join(candidates, ["doc_id", "item_id"], "left_semi").distinct()
    counts = shared.groupBy("doc_id", "item_id", "n_item").agg(F.count("*").alias("n_shared"))
    return counts.where(100 * F.col("n_shared") >= percent * F.col("n_item"))
