"""Exact top-k search by inner product, with a pivot table that rules candidates out."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 24
BLOCK = 4096
QUERY_BLOCK = 1024


def _blocks(rows: int, width: int):
    """Pack vectors, rounded down to whole 256ths, into rows of up to so many vectors."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                lists = part.column("vector")
                sizes = np.diff(lists.offsets.to_numpy())
                values = np.zeros((part.num_rows, width))
                values[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
                vectors = np.floor(values * 256)
                yield pa.record_batch([pa.array([part.column("vec_id").to_numpy().tobytes()]), pa.array([vectors.tobytes()])], ["ids", "vectors"])

    return pack


def _top(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, pivots: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's best vectors of one block.

    The distance of a query and a vector is at least the difference of their distances to any pivot. With the lengths
    of both, the largest such difference limits their inner product. Vectors are evaluated in the order of that limit,
    in growing groups, until no limit reaches the k-th best score.
    """

    def distances(x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, (x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T))

    table, lengths = distances(vectors).T.copy(), (vectors**2).sum(1)
    for n, (query, to_pivots) in enumerate(zip(queries, distances(queries))):
        apart = np.zeros(len(vectors))
        for row, d in zip(table, to_pivots):
            np.maximum(apart, np.abs(row - d), out=apart)
        limit = (lengths + query @ query - apart**2) / 2 + 1
        limit[ids == own[n]] = -np.inf
        group, at = 256, np.arange(0)
        while True:
            at = np.argpartition(-limit, group)[:group] if group < len(vectors) else np.arange(len(vectors))
            at = at[limit[at] > -np.inf]
            scores = vectors[at] @ query
            best = np.lexsort((ids[at], -scores))[:k]
            if group >= len(vectors) or (len(best) == k and np.partition(-limit, group)[group] > -scores[best[-1]]):
                break
            group *= 4
        yield n, at[best], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both frames have vec_id and embedding. Components count as whole 256ths, rounded down, so scores are exact
    integers; a tie goes to the smaller vec_id, and a query never finds its own id. Vectors that are null or have a null
    or non-finite component take no part; a shorter or empty vector counts as filled up with zeros. Each task compares one block
    of queries with one block of vectors, so memory does not grow with either.
    """

    def clean(frame: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: x.cast("double"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return frame.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", vector.alias("vector"))

    schema = "ids binary, vectors binary"
    candidates = clean(vectors)
    width = max(1, candidates.agg(F.max(F.size("vector"))).first()[0] or 0)
    chosen = candidates.select("vector").orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()
    pivots = np.zeros((len(chosen), width))
    for row, found in zip(pivots, chosen):
        row[: len(found[0])] = np.floor(np.array(found[0]) * 256)
    asked = clean(queries).select("vec_id", F.slice("vector", 1, width).alias("vector"))
    asked = asked.repartition(F.floor(F.xxhash64("vec_id") / 2**50)).mapInArrow(_blocks(QUERY_BLOCK, width), schema)
    asked = asked.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                block, some = (np.frombuffer(row[c]).reshape(-1, width) for c in ("vectors", "queries"))
                for n, at, scores in _top(some, block, ids, own, pivots, k):
                    yield pa.record_batch([pa.array([own[n]] * len(at), pa.int64()), pa.array(ids[at]), pa.array(scores.astype(np.int64))], ["query_id", "vec_id", "score"])

    # Blocks against blocks: the stated queries meet every vector, a few thousand at a time.
    pairs = candidates.mapInArrow(_blocks(BLOCK, width), schema).crossJoin(asked)
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
