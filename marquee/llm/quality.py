"""Text quality scores: hashed word n-grams in a logistic regression trained by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import find_words, hash_spans, shingles, slices, text_bytes

BUCKETS = 1 << 20
#: Labelled texts that the model is fitted on, at most. Scoring always covers every row.
TRAINING_ROWS = 10_000
THRESHOLD = 0.3
_EDGE = np.uint64(0x5EED)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the n + 1 borders between texts. Each text also has one fixed mark."""
    data, offsets = text_bytes(texts)
    starts, ends, first = find_words(data, offsets)
    # A mark before each text's words keeps pairs within their text and gives an empty text a feature.
    hashes = np.insert(hash_spans(data, starts, ends), first[:-1], _EDGE)
    pairs = np.append(shingles(hashes, 2), _EDGE)[: len(hashes)]
    borders = first + np.arange(len(first))
    pairs[borders[1:] - 1] = _EDGE
    both = np.stack([hashes, pairs], axis=1).ravel() % np.uint64(BUCKETS)
    return both.astype(np.int32), 2 * borders


def fit(features: list[np.ndarray], labels: np.ndarray, epochs: int = 3, alpha: float = 0.5, l1: float = 1e-4, l2: float = 1e-3) -> np.ndarray:
    """Follow-the-regularised-leader updates, one text at a time, on sparse relative frequencies."""
    z, n, weights = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS)
    order = np.random.default_rng(7)
    counted = [np.unique(f, return_counts=True) for f in features]
    for _ in range(epochs):
        for k in order.permutation(len(counted)):
            at, count = counted[k]
            x = count * (_SCALE / len(features[k]))
            w = weights[at]
            slope = (_sigmoid(w @ x) - labels[k]) * x
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
            pull = z[at]
            weights[at] = np.where(np.abs(pull) <= l1, 0.0, -(pull - np.sign(pull) * l1) / (np.sqrt(n[at]) / alpha + l2))
    return weights.astype(np.float32)


_SCALE = 30.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _training_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found, borders = _features(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(found))
            yield pa.record_batch([part.column("doc_id"), part.column("label"), lists], ["doc_id", "label", "features"])


def _fit_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit on all rows of one task, and return the weights as one value."""
    features, labels = [], []
    for batch in batches:
        lists = batch.column("features")
        borders, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        features += [values[a:b] for a, b in zip(borders, borders[1:])]
        labels += batch.column("label").to_pylist()
    if features:
        yield pa.record_batch([pa.array([fit(features, np.array(labels)).tobytes()], pa.binary())], ["weights"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from at most max_rows labelled texts: doc_id and text, doc_id and label (0 or 1).

    Rows are chosen by a hash of the id, so the choice is even and repeatable. Rows without a label are left out.
    Without any labelled text, all weights are 0 and every score is 0.5.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    share = max_rows / max(1, known.count())
    # The last rows beyond the bound are cut by id hash; the share keeps the sort small.
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < min(1.0, 1.1 * share) * 1_000_000).orderBy(F.xxhash64("doc_id")).limit(max_rows)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "label", "text")
    rows = rows.mapInArrow(_training_features, "doc_id long, label int, features array<int>")
    # The sample is bounded, so one task can learn from it; only the weights reach the driver.
    found = rows.repartition(1).sortWithinPartitions("doc_id").mapInArrow(_fit_all, "weights binary").first()
    return np.frombuffer(found[0], np.float32) if found else np.zeros(BUCKETS, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score every whole text: doc_id and score from 0 to 1, higher for better texts.

    A null or empty text is scored by the model's fixed mark alone. Repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # BUCKETS numbers, whatever the corpus

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, borders = _features(part.column("text"))
                dot = np.add.reduceat(shared.value[found], borders[:-1], dtype=np.float64) * _SCALE / np.diff(borders)
                yield pa.record_batch([part.column("doc_id"), pa.array(_sigmoid(dot))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
