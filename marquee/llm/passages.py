"""Removal of repeated passages: by words, anywhere earlier in the corpus, and by bytes, in earlier documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.repeats import Units, covered, with_repeats
from marquee.llm.words import find_words, hash_spans, mix, slices, text_bytes

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _word_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends, first = find_words(data, offsets)
    return hash_spans(data, starts, ends), first


def _byte_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    return _BYTES[data], offsets


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Texts without the word passages that start earlier: doc_id, n_words, n_removed, kept_sha256, text.

    A word goes if a window of so many words covers it that also starts in a document with a smaller id, or earlier in
    its own. Windows are judged on the input. Words are runs of characters other than ASCII white space; the kept ones
    are joined by one space. A null text has no words.
    """
    units = Units(_word_units, window, window // 2, same_document=True)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                _, _, first = find_words(data, offsets)
                gone = covered(part.column("spans"), first, window)
                rows = []
                for text, a, b in zip(part.column("text").to_pylist(), first, first[1:]):
                    words = (text or "").encode().split()
                    kept = b" ".join(words if not gone[a:b].any() else [w for w, g in zip(words, gone[a:b].tolist()) if not g])
                    rows.append((len(words), int(gone[a:b].sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
                counts, removed, digests, texts = zip(*rows)
                columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests), pa.array(texts)]
                yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "text"])

    return with_repeats(docs, units).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string")


def remove_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Texts without the byte passages of earlier documents: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    A byte goes if a string of window bytes covers it that also starts in a document with a smaller id. Strings are
    judged on the input and never cross documents. kept holds the remaining bytes, which may end within a character.
    A null text is empty.
    """
    units = Units(_byte_units, window, window // 2, same_document=False)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                gone = covered(part.column("spans"), offsets, window)
                rows = []
                for a, b in zip(offsets, offsets[1:]):
                    mask = gone[a:b]
                    kept = data[a:b][~mask].tobytes()
                    rows.append((int(b - a), int(mask.sum()), int((np.diff(mask.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
                yield pa.record_batch([part.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return with_repeats(docs, units).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
