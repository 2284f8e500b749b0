"""Words, word hashes and shingles of whole Arrow batches, computed with numpy instead of row by row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_KEEP = np.array([2 ** (8 * k) - 1 for k in range(9)], dtype=np.uint64)
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about max_bytes of text, or one longer text. This bounds memory."""
    if not batch.num_rows:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + max_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets between them. A null text is empty.

    lower turns A-Z into a-z.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return (_LOWER[data] if lower else data), offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space, and the n + 1 first words of the texts."""
    solid = ~_GAP[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    opens[1:][~solid] = True
    starts = np.flatnonzero(solid & opens[:-1])
    opens[:-1][~solid] = True
    opens[offsets] = True
    after = np.zeros(len(data) + 1, bool)
    after[offsets] = True
    after[:-1] |= ~solid
    ends = np.flatnonzero(solid & after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = (ends - starts).astype(np.uint64) * _ODD[0]
    live, at = np.arange(len(starts)), starts
    while len(live):
        left = ends[live] - at
        part = padded[at[:, None] + np.arange(8)].view(np.uint64).ravel() & _KEEP[np.clip(left, 0, 8)]
        hashes[live] = mix(hashes[live] ^ part)
        longer = left > 8
        live, at = live[longer], at[longer] + 8
    return hashes


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of size neighbouring hashes, text borders ignored; the last size - 1 places have none."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out + hashes[k : k + n]) * _ODD[k % 3]
        out ^= out >> np.uint64(32)
    return mix(out)


def inside(first: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of the runs made by shingles() lie within one text."""
    n = max(0, total - size + 1)
    keep = np.ones(n + size, bool)
    for border in first[1:-1]:
        keep[max(0, border - size + 1) : border] = False
    return keep[:n]
