"""Passages that also stand earlier in a corpus, found without comparing documents pairwise.

A text is a row of units (bytes or words), and a passage is a window of a fixed number of them. The unit run with the
smallest rolling hash in a window is its trigger. Triggers depend on the content alone, so equal windows have equal
triggers, and all neighbouring windows with one trigger form a phrase. The work then takes three steps:

1. Equal phrases are gathered by their trigger, and all but the earliest are repeats as a whole.
2. Where different phrases share a trigger, they are cut again by triggers almost as long as a window. Few of them still
   share one, however much text there is.
3. The windows of those few are compared one by one.

Records travel in packed blocks, a few bytes each. Each task first settles what it can among its own records, so that
a passage found in very many documents sends a few records per task and not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.checkpoints import save
from marquee.llm.words import mix, slices

_RECORD = np.dtype([("trigger", "<u4"), ("phrase", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("n", "u1"), ("state", "u1")])
_STEPS = ("doc", "start")
#: Text behind the records that one bucket gathers. More text means more buckets, not larger ones.
_BUCKET_BYTES = 8_000_000
#: Text of the documents whose results are gathered together, and text that is hashed at once.
_PART_BYTES, _PIECE_BYTES = 64_000_000, 250_000
#: A trigger with more phrases than this in one task is known to have several, and its phrases need not meet.
_PHRASES = 16
#: Windows of neighbouring records that are joined into one span.
_JOINED = 128
#: What is known of a record: nothing yet; a repeat; to be compared window by window; the same, but known elsewhere.
_OPEN, _REPEAT, _COMPARE, _COPY = range(4)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Units:
    """How texts are cut: hashes gives the unit hashes of all texts and the n + 1 borders between texts."""

    hashes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    window: int
    trigger: int
    #: Whether an earlier place in the same document counts, or only another document with a smaller id.
    same_document: bool


def run_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of each run of size units, built from runs of doubled length."""
    part, length, power = units, 1, _STEP
    out, done = None, 0
    with np.errstate(over="ignore"):
        while True:
            if size & length:
                if out is None:
                    out = part
                else:
                    n = len(units) - done - length + 1
                    out = out[: max(0, n)] * power + part[done : done + max(0, n)]
                done += length
            if done == size:
                return out[: max(0, len(units) - size + 1)]
            n = max(0, len(part) - length)
            part = part[:n] * power + part[length : length + n]
            length, power = length * 2, power * power


def _windows_inside(borders: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that lie within one text."""
    counts = np.maximum(0, np.diff(borders) - window + 1)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(borders[:-1] - ends + counts, counts)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each run of width values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _wanted_windows(wanted: pa.ListArray, borders: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows of the wanted phrases, given as start * 256 + n."""
    spans = wanted.flatten().to_numpy()
    owner = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
    first, sizes = spans >> 8, spans & 255
    starts = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    owner = np.repeat(owner, sizes)
    return (borders[owner] + starts)[starts + window <= np.diff(borders)[owner]]


def _phrases(texts: pa.Array, docs: np.ndarray, units: Units, trigger: int, wanted: pa.ListArray | None = None) -> np.ndarray:
    """A record for each phrase: neighbouring windows with one trigger, of all windows or the wanted ones."""
    hashes, borders = units.hashes(texts)
    starts = _windows_inside(borders, units.window) if wanted is None else _wanted_windows(wanted, borders, units.window)
    if not len(starts):
        return np.zeros(0, _RECORD)
    whole = run_hashes(hashes, units.window)
    if trigger == units.window:
        records = np.zeros(len(starts), _RECORD)
        records["phrase"], records["n"] = mix(whole[starts]), 1
        owner = np.searchsorted(borders, starts, "right") - 1
        records["doc"], records["start"] = docs[owner], starts - borders[owner]
        return records
    triggers = mix(run_hashes(hashes, trigger))
    low = np.uint64((1 << int(len(triggers)).bit_length()) - 1)
    # The place breaks ties towards the left, whatever the text around.
    chosen = _smallest(triggers & ~low | np.arange(len(triggers), dtype=np.uint64), units.window - trigger + 1)
    place = (chosen & low)[starts].astype(np.int64)
    opens = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    sizes = np.diff(opens, append=len(starts))
    first, last = starts[opens], starts[opens + sizes - 1]
    # The first and the last window overlap, so together they tell the whole phrase.
    records = np.zeros(len(opens), _RECORD)
    records["trigger"] = triggers[place[opens]] >> np.uint64(32)
    records["phrase"] = mix(mix(whole[first]) * _STEP + whole[last] + sizes.astype(np.uint64))
    owner = np.searchsorted(borders, first, "right") - 1
    records["doc"], records["start"], records["n"] = docs[owner], first - borders[owner], sizes
    return records


def _settle(records: np.ndarray, same_document: bool, most: int | None) -> None:
    """Mark the open records that repeat an earlier one as repeats, and those whose trigger has over most phrases, if given."""
    if not len(records):
        return
    order = np.argsort(records["phrase"])
    phrase, trigger, doc = (records[name][order] for name in ("phrase", "trigger", "doc"))
    opens = np.flatnonzero(np.append(True, (phrase[1:] != phrase[:-1]) | (trigger[1:] != trigger[:-1])))
    sizes = np.diff(opens, append=len(order))
    first = np.repeat(np.minimum.reduceat(doc, opens), sizes)
    later = doc > first
    if same_document:
        start = records["start"][order]
        earliest = np.minimum.reduceat(np.where(later, np.iinfo(np.int32).max, start), opens)
        later |= start > np.repeat(earliest, sizes)
    state = records["state"][order]
    if most is not None:
        _, group, phrases = np.unique(trigger[opens], return_inverse=True, return_counts=True)
        state[(state == _OPEN) & ~later & np.repeat(phrases[group] > most, sizes)] = _COMPARE
    state[(state == _OPEN) & later] = _REPEAT
    records["state"][order] = state


def _blocks(records: np.ndarray, bucket: np.ndarray, name: str) -> pa.RecordBatch:
    """The records of each bucket as one row."""
    order = np.argsort(bucket.astype(np.uint16) if bucket.max(initial=0) < 1 << 16 else bucket, kind="stable")
    # Whole records move faster than their fields.
    records, bucket = records.view(f"V{_RECORD.itemsize}")[order].view(_RECORD), bucket[order]
    opens = np.flatnonzero(np.diff(bucket, prepend=-1))
    blocks = [_to_bytes(part) for part in np.split(records, opens[1:])] if len(records) else []
    return pa.record_batch([pa.array(bucket[opens], pa.int32()), pa.array(blocks, pa.binary())], [name, "records"])


def _part(docs: np.ndarray, parts: int) -> np.ndarray:
    return (mix(docs.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _packed(records: np.ndarray, buckets: int, same_document: bool, final: bool) -> pa.RecordBatch:
    """Settle what is known in this task, and pack the rest by trigger and the settled records by document."""
    _settle(records, same_document, None if final else _PHRASES)
    key = records["phrase"] if final else records["trigger"]
    bucket = np.where(records["state"] == _OPEN, (key % key.dtype.type(buckets)).astype(np.int64), _part(records["doc"], buckets))
    # Two phrases of a trigger stay with it, so that other tasks learn that it has several.
    compared = np.flatnonzero(records["state"] == _COMPARE)
    if len(compared):
        compared = compared[np.lexsort((records["phrase"][compared], records["trigger"][compared]))]
        change = np.flatnonzero(np.diff(records["trigger"][compared].astype(np.int64), prepend=-1))
        copies = records[compared[np.concatenate([change, np.append(change[1:], len(compared)) - 1])]]
        copies["state"] = _COPY
        records, bucket = np.concatenate([records, copies]), np.concatenate([bucket, copies["trigger"].astype(np.int64) % buckets])
    return _blocks(records, bucket, "bucket")


def _to_bytes(records: np.ndarray) -> bytes:
    """Field by field and byte by byte, with steps for documents and places: shuffles then compress them well."""
    parts = []
    for name in _RECORD.names:
        values = np.diff(records[name], prepend=records[name].dtype.type(0)) if name in _STEPS else records[name]
        parts.append(np.ascontiguousarray(values).view(np.uint8).reshape(len(records), -1).T.tobytes())
    return b"".join(parts)


def _from_bytes(block: bytes) -> np.ndarray:
    records, at = np.zeros(len(block) // _RECORD.itemsize, _RECORD), 0
    for name in _RECORD.names:
        size = _RECORD[name].itemsize
        values = np.frombuffer(block, np.uint8, size * len(records), at).reshape(size, -1).T.copy().view(_RECORD[name])[:, 0]
        records[name] = np.cumsum(values, dtype=values.dtype) if name in _STEPS else values
        at += size * len(records)
    return records


def _unpacked(blocks: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, _RECORD), *map(_from_bytes, blocks)])


def _joined(records: np.ndarray) -> np.ndarray:
    """Sorted by document, state and start, with neighbouring windows of one document and state as one record."""
    records = records[np.lexsort((records["start"], records["state"], records["doc"]))]
    # Equal rows of a table have equal records.
    records = records[np.append(True, records[1:] != records[:-1])[: len(records)]]
    start, n = records["start"].astype(np.int64), records["n"].astype(np.int64)
    same = (records["doc"][1:] == records["doc"][:-1]) & (records["state"][1:] == records["state"][:-1])
    run = np.cumsum(np.append(True, ~(same & (start[1:] == start[:-1] + n[:-1])))[: len(records)])
    # A span holds at most 255 windows, and no record has more than half as many.
    before = np.cumsum(n) - n
    opens = np.flatnonzero(np.diff(run, prepend=0))
    piece = (before - np.repeat(before[opens], np.diff(opens, append=len(records)))) // _JOINED
    opens = np.flatnonzero((np.diff(run, prepend=0) != 0) | (np.diff(piece, prepend=0) != 0))
    found = records[opens]
    if len(opens):
        found["n"] = np.add.reduceat(n, opens)
    return found


def _resolve(packed: DataFrame, units: Units, parts: int, final: bool) -> DataFrame:
    """Settle the records of each bucket: for each document, its repeats and the phrases still to compare."""

    def resolve(table: pa.Table) -> pa.Table:
        records = _unpacked(table.column("records").to_pylist())
        known = (records["state"] == _REPEAT) | (records["state"] == _COMPARE)
        rest = records[~known]
        # Copies count as phrases of their trigger, but their own records are elsewhere.
        _settle(rest, units.same_document, None if final else 1)
        found = np.concatenate([records[known], rest[(rest["state"] == _REPEAT) | (rest["state"] == _COMPARE)]])
        found["trigger"] = found["phrase"] = 0
        return pa.Table.from_batches([_blocks(found, _part(found["doc"], parts), "part")])

    def gather(table: pa.Table) -> pa.Table:
        records = _joined(_unpacked(table.column("records").to_pylist()))
        docs = np.flatnonzero(np.append(True, records["doc"][1:] != records["doc"][:-1])[: len(records)])
        spans, columns = records["start"].astype(np.int64) << 8 | records["n"], []
        for state in (_REPEAT, _COMPARE):
            chosen = records["state"] == state
            ends = np.append(0, np.cumsum(chosen))[np.append(docs, len(records))]
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(spans[chosen])))
        return pa.table([pa.array(records["doc"][docs]), *columns], ["doc", "spans", "compare"])

    blocks = packed.groupBy("bucket").applyInArrow(resolve, "part int, records binary")
    return blocks.groupBy("part").applyInArrow(gather, "doc long, spans array<long>, compare array<long>")


def repeated_windows(docs: DataFrame, units: Units) -> DataFrame:
    """Windows that also start earlier in the corpus: doc, spans; a span is start * 256 + number of windows.

    docs has doc (long, never null) and text. Each document has at most one row in the result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, parts = 1 + size // _BUCKET_BYTES, 1 + size // _PART_BYTES

    def pack(trigger: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    # Small pieces stay in the processor's cache.
                    pieces = slices(part, max_bytes=_PIECE_BYTES)
                    found = [_phrases(p.column("text"), p.column("doc").to_numpy(), units, trigger, *p.columns[2:]) for p in pieces]
                    yield _packed(np.concatenate(found), buckets, units.same_document, trigger == units.window)

        return packed

    texts, spans = docs.select("doc", "text"), None
    rows = texts
    for trigger in (units.trigger, units.window - units.window // 8, units.window):
        packed = rows.mapInArrow(pack(trigger), "bucket int, records binary")
        found = save(_resolve(packed, units, parts, trigger == units.window))
        repeats = found.where(F.size("spans") > 0).select("doc", "spans")
        spans = spans.unionByName(repeats) if spans else repeats
        rows = texts.join(found.where(F.size("compare") > 0).select("doc", "compare"), "doc")
    return save(spans.groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def covered(spans: pa.ListArray, borders: np.ndarray, window: int) -> np.ndarray:
    """Which units lie in a repeated window, for all texts end to end."""
    marks = np.zeros(borders[-1] + 1, np.int64)
    values = spans.flatten().to_numpy()
    if len(values):
        counts = np.diff(spans.offsets.to_numpy())
        at = np.repeat(borders[:-1], counts)
        limit = np.repeat(borders[1:], counts)
        np.add.at(marks, np.minimum(at + (values >> 8), limit), 1)
        np.add.at(marks, np.minimum(at + (values >> 8) + (values & 255) + window - 1, limit), -1)
    return np.cumsum(marks[:-1]) > 0


def with_repeats(docs: DataFrame, units: Units) -> DataFrame:
    """Every row's doc_id and text, with the spans of its repeated windows (an empty list if it has none).

    Rows with equal id and text are one document. Rows without an id come last. Where ids are missing or repeated,
    documents are numbered in the order of their ids, so that each text has its own spans.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    keyed = docs.select("doc_id", "text", F.col("doc_id").alias("doc"))
    if rows != ids:
        keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
        ordered = keyed.select("doc_id", "key").distinct().orderBy(F.col("doc_id").asc_nulls_last(), "key")
        numbers = save(ordered.select("key", F.monotonically_increasing_id().alias("doc")))
        keyed = keyed.join(numbers, "key").drop("key")
    none = F.array().cast("array<long>")
    return keyed.join(repeated_windows(keyed, units), "doc", "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
