"""Compressing vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned with Lloyd's rounds. Every task arranges its own vectors in cover trees, one per part: a node
covers the points within its radius, and its children cover them within half of that. Cumulative sums over the points in
tree order give the total of any node. If no other entry can be nearer to any point of a node, by the triangle
inequality, the whole node is assigned at once; only the others descend, in the end to single points.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.checkpoints import save

#: Vectors in one set of trees. This bounds the memory of a task.
BLOCK = 4096
#: Nodes up to this many points have single points as their children.
_SMALL = 8
#: Components beyond this limit would not fit the sums.
LIMIT = 2.0**20


@dataclass
class Trees:
    """The cover trees of all parts of a block of vectors.

    points has one row per part and vector, part by part, and order lists them so that each node is a range. Nodes come
    level by level, with the roots first; the children of a node follow each other.
    """

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    size: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **vars(self))
        return out.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> Trees:
        return Trees(**np.load(io.BytesIO(data)))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all given ranges, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def build_trees(points: np.ndarray, parts: int) -> Trees:
    """Cover trees of equally many points per part, built for all parts at once, level by level."""
    n = len(points) // parts
    order = np.arange(len(points))
    start, size = np.arange(parts) * n, np.full(parts, n)
    centre = start.copy()
    apart = ((points - np.repeat(points[centre], n, axis=0)) ** 2).sum(1)
    radius = np.sqrt(apart.reshape(parts, n).max(1))
    levels, count = [], parts
    while True:
        wide = np.flatnonzero(radius > 0)
        child, children = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        levels.append((start, size, centre, radius, child, children))
        if not len(wide):
            break
        # Every node takes its first uncovered point as the centre of its next child, until all points are covered.
        at, own = ranges(start[wide], size[wide]), np.repeat(np.arange(len(wide)), size[wide])
        reach = np.where(size[wide] > _SMALL, radius[wide] / 2, 0) ** 2
        new, left, found, made = np.zeros(len(at), np.int64), np.arange(len(at)), [], 0
        while len(left):
            mine = own[left]
            opens = np.flatnonzero(np.diff(mine, prepend=-1))
            heads = order[at[left[opens]]]
            group = np.repeat(np.arange(len(opens)), np.diff(opens, append=len(left)))
            apart = ((points[order[at[left]]] - points[heads][group]) ** 2).sum(1)
            near = apart <= reach[mine]
            new[left[near]] = made + group[near]
            farthest = np.maximum.reduceat(np.where(near, apart, 0), opens)
            found.append((mine[opens], heads, np.sqrt(farthest)))
            left, made = left[~near], made + len(opens)
        parent, heads, farthest = (np.concatenate(x) for x in zip(*found))
        # Number the children by their parents, and bring the points of each child together.
        by_parent = np.argsort(parent, kind="stable")
        rank = np.empty(len(parent), np.int64)
        rank[by_parent] = np.arange(len(parent))
        new = rank[new]
        order[at] = order[at][np.argsort(new, kind="stable")]
        sizes = np.bincount(new, minlength=len(parent))
        offsets = at[np.cumsum(sizes) - sizes]
        children[wide] = np.bincount(parent, minlength=len(wide))
        child[wide] = count + np.cumsum(children[wide]) - children[wide]
        count += len(parent)
        start, size, centre, radius = offsets, sizes, heads[by_parent], farthest[by_parent]
    return Trees(points, order, *(np.concatenate(x) for x in zip(*levels)))


def assign(trees: Trees, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ranges of tree order that are assigned as a whole: start, size, entry. A tie goes to the lower entry."""
    parts, n = len(books), len(trees.points) // len(books)
    front, done = np.arange(parts), []
    while len(front):
        part = trees.centre[front] // n
        best, sure = np.zeros(len(front), np.int64), np.zeros(len(front), bool)
        for p, book in enumerate(books):
            here = np.flatnonzero(part == p)
            if not len(here):
                continue
            centres, radius = trees.points[trees.centre[front[here]]], trees.radius[front[here]]
            apart = (centres**2).sum(1)[:, None] + (book**2).sum(1) - 2 * centres @ book.T
            best[here] = apart.argmin(1)
            nearest = np.sqrt(apart.min(1))
            apart[np.arange(len(here)), best[here]] = np.iinfo(np.int64).max
            second = np.sqrt(apart.min(1))
            # No point lies farther than the radius from the centre. The small term covers rounding.
            sure[here] = (radius == 0) | (second - nearest > 2 * radius + 1e-6 * (1 + second))
        done.append((trees.start[front[sure]], trees.size[front[sure]], best[sure]))
        front = front[~sure]
        front = ranges(trees.child[front], trees.children[front])
    start, size, entry = (np.concatenate(x) for x in zip(*done))
    by_start = np.argsort(start)
    return start[by_start], size[by_start], entry[by_start]


def _arrange(width: int, parts: int, kept: list[str]):
    """One row per block of vectors: its other columns as lists, and its trees."""

    def arrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                lists = part.column("_vector")
                values = np.zeros((part.num_rows, width), np.int64)
                values[np.arange(width) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
                points = values.reshape(part.num_rows, parts, -1).swapaxes(0, 1).reshape(part.num_rows * parts, -1)
                columns = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(c)) for c in kept]
                yield pa.record_batch([*columns, pa.array([build_trees(points, parts).to_bytes()])], [*kept, "_trees"])

    return arrange


def _totals(books: np.ndarray):
    """Sums and counts of the points of each entry, added up over all blocks of a task."""
    parts, entries, width = books.shape

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for data in batch.column("_trees"):
                trees = Trees.from_bytes(data.as_py())
                start, size, entry = assign(trees, books)
                running = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(trees.points[trees.order], axis=0)])
                key = start // (len(trees.points) // parts) * entries + entry
                np.add.at(sums, key, np.column_stack([running[start + size] - running[start], size]))
        slot, position = np.nonzero(sums)
        yield pa.record_batch([pa.array(slot), pa.array(position), pa.array(sums[slot, position])], ["slot", "position", "total"])

    return total


def _encode(books: np.ndarray, kept: list[str]):
    parts = len(books)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                trees = Trees.from_bytes(batch.column("_trees")[row].as_py())
                _, size, entry = assign(trees, books)
                codes = np.empty(len(trees.points), np.int64)
                codes[trees.order] = np.repeat(entry, size)
                codes = codes.reshape(parts, -1)
                points = trees.points.reshape(*codes.shape, -1)
                error = ((points - books[np.arange(parts)[:, None], codes]) ** 2).sum((0, 2))
                digits = [code.tobytes().hex() for code in codes.T.astype(np.uint8)]
                columns = [batch.column(c).slice(row, 1).flatten() for c in kept]
                yield pa.record_batch([*columns, pa.array(digits), pa.array(error)], [*kept, "code", "error"])

    return encode


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks behind them as an array of (part, entry, position within the part).

    vectors has vec_id and embedding. The codes have its other columns, but for any named code or error, and then code
    (two hex digits per part) and error (the squared distance to what the code stands for). Components count as whole
    256ths, rounded down. The codebooks start as the parts of the vectors with the smallest ids; in each round, an entry
    moves to the mean of its points, rounded down, and stays where it is without any. entries is at most 256.

    Vectors that are null or have a null, non-finite or huge component (2**20 and more) are left out, and a shorter
    vector counts as filled up with zeros. Repeated rows count each. A table without vectors gives no codes and
    codebooks without entries.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LIMIT))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    kept = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    clean = vectors.where(F.col("embedding").isNotNull() & finite).select(*kept, whole.alias("_vector"))
    width = clean.agg(F.max(F.size("_vector"))).first()[0] or 0
    width = max(1, -(-width // parts)) * parts

    first = clean.select("_vector").orderBy(F.col("vec_id").asc_nulls_last(), "_vector").limit(entries).collect()
    books = np.zeros((len(first), width), np.int64)
    for row, found in zip(books, first):
        row[: len(found[0])] = found[0]
    books = books.reshape(len(first), parts, width // parts).swapaxes(0, 1).copy()

    fields = [clean.schema[c] for c in kept]
    lists = ", ".join(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in fields)
    blocks = save(clean.mapInArrow(_arrange(width, parts, kept), f"{lists}, _trees binary"))
    for _ in range(rounds if len(first) else 0):
        totals = blocks.select("_trees").mapInArrow(_totals(books), "slot long, position long, total long")
        sums = np.zeros((parts * len(first), width // parts + 1), np.int64)
        for slot, position, total in totals.groupBy("slot", "position").agg(F.sum("total")).collect():
            sums[slot, position] = total
        sums = sums.reshape(parts, len(first), -1)
        used = sums[:, :, -1] > 0
        books[used] = sums[used][:, :-1] // sums[used][:, -1:]
    schema = StructType(fields).add("code", "string").add("error", "long")
    return blocks.mapInArrow(_encode(books, kept), schema), books
