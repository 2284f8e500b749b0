"""Near-duplicate vectors by cross-polytope hashing, with multiprobe buckets and exact checks.

A vector is rotated by sign flips and fast Hadamard transforms, and its hash is the axis that it then lies closest to.
Several hashes make a bucket, and each vector also goes into the buckets that it only just missed. Members of a bucket
first meet one centre; only where a bucket still holds unlinked vectors are all its members compared, in blocks. The
links found this way tell the connected groups, and within these each vector's links are counted in blocks too, so no
table of all pairs is ever written.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.checkpoints import save
from marquee.llm.components import connected_components

#: Independent hash tables. At cosine 0.95 and 64 dimensions, about one pair in 100,000 shares no bucket in any of them.
TABLES = 5
#: Hashes that make a bucket, and buckets per vector and table.
HASHES = 3
PROBES = 8
#: Axes per hash that are near enough to be probed.
_NEAR_AXES = 3
#: Vectors compared with each other by one task.
BLOCK = 4096
_SLICE = 512


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Flip signs and apply the fast Hadamard transform, once for each row of signs. Lengths grow all alike."""
    for flips in signs:
        x, step = x * flips, 1
        while step < x.shape[1]:
            halves = x.reshape(len(x), -1, 2, step)
            x = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2).reshape(x.shape)
            step *= 2
    return x


def _units(width: int):
    """Vectors of length one, as bytes."""

    def units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            values = np.zeros((batch.num_rows, width))
            values[np.arange(width) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            # The largest component comes to one first, so that no square overflows or vanishes.
            values /= np.abs(values).max(axis=1, keepdims=True, initial=0)
            values /= np.sqrt((values**2).sum(axis=1, keepdims=True))
            rows = pa.array([x.tobytes() for x in values], pa.binary())
            yield pa.record_batch([*(batch.column(c) for c in ("key_a", "key_b", "copies", "first_id")), rows], ["key_a", "key_b", "copies", "first_id", "unit"])

    return units


def _unpacked(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows)).reshape(len(rows), -1)


def _buckets(width: int):
    """The buckets of each vector in all tables: node, bucket."""
    size = 1 << max(1, (width - 1).bit_length())
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (TABLES, HASHES, 3, size))
    choices = np.array(list(itertools.product(range(min(_NEAR_AXES, size)), repeat=HASHES)))
    probes = min(PROBES, len(choices))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = np.zeros((batch.num_rows, size))
            units[:, :width] = _unpacked(batch.column("unit"))
            node = pa.array(np.repeat(batch.column("node").to_numpy(), probes))
            for table in range(TABLES):
                lost, code = np.zeros((len(units), len(choices))), np.full((len(units), len(choices)), table, np.int64)
                for k in range(HASHES):
                    turned = rotate(units, signs[table, k])
                    axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :_NEAR_AXES]
                    heights = np.take_along_axis(turned, axes, 1)
                    missed = (np.abs(heights[:, :1]) - np.abs(heights)) ** 2
                    lost += missed[:, choices[:, k]]
                    code = code * (2 * size) + (2 * axes + (heights > 0))[:, choices[:, k]]
                best = np.argsort(lost, axis=1, kind="stable")[:, :probes]
                yield pa.record_batch([node, pa.array(np.take_along_axis(code, best, 1).ravel())], ["node", "bucket"])

    return hashed


def _linked(cosine: float):
    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = (_unpacked(batch.column("unit_a")) * _unpacked(batch.column("unit_b"))).sum(1) >= cosine
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return linked


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Deal the members of each group so that any two meet once: columns block, left and right are added.

    A group up to one block stays together. A larger one is cut into blocks, and each pair of blocks is one task's work.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("members"))
    blocks = F.floor(F.col("members") / BLOCK) + 1
    dealt = members.join(sizes, group).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.drop("members", "blocks").withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("other")


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The members of the left and the right block; the same ones if there is just one block."""
    block, left, right = (table.column(c).to_numpy() for c in ("block", "left", "right"))
    return np.flatnonzero(block == left), np.flatnonzero(block == right)


def _missing_links(cosine: float):
    """Links between members of a bucket that have different labels: one for each member and label at most."""

    def find(table: pa.Table) -> pa.Table:
        left, right = _sides(table)
        units, node, label = _unpacked(table.column("unit")), table.column("node").to_numpy(), table.column("label").to_numpy()
        found = [np.zeros((2, 0), np.int64)]
        for at in range(0, len(left), _SLICE):
            rows = left[at : at + _SLICE]
            a, b = np.nonzero((units[rows] @ units[right].T >= cosine) & (label[rows][:, None] != label[right]))
            a, b = rows[a], right[b]
            _, first = np.unique(np.stack([a, label[b]]), axis=1, return_index=True)
            found.append(np.stack([node[a[first]], node[b[first]]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table([pa.array(a), pa.array(b)], ["a", "b"])

    return find


def _count_links(cosine: float):
    """How many vectors each member of a connected group is similar to, within a pair of blocks."""

    def count(table: pa.Table) -> pa.Table:
        left, right = _sides(table)
        units, copies = _unpacked(table.column("unit")), table.column("copies").to_numpy()
        links, same = np.zeros(len(units), np.int64), table.column("left")[0] == table.column("right")[0]
        for at in range(0, len(left), _SLICE):
            rows = left[at : at + _SLICE]
            near = (units[rows] @ units[right].T >= cosine) & (rows[:, None] != right)
            links[rows] += near @ copies[right]
            if not same:
                links[right] += copies[rows] @ near
        return pa.table([table.column("node"), pa.array(links)], ["node", "links"])

    return count


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Groups of similar vectors: vec_id, n_links, component_id, kept.

    vectors has vec_id and embedding; other columns are not looked at. Two vectors are linked if their cosine is at least
    the given one (0.9 or more, as the hashing is set up for near copies). n_links counts the vectors that a vector is
    linked with, component_id is the smallest vec_id that links reach, and kept marks the row that has it.

    Vectors that are null, empty or zero or have a null or non-finite component are linked with nothing. A shorter vector
    counts as filled up with zeros. Rows that repeat an id count as vectors of their own. An empty table gives an empty
    result. The comparisons within a group grow with the square of its different vectors, the rows written do not until
    the group fills more than one block.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    key_a, key_b = F.when(usable, F.xxhash64("embedding")), F.when(usable, F.xxhash64(F.lit(1), "embedding"))
    rows = vectors.select("vec_id", key_a.alias("key_a"), key_b.alias("key_b"), "embedding")
    width = rows.where("key_a is not null").agg(F.max(F.size("embedding"))).first()[0] or 1

    # Equal vectors are one node from here on.
    equal = rows.where("key_a is not null").groupBy("key_a", "key_b").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("embedding").alias("vector"))
    equal = equal.withColumn("vector", F.transform("vector", lambda x: x.cast("double")))
    nodes = equal.mapInArrow(_units(width), "key_a long, key_b long, copies long, first_id long, unit binary")
    nodes = save(nodes.withColumn("node", F.monotonically_increasing_id()))
    units = nodes.select("node", "unit")

    buckets = units.mapInArrow(_buckets(width), "node long, bucket long")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min_by("node", F.xxhash64("node")).alias("centre")).where("n > 1")
    members = save(buckets.join(shared, "bucket"))
    pairs = members.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).where("a != b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(units.select(F.col("node").alias(side), F.col("unit").alias(f"unit_{side}")), side)
    links = save(pairs.mapInArrow(_linked(cosine), "a long, b long"))

    # With two members, the centre has met them all. So it has where all members are in one group by now.
    labelled = members.where("n > 2").join(connected_components(links), "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("label"))
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("bucket")
    unmet = _in_blocks(labelled.join(mixed, "bucket"), "bucket").join(units, "node")
    more = unmet.groupBy("bucket", "left", "right").applyInArrow(_missing_links(cosine), "a long, b long")
    groups = save(connected_components(links.unionByName(save(more.distinct()))))

    members = _in_blocks(groups, "component").join(nodes.select("node", "copies", "unit"), "node")
    counts = members.groupBy("component", "left", "right").applyInArrow(_count_links(cosine), "node long, links long")
    counts = counts.groupBy("node").agg(F.sum("links").alias("links"))
    smallest = groups.join(nodes, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = nodes.drop("unit").join(groups.join(smallest, "component"), "node", "left").join(counts, "node", "left")
    links, component = F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.coalesce("component_id", "first_id")
    found = found.select("key_a", "key_b", links.alias("n_links"), component.alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("embedding").join(found, ["key_a", "key_b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
