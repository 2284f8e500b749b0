"""Near-duplicate texts by MinHash, with sequential Bayesian verification of the candidates.

Texts with equal shingle sets are one class from the start. Classes that agree in a band of their signatures are
candidates; signature values are then compared batch by batch, and a pair is dropped as soon as the chance that it is
similar enough falls below the chosen miss probability. The shingle sets decide about the survivors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.checkpoints import save
from marquee.llm.components import connected_components
from marquee.llm.words import find_words, hash_spans, inside, mix, shingles, slices, text_bytes

#: Values in a signature.
VALUES = 120
#: Chance that a pair that is just similar enough shares no band.
BAND_MISS_PROBABILITY = 1e-4
#: Chance of dropping a pair that is similar enough, at each batch of signature values.
MISS_PROBABILITY = 1e-5
#: In buckets up to this size all members are compared; in larger ones, members meet a few centres first.
SMALL_BUCKET = 16
_CENTRES = 4
_BATCH = 24
#: Shingles on either side of one comparison of two blocks, and texts whose sets are looked at together.
_BLOCK_SHINGLES = 2_000_000
_TOGETHER = 64
#: Signature values are kept to their low byte: equal values stay equal, and few others become so.
_VALUE = np.uint8
_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the n + 1 borders between texts.

    A-Z count as a-z. A text with fewer words than a shingle has one shingle: all its words. Without words it has none.
    """
    data, offsets = text_bytes(texts, lower=True)
    starts, ends, first = find_words(data, offsets)
    hashes = hash_spans(data, starts, ends)
    counts = np.diff(first)
    runs = shingles(hashes, size)
    keep = np.flatnonzero(inside(first, size, len(hashes)))
    owner = np.searchsorted(first, keep, "right") - 1
    values = [runs[keep]]
    owners = [owner]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            values.append(shingles(hashes, n)[first[short]] + np.uint64(n))
            owners.append(short)
    bits = np.uint64(max(1, int(len(texts)).bit_length()))
    # The text's number leads, so that one sort of plain numbers orders all sets.
    keys = np.unique(np.concatenate(owners).astype(np.uint64) << (np.uint64(64) - bits) | np.concatenate(values) >> bits)
    borders = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << (np.uint64(64) - bits))
    # A fixed width, whatever the number of texts in this batch.
    return (keys << bits) >> np.uint64(16) << np.uint64(2), borders


def _sign(size: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, borders = shingle_sets(part.column("text"), size)
                full = np.flatnonzero(np.diff(borders))
                signature = np.zeros((part.num_rows, VALUES), _VALUE)
                key = np.zeros((2, part.num_rows), np.uint64)
                if len(full):
                    at, mixed = borders[full], mix(values)
                    for k, factor in enumerate(_FACTORS):
                        signature[full, k] = (np.minimum.reduceat((mixed * factor) >> np.uint64(32), at) & np.uint64(255)).astype(_VALUE)
                    key[0, full], key[1, full] = np.add.reduceat(mixed, at), np.add.reduceat(mix(mixed), at)  # equal sets only
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(np.diff(borders)), *(pa.array(x.view(np.int64)) for x in key), pa.array([x.tobytes() for x in signature], pa.binary())],
                    ["doc_id", "n_shingles", "key_a", "key_b", "signature"],
                )

    return sign


def band_rows(similarity: float) -> int:
    """The most values a band may have, so that few enough pairs of this similarity share none."""
    fitting = (n for n in range(VALUES, 1, -1) if VALUES % n == 0 and (1 - similarity**n) ** (VALUES // n) <= BAND_MISS_PROBABILITY)
    return next(fitting, 1)


def _bands(rows: int):
    count = VALUES // rows

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), _VALUE).reshape(-1, count, rows).astype(np.uint64)
            bands = np.zeros(values.shape[:2], np.uint64) + np.arange(count, dtype=np.uint64)
            for k in range(rows):
                bands = mix(bands ^ values[:, :, k])
            node = np.repeat(batch.column("node").to_numpy(), count)
            yield pa.record_batch([pa.array(node), pa.array(bands.ravel().view(np.int64))], ["node", "band"])

    return cut


def least_matches(similarity: float, miss: float = MISS_PROBABILITY) -> dict[int, int]:
    """For each number of compared values, the fewest matches that leave a pair a real chance of being similar.

    With an even prior, the similarity after m matches in n values follows a beta distribution.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    bounds = {}
    for n in range(_BATCH, VALUES + 1, _BATCH):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= similarity].sum() >= miss * density.sum():
                bounds[n] = m
                break
    return bounds


def _still_alive(left: np.ndarray, right: np.ndarray, bounds: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose two signatures stay within the bounds at every batch of values, and how many values they share."""
    live, matches = np.arange(len(right)), np.zeros(len(right), np.int64)
    for n, least in bounds.items():
        matches[live] += (left[live, n - _BATCH : n] == right[live, n - _BATCH : n]).sum(axis=1)
        live = live[matches[live] >= least]
    return live, matches[live]


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), _VALUE).reshape(-1, VALUES)


def _still_possible(similarity: float):
    bounds = least_matches(similarity)

    def prune(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            live, matches = _still_alive(_signatures(batch.column("sign_a")), _signatures(batch.column("sign_b")), bounds)
            yield pa.record_batch([batch.column("a").take(pa.array(live)), batch.column("b").take(pa.array(live)), pa.array(matches)], ["a", "b", "matches"])

    return prune


def _survivors(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The candidate pairs whose signatures leave them a chance, with the number of matching values."""

    def side(c: str) -> DataFrame:
        return classes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("signature").alias(f"sign_{c}"))

    found = pairs.join(side("a"), "a").join(side("b"), "b")
    # Sets whose sizes differ too much cannot be similar enough.
    found = found.where(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-6)
    return found.select("a", "b", "sign_a", "sign_b").mapInArrow(_still_possible(similarity), "a long, b long, matches long")


def _sets(size: int):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, borders = shingle_sets(part.column("text"), size)
                full = np.flatnonzero(np.diff(borders))
                key = np.zeros(part.num_rows, np.uint64)
                if len(full):
                    key[full] = np.add.reduceat(mix(values), borders[full])
                lists = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.record_batch([part.column("node"), pa.array(key.view(np.int64)), lists], ["node", "key_a", "shingles"])

    return sets


def _shingle_sets(nodes: DataFrame, docs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """Whole shingle sets of the given classes: node, shingles."""
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(nodes.select("node").distinct(), "node")
    sets = texts.mapInArrow(_sets(size), "node long, key_a long, shingles array<long>")
    # An id may come with several texts; only the one that stands for the class counts.
    return sets.join(classes.select("node", "key_a"), ["node", "key_a"], "left_semi").dropDuplicates(["node", "key_a"]).drop("key_a")


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    sets = _shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs, classes, size)

    def side(c: str) -> DataFrame:
        return sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}"))

    found = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").withColumn("both", F.size(F.array_intersect("set_a", "set_b")))
    return found.where(100 * F.col("both") >= percent * (F.size("set_a") + F.size("set_b") - F.col("both"))).select("a", "b")


def _candidates(bands: DataFrame) -> DataFrame:
    """Pairs of classes that share a band: all pairs in small buckets, each member with a few centres in large ones."""
    centres = F.array(*[F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(_CENTRES)])
    buckets = bands.groupBy("band").agg(F.count("*").alias("n"), centres.alias("centres")).where("n > 1")
    members = bands.join(buckets, "band")
    small = members.where(F.col("n") <= SMALL_BUCKET).select("band", "node")
    near = small.join(small.select("band", F.col("node").alias("b")), "band").select(F.col("node").alias("a"), "b")
    far = members.where(F.col("n") > SMALL_BUCKET).select(F.col("node").alias("a"), F.explode("centres").alias("b"))
    return _ordered(near.unionByName(far))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()


def _labelled(frame: DataFrame, column: str, components: DataFrame, label: str) -> DataFrame:
    found = frame.join(components.select(F.col("node").alias(column), F.col("component").alias(label)), column, "left")
    return found.withColumn(label, F.coalesce(label, column))


def _links_between_labels(percent: int):
    """Links of the outside members of a group with members under other labels, by signatures and then whole sets.

    Labels that a link has joined are one from then on, so there are never more links than labels.
    """
    bounds = least_matches(percent / 100)

    def find(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, labels, asks = (table.column(c).to_numpy() for c in ("node", "label", "asks"))
        signatures, lists = _signatures(table.column("signature")), table.column("shingles").chunk(0)
        values, borders = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        sizes, labels, held = np.diff(borders), np.unique(labels, return_inverse=True)[1], np.flatnonzero(~asks)
        links = []
        for row in np.flatnonzero(asks):
            n = sizes[row]
            others = held[(labels[held] != labels[row]) & (100 * np.minimum(sizes[held], n) >= percent * np.maximum(sizes[held], n))]
            live, matches = _still_alive(np.broadcast_to(signatures[row], (len(others), VALUES)), signatures[others], bounds)
            others, own = others[live[np.argsort(-matches, kind="stable")]], np.sort(values[borders[row] : borders[row + 1]])
            while len(others):
                some, others = others[:_TOGETHER], others[_TOGETHER:]
                theirs = np.concatenate([values[borders[k] : borders[k + 1]] for k in some])
                at = np.minimum(np.searchsorted(own, theirs), n - 1)
                both = np.add.reduceat((own[at] == theirs).astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
                for other in some[100 * both >= percent * (n + sizes[some] - both)]:
                    if labels[other] != labels[row]:
                        links.append((nodes[row], nodes[other]))
                        labels[labels == labels[other]] = labels[row]
                others = others[labels[others] != labels[row]]
        a, b = zip(*links) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return find


def _remaining_links(bands: DataFrame, components: DataFrame, docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links in large buckets between texts that no link has joined yet.

    Buckets with one central text form a group. In a group, most members share a label by now; only those outside it are
    compared with all others. Both sides come in blocks of limited size, and each pair of blocks is one task's work.
    """
    labelled = _labelled(bands, "node", components, "label").join(classes.select("node", "copies"), "node")
    sizes = labelled.groupBy("band", "label").agg(F.count("*").alias("n"), F.max(F.struct("copies", "node")).alias("top"))
    buckets = sizes.groupBy("band").agg(F.sum("n").alias("members"), F.count("*").alias("labels"), F.max(F.struct("n", "label")).alias("main"), F.max("top").alias("top"))
    buckets = buckets.where((F.col("members") > SMALL_BUCKET) & (F.col("labels") > 1))
    members = labelled.join(buckets.select("band", "main", F.col("top.node").alias("centre")), "band")
    members = members.groupBy("centre", "node", "label").agg(F.max(F.col("label") != F.col("main.label")).alias("outside"))
    members = save(members.join(classes.select("node", "n_shingles"), "node"))
    blocks = members.groupBy("centre").agg(*((1 + F.floor(F.sum(n) / _BLOCK_SHINGLES)).alias(c) for c, n in (("held", F.col("n_shingles")), ("asked", F.when(F.col("outside"), F.col("n_shingles")).otherwise(0)))))
    place = F.xxhash64("node")
    members = members.join(blocks, "centre")

    def dealt(asks: bool) -> DataFrame:
        own, other = ("asked", "held") if asks else ("held", "asked")
        rows = members.where("outside") if asks else members
        rows = rows.withColumn(own, F.pmod(place, F.col(own))).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return rows.select("centre", "held", "asked", "node", "label", F.lit(asks).alias("asks"))

    texts = _shingle_sets(members, docs, classes, size).join(classes.select("node", "signature"), "node")
    rows = dealt(True).unionByName(dealt(False)).join(save(texts), "node")
    return rows.groupBy("centre", "held", "asked").applyInArrow(_links_between_labels(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Groups of similar texts: doc_id, n_shingles, component_id, kept.

    Two texts are linked if their sets of word shingles share at least percent of their union. component_id is the
    smallest doc_id that links reach, and kept marks the row that has it. Null and blank texts have no shingles and
    are linked with nothing. Rows that repeat one doc_id form one document. Other columns are not looked at.
    """
    similarity = percent / 100
    schema = "doc_id long, n_shingles long, key_a long, key_b long, signature binary"
    signed = save(docs.select("doc_id", "text").mapInArrow(_sign(shingle_words), schema))
    filled = signed.where("n_shingles > 0")
    classes = save(filled.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.count("*").alias("copies")))
    bands = save(classes.select("node", "signature").mapInArrow(_bands(band_rows(similarity)), "node long, band long"))
    pairs = save(_survivors(_candidates(bands), classes, similarity))

    # Most classes join through their best candidate; only pairs between different components need a further look.
    best = _ordered(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "matches")).groupBy("a").agg(F.max_by("b", "matches").alias("b")))
    links = save(_verified(best, docs, classes, shingle_words, percent))
    joined = connected_components(links)
    open_pairs = _labelled(_labelled(pairs, "a", joined, "label_a"), "b", joined, "label_b").where("label_a != label_b")
    open_pairs = save(open_pairs.select("a", "b").join(best, ["a", "b"], "left_anti"))
    links = save(links.unionByName(_verified(open_pairs, docs, classes, shingle_words, percent)))
    joined = connected_components(links)
    rest = save(_remaining_links(bands, joined, docs, classes, shingle_words, percent))
    if not rest.isEmpty():
        joined = connected_components(links.unionByName(rest))

    found = _labelled(classes.select("key_a", "key_b", "node"), "node", joined, "component_id")
    rows = signed.drop("signature").join(found.drop("node"), ["key_a", "key_b"], "left")
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
