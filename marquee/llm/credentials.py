"""Secrets in text: plain patterns, and weak candidates that count only next to the parts that complete them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.checkpoints import save

#: Characters that may lie between the parts of one credential.
SCOPE = 200

#: Patterns of the certain finds. In "assign", group 1 is the value; shorter values are dropped.
_ASSIGN = r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
_ACCESS = r"AKIA[A-Z0-9]{16,}"
_HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: Patterns of the weak candidates: a long mixed string, and an address with a host.
_KEY = r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}"
_ENDPOINT = r"(?:https?|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9.-]+(?::[0-9]+)?"
_LEAST_VALUE = 6
_KINDS = ("assign", "access", "hex", "key", "endpoint")
_SPANS = "array<struct<start: int, end: int>>"
#: Finds that are added up at a time.
_GROUP = 128


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """What use makes of a value that is worked out once."""
    return F.get(F.transform(F.array(value), use), 0)


def _walk(items: Column, output: str, group: Callable[[Column, Column], tuple[Column, Callable[[Column, Column, Column], Column]]]) -> Column:
    """Walk over items from left to right, where each step knows the position that the one before it reached.

    For a run of items and the position before it, group gives a value that the run shares, and the step: it maps that
    value, a state (at, out) and an item to the next state. An array is copied whenever it grows, so each run gathers
    its own outputs.
    """
    empty = F.array().cast(output)

    def add(state: Column, first: Column, items: Column) -> Column:
        def steps(some: Column) -> Column:
            shared, step = group(state["at"], some)
            begin = F.struct(state["at"].alias("at"), empty.alias("out"))
            done = lambda s: F.struct(s["at"].alias("at"), F.concat(state["out"], F.array(s["out"])).alias("out"))
            return _with(shared, lambda value: F.aggregate(some, begin, lambda s, item: step(value, s, item), done))

        return _with(F.slice(items, first, F.lit(_GROUP)), steps)

    def walk(items: Column) -> Column:
        firsts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(_GROUP))).otherwise(F.array().cast("array<int>"))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{output}>").alias("out"))
        return F.aggregate(firsts, begin, lambda state, first: add(state, first, items), lambda s: F.struct(s["at"].alias("at"), F.flatten(s["out"]).alias("out")))

    return _with(items, walk)


def _spans(text: Column, pattern: str, least_value: int = 0) -> Column:
    """Start and end of each match, in code points, from left to right.

    \\G ties each match to the end of the one before, so that the lengths of gaps and matches add up to positions.
    """
    tied = F.lit(rf"\G(?s:(.*?))({pattern})")
    gaps, matches = (F.regexp_extract_all(text, tied, F.lit(k)) for k in (1, 2))
    values = F.regexp_extract_all(text, tied, F.lit(3)) if least_value else matches
    parts = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value"))

    def add(_: Column, state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        kept = F.when(F.length(part["value"]) >= least_value, F.concat(state["out"], span)).otherwise(state["out"])
        return F.struct(end.alias("at"), kept.alias("out"))

    found = _walk(parts, _SPANS, lambda at, some: (at, add))["out"]
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(_SPANS))


def _linked(found: DataFrame) -> DataFrame:
    """Weak candidates with a complementary part within the scope: doc_id, text_key, linked.

    A long string needs an access identifier or an address nearby; an address needs an access identifier or a long
    string. The parts of a text are joined by blocks of SCOPE characters, each with its own and the next block, so a
    text with many parts never compares all of them.
    """

    def tagged(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    parts = F.concat(*map(tagged, ("access", "key", "endpoint")))
    several = (F.size("key") + F.size("endpoint") > 0) & (F.size("access") + F.size("key") > 0) & (F.size(parts) > 1)
    each = found.where(several).select("doc_id", "text_key", F.explode(parts).alias("part")).distinct()
    # A part reaches over every block that its scope touches.
    first, last = ((F.col("part.start") - SCOPE / 2) / SCOPE, (F.col("part.end") + SCOPE / 2) / SCOPE)
    blocks = each.withColumn("block", F.explode(F.sequence(F.floor(first), F.floor(last))))
    weak, other = blocks.where("part.kind != 'access'"), blocks.withColumnRenamed("part", "other")
    near = (F.col("part.kind") != F.col("other.kind")) & (F.col("part.start") - F.col("other.end") <= SCOPE) & (F.col("other.start") - F.col("part.end") <= SCOPE)
    joined = weak.join(other, ["doc_id", "text_key", "block"]).where(near)
    return joined.groupBy("doc_id", "text_key").agg(F.collect_set("part").alias("linked"))


def find_credentials(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text: doc_id, text_key, n_assign, n_access, n_hex, base, spans.

    base lists the certain finds and spans also the linked candidates, each as kind, start and end (exclusive) in code
    points, ordered by start and then by kind. text_key is the text's xxhash64. A null text has no finds. Repeated
    rows give repeated results; other columns are not looked at.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = zip(_KINDS, (_ASSIGN, _ACCESS, _HEX, _KEY, _ENDPOINT), (_LEAST_VALUE, 0, 0, 0, 0))
    found = save(docs.select("doc_id", F.xxhash64(text).alias("text_key"), *[_spans(text, p, n).alias(k) for k, p, n in patterns]))

    def listed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(_KINDS.index(kind)).alias("kind"), s["end"].alias("end")))

    base = F.concat(*map(listed, _KINDS[:3]))
    rank = F.create_map(*[F.lit(x) for k, kind in enumerate(_KINDS) for x in (kind, k)])
    linked = F.transform("linked", lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("kind"), s["end"].alias("end")))
    linked = F.coalesce(linked, F.array().cast("array<struct<start: int, kind: int, end: int>>"))
    names = F.array(*map(F.lit, _KINDS))

    def named(spans: Column) -> Column:
        return F.transform(F.array_sort(spans), lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in _KINDS[:3]]
    joined = found.join(_linked(found).withColumnRenamed("doc_id", "linked_id").withColumnRenamed("text_key", "linked_key"), F.col("doc_id").eqNullSafe(F.col("linked_id")) & (F.col("text_key") == F.col("linked_key")), "left")
    return joined.select("doc_id", "text_key", *counts, named(base).alias("base"), named(F.concat(base, linked)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The rows of docs with each found secret replaced by the mark; addresses stay, as they are no secret themselves.

    Overlapping finds become one mark. Rows without finds, and all other columns, stay as they are.
    """
    # A key of id and text also tells rows without an id apart.
    key = F.xxhash64("doc_id", "text")
    found = find_credentials(docs.select(key.alias("doc_id"), "text")).select("doc_id", "text_key", F.filter("spans", lambda s: s["kind"] != "endpoint").alias("spans"))
    found = found.where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    found = found.select(F.col("doc_id").alias("_found_id"), F.col("text_key").alias("_found_key"), F.col("spans").alias("_found_spans"))
    text = F.col("text")

    def group(at: Column, spans: Column) -> tuple[Column, Callable[..., Column]]:
        # Each group cuts from its own part of the text, as finding a position takes a walk from the start.
        reach = F.array_max(F.transform(spans, lambda s: s["end"]))
        part = F.substring(text, at + 1, F.greatest(reach - at, F.lit(0)))

        def cut(part: Column, state: Column, s: Column) -> Column:
            gap = F.substring(part, state["at"] - at + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
            out = F.when(s["start"] >= state["at"], F.concat(state["out"], F.array(gap, F.lit(mark)))).otherwise(state["out"])
            return F.struct(F.greatest(s["end"], state["at"]).alias("at"), out.alias("out"))

        return part, cut

    cleaned = _with(_walk(F.col("_found_spans"), "array<string>", group), lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    joined = docs.join(found, (key == F.col("_found_id")) & (F.xxhash64(text) == F.col("_found_key")), "left")
    return joined.withColumn("text", F.when(F.col("_found_spans").isNotNull(), cleaned).otherwise(text)).select(*docs.columns)
