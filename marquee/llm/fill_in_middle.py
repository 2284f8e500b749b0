"""Fill-in-the-middle texts: a model learns to write a middle part from what stands before and after it.

A text is cut into units (a word with the white space before it), and two cuts drawn from the row's id split the units
into prefix, middle and suffix. Whole Arrow batches are cut, sorted into parts and joined again with pyarrow.compute.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A byte that UTF-8 never uses, so it can mark the end of a unit in any text.
_END = b"\xff"
_UNIT = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)"


def _cut(draw: pa.Array, n: pa.Array) -> pa.Array:
    """One of the n + 1 places between, before and after n units."""
    places = pc.add(n, 1)
    return pc.subtract(draw, pc.multiply(pc.divide(draw, places), places))


def _transform(percent: int, suffix_first: int):
    def parts(texts: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
        """The number of units of each text, and its three parts."""
        ended = pc.replace_substring_regex(texts.cast(pa.binary()), _UNIT, rb"\1" + _END)
        units = pc.split_pattern(ended, _END)  # what follows the last mark is one more, empty unit
        n = pc.subtract(pc.list_value_length(units).cast(pa.int64()), 1)
        cuts = _cut(first, n), _cut(second, n)
        left, right = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
        flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
        begins = units.offsets
        ordinal = pc.subtract(pa.array(np.arange(len(flat), dtype=np.int32)), begins.take(parent))
        before, after = pc.less(ordinal, left.take(parent)), pc.greater_equal(ordinal, right.take(parent))
        found = []
        for role in (before, pc.invert(pc.or_(before, after)), after):
            counts = pc.cumulative_sum(role.cast(pa.int32()))
            borders = pa.concat_arrays([pa.array([0], pa.int32()), counts]).take(begins)
            lists = pa.ListArray.from_arrays(borders, flat.filter(role))
            found.append(pc.binary_join(lists, pa.scalar(b"", pa.binary())).cast(pa.string()))
        return n, found

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = pc.fill_null(part.column("text").cast(pa.string()), "")
                n, (prefix, middle, suffix) = parts(texts, part.column("h1"), part.column("h2"))
                marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE)))
                plain = pc.or_(pc.or_(pc.equal(n, 0), marked), pc.greater_equal(part.column("h3"), percent))
                spm = pc.less(part.column("h4"), suffix_first)
                form = pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm"))
                ordered = pc.if_else(
                    spm,
                    pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
                    pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
                )
                lengths = [pc.if_else(plain, None, pc.utf8_length(x).cast(pa.int64())) for x in (prefix, middle)]
                text = pc.if_else(plain, texts, ordered)
                yield pa.record_batch([part.column("doc_id"), n, form.cast(pa.string()), *lengths, text.cast(pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return transform


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Texts rearranged for infilling: doc_id, n, form, prefix_chars, middle_chars, text.

    percent of the texts are cut into prefix, middle and suffix; suffix_first percent of these get the form spm (suffix,
    prefix, middle), the others psm. All else is plain, that is unchanged, as are empty texts and those that hold a
    mark. n counts the units of the text; the two lengths count code points and are null for plain texts.

    Every draw depends on seed and doc_id alone, so a task that runs again gives the same texts, and rows that repeat an
    id are cut by the same draws. A null text is empty, a null id draws as an empty one, and other columns are not
    looked at. An empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    drawn = docs.select("doc_id", "text", draws[0].alias("h1"), draws[1].alias("h2"), (draws[2] % 100).alias("h3"), (draws[3] % 100).alias("h4"))
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"
    return drawn.mapInArrow(_transform(percent, suffix_first), schema)


def original_text(text: Column, form: Column) -> Column:
    """The text that fill_in_middle was given, from what it returned."""
    parts = F.split(text, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    first, second, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return F.when(form == "spm", F.concat(second, middle, first)).when(form == "psm", F.concat(first, middle, second)).otherwise(text)
