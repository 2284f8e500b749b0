"""Scalar rules of the catalogue: ids, ratings, placeholder titles, text limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schemas import TEXT_LIMIT

# The whole text is a plain decimal number: optional minus, digits, optional dot and digits.
PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"

PLACEHOLDER_PREFIX = "Title for movie "

# Cells that the metadata reader treats as missing values (compared exactly).
MISSING_WORDS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def movie_id_from_text(text: Column) -> Column:
    """The id of a plain decimal number truncated toward zero, else null.

    Each value is judged alone.  The integer part is taken from the text itself,
    so truncation is exact, and an id outside 32 bits is null.
    """
    whole = F.regexp_extract(text, r"^(-?[0-9]+)", 1)
    return F.when(text.rlike(PLAIN_NUMBER), whole.try_cast("int"))


def placeholder_title(movie_id: Column) -> Column:
    return F.concat(F.lit(PLACEHOLDER_PREFIX), movie_id.cast("string"))


def stored_rating(rating: Column) -> Column:
    """A rating rounded half away from zero to one decimal, as decimal(2,1).

    Null when the input is null or the rounded value does not fit.
    """
    return rating.try_cast("decimal(2,1)")


def rating_overflows(rating: Column) -> Column:
    """True for a rating whose rounded value has absolute value 10 or more."""
    return rating.isNotNull() & stored_rating(rating).isNull()


def outside_int(value: Column) -> Column:
    """True for a non-null integer value that does not fit 32 bits."""
    return value.isNotNull() & value.try_cast("int").isNull()


def too_long(text: Column) -> Column:
    """True for text over the declared limit, counted in code points."""
    return F.char_length(text) > TEXT_LIMIT


def is_real_title(title: Column) -> Column:
    return title.isNotNull() & ~title.isin(MISSING_WORDS)
