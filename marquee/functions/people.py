"""Invented user names and the e-mail addresses built from them.

A name is plain arithmetic on the user id (a seeded 64-bit hash picks syllables),
so every task, retry, partitioning and cluster gives the same name for an id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invented syllables; names are built from them and never drawn from real data.
SYLLABLES = [
    "ar", "bel", "cor", "dan", "el", "fen", "gal", "hal", "is", "jor", "kel", "lor",
    "mar", "nor", "ol", "pel", "quin", "ros", "sel", "tor", "ul", "ven", "wil", "yar",
    "zan", "bri", "cal", "dor", "fal", "ker", "lin", "mor",
]
_N = len(SYLLABLES)


def _syllable(hashed: Column, step: int) -> Column:
    index = F.pmod(F.shiftright(hashed, 5 * step), F.lit(_N)) + 1
    return F.element_at(F.array([F.lit(s) for s in SYLLABLES]), index.cast("int"))


def invented_name(user_id: Column) -> Column:
    """A two-word name such as 'Belmar Torquin', stable for an id."""
    hashed = F.xxhash64(user_id.cast("long"))
    first = F.initcap(F.concat(_syllable(hashed, 0), _syllable(hashed, 1)))
    last = F.initcap(F.concat(_syllable(hashed, 2), _syllable(hashed, 3), _syllable(hashed, 4)))
    return F.concat_ws(" ", first, last)


def email_for(name: Column, user_id: Column) -> Column:
    """Lower-cased name, spaces turned to dots, then the id and '@example.com'."""
    return F.concat(F.replace(F.lower(name), F.lit(" "), F.lit(".")), user_id.cast("string"),
                    F.lit("@example.com"))
