"""Reading Python-literal lists of dicts (the credit cells) as typed arrays.

The cells hold ``repr`` text of lists of dicts: strings in either quote style,
``None``, integers and Python escapes.  The common shape is handled entirely in
the JVM: one pattern checks that the cell is a list of flat dicts, and accepted
cells are rewritten to JSON (``None`` becomes ``null``, ``\\xNN`` becomes
``\\u00NN``) for ``from_json``.  Cells outside that shape (other escapes, nested
values, cut-off text) go to a small Arrow-batched helper that applies Python's
own literal reader.
"""

from __future__ import annotations

import ast
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every repetition is possessive: a cell is read once from left to right, and its length costs no stack.
_WS = r"[ \t\r\n]*+"
# Escapes that mean the same in Python and JSON, plus \xNN.
_ESCAPE = r"""\\(?:[\\'"nrtbf]|x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4})"""
_STRING = "(?:" + "|".join(rf"{q}[^{q}\\\r\n]*+(?:{_ESCAPE}[^{q}\\\r\n]*+)*+{q}" for q in "'\"") + ")"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)"


def _separated(item: str) -> str:
    """No, one or several of an item, with commas between them."""
    return rf"{_WS}(?:{item}(?:{_WS},{_WS}{item})*+)?+{_WS}"


_PAIR = rf"{_STRING}{_WS}:{_WS}(?:{_STRING}|None|{_NUMBER})"
_LIST = rf"\A[ \t]*+\[{_separated(rf'\{{{_separated(_PAIR)}\}}')}\]{_WS}\z"
# The next None outside strings, and the next \x that is not part of an escaped backslash, with all that precedes them.
_NONE = rf"\G((?:[^'\"N]++|{_STRING})*+)None"
_HEX = r"\G((?:[^\\]++|\\[^x])*+)\\x"

JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
    "mode": "PERMISSIVE",
}


def fast_json(cell: Column) -> tuple[Column, Column]:
    """(accepted, json): whether the cell is a list of flat dicts in the common shape, and its JSON text if so."""
    accepted = cell.isNotNull() & cell.rlike(_LIST)
    json_text = F.regexp_replace(cell, _NONE, "$1null")
    json_text = F.when(cell.contains("\\x"), F.regexp_replace(json_text, _HEX, r"$1\\u00")).otherwise(json_text)
    return accepted, F.when(accepted, json_text)


def _as_text(value):
    if value is None or isinstance(value, str):
        return value
    return str(value)


def literal_to_json(cell: str | None) -> str | None:
    """JSON text of a Python literal list of dicts, every value as text; else None."""
    if cell is None:
        return None
    try:
        value = ast.literal_eval(cell)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(value, list) or not all(isinstance(m, dict) for m in value):
        return None
    members = [{k: _as_text(v) for k, v in m.items() if isinstance(k, str)} for m in value]
    return json.dumps(members)


# Ship this module's code with each job so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def literal_to_json_udf(cells: pd.Series) -> pd.Series:
    return cells.map(literal_to_json)


def parse_literal_columns(df: DataFrame, columns: list[str], member_types: list[T.StructType]) -> DataFrame:
    """Replace each named text column by its parsed array of text-valued members.

    One pass: accepted cells become JSON in the JVM, and the Arrow helper
    receives only the others (accepted cells reach it as nulls, which it skips),
    so Python does real work for a small share of cells without a second scan of
    the input.
    """
    fast = {c: f"_fast_{c}" for c in columns}
    slow = {c: f"_slow_{c}" for c in columns}
    step = df.withColumns({fast[c]: fast_json(F.col(c))[1] for c in columns})
    step = step.withColumns({slow[c]: literal_to_json_udf(F.when(F.col(fast[c]).isNull(), F.col(c))) for c in columns})
    parsed = step.withColumns({c: F.from_json(F.coalesce(fast[c], slow[c]), T.ArrayType(t), JSON_OPTIONS)
                               for c, t in zip(columns, member_types)})
    return parsed.drop(*fast.values(), *slow.values())
