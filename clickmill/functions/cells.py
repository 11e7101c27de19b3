"""What counts as a missing cell, and what the null gate rejects.

The load uses three notions of "missing", and they must stay apart:

* key drop and filling: SQL NULL only;
* sparse-row count (:func:`is_missing`): NULL, or a string that is exactly
  ``''``, ``'null'`` or ``'NULL'`` (case-sensitive, untrimmed);
* null gate (:func:`is_null_like`): NULL, or a string that is ``''`` or that
  *contains* ``'null'`` or ``'NULL'``.

NaN is never missing.  Text tests apply to string columns only, so no implicit
cast of a number or timestamp to text (which raises under ANSI mode) is planned.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strings that stand for a missing cell in the landed files.
MISSING_WORDS = ["", "null", "NULL"]
# Substrings that make the null gate reject a string value.
NULL_GATE_WORDS = ["null", "NULL"]


def _is_string(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the cell counts as missing for the sparse-row test."""
    c = F.col(name)
    if _is_string(df, name):
        return c.isNull() | c.isin(MISSING_WORDS)
    return c.isNull()


def missing_count(df: DataFrame, names: Iterable[str]) -> Column:
    """Number of missing cells among ``names`` in each row, as an int column."""
    terms = [F.when(is_missing(df, n), F.lit(1)).otherwise(F.lit(0)) for n in names]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def is_null_like(df: DataFrame, name: str) -> Column:
    """True where the null gate rejects the value."""
    c = F.col(name)
    if _is_string(df, name):
        bad = c.isNull() | (c == F.lit(""))
        for word in NULL_GATE_WORDS:
            bad = bad | c.contains(word)
        return bad
    return c.isNull()
