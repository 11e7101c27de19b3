"""Row removal, filling, casting and text normalisation.

Operators that set rows aside return ``(kept, rejected)`` and never write; the
load decides where rejects go.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmill.functions import missing_count, parse_click_time, timestamp_literal
from clickmill.functions.times import CLICK_TIME_FORMAT
from clickmill.schemas import SPARSE_SHARE

_MISSING = "__missing_cells"


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key columns are all non-null.  Only SQL NULL counts."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def sparse_condition(df: DataFrame, columns: Sequence[str], share: float = SPARSE_SHARE) -> Column:
    """True where more than ``share`` of ``columns`` are missing (see :func:`is_missing`)."""
    return missing_count(df, columns) > F.lit(share * len(columns))


def split_sparse(
    df: DataFrame, columns: Sequence[str], share: float = SPARSE_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(dense, sparse)`` by the share of missing cells.

    The count is one column expression, so both halves are plain filters over
    the same scan; duplicates are kept in both.
    """
    flagged = df.withColumn(_MISSING, sparse_condition(df, columns, share))
    dense = flagged.filter(~F.col(_MISSING)).drop(_MISSING)
    sparse = flagged.filter(F.col(_MISSING)).drop(_MISSING)
    return dense, sparse


def remove_incomplete_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None, share: float = SPARSE_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Drop keyless rows, then split off sparse rows; survivors are made distinct.

    Returns ``(complete, sparse)``.  Keyless rows reach neither output.  The
    distinct is a hash aggregate with map-side combining, so heavily repeated
    rows are collapsed before the shuffle.
    """
    cols = list(columns or df.columns)
    keyed = drop_null_keys(df, keys)
    dense, sparse = split_sparse(keyed, cols, share)
    return dense.distinct(), sparse


def _default_literal(value: object, dtype: T.DataType) -> Column:
    if isinstance(value, dt.datetime):
        return timestamp_literal(value)
    return F.lit(value).cast(dtype)


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, object], nan_as_null: Sequence[str] = ()
) -> DataFrame:
    """Replace SQL NULL with a per-column default, cast to the column's type.

    Columns named in ``nan_as_null`` also get the default for NaN.  Columns not
    in ``defaults`` and text such as ``''`` or ``'null'`` are left as they are.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in defaults:
            value = c
            if field.name in nan_as_null:
                value = F.nanvl(c, F.lit(None).cast(field.dataType))
            c = F.coalesce(value, _default_literal(defaults[field.name], field.dataType))
        out.append(c.alias(field.name))
    return df.select(*out)


def cast_columns(
    df: DataFrame, types: Mapping[str, T.DataType], lenient: bool = True, time_formats: Sequence[str] = (CLICK_TIME_FORMAT,)
) -> DataFrame:
    """Cast the named columns to the given types.

    With ``lenient`` a value that does not fit becomes NULL instead of raising.
    Click time text is parsed with :func:`parse_click_time` in the first of
    ``time_formats`` that fits, not by a plain cast.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        target = types.get(field.name)
        if target is not None and target != field.dataType:
            if isinstance(target, T.TimestampType) and isinstance(field.dataType, T.StringType):
                c = F.coalesce(*[parse_click_time(c, time_format) for time_format in time_formats])
            else:
                c = c.try_cast(target) if lenient else c.cast(target)
        out.append(c.alias(field.name))
    return df.select(*out)


def parse_event_time(
    df: DataFrame, column: str = "event_timestamp", time_format: str = CLICK_TIME_FORMAT
) -> DataFrame:
    """Replace time text in ``time_format`` with a timestamp; unparseable text becomes NULL."""
    return df.withColumn(column, parse_click_time(column, time_format))


def lowercase_column(df: DataFrame, column: str) -> DataFrame:
    """Lower-case a text column in place (Unicode mapping), without trimming."""
    return df.withColumn(column, F.lower(F.col(column)))
