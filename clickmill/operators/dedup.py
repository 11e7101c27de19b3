"""Keep one row per key under a total order, and list the versions that lost.

The winner of a key is the row greatest by ``order`` (each column descending,
NULL lowest), then by the remaining columns, so ties are broken the same way on
every run and under any partitioning.

Winners come from ``groupBy(keys).agg(max(struct(...)))``: the partial
aggregate keeps one candidate per key and input partition before the shuffle,
so a key holding a large share of the rows never sends them all to one task.
Losers are told from winners by their place among the versions of their key,
which takes one shuffle and one sort.  The versions of a key meet in one task
there; the sort spills, so a key with very many of them costs time, not memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BEST = "__best"
_PLACE = "__place"


def _order_fields(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> list[str]:
    rest = [c for c in df.columns if c not in keys and c not in order]
    return [c for c in order if c not in keys] + rest


def winners(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, then by the other columns.

    Struct comparison puts NULL below any value, NaN above any number, text in
    code-point order and true above false.  Columns keep their input order.
    """
    fields = _order_fields(df, keys, order)
    best = (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*[F.col(c) for c in fields])).alias(_BEST))
        .select(*keys, *[F.col(f"{_BEST}.{c}").alias(c) for c in fields])
    )
    return best.select(*df.columns)


def placed(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows with their place among the versions of their key, for :func:`won` and :func:`lost`.

    The order is that of :func:`winners`.  Equal rows share a place.
    """
    fields = _order_fields(df, keys, order) or list(keys)
    versions = Window.partitionBy(*keys).orderBy(*[F.desc_nulls_last(c) for c in fields])
    return df.withColumn(_PLACE, F.rank().over(versions))


def won(versions: DataFrame) -> DataFrame:
    """The winners among :func:`placed` rows."""
    return versions.filter(F.col(_PLACE) == 1).drop(_PLACE)


def lost(versions: DataFrame) -> DataFrame:
    """The rows that lost among :func:`placed` rows."""
    return versions.filter(F.col(_PLACE) > 1).drop(_PLACE)


def null_safe_equal_on(left: DataFrame, right: DataFrame, columns: Sequence[str]):
    """Join condition that treats NULL as equal to NULL on every column."""
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def rows_not_in(df: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of ``df`` with no equal row in ``other`` (NULLs equal), duplicates kept."""
    return df.join(other, null_safe_equal_on(df, other, df.columns), "left_anti")


def keep_one_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(winners, losers)``.

    ``losers`` are the distinct rows that differ in some column from their key's
    winner; copies of the winner are never losers.  ``df`` should already be
    distinct (the load makes it so after filling), otherwise losers repeat.
    """
    return winners(df, keys, order), lost(placed(df, keys, order))
