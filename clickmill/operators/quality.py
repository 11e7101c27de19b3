"""Output contract and data-quality gates.

Each gate has a report form that returns a DataFrame and an assertion built on
that report.  The null gate is one aggregate over all columns (one scan, not one
per column); the duplicate gate is one ``groupBy`` on the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmill import errors
from clickmill.functions import is_null_like
from clickmill.schemas import FINAL_RENAMES

# Spark type names used in a contract.
_TYPES = {
    "string": T.StringType(),
    "integer": T.IntegerType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def contract_type(name: str) -> T.DataType:
    """The Spark type for a contract type name."""
    key = name.strip().lower()
    if key in _TYPES:
        return _TYPES[key]
    return T._parse_datatype_string(key)


def conform_to_contract(
    df: DataFrame,
    contract: Sequence[tuple[str, str, bool]],
    renames: Mapping[str, str] = FINAL_RENAMES,
    enforce_not_null: bool = True,
) -> DataFrame:
    """Rename by a fixed map, order, cast and mark columns as the contract says.

    Columns are bound by name, so the input's column order does not matter.
    With ``enforce_not_null`` a column the contract declares not-null is
    ``coalesce(c, raise_error(...), default)``: Spark then knows it is not
    nullable, and a NULL raises when the row is produced instead of slipping
    through.  Run the gates on the un-enforced frame first, then enforce.
    """
    renamed = df
    for old, new in renames.items():
        if old in renamed.columns and new not in renamed.columns:
            renamed = renamed.withColumnRenamed(old, new)
    missing = [name for name, _, _ in contract if name not in renamed.columns]
    if missing:
        raise errors.MissingColumnError(f"rows lack contract column(s) {missing}")
    cols = []
    for name, type_name, nullable in contract:
        dtype = contract_type(type_name)
        c = F.col(name)
        if renamed.schema[name].dataType != dtype:
            c = c.cast(dtype)
        if enforce_not_null and not nullable:
            c = F.coalesce(
                c,
                F.raise_error(F.lit(f"NULL in not-null column {name}")).cast(dtype),
                _placeholder(dtype),
            )
        cols.append(c.alias(name))
    return renamed.select(*cols)


def _placeholder(dtype: T.DataType):
    """A non-null literal of ``dtype``; never returned, only marks the column not-null."""
    values = {
        T.StringType: "",
        T.IntegerType: 0,
        T.LongType: 0,
        T.DoubleType: 0.0,
        T.BooleanType: False,
    }
    for cls, v in values.items():
        if isinstance(dtype, cls):
            return F.lit(v).cast(dtype)
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_seconds(F.lit(0))
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(F.lit(0))
    return F.lit(0).cast(dtype)


def null_gate_report(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``(table_name, column_name, n_bad, n_rows)``.

    ``n_bad`` counts NULL values, and for text also ``''`` and values containing
    ``'null'`` or ``'NULL'``.  One aggregate computes every count; the unpivot
    runs on its single row.
    """
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(is_null_like(df, c)).alias(f"bad_{i}") for i, c in enumerate(cols)]
    counts = df.agg(*aggs)
    stacked = counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("n_rows"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"bad_{i}").alias("n_bad")) for i, c in enumerate(cols)])
        ).alias("b"),
    )
    return stacked.select("table_name", "b.column_name", "b.n_bad", "n_rows")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring in more than one row, with ``n_rows`` and ``n_distinct``.

    ``n_distinct`` counts distinct whole rows of the key.  A first aggregate
    collapses identical rows with map-side combining, so copies of one row do
    not pile up in a single task before the per-key count.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = rows.groupBy(*keys).agg(
        F.sum("__copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_key.filter(F.col("n_rows") > 1)


def assert_no_nulls(df: DataFrame, columns: Sequence[str] | None = None, table_name: str = "table") -> None:
    """Raise :class:`NullValuesError` naming every column the null gate rejects."""
    report = null_gate_report(df, table_name, columns)
    bad = [(r["column_name"], r["n_bad"]) for r in report.filter(F.col("n_bad") > 0).collect()]
    if bad:
        raise errors.NullValuesError(f"null-like values in {table_name}: {bad}")


def assert_unique(df: DataFrame, keys: Sequence[str], table_name: str = "table") -> None:
    """Raise :class:`DuplicateKeysError` if a key occurs in more than one row."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1)
    sample = dup.limit(5).collect()
    if sample:
        raise errors.DuplicateKeysError(f"duplicate keys in {table_name}, e.g. {[tuple(r)[:-1] for r in sample]}")


def assert_gates(df: DataFrame, keys: Sequence[str], table_name: str = "table") -> None:
    """Run the null gate and the duplicate gate in one aggregate over ``df``.

    The per-column null-like counts and the number of distinct keys come from
    a single pass; a key occurs twice exactly when the row count exceeds the
    distinct key count (key columns are covered by the null gate).
    """
    cols = list(df.columns)
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_distinct(*[F.col(k) for k in keys]).alias("n_keys")]
    aggs += [F.count_if(is_null_like(df, c)).alias(f"bad_{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs).first()
    bad = [(c, row[f"bad_{i}"]) for i, c in enumerate(cols) if row[f"bad_{i}"]]
    if bad:
        raise errors.NullValuesError(f"null-like values in {table_name}: {bad}")
    if row["n_rows"] != row["n_keys"]:
        raise errors.DuplicateKeysError(
            f"duplicate keys in {table_name}: {row['n_rows']} rows but {row['n_keys']} distinct keys"
        )


def rows_and_columns_report(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per (table, required column): ``present`` and the table's ``n_rows``.

    Each table is counted by one aggregate; its single row is expanded to one
    row per required column.
    """
    parts = []
    for name, (df, required) in tables.items():
        present = set(df.columns)
        checks = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.lit(c in present).alias("present")) for c in required]
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), F.explode(checks).alias("c"), "n_rows")
            .select("table_name", "c.column_name", "c.present", "n_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_rows_and_columns(df: DataFrame, required: Sequence[str], table_name: str = "input") -> None:
    """Raise if the table lacks a required column or holds no rows."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise errors.MissingColumnError(f"{table_name} lacks column(s) {missing}")
    if df.isEmpty():
        raise errors.EmptyInputError(f"{table_name} holds no rows")
