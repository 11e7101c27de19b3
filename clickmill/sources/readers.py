"""Read landed inputs with declared column types and refuse unusable input.

Columns are bound **by name** and cast to the declared types, so a file whose
columns come in another order, or a JSON file whose integers load as bigint,
still gives the declared rows.  Types are never inferred from the data:
Parquet and ORC carry their schema in the footer, CSV is read as text and cast.
Every failure is raised as one of the classes in :mod:`clickmill.errors`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmill import errors
from clickmill.schemas import TABLE_CONTRACT_SCHEMA

# Formats whose files carry column names and types; CSV is read as text.
SELF_DESCRIBING = {"parquet", "orc"}
# The contract is a fixed, small table; more rows than this means a wrong input.
MAX_CONTRACT_COLUMNS = 1000


def _classify(exc: Exception, path: str, fmt: str) -> errors.LoadError:
    text = str(exc)
    condition = getattr(exc, "getCondition", lambda: None)() if isinstance(exc, CapturedException) else None
    if condition == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in text or "Path does not exist" in text:
        return errors.PathNotFoundError(f"input path not found: {path}")
    if "DATA_SOURCE_NOT_FOUND" in text or "ClassNotFoundException" in text or "Failed to find data source" in text:
        return errors.UnknownFormatError(f"unknown input format: {fmt!r}")
    if condition == "UNABLE_TO_INFER_SCHEMA" or "UNABLE_TO_INFER_SCHEMA" in text:
        return errors.EmptyInputError(f"input holds no rows: {path}")
    return errors.ReaderError(f"cannot read {fmt} input {path}: {text.splitlines()[0] if text else exc!r}")


def _load(
    spark: SparkSession,
    path: str | Sequence[str],
    fmt: str,
    options: dict[str, str],
    schema: T.StructType | None = None,
) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    if not paths or any(p == "" for p in paths):
        raise errors.EmptyPathError("input path is empty")
    reader = spark.read.format(fmt).options(**options)
    if fmt == "json" and schema is not None:
        # JSON binds fields by name; declaring the schema avoids a full pass to infer it.
        reader = reader.schema(schema)
    if fmt == "csv":
        # Every column as text, named from the header; cast by name afterwards.
        reader = (
            reader.option("header", "true")
            .option("inferSchema", options.get("inferSchema", "false"))
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
        )
    try:
        return reader.load(paths)
    except (AnalysisException, CapturedException) as exc:
        raise _classify(exc, str(path), fmt) from exc
    except Exception as exc:  # Py4J errors, e.g. an unregistered format class
        raise _classify(exc, str(path), fmt) from exc


def require_columns(df: DataFrame, required: Sequence[str], what: str = "input") -> None:
    """Raise :class:`MissingColumnError` unless every name is a column (case-sensitive)."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise errors.MissingColumnError(f"{what} lacks column(s) {missing}")


def require_rows(df: DataFrame, what: str = "input") -> None:
    """Raise :class:`EmptyInputError` if the DataFrame holds no row (reads one row at most)."""
    try:
        empty = df.isEmpty()
    except (AnalysisException, CapturedException) as exc:
        raise _classify(exc, what, "") from exc
    if empty:
        raise errors.EmptyInputError(f"{what} holds no rows")


def bind_to_schema(df: DataFrame, schema: T.StructType, lenient: bool = False) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type.

    A column of the schema that the input lacks raises; extra input columns are
    dropped.  ``lenient`` turns a failed cast into NULL instead of an error.
    """
    require_columns(df, schema.fieldNames())
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.try_cast(field.dataType) if lenient else c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_declared(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    required: Sequence[str],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    check_rows: bool = True,
    lenient: bool = False,
) -> DataFrame:
    """Read an input with declared types, refusing missing columns and empty input.

    ``required`` are the columns whose absence fails the read; other declared
    columns that are absent fail as well, since the output has the declared
    schema.  The emptiness check runs one small job that stops at the first row.
    """
    raw = _load(spark, path, fmt, options or {}, schema)
    require_columns(raw, required, what=str(path))
    df = bind_to_schema(raw, schema, lenient)
    if check_rows:
        require_rows(df, what=str(path))
    return df


def read_by_format(
    spark: SparkSession,
    path: str | Sequence[str],
    fmt: str,
    schema: T.StructType,
    required: Sequence[str] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read files of any Spark format by name into the declared typed rows.

    CSV is read with a header and every column as text; JSON lines are read
    with the declared schema (no inference pass); Parquet and ORC bind by
    column name.  Empty path, missing path, unknown format and no rows each
    raise a distinct error.  A JSON field absent from every record reads as
    NULL rather than failing, since JSON files carry no column list.
    """
    return read_declared(spark, path, schema, required or schema.fieldNames(), fmt=fmt, options=options)


def read_csv_inferred(
    spark: SparkSession, path: str | Sequence[str], required: Sequence[str] = (), options: dict[str, str] | None = None
) -> DataFrame:
    """Read CSV with a header and types inferred from the data.

    Inference costs one extra pass over the files and can change values
    (``007`` becomes 7); the load itself reads with declared types instead.
    Errors are classified as in :func:`read_by_format`.
    """
    opts = {"inferSchema": "true", **(options or {})}
    raw = _load(spark, path, "csv", opts)
    require_columns(raw, required, what=str(path))
    require_rows(raw, what=str(path))
    return raw


def read_table_contract(spark: SparkSession, path: str) -> list[tuple[str, str, bool]]:
    """Load the output contract as ``[(column_name, data_type, nullable), ...]`` in position order.

    The contract is a fixed, small table (one row per output column); its size is
    checked before it is brought to the driver.
    """
    df = read_declared(spark, path, TABLE_CONTRACT_SCHEMA, TABLE_CONTRACT_SCHEMA.fieldNames(), check_rows=False)
    rows = df.orderBy("position").limit(MAX_CONTRACT_COLUMNS + 1).collect()
    if not rows:
        raise errors.EmptyInputError(f"{path} holds no rows")
    if len(rows) > MAX_CONTRACT_COLUMNS:
        raise errors.ReaderError(f"table contract has more than {MAX_CONTRACT_COLUMNS} columns")
    return [(r["column_name"], r["data_type"], bool(r["nullable"])) for r in rows]
