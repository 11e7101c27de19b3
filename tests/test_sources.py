"""Readers and sinks on small files and tables made up for the tests."""

import datetime as dt

import pytest

from clickmill import errors
from clickmill.schemas import CLICK_COLUMNS, CLICK_LOG_SCHEMA
from clickmill.sources.readers import read_by_format, read_declared

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_read_errors_are_distinct(spark, tmp_path):
    with pytest.raises(errors.EmptyPathError):
        read_by_format(spark, "", "csv", CLICK_LOG_SCHEMA)
    with pytest.raises(errors.PathNotFoundError):
        read_by_format(spark, str(tmp_path / "nowhere"), "parquet", CLICK_LOG_SCHEMA)
    existing = tmp_path / "x.csv"
    existing.write_text("a\n1\n")
    with pytest.raises(errors.UnknownFormatError):
        read_by_format(spark, str(existing), "no_such_format", CLICK_LOG_SCHEMA)
    header_only = tmp_path / "h.csv"
    header_only.write_text(",".join(CLICK_LOG_SCHEMA.fieldNames()) + "\n")
    with pytest.raises(errors.EmptyInputError):
        read_by_format(spark, str(header_only), "csv", CLICK_LOG_SCHEMA)
    empty_dir = tmp_path / "empty"
    empty_dir.mkdir()
    with pytest.raises((errors.EmptyInputError, errors.PathNotFoundError)):
        read_by_format(spark, str(empty_dir), "parquet", CLICK_LOG_SCHEMA)


def test_missing_column_is_refused(spark, tmp_path):
    path = str(tmp_path / "p")
    spark.createDataFrame([(1, "x")], "id bigint, device_type string").write.parquet(path)
    with pytest.raises(errors.MissingColumnError):
        read_declared(spark, path, CLICK_LOG_SCHEMA, CLICK_COLUMNS)


def test_csv_binds_by_name_and_keeps_spaces(spark, tmp_path):
    path = tmp_path / "c.csv"
    cols = list(reversed(CLICK_LOG_SCHEMA.fieldNames()))
    path.write_text(",".join(cols) + "\n" + "2026-04-02T00:00:00Z,f.csv,true,false, Google ,P1,V1,S1,ios,4/1/2026 7:08,7\n")
    row = read_by_format(spark, str(path), "csv", CLICK_LOG_SCHEMA).first()
    assert row.id == 7 and row.redirection_source == " Google " and row.is_order_placed is True
    assert row.landed_at == dt.datetime(2026, 4, 2)
