"""Column expressions shared by the operators; all are built-in Spark functions."""

from clickmill.functions.cells import is_missing, is_null_like, missing_count
from clickmill.functions.times import (
    parse_click_time,
    timestamp_literal,
    utc_date,
    utc_hour,
    whole_seconds,
)

__all__ = [
    "is_missing",
    "is_null_like",
    "missing_count",
    "parse_click_time",
    "timestamp_literal",
    "utc_date",
    "utc_hour",
    "whole_seconds",
]
