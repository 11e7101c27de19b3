"""Errors raised by the load, one class per failure condition."""

from __future__ import annotations


class LoadError(Exception):
    """Base class of every error the load raises on purpose."""


class EmptyPathError(LoadError):
    """An input path is the empty string."""


class PathNotFoundError(LoadError):
    """An input path does not exist, or Spark cannot resolve it."""


class UnknownFormatError(LoadError):
    """No data source is registered under the requested format name."""


class ReaderError(LoadError):
    """Any other failure while reading an input."""


class EmptyInputError(LoadError):
    """An input holds no rows."""


class MissingColumnError(LoadError):
    """An input lacks a required column (names are case-sensitive)."""


class SinkError(LoadError):
    """A write failed; the original error is chained as ``__cause__``."""


class NullValuesError(LoadError):
    """The null gate found a null or null-like value."""


class DuplicateKeysError(LoadError):
    """The duplicate gate found a key that occurs more than once."""
