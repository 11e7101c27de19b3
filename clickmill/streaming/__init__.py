"""Structured Streaming jobs over landing click files.

Every job reads the landing folder as a file stream with the declared schema,
keeps its state in Spark's state store under a checkpoint folder, and writes
through :class:`~clickmill.streaming.changelog.Changelog`, whose per-batch
folders make a replayed batch overwrite itself instead of adding rows twice.
"""
