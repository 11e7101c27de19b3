"""A lasting table in files per date, of which a commit replaces several dates at once.

Data files are never changed.  A version of the table is a list of folders, one for
each date, in a small file of its own; writing that file is the commit.  Readers see
the version before it or the one after it, and an interrupted write leaves files that
no version names.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FOLDER_DATE = "folder_date"


class DatedTable:
    """The table under ``root``; ``date`` names its date column, which is never null.

    One writer at a time may commit.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, date: str):
        self._spark, self._root, self._schema, self._date = spark, root.rstrip("/"), schema, date

    def _folders(self) -> tuple[int, dict[dt.date, str]]:
        """The latest version's number and the folder of each of its dates; version 0 is the table before any commit."""
        try:
            versions = self._spark.read.schema("version bigint, day date, folder string").parquet(f"{self._root}/versions")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        latest = versions.agg(F.max("version")).first()[0]
        rows = versions.filter((F.col("version") == latest) & F.col("day").isNotNull()).collect()
        return latest, {row.day: row.folder for row in rows}

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """The rows of the latest version, or only those of ``days``, whose files alone are then read."""
        _, folders = self._folders()
        chosen = [folder for day, folder in folders.items() if days is None or day in days]
        if not chosen:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*chosen)

    def stage(self, rows: DataFrame, settled: DataFrame | None = None) -> str:
        """Write rows to a new folder that no version names yet, and return it.

        ``settled`` are further rows, read from this table and not shuffled since: they
        lie together by date already and are written as they come.
        """
        folder = f"{self._root}/data/{uuid.uuid4().hex}"
        # Few files for each date, and a large date in several.
        dealt = rows.select(*self._schema.names).hint("rebalance", self._date)
        if settled is not None:
            dealt = dealt.unionByName(settled.select(*self._schema.names))
        dealt.withColumn(_FOLDER_DATE, F.col(self._date)).write.partitionBy(_FOLDER_DATE).parquet(folder)
        return folder

    def staged(self, folder: str) -> DataFrame:
        return self._spark.read.schema(self._schema).option("recursiveFileLookup", "true").parquet(folder)

    def commit(self, folder: str, days: Collection[dt.date] | None = None) -> None:
        """Let the staged rows take the place of all rows of ``days``, or of the whole table."""
        version, folders = self._folders()
        kept = {} if days is None else {day: path for day, path in folders.items() if day not in days}
        written = [row[0] for row in self.staged(folder).select(self._date).distinct().collect()]
        listed = kept | {day: f"{folder}/{_FOLDER_DATE}={day.isoformat()}" for day in written}
        # A version without dates still needs a row.
        rows = [(version + 1, day, path) for day, path in listed.items()] or [(version + 1, None, None)]
        # One file, so that the version appears whole.
        self._spark.createDataFrame(rows, "version bigint, day date, folder string").coalesce(1).write.mode(
            "append").parquet(f"{self._root}/versions")
