"""Locate and read the load's inputs in a folder of Parquet tables.

A folder holds ``click_log.parquet``, ``item_catalog.parquet`` and
``table_contract.parquet``.  :class:`Inputs` reads each once per job and
exposes the cleaned and joined frames that most jobs start from; every frame is
a lazy plan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickmill.plans import load
from clickmill.sources.readers import read_table_contract


class Inputs:
    """The raw tables of one folder and the frames derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def raw_clicks(self) -> DataFrame:
        return load.read_clicks(self.spark, self.path("click_log"))

    @cached_property
    def raw_items(self) -> DataFrame:
        return load.read_items(self.spark, self.path("item_catalog"))

    @cached_property
    def contract(self) -> list[tuple[str, str, bool]]:
        return read_table_contract(self.spark, self.path("table_contract"))

    @cached_property
    def clicks(self) -> load.Cleaned:
        return load.clean_clicks(self.raw_clicks)

    @cached_property
    def items(self) -> load.Cleaned:
        return load.clean_items(self.raw_items)

    @cached_property
    def load_time(self) -> dt.datetime:
        """Repeatable load time: the latest landing time of the inputs."""
        return load.landing_watermark(self.raw_clicks, self.raw_items)

    def final(self, with_load_time: bool = False) -> DataFrame:
        """Final rows in contract order; ``record_load_ts`` only when asked."""
        ts = self.load_time if with_load_time else None
        return load.final_rows(self.clicks.kept, self.items.kept, ts, self.contract)
