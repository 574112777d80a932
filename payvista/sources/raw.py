"""Typed scans of the raw input tables.

Every table is read with its explicit schema (no inference), so a Parquet file
with an unexpected column type fails at read time instead of downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payvista.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root`` (``name.parquet`` file or folder)."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))


class RawInputs:
    """The five raw inputs under one folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def merchants_export(self) -> DataFrame:
        return read_raw(self.spark, self.root, "merchants")

    @property
    def payment_events(self) -> DataFrame:
        return read_raw(self.spark, self.root, "payment_events")

    @property
    def history_txns(self) -> DataFrame:
        return read_raw(self.spark, self.root, "history_txns")

    @property
    def daily_merchant_stats(self) -> DataFrame:
        return read_raw(self.spark, self.root, "daily_merchant_stats")

    @property
    def query_log(self) -> DataFrame:
        return read_raw(self.spark, self.root, "query_log")
