"""Readers of the platform's tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logweave.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The broker's messages."""
    return read_table(spark, root, "log_messages")
