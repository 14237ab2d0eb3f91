"""Stored Parquet tables, read with fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from autolot.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of the warehouse (`<root>/<name>.parquet`).

    Known tables are read with their declared schema, so column pruning and
    filter pushdown reach the Parquet scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
