"""The keyed statistics store, kept as a table of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtally.schemas import STAT_TABLE

CELL_KEY = ["row_key", "family", "qualifier"]


def read_stat_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read stored cells ``(row_key, family, qualifier, value, cell_ts)``."""
    return spark.read.schema(STAT_TABLE).format(fmt).load(path)
