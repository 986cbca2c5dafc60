"""Plain table writes: every run writes to a folder of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a whole table to a new folder (fails if it already exists)."""
    df.write.mode("errorifexists").format(fmt).save(path)


def read_back(spark: SparkSession, path: str, columns: list[str], schema, fmt: str = "parquet") -> DataFrame:
    """A written table with the types it was written with, even if it has no rows or files."""
    return spark.read.format(fmt).schema(schema).load(path).select(*columns)
