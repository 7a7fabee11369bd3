"""Intermediate tables of the corpus jobs, written to the shared folder and read back.

A written table cuts the lineage (a lost executor costs only its running tasks), is computed
once however often it is used, and gives the planner its true size for choosing joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscope.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared folder and return it as read back."""
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the job's input tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_columns(df: DataFrame, key: str, text: str, also: Sequence[str]) -> DataFrame:
    """A key, a text and any further columns, which may include both once more."""
    return df.select(F.col(key).alias("_key"), F.col(text).alias("_text"), *also)


def schema_of(df: DataFrame, columns: Sequence[str]) -> str:
    """The columns' names and types, to be added to a schema string."""
    return "".join(f", `{c}` {df.schema[c].dataType.simpleString()}" for c in columns)
