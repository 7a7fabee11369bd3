"""CSV sinks and readers for the daily table and the label file.

Readers always pass an explicit schema and bind columns by header name, never by
position, so a reordered or re-cased header cannot silently shift columns.
Sinks write a folder of part files with a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


DAILY_SCHEMA = _schema(
    ("meter_id", LongType()),
    ("date", DateType()),
    ("daily_kwh", DoubleType()),
    ("daily_mean_kw", DoubleType()),
    ("daily_max_kw", DoubleType()),
    ("n_steps", LongType()),
    ("th_pdl", DoubleType()),
    ("is_active_day", BooleanType()),
    ("month", IntegerType()),
    ("season", StringType()),
)
LABEL_SCHEMA = _schema(("id", LongType()), ("label", IntegerType()), ("cluster", IntegerType()))


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read a headed CSV as text columns, then select and cast each schema field by header name."""
    raw = spark.read.option("header", True).option("sep", sep).option("enforceSchema", False).csv(path)
    by_name = {c.strip().lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_name]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    return raw.select(
        *[F.col(f"`{by_name[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def write_daily_csv(daily: DataFrame, path: str) -> None:
    write_csv(daily.select(*DAILY_SCHEMA.fieldNames()), path)


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_by_name(spark, path, DAILY_SCHEMA)


def write_label_file(labels: DataFrame, path: str) -> None:
    """The label file: comma-separated text with header id,label,cluster."""
    write_csv(labels.select("id", "label", "cluster"), path)


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_by_name(spark, path, LABEL_SCHEMA)
