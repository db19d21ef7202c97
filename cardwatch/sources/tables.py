"""Readers for the input files and stored tables.

Every reader takes a folder or path; nothing here names a fixed location.
Parquet is the default format; CSV files are read with the fixed schemas,
binding by position as a header-ed export would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import parse_dob
from cardwatch.schemas import (
    CUSTOMER_FILE_SCHEMA,
    LABELLED_PAYMENT_SCHEMA,
    MESSAGE_SCHEMA,
    RUN_SCHEMA,
    STORED_PAYMENT_SCHEMA,
)

FILE_ORDER = ["_file", "_row"]


def table_path(folder: str, name: str) -> str:
    """The path of one table file in a folder of ``<name>.parquet`` files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema, fmt: str, with_order: bool) -> DataFrame:
    if fmt == "csv":
        df = spark.read.schema(schema).option("header", "true").csv(path)
    else:
        df = spark.read.format(fmt).load(path)
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields],
                       *(["_metadata"] if with_order else []))
    if with_order:
        # File order: file path, then the row's position inside the file.
        df = (df.withColumn("_file", F.col("_metadata.file_path"))
                .withColumn("_row", F.col("_metadata.row_index"))
                .drop("_metadata"))
    return df


def read_customer_file(spark: SparkSession, path: str, fmt: str = "parquet",
                       with_order: bool = False, dob_as_instant: bool = True) -> DataFrame:
    """The customer file with its 12 columns; ``dob`` becomes an instant.

    With ``dob_as_instant=False`` the birth date stays as exported text.
    With ``with_order`` the rows also carry ``_file`` and ``_row``, their
    position in the input, which decides which row of a repeated card wins.
    """
    df = _read(spark, path, CUSTOMER_FILE_SCHEMA, fmt, with_order and fmt != "csv")
    if with_order and fmt == "csv":
        df = df.withColumn("_file", F.input_file_name()).withColumn("_row", F.monotonically_increasing_id())
    return df.withColumn("dob", parse_dob("dob")) if dob_as_instant else df


def read_history(spark: SparkSession, path: str, fmt: str = "parquet",
                 with_order: bool = False) -> DataFrame:
    """The labelled payment history with its 13 columns, values as stored."""
    df = _read(spark, path, LABELLED_PAYMENT_SCHEMA, fmt, with_order and fmt != "csv")
    if with_order and fmt == "csv":
        df = df.withColumn("_file", F.input_file_name()).withColumn("_row", F.monotonically_increasing_id())
    return df


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """A stored payment table (flat or partitioned by write and batch id)."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STORED_PAYMENT_SCHEMA.fields])


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The run store."""
    df = spark.read.parquet(path)
    extra = [c for c in df.columns if c not in RUN_SCHEMA.fieldNames()]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RUN_SCHEMA.fields], *extra)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The message topic as a batch table."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
