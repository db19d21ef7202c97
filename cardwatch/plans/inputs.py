"""Shared readers for the folder-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.customers import customer_dimension, customer_table
from cardwatch.schemas import (
    CUSTOMER_TABLE,
    FRAUD_TABLE,
    HISTORY_TABLE,
    MESSAGE_TABLE,
    NON_FRAUD_TABLE,
    RUN_TABLE,
)
from cardwatch.session import configure
from cardwatch.sources.tables import (
    read_customer_file,
    read_history,
    read_messages,
    read_runs,
    read_store,
    table_path,
)

# The fixed date ages are computed at in the reports.
AS_OF = "2025-01-01"


def customers_raw(spark: SparkSession, folder: str, with_order: bool = True,
                  dob_as_instant: bool = True) -> DataFrame:
    configure(spark)
    return read_customer_file(spark, table_path(folder, CUSTOMER_TABLE), with_order=with_order,
                              dob_as_instant=dob_as_instant)


def customers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per card, the last in file order."""
    return customer_table(customers_raw(spark, folder))


def customer_rows(spark: SparkSession, folder: str) -> int:
    """Rows in the customer file: an upper bound on the dimension's size,
    read from Parquet metadata without scanning the data."""
    return spark.read.parquet(table_path(folder, CUSTOMER_TABLE)).count()


def dimension(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return customer_dimension(customers_raw(spark, folder), as_of)


def history(spark: SparkSession, folder: str, with_order: bool = False) -> DataFrame:
    configure(spark)
    return read_history(spark, table_path(folder, HISTORY_TABLE), with_order=with_order)


def stores(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return (read_store(spark, table_path(folder, FRAUD_TABLE)),
            read_store(spark, table_path(folder, NON_FRAUD_TABLE)))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_messages(spark, table_path(folder, MESSAGE_TABLE))


def messages_path(folder: str) -> str:
    return table_path(folder, MESSAGE_TABLE)


def runs(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_runs(spark, table_path(folder, RUN_TABLE))
