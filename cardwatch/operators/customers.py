"""The customer table and the scoring dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwatch.functions.columns import customer_age
from cardwatch.operators.keyed import last_in_file_order
from cardwatch.schemas import CUSTOMER_SCHEMA


def customer_table(customers: DataFrame) -> DataFrame:
    """One row per card: a card listed more than once keeps its last row.

    ``customers`` comes from ``read_customer_file(..., with_order=True)``.
    """
    return last_in_file_order(customers, ["cc_num"]).select(*CUSTOMER_SCHEMA.fieldNames())


def customer_dimension(customers: DataFrame, as_of=None) -> DataFrame:
    """The scoring dimension: ``cc_num, age, lat, long``, one row per card."""
    return (customer_table(customers)
            .select("cc_num", customer_age("dob", as_of).alias("age"), "lat", "long"))


def with_age(customers: DataFrame, as_of=None) -> DataFrame:
    """Adds ``age`` to customer rows whose ``dob`` is an instant."""
    return customers.withColumn("age", customer_age("dob", as_of))
