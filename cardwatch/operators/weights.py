"""Class sizes and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingClassError(ValueError):
    """A class needed for weighting or a metric has no rows."""


def class_counts(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """One row: ``n`` all rows, ``n_fraud`` label 1, ``n_other`` the rest (NULL included)."""
    return (df.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col(label) == 1).alias("n_fraud"))
              .withColumn("n_other", F.col("n") - F.col("n_fraud"))
              .select(F.col("n").cast("bigint"), F.col("n_fraud").cast("bigint"),
                      F.col("n_other").cast("bigint")))


def weights_for(n: int, n_fraud: int) -> tuple[float, float]:
    """``(fraud_weight, other_weight)`` so that each class sums to ``n / 2``."""
    n_other = n - n_fraud
    if n_fraud == 0:
        raise MissingClassError("cannot weight classes: no rows of class 1 (fraud)")
    if n_other == 0:
        raise MissingClassError("cannot weight classes: no rows of class 0 (non-fraud)")
    return n / (2.0 * n_fraud), n / (2.0 * n_other)


def class_weights(df: DataFrame, label: str = "is_fraud",
                  counts: tuple[int, int] | None = None) -> DataFrame:
    """Adds ``class_weight``: ``N/(2·N1)`` on fraud rows, ``N/(2·N0)`` on all others.

    The class sizes come from one aggregate pass (or ``counts``) and enter
    the plan as literals. Nothing is resampled.
    """
    if counts is None:
        row = class_counts(df, label).first()
        counts = (row["n"], row["n_fraud"])
    fraud_w, other_w = weights_for(*counts)
    return df.withColumn("class_weight",
                         F.when(F.col(label) == 1, F.lit(fraud_w)).otherwise(F.lit(other_w)))
