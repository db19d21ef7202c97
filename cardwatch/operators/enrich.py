"""Enrichment of payments with the cardholder's age and home distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import compose_trans_time, haversine_km, is_nan_or_null
from cardwatch.operators.joins import DEFAULT_BROADCAST_ROWS, join_dimension
from cardwatch.schemas import PROCESSED_COLUMNS


def add_distance(df: DataFrame) -> DataFrame:
    """Adds ``distance``: km from home (lat, long) to the merchant, 2 places."""
    return df.withColumn("distance", haversine_km("lat", "long", "merch_lat", "merch_long"))


def processed_transactions(history: DataFrame, dimension: DataFrame,
                           max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                           dim_rows: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """The 11 processed columns of every labelled payment of a known card.

    ``dimension`` is ``cc_num, age, lat, long`` with one row per card.
    Unknown and NULL cards drop out; repeated payments stay repeated.
    """
    payments = history.withColumn("trans_time", compose_trans_time("trans_date", "trans_time"))
    joined = join_dimension(payments, dimension.select("cc_num", "age", "lat", "long"), "cc_num",
                            max_broadcast_rows=max_broadcast_rows, dim_rows=dim_rows)
    return add_distance(joined).select(*PROCESSED_COLUMNS, *(keep or []))


def filter_fraud(processed: DataFrame) -> DataFrame:
    """Payments labelled fraud (``is_fraud = 1``)."""
    return processed.filter(F.col("is_fraud") == 1)


def filter_non_fraud(processed: DataFrame) -> DataFrame:
    """Payments labelled legitimate (``is_fraud = 0``); other labels go nowhere."""
    return processed.filter(F.col("is_fraud") == 0)


def store_name(is_fraud_col: str = "is_fraud", strict: bool = True):
    """``'fraud'`` or ``'non_fraud'``.

    Strict (history loads): only labels 1 and 0 are stored. Otherwise
    (model output): 1.0 is fraud and every other non-NULL value is not.
    """
    c = F.col(is_fraud_col)
    if strict:
        return F.when(c == 1, F.lit("fraud")).when(c == 0, F.lit("non_fraud"))
    return F.when(c == 1.0, F.lit("fraud")).when(c.isNotNull(), F.lit("non_fraud"))


def stand_in_prediction(df: DataFrame, threshold: float = 180.0) -> DataFrame:
    """A fixed rule score used to exercise routing and metrics without a model.

    ``score = amt + distance / 4``; ``prediction`` is 1.0 above ``threshold``,
    NULL when amount or distance is NULL or NaN.
    """
    bad = is_nan_or_null("amt") | is_nan_or_null("distance")
    score = F.col("amt") + F.col("distance") / 4
    return (df.withColumn("score", F.when(~bad, score))
              .withColumn("prediction",
                          F.when(bad, F.lit(None).cast("double"))
                           .when(score > threshold, F.lit(1.0)).otherwise(F.lit(0.0))))


def route_predictions(scored: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """The prediction becomes ``is_fraud``; ``store`` names the target table.

    1.0 goes to the fraud table and every other value to the non-fraud
    table; a NULL prediction goes to neither.
    """
    out = scored
    if "is_fraud" in out.columns and prediction_col != "is_fraud":
        out = out.drop("is_fraud")
    out = out.withColumnRenamed(prediction_col, "is_fraud")
    return out.withColumn("store", store_name("is_fraud", strict=False)).filter(F.col("store").isNotNull())
