"""Reports over the customer file and the labelled payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import compose_trans_time, customer_age, is_nan_or_null, trans_day
from cardwatch.functions.json import encode_json as encode_rows
from cardwatch.operators import enrich
from cardwatch.operators.joins import join_dimension
from cardwatch.operators.store import same_second_collisions as collisions
from cardwatch.plans import inputs
from cardwatch.schemas import CUSTOMER_SCHEMA, LABELLED_PAYMENT_SCHEMA


def scan_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with the fixed 12-column schema; ``dob`` as an instant."""
    return inputs.customers_raw(spark, folder, with_order=False).select(*CUSTOMER_SCHEMA.fieldNames())


def scan_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every history row with the fixed 13-column schema, values unchanged."""
    return inputs.history(spark, folder).select(*LABELLED_PAYMENT_SCHEMA.fieldNames())


def customer_age_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer row's age in whole 365-day years as of the fixed date."""
    return inputs.customers_raw(spark, folder, with_order=False).select(
        "cc_num", customer_age("dob", inputs.AS_OF).alias("age"))


def scan_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring dimension: one row per card with age and home position."""
    return inputs.dimension(spark, folder)


def extract_trans_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar date text of each history row."""
    return inputs.history(spark, folder).select("trans_num", trans_day("trans_date").alias("trans_day"))


def compose_trans_time_report(spark: SparkSession, folder: str) -> DataFrame:
    """The payment timestamp of each history row, NULL when it does not parse."""
    return inputs.history(spark, folder).select(
        "trans_num", compose_trans_time("trans_date", "trans_time").alias("trans_time"))


def processed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment of a known card with trans_time, distance and age."""
    return enrich.processed_transactions(inputs.history(spark, folder), inputs.dimension(spark, folder),
                                         dim_rows=inputs.customer_rows(spark, folder))


def filter_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Which payments were fraud, how old the cardholder was, and how far from home."""
    return enrich.filter_fraud(processed_transactions(spark, folder))


def filter_non_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched history rows labelled legitimate."""
    return enrich.filter_non_fraud(processed_transactions(spark, folder))


def merchant_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Home-to-merchant distance of every payment of a known card."""
    return processed_transactions(spark, folder).select("trans_num", "cc_num", "distance")


def join_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Payments joined to every matching customer row, as the raw batch join does.

    A card listed twice in the customer file doubles its payments.
    """
    cust = inputs.customers_raw(spark, folder, with_order=False, dob_as_instant=False).select(
        "cc_num", "lat", "long", "dob")
    pays = inputs.history(spark, folder).select("cc_num", "trans_num", "amt", "merch_lat", "merch_long")
    joined = join_dimension(pays, cust, "cc_num", dim_rows=inputs.customer_rows(spark, folder))
    return joined.select("cc_num", "trans_num", "amt", "merch_lat", "merch_long", "lat", "long", "dob")


def route_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Routes rule-scored payments: prediction 1.0 to fraud, any other to non-fraud."""
    scored = enrich.stand_in_prediction(processed_transactions(spark, folder))
    return enrich.route_predictions(scored).select("store", "trans_num", "cc_num", "is_fraud")


def reject_reasons(history: DataFrame, customers: DataFrame, customer_rows: int | None = None) -> DataFrame:
    """History rows that cannot be stored or trained on, with the first reason.

    ``customer_rows``, when known, bounds the number of distinct cards and
    spares a count before the broadcast decision.
    """
    cards = customers.select("cc_num").filter(F.col("cc_num").isNotNull()).distinct().withColumn(
        "_known", F.lit(True))
    rows = join_dimension(history, cards, "cc_num", how="left", dim_rows=customer_rows)
    ts = compose_trans_time("trans_date", "trans_time")
    reason = (F.when(F.col("cc_num").isNull(), F.lit("null_card"))
               .when(F.col("_known").isNull(), F.lit("unknown_card"))
               .when(ts.isNull(), F.lit("bad_time"))
               .when(F.col("is_fraud").isNull() | ~F.col("is_fraud").isin(0.0, 1.0), F.lit("bad_label"))
               .when(is_nan_or_null("amt") | is_nan_or_null("merch_lat") | is_nan_or_null("merch_long"),
                     F.lit("bad_number")))
    return rows.select("trans_num", "cc_num", reason.alias("reason")).filter(F.col("reason").isNotNull())


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The history rows set aside, each with the first reason that rules it out."""
    return reject_reasons(inputs.history(spark, folder), inputs.customers_raw(spark, folder, with_order=False),
                          inputs.customer_rows(spark, folder))


def same_second_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct payments on one card in the same second."""
    return collisions(inputs.history(spark, folder))


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each history row as one UTF-8 JSON message value."""
    hist = inputs.history(spark, folder)
    return encode_rows(hist, LABELLED_PAYMENT_SCHEMA.fieldNames(), keep=["trans_num"])


# DuckDB statements of what the reports above return, over views named
# after the input tables. They serve as independent checks in the tests.

SQL_STRICT_TS = ("CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
              "THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END")
SQL_TRANS_TIME = SQL_STRICT_TS.format(x="split_part(trans_date, 'T', 1) || ' ' || trans_time")
SQL_DOB_TS = ("CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}[+-][0-9]{2}:[0-9]{2}') "
           "THEN timezone('UTC', try_strptime(dob, '%Y-%m-%dT%H:%M:%S.%g%z')) END")
SQL_AGE = "CAST(trunc((DATE '2025-01-01' - CAST({dob} AS DATE)) / 365) AS INTEGER)"
SQL_HAV = ("pow(sin((radians(merch_lat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(merch_lat)) "
        "* pow(sin((radians(merch_long) - radians(long)) / 2), 2)")
SQL_DISTANCE = f"round(2 * 6371 * asin(sqrt(CASE WHEN ({SQL_HAV}) > 1 THEN 1 ELSE ({SQL_HAV}) END)), 2)"
SQL_LAST_CUSTOMER = (
    "cust AS (SELECT * FROM (SELECT *, row_number() OVER () AS _pos FROM cardholders) "
    "QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY _pos DESC) = 1)"
)
SQL_PROCESSED_CTE = (
    f"WITH {SQL_LAST_CUSTOMER}, "
    f"dim AS (SELECT cc_num, {SQL_AGE.format(dob=SQL_DOB_TS)} AS age, lat, long FROM cust), "
    f"processed AS (SELECT t.cc_num, t.trans_num, {SQL_TRANS_TIME} AS trans_time, t.category, t.merchant, "
    f"t.amt, t.merch_lat, t.merch_long, {SQL_DISTANCE} AS distance, d.age, t.is_fraud "
    f"FROM card_transactions t JOIN dim d ON t.cc_num = d.cc_num) "
)

CUSTOMER_AGE_SQL = f"SELECT cc_num, {SQL_AGE.format(dob=SQL_DOB_TS)} AS age FROM cardholders"

CUSTOMER_SCAN_SQL = (
    "SELECT cc_num, first, last, gender, street, city, state, zip, lat, long, job, "
    f"{SQL_DOB_TS} AS dob FROM cardholders"
)

HISTORY_SCAN_SQL = (
    "SELECT cc_num, first, last, trans_num, trans_date, trans_time, unix_time, category, merchant, "
    "amt, merch_lat, merch_long, is_fraud FROM card_transactions"
)

CUSTOMER_DIMENSION_SQL = (
    f"WITH {SQL_LAST_CUSTOMER} SELECT cc_num, {SQL_AGE.format(dob=SQL_DOB_TS)} AS age, lat, long FROM cust"
)

TRANS_DAY_SQL = "SELECT trans_num, split_part(trans_date, 'T', 1) AS trans_day FROM card_transactions"

TRANS_TIME_SQL = f"SELECT trans_num, {SQL_TRANS_TIME} AS trans_time FROM card_transactions"

PROCESSED_TRANSACTIONS_SQL = SQL_PROCESSED_CTE + "SELECT * FROM processed"

FRAUD_PAYMENTS_SQL = SQL_PROCESSED_CTE + "SELECT * FROM processed WHERE is_fraud = 1"

LEGITIMATE_PAYMENTS_SQL = SQL_PROCESSED_CTE + "SELECT * FROM processed WHERE is_fraud = 0"

MERCHANT_DISTANCE_SQL = SQL_PROCESSED_CTE + "SELECT trans_num, cc_num, distance FROM processed"

RAW_CUSTOMER_JOIN_SQL = (
    "SELECT t.cc_num, t.trans_num, t.amt, t.merch_lat, t.merch_long, c.lat, c.long, c.dob "
    "FROM card_transactions t JOIN cardholders c ON t.cc_num = c.cc_num"
)

RULE_ROUTING_SQL = SQL_PROCESSED_CTE + (
    ", scored AS (SELECT *, CASE WHEN amt IS NULL OR isnan(amt) OR distance IS NULL OR isnan(distance) THEN NULL "
    "WHEN amt + distance / 4 > 180 THEN 1e0 ELSE 0e0 END AS prediction FROM processed) "
    "SELECT CASE WHEN prediction = 1.0 THEN 'fraud' ELSE 'non_fraud' END AS store, trans_num, cc_num, "
    "prediction AS is_fraud FROM scored WHERE prediction IS NOT NULL"
)

HISTORY_REJECTS_SQL = (
    "WITH cards AS (SELECT DISTINCT cc_num FROM cardholders WHERE cc_num IS NOT NULL), "
    "r AS (SELECT t.trans_num, t.cc_num, CASE "
    "WHEN t.cc_num IS NULL THEN 'null_card' "
    "WHEN c.cc_num IS NULL THEN 'unknown_card' "
    f"WHEN ({SQL_TRANS_TIME}) IS NULL THEN 'bad_time' "
    "WHEN t.is_fraud IS NULL OR t.is_fraud NOT IN (0, 1) THEN 'bad_label' "
    "WHEN t.amt IS NULL OR isnan(t.amt) OR t.merch_lat IS NULL OR isnan(t.merch_lat) "
    "OR t.merch_long IS NULL OR isnan(t.merch_long) THEN 'bad_number' END AS reason "
    "FROM card_transactions t LEFT JOIN cards c ON t.cc_num = c.cc_num) "
    "SELECT * FROM r WHERE reason IS NOT NULL"
)

SAME_SECOND_SQL = (
    f"WITH r AS (SELECT cc_num, trans_num, {SQL_TRANS_TIME} AS trans_time FROM card_transactions) "
    "SELECT cc_num, trans_time, count(DISTINCT trans_num) AS n_payments, max(trans_num) AS kept_trans_num "
    "FROM r WHERE cc_num IS NOT NULL AND trans_time IS NOT NULL GROUP BY cc_num, trans_time "
    "HAVING count(DISTINCT trans_num) >= 2"
)


def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rows set aside by the load (history) and by the scoring stream (messages), counted by reason."""
    from cardwatch.streaming import messages as msg
    from cardwatch.sources.tables import read_messages

    history = quarantine_rejects(spark, folder).select(F.lit("history").alias("source"), "reason")
    decoded = msg.decoded(read_messages(spark, inputs.messages_path(folder)))
    stream = msg.rejects(decoded, inputs.dimension(spark, folder), dim_rows=inputs.customer_rows(spark, folder))
    both = history.unionByName(stream.select(F.lit("messages").alias("source"), "reason"))
    return both.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))
