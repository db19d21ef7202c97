"""Reports for fraud analysts: card behaviour, common purchase points, and gaps between export and topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import parse_event_time
from cardwatch.operators import behaviour
from cardwatch.operators.keyed import last_in_file_order
from cardwatch.operators.reconcile import reconcile
from cardwatch.plans import inputs
from cardwatch.plans.ingest import SQL_DISTANCE, SQL_TRANS_TIME
from cardwatch.plans.streams import SQL_DECODED, SQL_EVENT_TIME
from cardwatch.schemas import LATER_HISTORY_TABLE
from cardwatch.session import configure
from cardwatch.sources.tables import read_history, read_messages, table_path
from cardwatch.streaming import messages as msg


def card_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment of the history with what its card did before."""
    return behaviour.card_behaviour(behaviour.current_payments(inputs.history(spark, folder, with_order=True)))


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants by the share of their cards that were defrauded soon after."""
    history = inputs.history(spark, folder, with_order=True)
    return behaviour.common_purchase_points(behaviour.current_payments(history), max_frauds=history.filter("is_fraud = 1").count())


def reconcile_export(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that the later export or the topic lacks, or that arrived with other values."""
    configure(spark)
    export = last_in_file_order(read_history(spark, table_path(folder, LATER_HISTORY_TABLE), with_order=True), ["trans_num"])
    messages = msg.decoded(read_messages(spark, inputs.messages_path(folder))).filter("valid_json")
    return reconcile(export.withColumn("event_time", parse_event_time("trans_date", "trans_time")), messages,
                     inputs.history(spark, folder).select("trans_num"))


# DuckDB statements of the same reports, over views named after the input tables.

_CURRENT = (
    "WITH p AS (SELECT * EXCLUDE (trans_time), t AS trans_time, epoch(t)::BIGINT AS sec FROM ("
    f"SELECT *, {SQL_TRANS_TIME} AS t FROM (SELECT *, row_number() OVER () AS _pos FROM card_transactions) "
    "QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY _pos DESC) = 1) WHERE cc_num IS NOT NULL AND t IS NOT NULL)"
)

CARD_BEHAVIOUR_SQL = _CURRENT + f""", w AS (
  SELECT *, count(*) OVER day AS n_day, coalesce(sum(CASE WHEN isnan(amt) THEN 0 ELSE amt END) OVER day, 0) AS amt_day,
         max({{'sec': sec, 'trans_num': trans_num, 'lat': merch_lat, 'long': merch_long}}) OVER earlier AS prev,
         sec = min(sec) OVER (PARTITION BY cc_num, merchant) AS new_merchant
  FROM p WINDOW day AS (PARTITION BY cc_num ORDER BY sec RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
                earlier AS (PARTITION BY cc_num ORDER BY sec RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT trans_num, cc_num, trans_time, n_day, amt_day, sec - prev.sec AS secs_since_last, {SQL_DISTANCE} AS km_from_last, new_merchant
FROM (SELECT *, prev.lat AS lat, prev.long AS long FROM w)
"""

COMMON_PURCHASE_POINTS_SQL = _CURRENT + """, f AS (SELECT cc_num, min(sec) AS fraud FROM p WHERE is_fraud = 1 GROUP BY cc_num),
c AS (SELECT merchant, cc_num, bool_or(coalesce(fraud - sec <= 30 * 86400, false)) AS soon
      FROM p LEFT JOIN f USING (cc_num) WHERE is_fraud = 0 AND (fraud IS NULL OR sec < fraud) GROUP BY merchant, cc_num)
SELECT merchant, count(*) AS n_cards, count(*) FILTER (soon) AS n_defrauded, count(*) FILTER (soon) / count(*) AS rate
FROM c GROUP BY merchant
"""

RECONCILED_EXPORT_SQL = "WITH " + SQL_DECODED + f""",
e AS (SELECT *, {SQL_EVENT_TIME} AS event_time FROM (SELECT *, row_number() OVER () AS _pos FROM later_transactions)
      QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY _pos DESC) = 1),
b AS (SELECT coalesce(e.trans_num, d.trans_num) AS trans_num, bool_or(e.trans_num IS NOT NULL) AS in_export, bool_or(d.trans_num IS NOT NULL) AS on_topic,
             NOT bool_or(d.cc_num IS NOT DISTINCT FROM e.cc_num) AS card, NOT bool_or(d.event_time IS NOT DISTINCT FROM e.event_time) AS time,
             NOT bool_or(d.category IS NOT DISTINCT FROM e.category) AS category, NOT bool_or(d.merchant IS NOT DISTINCT FROM e.merchant) AS merchant,
             NOT bool_or(d.amt IS NOT DISTINCT FROM e.amt) AS amt
      FROM (SELECT * FROM d WHERE ok AND trans_num IS NOT NULL) d FULL JOIN e ON d.trans_num = e.trans_num GROUP BY 1),
r AS (SELECT *, CASE WHEN NOT in_export THEN 'not_exported' WHEN NOT on_topic THEN 'not_published'
                     WHEN card OR time OR category OR merchant OR amt THEN 'differs' END AS finding FROM b)
SELECT trans_num, finding, CASE WHEN finding = 'differs' THEN card END AS card_differs, CASE WHEN finding = 'differs' THEN time END AS time_differs,
       CASE WHEN finding = 'differs' THEN category END AS category_differs, CASE WHEN finding = 'differs' THEN merchant END AS merchant_differs,
       CASE WHEN finding = 'differs' THEN amt END AS amt_differs
FROM r WHERE finding IS NOT NULL AND NOT (finding = 'not_published' AND trans_num IN (SELECT trans_num FROM card_transactions))
"""
