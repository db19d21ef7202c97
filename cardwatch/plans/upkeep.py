"""Upkeep of the payment stores: settling predictions, compaction, and taking over other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import upkeep
from cardwatch.plans import inputs
from cardwatch.plans.training import trained_run_root
from cardwatch.schemas import LATER_HISTORY_TABLE, STORED_PAYMENT_SCHEMA
from cardwatch.session import configure, work_dir
from cardwatch.sources.rewrites import current_owners, last_batches, rewrite_rows, up_to
from cardwatch.sources.store import WRITTEN_SCHEMA, read_written, replace_rows
from cardwatch.sources.tables import read_history, table_path
from cardwatch.streaming.scoring import scoring_job, written_by


def settle_predictions(spark: SparkSession, labels: DataFrame, warehouse: str) -> bool:
    """Replaces stored predictions by the labels that have arrived (``trans_num, label``, one row per payment).

    Both payment tables change in one step. Only the stream runs that hold
    such predictions are rewritten. Settling again changes nothing; returns
    whether anything did.
    """
    configure(spark)
    owners = current_owners(spark, warehouse)
    stored = read_written(spark, warehouse, owners)
    runs = [r["write_id"] for r in upkeep.refuted_or_confirmed(stored, labels).select("write_id").distinct().collect()]
    if not runs:
        return False
    batches = last_batches(stored.filter(F.col("write_id").isin(runs)))
    rewrite_rows(upkeep.with_labels(stored.filter(up_to(batches)), labels), warehouse, owners, batches)
    return True


def compact_payments(spark: SparkSession, warehouse: str) -> None:
    """Rewrites both payment tables without superseded and repeated rows, in fewer files.

    Every keyed read returns the same rows as before. Rows without a key
    are set aside under ``<warehouse>/keyless``. Loads and streams may go on
    meanwhile: what they append is left alone. Only a micro-batch that is
    replayed during the rewrite could be overlooked, so do not restart a
    crashed stream before this has ended.
    """
    configure(spark)
    owners = current_owners(spark, warehouse)
    stored = read_written(spark, warehouse, owners)
    batches = last_batches(stored)
    if not batches:
        return
    rows = stored.filter(up_to(batches))
    replace_rows(upkeep.without_key(rows), f"{warehouse.rstrip('/')}/keyless", {"version": owners.version + 1})
    rewrite_rows(upkeep.without_superseded(rows), warehouse, owners, batches)


def take_over(spark: SparkSession, fraud: DataFrame, non_fraud: DataFrame, warehouse: str) -> None:
    """Brings payment tables that were stored elsewhere into a warehouse, with their write and batch ids."""
    parts = [df.select(*STORED_PAYMENT_SCHEMA.fieldNames(), F.lit(None).cast("int").alias("partition"),
                       F.lit(None).cast("long").alias("offset"), F.lit(store).alias("store"))
             for store, df in (("fraud", fraud), ("non_fraud", non_fraud))]
    rows = parts[0].unionByName(parts[1])
    owners = current_owners(spark, warehouse)
    rewrite_rows(rows.select(*WRITTEN_SCHEMA.fieldNames()), warehouse, owners, last_batches(rows))


def settled_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the topic, settles the predictions with the next labelled export, and shows both for each message."""
    configure(spark)
    wd = work_dir(spark, "settle")
    warehouse = f"{wd}/warehouse"
    write_id = scoring_job(spark, inputs.messages_path(folder), table_path(folder, inputs.CUSTOMER_TABLE),
                           trained_run_root(spark, folder), warehouse, f"{wd}/checkpoint", as_of=inputs.AS_OF)
    labels = upkeep.arrived_labels(read_history(spark, table_path(folder, LATER_HISTORY_TABLE), with_order=True))
    # The folders the stream wrote stay in place, so the predictions can still be read from them.
    predicted = written_by(spark, warehouse, write_id).select("partition", "offset", F.col("is_fraud").alias("prediction"))
    settle_predictions(spark, labels, warehouse)
    settled = written_by(spark, warehouse, write_id).join(predicted, ["partition", "offset"])
    label = F.when(F.col("origin") == "label", F.col("is_fraud"))
    return settled.select("partition", "offset", "store", "trans_num", label.alias("label"), "prediction", "is_fraud", "origin")


def compacted_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Takes both stored payment tables into a warehouse, compacts them there, and returns what is left."""
    configure(spark)
    warehouse = f"{work_dir(spark, 'compact')}/warehouse"
    take_over(spark, *inputs.stores(spark, folder), warehouse)
    compact_payments(spark, warehouse)
    return read_written(spark, warehouse).select(F.col("store").alias("source"), *STORED_PAYMENT_SCHEMA.fieldNames())


# What compaction leaves, as a DuckDB statement over views named after the
# input tables. Rows that tie in the whole order may differ in other columns.
COMPACTED_STORES_SQL = """
WITH both_tables AS (
  SELECT 'fraud' AS source, * FROM fraud_transactions UNION ALL SELECT 'non_fraud', * FROM non_fraud_transactions)
SELECT * FROM both_tables WHERE trans_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, cc_num, trans_time, origin
                           ORDER BY write_id DESC, batch_id DESC, trans_num DESC) = 1
"""
