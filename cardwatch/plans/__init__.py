"""Jobs and folder-level reports.

Every report takes ``(spark, folder)``, where ``folder`` holds one Parquet
file per input table (``cardholders``, ``card_transactions``,
``txn_messages``, ``fraud_transactions``, ``non_fraud_transactions``,
``model_runs``), and returns a DataFrame.
"""
