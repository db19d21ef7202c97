"""The three jobs run in order, as they are deployed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans import inputs
from cardwatch.plans.etl import etl_job
from cardwatch.plans.training import training_job
from cardwatch.session import configure, work_dir
from cardwatch.sources.store import read_store_table
from cardwatch.streaming.scoring import SCORED_COLUMNS, scoring_job, written_by


def load_train_score(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the history into new stores, trains on them, and scores the topic with that run.

    The scoring stream appends its predictions to the same stores the load
    wrote, which is where the next training run would read them.
    """
    configure(spark)
    wd = work_dir(spark, "load-train-score")
    warehouse, runs = f"{wd}/warehouse", f"{wd}/runs"
    customers = inputs.table_path(folder, inputs.CUSTOMER_TABLE)
    etl_job(spark, customers, inputs.table_path(folder, inputs.HISTORY_TABLE), warehouse, as_of=inputs.AS_OF)
    training_job(spark, read_store_table(spark, warehouse, "fraud"), read_store_table(spark, warehouse, "non_fraud"),
                 run_root=runs)
    write_id = scoring_job(spark, inputs.messages_path(folder), customers, runs, warehouse, f"{wd}/checkpoint",
                           as_of=inputs.AS_OF)
    return written_by(spark, warehouse, write_id).select(*SCORED_COLUMNS)
