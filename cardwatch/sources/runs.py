"""The run store: one row per training run, plus the saved model pairs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cardwatch.schemas import RUN_SCHEMA

EXPERIMENT = "fraud-detection"
RUN_NAME_PREFIX = "fraud_detection_"

# Extra run columns recorded by our training job.
RUN_EXTRA = [StructField("n_train", LongType()), StructField("n_test", LongType()),
             StructField("fraud_precision", DoubleType()), StructField("fraud_recall", DoubleType()),
             StructField("n_model_rows", LongType())]
FULL_RUN_SCHEMA = StructType(RUN_SCHEMA.fields + RUN_EXTRA)


class NoModelError(RuntimeError):
    """There is no run with a saved model pair to load."""


def new_run(experiment: str = EXPERIMENT, started_at: dt.datetime | None = None) -> dict:
    # The stored time keeps its zone, so it is right whatever zone the driver runs in.
    started_at = started_at or dt.datetime.now(dt.timezone.utc)
    return {"run_id": uuid.uuid4().hex, "experiment": experiment,
            "run_name": f"{RUN_NAME_PREFIX}{started_at.replace(tzinfo=None)}", "status": "FINISHED",
            "started_at": started_at}


def latest_runs(runs: DataFrame) -> DataFrame:
    """The newest run of each experiment, whatever its status or metrics.

    Equal start times go to the smallest ``run_id``.
    """
    w = Window.partitionBy("experiment").orderBy(F.col("started_at").desc_nulls_last(),
                                                 F.col("run_id").asc())
    return runs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


class RunStore:
    """Runs in a Parquet table at ``<root>/runs``; models under ``<root>/models/<run_id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = f"{self.root}/runs"

    def model_paths(self, run_id: str) -> tuple[str, str]:
        base = f"{self.root}/models/{run_id}"
        return f"{base}/preprocessor", f"{base}/model"

    def save_models(self, run_id: str, preprocessor: PipelineModel, model: PipelineModel) -> tuple[str, str]:
        pre_path, model_path = self.model_paths(run_id)
        preprocessor.write().overwrite().save(pre_path)
        model.write().overwrite().save(model_path)
        return pre_path, model_path

    def append(self, run: dict) -> DataFrame:
        """Append one run row (after its models are saved)."""
        row = {f.name: run.get(f.name) for f in FULL_RUN_SCHEMA.fields}
        df = self.spark.createDataFrame([tuple(row[f.name] for f in FULL_RUN_SCHEMA.fields)], FULL_RUN_SCHEMA)
        df.write.mode("append").parquet(self.table)
        return df

    def runs(self) -> DataFrame:
        return self.spark.read.schema(FULL_RUN_SCHEMA).parquet(self.table)

    def latest(self, experiment: str = EXPERIMENT) -> dict:
        rows = latest_runs(self.runs().filter(F.col("experiment") == experiment)).collect()
        if not rows:
            raise NoModelError(f"no run of experiment {experiment!r} in {self.table}")
        return rows[0].asDict()

    def load_latest(self, experiment: str = EXPERIMENT) -> tuple[dict, PipelineModel, PipelineModel]:
        """Load the model pair of the experiment's newest run, once."""
        run = self.latest(experiment)
        if not run.get("preprocessor_uri") or not run.get("model_uri"):
            raise NoModelError(f"newest run {run['run_id']} of {experiment!r} "
                               f"(status {run.get('status')}) has no saved models")
        return run, PipelineModel.load(run["preprocessor_uri"]), PipelineModel.load(run["model_uri"])
