"""The class-weighted random forest: fitting and scoring."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Forest settings: 100 trees, seed 42, depth 5, 32 bins, gini impurity,
# bootstrap samples and automatic feature subsets.
FOREST_PARAMS = {
    "numTrees": 100,
    "seed": 42,
    "maxDepth": 5,
    "maxBins": 32,
    "impurity": "gini",
    "bootstrap": True,
    "featureSubsetStrategy": "auto",
}

#: Each partition sends its own statistics of every node of every tree, so small ones cost more than they save.
PARTITION_ROWS, MIN_PARTITIONS = 50_000, 16


def forest_partitions(examples: DataFrame) -> int:
    """As many partitions as the rows need, and at most the session's number of shuffle partitions."""
    needed = max(-(-examples.count() // PARTITION_ROWS), MIN_PARTITIONS)
    return min(needed, int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def fit_forest(examples: DataFrame, partitions: int | None = None, **overrides) -> PipelineModel:
    """Fits the forest on ``features, label, class_weight`` rows.

    The bootstrap draws per input partition, so rows are first placed by
    a hash of ``trans_num`` into a number of partitions that depends on
    their count, and sorted: the same rows give the same forest under any
    upstream partitioning.
    """
    if partitions is None:
        partitions = forest_partitions(examples)
    order = ["trans_num"] if "trans_num" in examples.columns else []
    rows = examples.repartition(partitions, *order) if order else examples.repartition(partitions)
    if order:
        rows = rows.sortWithinPartitions("trans_num", "label", "class_weight")
    params = dict(FOREST_PARAMS, **overrides)
    rf = RandomForestClassifier(featuresCol="features", labelCol="label",
                                weightCol="class_weight", **params)
    rows = rows.persist()
    try:
        return Pipeline(stages=[rf]).fit(rows)
    finally:
        rows.unpersist()


def forest_of(model: PipelineModel):
    return model.stages[-1]


def score(preprocessor: PipelineModel, model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``fraud_votes``, ``probability`` and ``prediction``.

    ``fraud_votes`` is the sum over trees of the fraud share in the leaf
    reached; ``probability`` is that divided by the number of trees, and
    ``prediction`` is 1.0 only when it exceeds 0.5.
    """
    n_trees = forest_of(model).getNumTrees
    scored = model.transform(preprocessor.transform(df))
    votes = vector_to_array("rawPrediction")[1]
    out = (scored.withColumn("fraud_votes", votes)
                 .drop("probability", "prediction")
                 .withColumn("probability", F.col("fraud_votes") / F.lit(float(n_trees)))
                 .withColumn("prediction", F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))))
    drop = [c for c in out.columns if c.endswith("_idx") or c.endswith("_ohe")] + ["features", "rawPrediction"]
    return out.drop(*drop)
