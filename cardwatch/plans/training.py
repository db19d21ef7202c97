"""The training job and the reports built on a trained model pair."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import enrich, features, metrics, model, sampling, store, weights
from cardwatch.operators.enrich import stand_in_prediction
from cardwatch.plans import inputs
from cardwatch.session import configure, work_dir
from cardwatch.sources.runs import EXPERIMENT, RunStore, new_run


@dataclass
class Prepared:
    """Valid training input split by payment-id hash, with the fitted preprocessor."""

    valid: DataFrame
    train: DataFrame
    test: DataFrame
    preprocessor: PipelineModel | None
    counts: tuple[int, int]
    rejects: DataFrame
    cached: DataFrame

    def release(self) -> None:
        self.cached.unpersist()


def prepare(fraud: DataFrame, non_fraud: DataFrame, origins=("label",),
            fraction: float = 0.7, seed: int = 42, preprocess: bool = True) -> Prepared:
    """Training input as the job sees it.

    Latest row per key in each store (only ``origins``), minus rows with a
    NULL or NaN feature. The vocabulary and the class weights are taken
    over all valid rows, before the split; training rows are those labelled
    0 or 1 whose ``trans_num`` hashes into the training share. Without
    ``preprocess`` no preprocessor is fitted.
    """
    return prepare_rows(store.label_only_training_set(fraud, non_fraud, origins=origins), fraction, seed, preprocess)


def prepare_rows(rows: DataFrame, fraction: float = 0.7, seed: int = 42, preprocess: bool = True) -> Prepared:
    """The same for any labelled payments with the model's inputs; every row counts."""
    rows = rows.persist()
    valid = features.valid_rows(rows)
    preprocessor = features.fit_preprocessor(valid) if preprocess else None
    c = weights.class_counts(valid).first()
    counts = (c["n"], c["n_fraud"])
    weighted = weights.class_weights(valid, counts=counts).withColumn("label", F.col("is_fraud"))
    in_train = sampling.training_condition("is_fraud", {0: fraction, 1: fraction}, seed)
    return Prepared(valid, weighted.filter(in_train), weighted.filter(~in_train), preprocessor, counts,
                    features.feature_rejects(rows), rows)


def fit(prepared: Prepared, partitions: int | None = None, **forest_params) -> PipelineModel:
    examples = prepared.preprocessor.transform(prepared.train).select(
        "trans_num", "features", "label", "class_weight")
    return model.fit_forest(examples, partitions=partitions, **forest_params)


def holdout_scores(prepared: Prepared, preprocessor: PipelineModel, forest: PipelineModel) -> DataFrame:
    return model.score(preprocessor, forest, prepared.test).select(
        "trans_num", "label", "fraud_votes", "probability", "prediction")


def evaluate(scored: DataFrame) -> dict[str, float]:
    """Hold-out metrics of a scored frame with ``label``, ``probability``, ``prediction``."""
    scored = scored.persist()
    try:
        m = metrics.class_metrics(metrics.confusion_counts(scored))
        return {
            "auc": metrics.rank_auc(scored, "probability", "label"),
            "precision": m["precision_0"],
            "recall": metrics.require_recall(m, 0),
            "f1_score": m["f1_score"],
            "fraud_precision": m["precision_1"],
            "fraud_recall": metrics.require_recall(m, 1),
            "n_test": m["n"],
        }
    finally:
        scored.unpersist()


def training_job(spark: SparkSession, fraud: DataFrame, non_fraud: DataFrame, run_root: str,
                 experiment: str = EXPERIMENT, origins=("label",), partitions: int | None = None) -> dict:
    """Train, save both models, evaluate on the hold-out, then record the run.

    The models are saved first, so a failed evaluation does not lose them,
    and the run row comes last, so a reader never sees a run without models. Rows set aside for missing
    or NaN features are kept under ``<run_root>/rejects/run_id=<id>``.
    """
    configure(spark)
    run = new_run(experiment)
    prepared = prepare(fraud, non_fraud, origins=origins)
    try:
        forest = fit(prepared, partitions)
        runs = RunStore(spark, run_root)
        run["preprocessor_uri"], run["model_uri"] = runs.save_models(run["run_id"], prepared.preprocessor, forest)
        run.update(evaluate(holdout_scores(prepared, prepared.preprocessor, forest)))
        run["n_train"] = prepared.counts[0] - run["n_test"]
        if origins is None:
            run["n_model_rows"] = prepared.valid.filter(F.col("origin") == "model").count()
        prepared.rejects.write.mode("append").parquet(f"{run_root.rstrip('/')}/rejects/run_id={run['run_id']}")
        run["ended_at"] = dt.datetime.now(dt.timezone.utc)
        runs.append(run)
        return run
    finally:
        prepared.release()


# Model pairs trained on one folder in this process, reused by the reports
# that only need "a pair trained on the stores".
_TRAINED: dict[tuple, str] = {}


def trained_run_root(spark: SparkSession, folder: str, origins=("label",)) -> str:
    key = (spark.sparkContext.applicationId, folder, origins)
    if key not in _TRAINED:
        root = work_dir(spark, "runs")
        training_job(spark, *inputs.stores(spark, folder), run_root=root, origins=origins)
        _TRAINED[key] = root
    return _TRAINED[key]


def load_trained_pair(spark: SparkSession, folder: str) -> tuple[dict, PipelineModel, PipelineModel]:
    return RunStore(spark, trained_run_root(spark, folder)).load_latest()


RUN_COLUMNS = ["run_id", "experiment", "started_at", "n_train", "n_test", "auc", "precision", "recall",
               "f1_score", "fraud_precision", "fraud_recall"]


def training_job_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trains on the stored labelled payments and returns the recorded run."""
    root = work_dir(spark, "runs")
    run = training_job(spark, *inputs.stores(spark, folder), run_root=root)
    _TRAINED[(spark.sparkContext.applicationId, folder, ("label",))] = root
    return RunStore(spark, root).runs().filter(F.col("run_id") == run["run_id"]).select(*RUN_COLUMNS)


def retrain_with_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Retrains with the model's stored predictions taken as labels too."""
    root = work_dir(spark, "runs")
    run = training_job(spark, *inputs.stores(spark, folder), run_root=root, origins=None)
    return RunStore(spark, root).runs().filter(F.col("run_id") == run["run_id"]).select(
        "run_id", "experiment", "n_model_rows", "n_train", "n_test", "auc", "precision", "recall", "f1_score")


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fits the weighted forest and describes it, with its hold-out AUC."""
    configure(spark)
    prepared = prepare(*inputs.stores(spark, folder))
    try:
        forest = fit(prepared)
        rf = model.forest_of(forest)
        auc = metrics.rank_auc(holdout_scores(prepared, prepared.preprocessor, forest), "probability", "label")
        depth = max(t.depth for t in rf.trees)
        return metrics.one_row(spark, {"num_trees": rf.getNumTrees, "num_features": rf.numFeatures,
                                       "max_depth": depth, "holdout_auc": auc},
                               "num_trees int, num_features int, max_depth int, holdout_auc double")
    finally:
        prepared.release()


def _scored_holdout_path(spark: SparkSession, folder: str, reload: bool) -> str:
    """Scores the hold-out with a freshly fitted pair (or the pair reloaded
    from the run store) and writes it out, so the result no longer depends
    on cached state."""
    configure(spark)
    prepared = prepare(*inputs.stores(spark, folder))
    out = work_dir(spark, "scored")
    try:
        forest = fit(prepared)
        pre = prepared.preprocessor
        if reload:
            runs = RunStore(spark, work_dir(spark, "runs"))
            run = new_run()
            run["preprocessor_uri"], run["model_uri"] = runs.save_models(run["run_id"], pre, forest)
            runs.append(run)
            _, pre, forest = runs.load_latest()
        holdout_scores(prepared, pre, forest).write.parquet(out)
    finally:
        prepared.release()
    return out


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The hold-out scored by the fitted pair: fraud votes, probability, prediction."""
    return spark.read.parquet(_scored_holdout_path(spark, folder, reload=False))


def load_models(spark: SparkSession, folder: str) -> DataFrame:
    """The hold-out scored by the pair reloaded from the newest run."""
    return spark.read.parquet(_scored_holdout_path(spark, folder, reload=True))


def save_models(spark: SparkSession, folder: str) -> DataFrame:
    """Saves a fitted pair under a new run and returns where they are."""
    configure(spark)
    prepared = prepare(*inputs.stores(spark, folder))
    try:
        forest = fit(prepared)
        runs = RunStore(spark, work_dir(spark, "runs"))
        run = new_run()
        run["preprocessor_uri"], run["model_uri"] = runs.save_models(run["run_id"], prepared.preprocessor, forest)
        runs.append(run)
        return runs.runs().select("run_id", "preprocessor_uri", "model_uri")
    finally:
        prepared.release()


def log_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Records the rule score's hold-out metrics as a new run."""
    configure(spark)
    rows = features.valid_rows(store.label_only_training_set(*inputs.stores(spark, folder)))
    holdout = stand_in_prediction(rows.filter(~sampling.in_training_hash("trans_num"))).withColumn(
        "label", F.col("is_fraud")).persist()
    try:
        m = metrics.class_metrics(metrics.confusion_counts(holdout.filter(F.col("prediction").isNotNull())))
        run = new_run()
        run.update({"auc": metrics.rank_auc(holdout, "score", "label"), "precision": m["precision_0"],
                    "recall": metrics.require_recall(m, 0), "f1_score": m["f1_score"],
                    "fraud_precision": m["precision_1"], "fraud_recall": m.get("recall_1")})
    finally:
        holdout.unpersist()
    runs = RunStore(spark, work_dir(spark, "runs"))
    runs.append(run)
    return runs.runs().select("experiment", "run_id", "run_name", "started_at", "auc", "precision",
                              "recall", "f1_score")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero entries of each valid stored row's feature vector."""
    configure(spark)
    valid = features.valid_rows(store.label_only_training_set(*inputs.stores(spark, folder)))
    pre = features.fit_preprocessor(valid)
    vectors = pre.transform(valid).withColumn("label", F.col("is_fraud"))
    return features.vector_entries(vectors, "features", keep=["trans_num", "label"])


def batch_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole enriched history scored by a pair trained on the stores."""
    configure(spark)
    _, pre, forest = load_trained_pair(spark, folder)
    processed = enrich.processed_transactions(inputs.history(spark, folder), inputs.dimension(spark, folder),
                                              dim_rows=inputs.customer_rows(spark, folder))
    scored = model.score(pre, forest, features.valid_rows(processed))
    return scored.select("trans_num", "cc_num", "is_fraud", "probability", "prediction")


def training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted training rows with their category and merchant indices."""
    configure(spark)
    prepared = prepare(*inputs.stores(spark, folder), preprocess=False)
    rows = features.slots(prepared.train, features.vocabulary(prepared.valid))
    return rows.select("trans_num", F.col("category_slot").alias("category_idx"),
                       F.col("merchant_slot").alias("merchant_idx"), "distance", "amt", "age",
                       "label", "class_weight")
