"""Reports over the stored payment tables and the run store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import features, metrics, sampling, store, weights
from cardwatch.operators.enrich import stand_in_prediction
from cardwatch.plans import inputs
from cardwatch.sources.runs import latest_runs

SPLIT_COLUMNS = ["source", "cc_num", "trans_time", "trans_num", "is_fraud"]


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Both stores as keyed tables: the last-written row per card and time."""
    return store.upsert_by_key(*inputs.stores(spark, folder))


def scan_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each store as training input: seven columns, latest row per key, all origins."""
    return upsert_by_key(spark, folder).select(
        "source", "cc_num", "trans_time", "category", "merchant", "distance", "amt", "age", "is_fraud")


def training_input(spark: SparkSession, folder: str, origins=("label",)) -> DataFrame:
    return store.label_only_training_set(*inputs.stores(spark, folder), origins=origins)


def label_only_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows of both stores, latest per key in each table."""
    return training_input(spark, folder).select(
        "source", "cc_num", "trans_time", "trans_num", "category", "merchant",
        "distance", "amt", "age", "is_fraud")


def union_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row of both tables, as stored."""
    return store.union_labelled(*inputs.stores(spark, folder))


def card_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's stored payments newest first, with a recency rank."""
    return store.card_history(upsert_by_key(spark, folder))


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys stored in both tables and which holds the newer write."""
    return store.label_conflicts(*inputs.stores(spark, folder))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training input size and fraud count."""
    return weights.class_counts(training_input(spark, folder))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """A class weight on every training input row; each class weighs half."""
    return weights.class_weights(training_input(spark, folder)).select(
        "source", "cc_num", "trans_time", "is_fraud", "class_weight")


def stratified_train_sample(spark: SparkSession, folder: str) -> DataFrame:
    """About 70% of each class, chosen by a seeded hash of the payment id."""
    return sampling.stratified_train_sample(training_input(spark, folder)).select(*SPLIT_COLUMNS)


def holdout_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every training input row the hash split leaves out."""
    return sampling.holdout_by_id(training_input(spark, folder)).select(*SPLIT_COLUMNS)


def sampled_train_split(spark: SparkSession, folder: str) -> DataFrame:
    """A Bernoulli 70% sample of each class, seed 42."""
    return sampling.sampled_train_split(training_input(spark, folder)).select(*SPLIT_COLUMNS)


HOLDOUT_PROJECTION = ["category", "merchant", "distance", "amt", "age", "is_fraud"]


def holdout_except(spark: SparkSession, folder: str) -> DataFrame:
    """All projected rows except, distinctly, any equal to a training row."""
    rows = training_input(spark, folder)
    train = rows.filter(sampling.in_training_hash("trans_num"))
    return sampling.holdout_except(rows.select(*HOLDOUT_PROJECTION), train.select(*HOLDOUT_PROJECTION))


def holdout_rows(spark: SparkSession, folder: str, origins=("label",)) -> DataFrame:
    """Valid training input rows that hash into the hold-out."""
    rows = features.valid_rows(training_input(spark, folder, origins))
    return rows.filter(~sampling.in_training_hash("trans_num"))


def rule_scored_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return stand_in_prediction(holdout_rows(spark, folder)).withColumn("label", F.col("is_fraud"))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows counted by true and predicted label (rule score)."""
    scored = rule_scored_holdout(spark, folder).filter(F.col("prediction").isNotNull())
    return metrics.confusion_counts(scored)


def _rule_metrics(spark: SparkSession, folder: str) -> dict:
    return metrics.class_metrics(confusion_counts(spark, folder))


def metric_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Precision of label 0 (legitimate payments) on the hold-out."""
    m = _rule_metrics(spark, folder)
    return metrics.one_row(spark, {"precision": m["precision_0"]}, "precision double")


def metric_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Recall of label 0 on the hold-out."""
    m = _rule_metrics(spark, folder)
    return metrics.one_row(spark, {"recall": metrics.require_recall(m, 0)}, "recall double")


def metric_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Class-size-weighted F1 on the hold-out."""
    m = _rule_metrics(spark, folder)
    return metrics.one_row(spark, {"f1_score": m["f1_score"]}, "f1_score double")


def metric_precision_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Precision of label 1 (fraud) on the hold-out."""
    m = _rule_metrics(spark, folder)
    return metrics.one_row(spark, {"fraud_precision": m["precision_1"]}, "fraud_precision double")


def metric_recall_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Recall of label 1 (fraud) on the hold-out."""
    m = _rule_metrics(spark, folder)
    return metrics.one_row(spark, {"fraud_recall": metrics.require_recall(m, 1)}, "fraud_recall double")


def metric_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rank AUC of the rule score on the hold-out."""
    auc = metrics.rank_auc(rule_scored_holdout(spark, folder), "score", "label")
    return metrics.one_row(spark, {"auc": auc}, "auc double")


def metric_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of the rule score from about 1,000 score bins, as MLlib's evaluator computes it."""
    auc = metrics.binned_auc(rule_scored_holdout(spark, folder), "score", "label", 1000)
    return metrics.one_row(spark, {"auc": auc}, "auc double")


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The category and merchant vocabulary of the valid training input."""
    return features.vocabulary(features.valid_rows(training_input(spark, folder)))


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """The newest run of each experiment in the run store."""
    return latest_runs(inputs.runs(spark, folder)).select(
        "experiment", "run_id", "run_name", "status", "started_at", "preprocessor_uri", "model_uri")


# DuckDB statements of what the reports above return, over views named
# after the input tables. They serve as independent checks in the tests.

# Stored times are instants; they are returned as plain UTC timestamps.
_STORE_COLS = ("cc_num, timezone('UTC', trans_time) AS trans_time, trans_num, category, merchant, amt, merch_lat, "
               "merch_long, distance, age, is_fraud, origin, write_id, batch_id")
_KEYED = (
    "SELECT '{src}' AS source, {cols} FROM {table} WHERE cc_num IS NOT NULL AND trans_time IS NOT NULL {extra} "
    "QUALIFY row_number() OVER (PARTITION BY cc_num, trans_time ORDER BY write_id DESC NULLS LAST, "
    "batch_id DESC NULLS LAST, trans_num DESC NULLS LAST) = 1"
)
_UPSERTED = (
    "(" + _KEYED.format(src="fraud", cols=_STORE_COLS, table="fraud_transactions", extra="")
    + ") UNION ALL (" + _KEYED.format(src="non_fraud", cols=_STORE_COLS, table="non_fraud_transactions", extra="")
    + ")"
)
_LABELLED = (
    "(" + _KEYED.format(src="fraud", cols=_STORE_COLS, table="fraud_transactions", extra="AND origin = 'label'")
    + ") UNION ALL (" + _KEYED.format(src="non_fraud", cols=_STORE_COLS, table="non_fraud_transactions",
                                      extra="AND origin = 'label'")
    + ")"
)
_IS_TRAIN = "coalesce(substr(md5('42:' || trans_num), 1, 8) < 'b3333333', false)"
_VALID = "distance IS NOT NULL AND NOT isnan(distance) AND amt IS NOT NULL AND NOT isnan(amt) AND age IS NOT NULL"
_HOLDOUT = (
    f"holdout AS (SELECT *, is_fraud AS label, amt + distance / 4 AS score, "
    f"CASE WHEN amt + distance / 4 > 180 THEN 1e0 ELSE 0e0 END AS prediction "
    f"FROM ({_LABELLED}) WHERE {_VALID} AND NOT {_IS_TRAIN})"
)
_CONFUSION = (
    f"WITH {_HOLDOUT}, cm AS (SELECT count_if(label = 0 AND prediction = 0) AS tn, "
    "count_if(label = 0 AND prediction = 1) AS fp, count_if(label = 1 AND prediction = 0) AS fn, "
    "count_if(label = 1 AND prediction = 1) AS tp FROM holdout) "
)

KEYED_STORES_SQL = f"SELECT * FROM ({_UPSERTED})"

TRAINING_SCAN_SQL = (
    f"SELECT source, cc_num, trans_time, category, merchant, distance, amt, age, is_fraud FROM ({_UPSERTED})"
)

LABELLED_INPUT_SQL = (
    "SELECT source, cc_num, trans_time, trans_num, category, merchant, distance, amt, age, is_fraud "
    f"FROM ({_LABELLED})"
)

STORE_UNION_SQL = (
    "SELECT 'fraud' AS source, cc_num, category, merchant, distance, amt, age, is_fraud FROM fraud_transactions "
    "UNION ALL SELECT 'non_fraud', cc_num, category, merchant, distance, amt, age, is_fraud "
    "FROM non_fraud_transactions"
)

CARD_HISTORY_SQL = (
    "SELECT cc_num, CAST(row_number() OVER (PARTITION BY cc_num ORDER BY trans_time DESC, trans_num, source) "
    f"AS INTEGER) AS recency_rank, trans_time, trans_num, source FROM ({_UPSERTED})"
)

LABEL_CONFLICTS_SQL = (
    f"WITH k AS ({_UPSERTED}), f AS (SELECT * FROM k WHERE source = 'fraud'), "
    "n AS (SELECT * FROM k WHERE source = 'non_fraud') "
    "SELECT f.cc_num, f.trans_time, f.trans_num AS fraud_trans_num, n.trans_num AS non_fraud_trans_num, "
    "f.write_id AS fraud_write_id, n.write_id AS non_fraud_write_id, "
    "CASE WHEN (f.write_id, f.batch_id) > (n.write_id, n.batch_id) THEN 'fraud' "
    "WHEN (f.write_id, f.batch_id) < (n.write_id, n.batch_id) THEN 'non_fraud' ELSE 'tie' END AS newer "
    "FROM f JOIN n ON f.cc_num = n.cc_num AND f.trans_time = n.trans_time"
)

CLASS_COUNTS_SQL = (
    "SELECT count(*) AS n, count_if(is_fraud = 1) AS n_fraud, count(*) - count_if(is_fraud = 1) AS n_other "
    f"FROM ({_LABELLED})"
)

CLASS_WEIGHTS_SQL = (
    f"WITH t AS ({_LABELLED}), c AS (SELECT count(*) AS n, count_if(is_fraud = 1) AS n1 FROM t) "
    "SELECT source, cc_num, trans_time, is_fraud, CASE WHEN is_fraud = 1 THEN n / (2.0 * n1) "
    "ELSE n / (2.0 * (n - n1)) END AS class_weight FROM t, c"
)

HASH_TRAINING_ROWS_SQL = (
    f"SELECT source, cc_num, trans_time, trans_num, is_fraud FROM ({_LABELLED}) "
    f"WHERE is_fraud IN (0, 1) AND {_IS_TRAIN}"
)

HASH_HOLDOUT_ROWS_SQL = (
    f"SELECT source, cc_num, trans_time, trans_num, is_fraud FROM ({_LABELLED}) "
    f"WHERE NOT (coalesce(is_fraud IN (0, 1), false) AND {_IS_TRAIN})"
)

HOLDOUT_EXCEPT_SQL = (
    f"WITH t AS ({_LABELLED}) "
    "SELECT category, merchant, distance, amt, age, is_fraud FROM t EXCEPT "
    f"SELECT category, merchant, distance, amt, age, is_fraud FROM t WHERE {_IS_TRAIN}"
)

CONFUSION_COUNTS_SQL = (
    f"WITH {_HOLDOUT} SELECT label, prediction, count(*) AS n FROM holdout GROUP BY label, prediction"
)

LEGITIMATE_PRECISION_SQL = _CONFUSION + (
    "SELECT CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS precision FROM cm"
)

LEGITIMATE_RECALL_SQL = _CONFUSION + "SELECT tn / (tn + fp) AS recall FROM cm"

FRAUD_PRECISION_SQL = _CONFUSION + (
    "SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS fraud_precision FROM cm"
)

FRAUD_RECALL_SQL = _CONFUSION + "SELECT tp / (tp + fn) AS fraud_recall FROM cm"

WEIGHTED_F1_SQL = _CONFUSION + (
    ", pr AS (SELECT CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, "
    "CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0, "
    "CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, "
    "CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1, tn + fp AS n0, tp + fn AS n1 FROM cm) "
    "SELECT ((CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END) * n0 "
    "+ (CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END) * n1) / (n0 + n1) AS f1_score FROM pr"
)

RANK_AUC_SQL = (
    f"WITH {_HOLDOUT}, r AS (SELECT label, rank() OVER (ORDER BY score) + "
    "(count(*) OVER (PARTITION BY score) - 1) / 2.0 AS rk FROM holdout WHERE label IN (0, 1)) "
    "SELECT (sum(rk) FILTER (WHERE label = 1) - count_if(label = 1) * (count_if(label = 1) + 1) / 2.0) "
    "/ (count_if(label = 1) * count_if(label = 0)) AS auc FROM r"
)

VOCABULARY_SQL = (
    f"WITH v AS (SELECT * FROM ({_LABELLED}) WHERE {_VALID}), "
    "c AS (SELECT 'category' AS column_name, category AS value, count(*) AS n FROM v "
    "WHERE category IS NOT NULL GROUP BY category UNION ALL "
    "SELECT 'merchant', merchant, count(*) FROM v WHERE merchant IS NOT NULL GROUP BY merchant) "
    "SELECT column_name, value, n, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY n DESC, value) - 1 AS INTEGER) AS idx FROM c"
)

LATEST_RUN_SQL = (
    "SELECT experiment, run_id, run_name, status, timezone('UTC', started_at) AS started_at, preprocessor_uri, "
    "model_uri FROM model_runs "
    "QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY started_at DESC, run_id) = 1"
)

TRAINING_EXAMPLES_SQL = (
    f"WITH v AS (SELECT * FROM ({_LABELLED}) WHERE {_VALID}), "
    "c AS (SELECT count(*) AS n, count_if(is_fraud = 1) AS n1 FROM v), "
    f"voc AS ({VOCABULARY_SQL}) "
    "SELECT v.trans_num, vc.idx AS category_idx, vm.idx AS merchant_idx, v.distance, v.amt, v.age, "
    "v.is_fraud AS label, CASE WHEN v.is_fraud = 1 THEN c.n / (2.0 * c.n1) ELSE c.n / (2.0 * (c.n - c.n1)) END "
    "AS class_weight FROM v CROSS JOIN c "
    "LEFT JOIN voc vc ON vc.column_name = 'category' AND vc.value = v.category "
    "LEFT JOIN voc vm ON vm.column_name = 'merchant' AND vm.value = v.merchant "
    f"WHERE {_IS_TRAIN.replace('trans_num', 'v.trans_num')}"
)
