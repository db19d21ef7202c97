"""Reports without a SQL statement, checked by round trips and agreement laws."""

import math

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.json import decode_payments
from cardwatch.plans import ingest, inputs, stored, training
from cardwatch.schemas import LABELLED_PAYMENT_SCHEMA


def _norm(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_encoded_history_decodes_to_itself(spark, odd):
    enc = ingest.encode_json(spark, odd)
    back = decode_payments(enc.select(F.col("trans_num").alias("plain_trans_num"), "value"),
                           LABELLED_PAYMENT_SCHEMA, keep=("plain_trans_num",))
    cols = LABELLED_PAYMENT_SCHEMA.fieldNames()
    assert back.filter(~F.col("valid_json")).count() == 0
    assert back.filter(~F.col("plain_trans_num").eqNullSafe(F.col("trans_num"))).count() == 0
    got = sorted(map(_norm, back.select(*cols).collect()), key=repr)
    want = sorted(map(_norm, inputs.history(spark, odd).select(*cols).collect()), key=repr)
    assert got == want


def test_reloaded_models_equal_fresh_scores(spark, sf001):
    fresh = sorted(map(tuple, training.score_batch(spark, sf001).collect()))
    loaded = sorted(map(tuple, training.load_models(spark, sf001).collect()))
    assert fresh == loaded
    assert all(r[3] == r[2] / 100 for r in fresh)


def test_logged_run_matches_metric_reports(spark, sf001):
    row = training.log_run_metrics(spark, sf001).first()
    assert row.experiment == "fraud-detection" and row.run_name.startswith("fraud_detection_")
    assert row.auc == pytest.approx(stored.metric_auc(spark, sf001).first()[0])
    assert row.precision == pytest.approx(stored.metric_precision(spark, sf001).first()[0])
    assert row.recall == pytest.approx(stored.metric_recall(spark, sf001).first()[0])
    assert row.f1_score == pytest.approx(stored.metric_f1(spark, sf001).first()[0])


def test_retraining_on_predictions_counts_model_rows(spark, sf001):
    row = training.retrain_with_predictions(spark, sf001).first()
    assert row.n_model_rows > 0
    assert all(0.0 <= getattr(row, k) <= 1.0 for k in ("auc", "precision", "recall", "f1_score"))
