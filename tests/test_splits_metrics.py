"""Splits, weights and metric formulas on small hand-made rows."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import metrics, sampling, weights
from cardwatch.plans import stored


def test_class_weights_balance_each_half(spark):
    df = spark.createDataFrame([(1.0,)] * 2 + [(0.0,)] * 7 + [(2.0,)], "is_fraud double")
    rows = weights.class_weights(df).collect()
    fraud = sum(r.class_weight for r in rows if r.is_fraud == 1.0)
    other = sum(r.class_weight for r in rows if r.is_fraud != 1.0)
    assert fraud == pytest.approx(5.0) and other == pytest.approx(5.0)
    assert {r.class_weight for r in rows if r.is_fraud == 1.0} == {2.5}
    assert {r.class_weight for r in rows if r.is_fraud == 0.0} == {0.625}


def test_hash_split_is_complete_disjoint_and_stable(spark, odd):
    rows = stored.training_input(spark, odd)
    train = sampling.stratified_train_sample(rows)
    test = sampling.holdout_by_id(rows)
    keys = ["source", "cc_num", "trans_time"]
    assert train.count() + test.count() == rows.count()
    assert train.join(test, keys).count() == 0
    again = sampling.stratified_train_sample(rows.repartition(7)).select(*keys)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, train.select(*keys).collect()))


def test_hash_threshold_is_seventy_percent():
    assert sampling.hash_threshold(0.7) == "b3333333"


def test_sampled_split_within_tolerance(spark, odd):
    rows = stored.training_input(spark, odd)
    kept = sampling.sampled_train_split(rows)
    for label in (0.0, 1.0):
        n = rows.filter(F.col("is_fraud") == label).count()
        k = kept.filter(F.col("is_fraud") == label).count()
        assert abs(k - 0.7 * n) <= 4 * (0.21 * n) ** 0.5 + 1


def test_except_is_distinct(spark):
    a = spark.createDataFrame([("a",), ("a",), ("b",), ("b",)], "x string")
    t = spark.createDataFrame([("a",)], "x string")
    assert [r.x for r in sampling.holdout_except(a, t).collect()] == ["b"]


def _confusion(spark, tn, fp, fn, tp):
    rows = [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(1.0, 1.0)] * tp
    return metrics.confusion_counts(spark.createDataFrame(rows, "label double, prediction double"))


def test_per_class_metrics(spark):
    m = metrics.class_metrics(_confusion(spark, 6, 2, 1, 1))
    assert m["precision_0"] == pytest.approx(6 / 7) and m["recall_0"] == pytest.approx(0.75)
    assert m["precision_1"] == pytest.approx(1 / 3) and m["recall_1"] == pytest.approx(0.5)
    assert m["f1_score"] == pytest.approx(0.72, abs=1e-9)


def test_never_predicted_class_has_zero_precision(spark):
    m = metrics.class_metrics(_confusion(spark, 5, 0, 3, 0))
    assert m["precision_1"] == 0.0


def test_recall_of_missing_class_raises(spark):
    m = metrics.class_metrics(_confusion(spark, 5, 1, 0, 0))
    with pytest.raises(weights.MissingClassError, match="class 1"):
        metrics.require_recall(m, 1)


def test_rank_auc_small_example(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.4, 1.0), (0.4, 0.0), (0.1, 0.0)], "score double, label double")
    assert metrics.rank_auc(df) == pytest.approx(0.875)


def test_rank_auc_equals_pair_count_across_buckets(spark):
    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 400)), float(rnd.random() < 0.3)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "score double, label double")
    pos = [s for s, l in rows if l == 1.0]
    neg = [s for s, l in rows if l == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    brute = wins / (len(pos) * len(neg))
    assert metrics.rank_auc(df, buckets=5) == pytest.approx(brute, abs=1e-12)
    assert metrics.rank_auc(df, buckets=2000) == pytest.approx(brute, abs=1e-12)
    assert metrics.binned_auc(df) == pytest.approx(brute, abs=0.01)
