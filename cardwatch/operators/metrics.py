"""Hold-out metrics: confusion counts, per-class precision and recall,
class-size-weighted F1 and the area under the ROC curve."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.operators.weights import MissingClassError


def confusion_counts(df: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows counted by (true label, predicted label)."""
    return (df.groupBy(F.col(label).cast("double").alias("label"),
                       F.col(prediction).cast("double").alias("prediction"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def _cells(confusion: DataFrame) -> dict[tuple[float, float], int]:
    # The confusion table has at most (#labels x #predictions) rows.
    return {(r["label"], r["prediction"]): r["n"] for r in confusion.collect()}


def class_metrics(confusion: DataFrame) -> dict[str, float]:
    """Precision, recall and F1 per class, and the class-size-weighted F1.

    Keys: ``precision_<c>`` and, for classes with rows, ``recall_<c>`` and
    ``f1_<c>``, for c in 0 and 1; ``f1_score`` weights the F1 of every
    label present by its share of rows; ``n`` counts the rows. Precision of
    a class never predicted is 0.0; recall of a class without rows is left
    out (asking for it raises).
    """
    cells = {k: v for k, v in _cells(confusion).items() if k[0] is not None}
    total = sum(cells.values())

    def scores(c: float) -> tuple[float, float | None, int]:
        tp = cells.get((c, c), 0)
        predicted = sum(n for (_, p), n in cells.items() if p == c)
        actual = sum(n for (lab, _), n in cells.items() if lab == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / actual if actual else None
        return precision, recall, actual

    def f1(p: float, r: float) -> float:
        return 2 * p * r / (p + r) if p + r else 0.0

    out: dict[str, float] = {"n": total}
    for c in (0.0, 1.0):
        precision, recall, _ = scores(c)
        out[f"precision_{int(c)}"] = precision
        if recall is not None:
            out[f"recall_{int(c)}"] = recall
            out[f"f1_{int(c)}"] = f1(precision, recall)
    weighted = 0.0
    for c in sorted({lab for lab, _ in cells}):
        precision, recall, actual = scores(c)
        weighted += f1(precision, recall or 0.0) * actual / total
    out["f1_score"] = weighted
    return out


def require_recall(metrics: dict[str, float], cls: int) -> float:
    key = f"recall_{cls}"
    if key not in metrics:
        name = "fraud" if cls == 1 else "non-fraud"
        raise MissingClassError(f"recall of class {cls} ({name}) is undefined: no rows of that class")
    return metrics[key]


def _bucket_bounds(scores: DataFrame, col: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    cuts = scores.approxQuantile(col, probs, 1.0 / (4 * buckets)) if buckets > 1 else []
    return sorted(set(c for c in cuts if c is not None and math.isfinite(c)))


def rank_auc(df: DataFrame, score: str = "score", label: str = "label",
             buckets: int | None = None) -> float:
    """Exact area under the ROC curve (the Mann-Whitney rank form).

    AUC = (pairs where the fraud row scores higher + half the tied pairs)
    / (n1 · n0), over rows labelled 0 or 1. Rows are first counted per
    distinct score. The count of lower-scored legitimate rows below each
    score is a prefix sum, computed without a global single-task window:
    score ranges from approximate quantiles split the distinct scores into
    balanced buckets; a window runs within each bucket, and the bucket
    totals (one row per bucket) give each bucket's offset.
    """
    spark = df.sparkSession
    rows = df.filter(F.col(label).isin(0.0, 1.0) & F.col(score).isNotNull())
    per_score = (rows.groupBy(F.col(score).cast("double").alias("s"))
                     .agg(F.count_if(F.col(label) == 1.0).alias("pos"),
                          F.count_if(F.col(label) == 0.0).alias("neg")))
    per_score = per_score.persist()
    try:
        totals = per_score.agg(F.sum("pos").alias("n1"), F.sum("neg").alias("n0"),
                               F.count(F.lit(1)).alias("k")).first()
        n1, n0, k = totals["n1"] or 0, totals["n0"] or 0, totals["k"]
        if not n1:
            raise MissingClassError("AUC is undefined: no rows of class 1 (fraud)")
        if not n0:
            raise MissingClassError("AUC is undefined: no rows of class 0 (non-fraud)")
        if buckets is None:
            buckets = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), k // 10000 + 1))
        bounds = _bucket_bounds(per_score, "s", buckets)
        bucketed = per_score.withColumn("_b", F.lit(0.0))
        if bounds:
            bucketed = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="s", outputCol="_b",
                                  handleInvalid="keep").transform(per_score)
        in_bucket = Window.partitionBy("_b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
        below = bucketed.withColumn("_neg_below", F.coalesce(F.sum("neg").over(in_bucket), F.lit(0)))
        bucket_totals = bucketed.groupBy("_b").agg(F.sum("neg").alias("_bneg"))
        # One row per bucket: a bounded table, safe to window and broadcast.
        earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        offsets = bucket_totals.select("_b", F.coalesce(F.sum("_bneg").over(earlier), F.lit(0)).alias("_off"))
        wins = (below.join(F.broadcast(offsets), "_b")
                     .agg(F.sum(F.col("pos").cast("double") * (F.col("_neg_below") + F.col("_off"))
                                + F.col("pos") * F.col("neg") * F.lit(0.5)).alias("w"))
                     .first()["w"])
        return float(wins) / (float(n1) * float(n0))
    finally:
        per_score.unpersist()


def binned_auc(df: DataFrame, score: str = "score", label: str = "label",
               num_bins: int = 1000) -> float:
    """Area under the ROC curve from scores down-sampled to about ``num_bins`` bins.

    This is MLlib's binary evaluator: thresholds from the sorted distinct
    scores, grouped into equal-count bins, trapezoid rule.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = df.filter(F.col(label).isin(0.0, 1.0) & F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label",
                                       metricName="areaUnderROC", numBins=num_bins)
    return float(ev.evaluate(rows))


def one_row(spark: SparkSession, values: dict, ddl: str) -> DataFrame:
    """A one-row result frame for a computed metric."""
    names = [part.strip().split(" ")[0] for part in ddl.split(",")]
    return spark.createDataFrame([tuple(values[n] for n in names)], ddl)
