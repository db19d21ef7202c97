"""Train/hold-out splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_prefix(trans_num: str | Column = "trans_num", seed: int | str = 42) -> Column:
    """First 8 hex digits of ``md5('<seed>:' || trans_num)``."""
    c = F.col(trans_num) if isinstance(trans_num, str) else trans_num
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), c)), 1, 8)


def hash_threshold(fraction: float) -> str:
    """The hex prefix below which a share ``fraction`` of hashes fall."""
    return format(int(fraction * 16 ** 8), "08x")


def in_training_hash(trans_num: str | Column = "trans_num", fraction: float = 0.7,
                     seed: int = 42) -> Column:
    """True for payments whose id hashes into the training share; never NULL."""
    return F.coalesce(hash_prefix(trans_num, seed) < F.lit(hash_threshold(fraction)), F.lit(False))


def stratified_train_sample(df: DataFrame, label: str = "is_fraud",
                            fractions: dict | None = None, seed: int = 42) -> DataFrame:
    """Training rows chosen by a seeded hash of the payment id.

    Each label listed in ``fractions`` keeps that share of its rows; other
    labels are never chosen. The choice depends only on ``trans_num``, so
    it is the same on every run and under any partitioning.
    """
    return df.filter(training_condition(label, fractions, seed))


def training_condition(label: str = "is_fraud", fractions: dict | None = None,
                       seed: int = 42) -> Column:
    fractions = fractions or {0: 0.7, 1: 0.7}
    cond = F.lit(False)
    for value, frac in fractions.items():
        cond = cond | ((F.col(label) == float(value)) & in_training_hash("trans_num", frac, seed))
    return F.coalesce(cond, F.lit(False))


def holdout_by_id(df: DataFrame, label: str = "is_fraud", fractions: dict | None = None,
                  seed: int = 42) -> DataFrame:
    """The complement of :func:`stratified_train_sample`: together they are the input."""
    return df.filter(~training_condition(label, fractions, seed))


def sampled_train_split(df: DataFrame, label: str = "is_fraud", fractions: dict | None = None,
                        seed: int = 42) -> DataFrame:
    """Bernoulli sample per label, as ``DataFrame.sampleBy`` draws it.

    Which rows are kept depends on partitioning; prefer the hash split for
    anything that must be reproducible.
    """
    fractions = fractions or {0.0: 0.7, 1.0: 0.7}
    return df.sampleBy(label, {float(k): v for k, v in fractions.items()}, seed)


def holdout_except(all_rows: DataFrame, train_rows: DataFrame) -> DataFrame:
    """EXCEPT DISTINCT: each distinct row of ``all_rows`` equal to no training row."""
    return all_rows.subtract(train_rows)
