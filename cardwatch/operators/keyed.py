"""Keyed reads of append-only data: one row per key, the last written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   drop_null_keys: bool = True, total: bool = True) -> DataFrame:
    """Keep the first row of each key under ``order``.

    ``row_number() == 1`` lets Spark insert a map-side per-key limit before
    the shuffle, so repeated keys are thinned out before they move. Rows
    with a NULL key are rejects and are dropped when ``drop_null_keys``.
    """
    if drop_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        df = df.filter(cond)
    # ``total=False`` adds a hash of the remaining columns as a last key, so
    # the choice among rows tied on ``order`` never depends on arrival
    # order. It makes every column needed, so callers whose ties can only
    # be exact repeats leave it off and keep column pruning.
    tiebreak = [] if total else [F.xxhash64(*[F.col(c) for c in df.columns if c not in keys])]
    w = Window.partitionBy(*keys).orderBy(*order, *tiebreak)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def last_in_file_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last row of each key in file order (``_file``, ``_row``)."""
    return latest_per_key(df, keys, [F.col("_file").desc(), F.col("_row").desc()],
                          drop_null_keys=False, total=True)


def store_order() -> list[Column]:
    """Order of the stored payment tables: the newest write, then the newest
    micro-batch, then the greatest payment id."""
    return [F.col("write_id").desc_nulls_last(), F.col("batch_id").desc_nulls_last(),
            F.col("trans_num").desc_nulls_last()]

STORE_KEY = ["cc_num", "trans_time"]
