"""Drift of the model's inputs, delays of stored payments, and joins with very busy cards."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.operators import store
from cardwatch.operators.joins import join_busy_keys, join_dimension
from cardwatch.plans import inputs
from tests.compare import spark_rows


def brute_drift(train, stream):
    """feature -> (drift, unseen) from two pandas tables."""
    out = {}
    for c in ("category", "merchant"):
        p, q = (t[c].value_counts(normalize=True, dropna=False) for t in (train, stream))
        out[c] = p.sub(q, fill_value=0).abs().sum() / 2, int((~stream[c].isin(train[c])).sum())
    for c in ("distance", "amt", "age"):
        a, b = np.sort(train[c].astype(float)), np.sort(stream[c].astype(float))
        x = np.concatenate([a, b])
        out[c] = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max(), None
    return out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_busy_cards_do_not_fill_one_task(spark, how):
    n = 40_000
    card = F.when(F.col("id") % 3 == 0, "busy").when(F.col("id") % 3 == 1, F.concat(F.lit("c"), F.col("id") % 3000)).when(F.col("id") % 30 == 2, "unknown")
    facts = spark.range(0, n, 1, 8).select("id", card.alias("cc_num")).cache()
    dim = facts.select("cc_num").distinct().filter("cc_num <> 'unknown'").withColumn("age", F.length("cc_num"))
    joined = join_dimension(facts, dim, "cc_num", how, max_broadcast_rows=0)
    assert spark_rows(joined) == spark_rows(facts.join(F.broadcast(dim), "cc_num", how))
    assert joined.columns == ["cc_num", "id", "age"]
    sizes = [r["count"] for r in join_busy_keys(facts, dim, "cc_num", how).groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < n / 4
    assert joined.filter("cc_num = 'busy'").select(F.spark_partition_id()).distinct().count() == 8
    assert join_busy_keys(facts.limit(0), dim, "cc_num", how).count() == 0
