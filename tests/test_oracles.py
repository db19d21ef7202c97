"""Each batch report against an independent DuckDB statement of its result."""

import pytest

from cardwatch.plans import  stored
from tests.compare import diff


def test_binned_auc_close_to_exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = stored.metric_auc(spark, folder).first()["auc"]
    binned = stored.metric_auc_binned(spark, folder).first()["auc"]
    assert abs(exact - binned) <= 0.01
