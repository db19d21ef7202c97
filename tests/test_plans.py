"""Physical plans: pruned scans, pushed filters, broadcast joins, no Python in the hot path."""

from cardwatch.plans import ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_and_stays_in_the_jvm(spark, sf001):
    plan = _plan(ingest.filter_fraud(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "IsNotNull(cc_num)" in plan


def test_history_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(ingest.merchant_distance(spark, sf001))
    scan = [line for line in plan.splitlines() if "card_transactions" in line and "ReadSchema" in line]
    assert scan, plan
    assert "first" not in scan[0].split("ReadSchema")[1]
    assert "unix_time" not in scan[0].split("ReadSchema")[1]


def test_only_busy_cards_of_a_large_dimension_are_broadcast(spark, sf001):
    from cardwatch.operators.enrich import processed_transactions
    from cardwatch.operators.joins import BUSY_SHARE
    from cardwatch.plans import inputs
    from tests.compare import spark_rows

    history, dim = inputs.history(spark, sf001), inputs.dimension(spark, sf001)
    hinted = processed_transactions(history, dim)
    shuffled = processed_transactions(history, dim, max_broadcast_rows=0)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "SortMergeJoin" not in _plan(hinted)
        plan = _plan(shuffled)
        assert plan.count("SortMergeJoin") == plan.count("BroadcastHashJoin") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    busy = history.groupBy("cc_num").count().filter(f"count * {BUSY_SHARE} > {history.count()}").count()
    assert 0 < busy < BUSY_SHARE
    assert spark_rows(shuffled) == spark_rows(hinted)
