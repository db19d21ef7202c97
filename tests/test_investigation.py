"""Analysts' reports against brute force, on busy cards, ties and missing values."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.functions.columns import haversine_km
from cardwatch.operators import behaviour
from cardwatch.operators.reconcile import reconcile
from cardwatch.plans import investigation

PAYMENT = "trans_num string, cc_num string, trans_time timestamp, merchant string, amt double, merch_lat double, merch_long double"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def payments(spark):
    """Made-up payments of few cards and shops, many in the same second, with gaps of several days."""
    draw = np.random.default_rng(3)
    some = lambda *values: values[draw.integers(len(values))]
    start = dt.datetime(2024, 2, 27, tzinfo=dt.timezone.utc)
    times = (0, 1, 43_200, 86_399)
    rows = [(f"t{i}", some("a", "a", "b", ""), start + dt.timedelta(days=int(some(0, 1, 2, 6, 7, 20)), seconds=some(*times)),
             some("x", "X", "y", "", None), some(1.5, 2.0, math.nan, None), some(10.0, 11.0, None), some(20.0, 21.0)) for i in range(150)]
    rows.append(("only", "c", start, "x", 1.0, 10.0, 20.0))
    return spark.createDataFrame(rows, PAYMENT).cache()


def test_card_behaviour_equals_brute_force(spark, payments):
    rows = payments.withColumn("sec", F.unix_timestamp("trans_time")).collect()
    want, places = {}, []
    for r in rows:
        past = [p for p in rows if p.cc_num == r.cc_num and p.sec < r.sec]
        day = [p for p in past if r.sec - p.sec <= 86_400]
        last = max(past, key=lambda p: (p.sec, p.trans_num), default=None)
        spent = sum(p.amt for p in day if p.amt is not None and not math.isnan(p.amt))
        want[r.trans_num] = len(day), spent, last and r.sec - last.sec, r.merchant not in [p.merchant for p in past]
        if last:
            places.append((r.trans_num, last.merch_lat, last.merch_long, r.merch_lat, r.merch_long))
    km = spark.createDataFrame(places, "id string, a double, b double, c double, d double").select("id", haversine_km("a", "b", "c", "d").alias("km"))
    km = {r.id: r.km for r in km.collect()}
    found = behaviour.card_behaviour(payments).collect()
    assert len(found) == len(rows)
    assert {r.trans_num: (r.n_day, r.amt_day, r.secs_since_last, r.new_merchant) for r in found} == want
    assert {r.trans_num: r.km_from_last for r in found} == {r.trans_num: km.get(r.trans_num) for r in rows}
    assert behaviour.card_behaviour(payments.limit(0)).count() == 0


def test_card_behaviour_reads_payments_once(payments):
    plan = plan_of(behaviour.card_behaviour(payments))
    assert "Join" not in plan and plan.count("Exchange") == 3


def test_card_behaviour_spreads_a_busy_card(spark):
    n, at = 20_000, F.timestamp_seconds(1_700_000_000 + F.col("id") * 600)
    one_card = spark.range(n).select(F.col("id").cast("string").alias("trans_num"), F.lit("busy").alias("cc_num"), at.alias("trans_time"),
                                     F.lit("shop").alias("merchant"), *[F.lit(1.0).alias(c) for c in ("amt", "merch_lat", "merch_long")])
    merges = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merges, "false")
    try:
        sizes = [r["count"] for r in behaviour.card_behaviour(one_card).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(merges, "true")
    assert sum(sizes) == n and max(sizes) < n / 4


@pytest.mark.parametrize("max_frauds", [None, 400, 10**9])
def test_common_purchase_points_equal_brute_force(spark, max_frauds):
    draw, start, day = np.random.default_rng(5), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 86_400
    some = lambda *values: values[draw.integers(len(values))]
    # payments made up for the test: some exactly 30 days before a card's first fraud, or in the same second
    rows = [(f"c{draw.integers(60)}", some("x", "X", "y", "", None), start + dt.timedelta(seconds=int(some(0, 1, 9 * day, 30 * day, 30 * day + 1, 50 * day))),
             some(0, 0, 0, 0, 0, 1, None)) for _ in range(400)]
    frauds, visits = {}, {}
    for card, _, at, fraud in rows:
        if fraud == 1:
            frauds[card] = min(at, frauds.get(card, at))
    for card, merchant, at, fraud in rows:
        if fraud == 0 and (card not in frauds or at < frauds[card]):
            soon = card in frauds and (frauds[card] - at).total_seconds() <= 30 * day
            cards = visits.setdefault(merchant, {})
            cards[card] = cards.get(card, False) or soon
    payments = spark.createDataFrame(rows, "cc_num string, merchant string, trans_time timestamp, is_fraud int")
    found = behaviour.common_purchase_points(payments, max_frauds=max_frauds).collect()
    assert {r.merchant: (r.n_cards, r.n_defrauded, r.rate) for r in found} == {
        m: (len(c), sum(c.values()), sum(c.values()) / len(c)) for m, c in visits.items()}
    assert len(found) == len(visits) == 5
    assert behaviour.common_purchase_points(payments.limit(0), max_frauds=max_frauds).count() == 0


def test_common_purchase_points_prepare_payments_once(spark, sf001):
    found = investigation.common_purchase_points(spark, sf001)
    found.collect()
    assert "ReusedExchange" in plan_of(found)


def test_reconcile_with_repeated_and_missing_ids(spark):
    at, later = (dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2))
    schema = "trans_num string, cc_num string, event_time timestamp, category string, merchant string, amt double"
    # payments made up for the test
    exported = spark.createDataFrame([
        ("same", "1", at, "food", None, math.nan), ("one of two", "1", at, "food", "x", 2.0), ("other", "1", at, "food", "x", 2.0),
        ("known other", None, at, "food", "x", 2.0), ("unsent", "1", at, "food", "x", 2.0), ("corrected", "1", at, "food", "x", 2.0),
        (None, "1", at, "food", "x", 2.0)], schema)
    published = spark.createDataFrame([
        ("same", "1", at, "food", None, math.nan), ("one of two", "2", at, "food", "X", 2.0), ("one of two", "1", later, "food", "x", 3.0),
        ("other", "1", later, "food", "x", None), ("known other", "1", at, "Food", "x", 2.0), ("extra", "1", at, "food", "x", 2.0),
        ("extra", "1", at, "food", "x", 2.0), ("known extra", "1", at, "food", "x", 2.0), (None, "1", at, "food", "x", 2.0)], schema)
    corrected = spark.createDataFrame([(x,) for x in ("corrected", "corrected", "same", "known other", "known extra", "elsewhere", None, None)], "trans_num string")
    found = reconcile(exported, published, corrected)
    rows, alone = found.collect(), (None,) * 5
    assert {r.trans_num: tuple(r)[1:] for r in rows} == {
        "other": ("differs", False, True, False, False, True), "known other": ("differs", True, False, True, False, False),
        "unsent": ("not_published", *alone), None: ("not_published", *alone),
        "extra": ("not_exported", *alone), "known extra": ("not_exported", *alone)}
    assert len(rows) == 6
    assert reconcile(exported.limit(0), published.limit(0), corrected).count() == 0


def test_reconcile_shuffles_each_input_once(spark, sf001):
    assert plan_of(investigation.reconcile_export(spark, sf001)).count("Exchange") == 3
