"""Keyed store reads, history ranking and the load job's laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import store
from cardwatch.plans import inputs
from cardwatch.schemas import STORED_PAYMENT_SCHEMA
from cardwatch.session import work_dir

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def _row(cc, t, tn, w, b=0, amt=1.0, origin="label", fraud=0.0):
    return (cc, t, tn, "c", "m", amt, 1.0, 1.0, 2.0, 30, fraud, origin, w, b)


def test_latest_write_wins_and_null_keys_drop(spark):
    rows = [_row("1", T0, "a", 1, amt=1.0), _row("1", T0, "b", 2, amt=2.0), _row("1", T0, "c", 2, 0, amt=3.0),
            _row("1", T0, "z", 1, 5, amt=4.0), _row(None, T0, "d", 9), _row("2", None, "e", 9),
            _row("3", T0, "f", 1), _row("3", T0, "f", 1)]
    df = spark.createDataFrame(rows, STORED_PAYMENT_SCHEMA)
    got = {(r.cc_num, r.trans_num, r.amt) for r in store.keyed_store(df).collect()}
    assert got == {("1", "c", 3.0), ("3", "f", 1.0)}


def test_card_history_matches_one_window(spark):
    # A busy card across several days and seconds, plus a key in both tables.
    rows = []
    for i in range(300):
        t = T0 + dt.timedelta(hours=7 * i)
        rows.append(("busy", t, f"t{i:04d}", "fraud" if i % 5 == 0 else "non_fraud"))
    rows.append(("busy", T0, "t0000", "non_fraud"))
    rows.append(("quiet", T0, "q1", "fraud"))
    df = spark.createDataFrame(rows, "cc_num string, trans_time timestamp, trans_num string, source string")
    got = sorted(tuple(r) for r in store.card_history(df).select("cc_num", "recency_rank", "trans_num",
                                                                  "source").collect())
    expected = []
    for cc in ("busy", "quiet"):
        mine = sorted([r for r in rows if r[0] == cc], key=lambda r: (-r[1].timestamp(), r[2], r[3]))
        expected += [(cc, i + 1, r[2], r[3]) for i, r in enumerate(mine)]
    assert got == sorted(expected)


def test_newer_load_replaces_a_key(spark):
    wd = work_dir(spark, "test-upsert")
    from cardwatch.sources.store import read_store_table, write_payments
    base = spark.createDataFrame([("fraud", "1", T0, "a", "c", "m", 5.0, 1.0, 1.0, 2.0, 30, 1.0)],
                                 "store string, cc_num string, trans_time timestamp, trans_num string, "
                                 "category string, merchant string, amt double, merch_lat double, "
                                 "merch_long double, distance double, age int, is_fraud double")
    write_payments(base, wd, write_id=1)
    write_payments(base.withColumn("amt", F.lit(9.0)), wd, write_id=2)
    got = store.keyed_store(read_store_table(spark, wd, "fraud")).collect()
    assert [(r.amt, r.write_id) for r in got] == [(9.0, 2)]


@pytest.mark.parametrize("n_fraud", [0])
def test_class_weights_need_both_classes(spark, n_fraud):
    from cardwatch.operators.weights import MissingClassError, class_weights
    df = spark.createDataFrame([(0.0,)] * 5, "is_fraud double")
    with pytest.raises(MissingClassError, match="class 1"):
        class_weights(df)
