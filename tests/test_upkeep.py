"""Settling predictions and compaction: laws, crashes at each step, and replays afterwards."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import store
from cardwatch.operators.upkeep import arrived_labels
from cardwatch.plans import inputs, upkeep
from cardwatch.session import work_dir
from cardwatch.sources.store import read_store_table, read_written, write_payments
from cardwatch.sources.tables import read_history
from tests.compare import diff, duck, duck_rows, rows_of, spark_rows

T0 = dt.datetime(2025, 1, 1, 10)
PAYMENT = ("store string, cc_num string, trans_time timestamp, trans_num string, category string, merchant string, amt double, "
           "merch_lat double, merch_long double, distance double, age int, is_fraud double, partition int, offset long")


def payments(spark, rows):
    """(store, card, second, payment id, label or prediction, offset); all other values are made up."""
    return spark.createDataFrame([(s, c, T0 + dt.timedelta(seconds=t) if t is not None else None, n, "c", "m", 1.0, 0.0, 0.0, 1.0, 30, f, 0, o)
                                  for s, c, t, n, f, o in rows], PAYMENT)


def contents(spark, root):
    return sorted((r.store, r.cc_num, r.trans_num, r.is_fraud, r.origin, r.write_id, r.batch_id) for r in read_written(spark, root).collect())


@pytest.fixture
def warehouse(spark):
    """One load and a stream run of two micro-batches."""
    root = work_dir(spark, "test-upkeep")
    write_payments(payments(spark, [("fraud", "1", 0, "a", 1.0, None), ("non_fraud", "2", 0, "b", 0.0, None)]), root, 1)
    write_payments(payments(spark, [("fraud", "1", 5, "c", 1.0, 0), ("non_fraud", "2", 5, "d", 0.0, 1)]), root, 2, 0, "model", ["partition", "offset"])
    write_payments(payments(spark, [("non_fraud", "2", 9, "e", 0.0, 2), ("non_fraud", "2", 5, "d", 0.0, 3)]), root, 2, 1, "model", ["partition", "offset"])
    return root


def labels_of(spark, pairs):
    return spark.createDataFrame(pairs, "trans_num string, label double")


def test_later_writes_and_replays_count_after_a_rewrite(spark, warehouse):
    upkeep.compact_payments(spark, warehouse)
    assert sorted((r[2], r[6]) for r in contents(spark, warehouse)) == [("a", 0), ("b", 0), ("c", 0), ("d", 1), ("e", 1)]
    # the last micro-batch is replayed and now stores one payment, in the other table
    write_payments(payments(spark, [("fraud", "2", 9, "e", 1.0, 2)]), warehouse, 2, 1, "model", ["partition", "offset"])
    write_payments(payments(spark, [("non_fraud", "3", 0, "f", 0.0, 4)]), warehouse, 2, 2, "model", ["partition", "offset"])
    rows = contents(spark, warehouse)
    assert [r for r in rows if r[2] in "ef"] == [("fraud", "2", "e", 1.0, "model", 2, 1), ("non_fraud", "3", "f", 0.0, "model", 2, 2)]
    # replayed again, it stores nothing at all
    write_payments(payments(spark, []), warehouse, 2, 1, "model", ["partition", "offset"])
    assert "e" not in {r[2] for r in contents(spark, warehouse)}
    upkeep.compact_payments(spark, warehouse)
    # the replay also took back the newer row of "d", whose older one the first compaction had removed
    assert {r[2] for r in contents(spark, warehouse)} == {"a", "b", "c", "f"}


def test_compaction_keeps_every_keyed_read(spark, odd):
    warehouse = work_dir(spark, "test-compact")
    upkeep.take_over(spark, *inputs.stores(spark, odd), warehouse)

    def reads():
        tables = [read_store_table(spark, warehouse, s) for s in ("fraud", "non_fraud")]
        keyed = store.upsert_by_key(*tables)
        return [spark_rows(df.select(*columns)) for df, columns in (
            (keyed, ["source", "cc_num", "trans_time", "trans_num", "write_id", "batch_id"]),
            (store.label_only_training_set(*tables), ["source", "cc_num", "trans_time", "trans_num", "write_id"]),
            (store.card_history(keyed), ["cc_num", "recency_rank", "trans_num", "source"]), (store.label_conflicts(*tables), ["cc_num", "trans_time", "newer"]))]

    before, n = reads(), read_written(spark, warehouse).count()
    upkeep.compact_payments(spark, warehouse)
    once = spark_rows(read_written(spark, warehouse))
    assert reads() == before and len(once[1]) < n
    assert spark.read.parquet(f"{warehouse}/keyless").count() == sum(df.filter("trans_time IS NULL").count() for df in inputs.stores(spark, odd))
    upkeep.compact_payments(spark, warehouse)
    assert spark_rows(read_written(spark, warehouse)) == once


def test_compacted_stores_match_sql(spark, odd):
    key = ["source", "cc_num", "trans_time", "origin", "trans_num", "write_id", "batch_id"]
    got = rows_of([r.asDict() for r in upkeep.compacted_stores(spark, odd).collect()], key)
    want = duck_rows(duck(odd), upkeep.COMPACTED_STORES_SQL, key)
    assert got == want, diff(got, want)


def test_settled_messages_follow_the_export(spark, sf001):
    found = upkeep.settled_predictions(spark, sf001).collect()
    history = read_history(spark, inputs.table_path(sf001, "later_transactions"), with_order=True).collect()
    labels = {r.trans_num: r.is_fraud for r in sorted(history, key=lambda r: r["_row"]) if r.is_fraud in (0.0, 1.0)}
    assert len({(r.partition, r.offset) for r in found}) == len(found) > 0
    assert {r.origin for r in found} == {"label", "model"}
    for r in found:
        assert r.label == labels.get(r.trans_num) and r.is_fraud == (r.prediction if r.label is None else r.label)
        assert r.store == ("fraud" if r.is_fraud == 1 else "non_fraud") and r.origin == ("model" if r.label is None else "label")


def test_the_last_valid_label_counts(spark):
    rows = [("a", 1.0, 0), ("a", 0.0, 1), ("a", None, 2), ("a", 2.0, 3), ("b", None, 4), (None, 1.0, 5)]
    df = spark.createDataFrame(rows, "trans_num string, is_fraud double, _row long").withColumn("_file", F.lit("f"))
    assert [tuple(r) for r in arrived_labels(df).collect()] == [("a", 0.0)]
