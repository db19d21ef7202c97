"""Vocabulary, encoding, the forest and the run store."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cardwatch.operators import features, model
from cardwatch.operators.metrics import rank_auc
from cardwatch.plans import stored, training
from cardwatch.session import work_dir
from cardwatch.sources.runs import NoModelError, RunStore, new_run


def test_vocabulary_by_count_then_text(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("c", "y"), ("c", "y")], "category string, merchant string")
    v = {(r.column_name, r.value): r.idx for r in features.vocabulary(df).collect()}
    assert v[("category", "c")] == 0 and v[("category", "a")] == 1 and v[("category", "b")] == 2


def test_one_hot_has_a_slot_per_value_and_zero_for_unseen(spark):
    fit_rows = spark.createDataFrame([("b", "x", 1.0, 2.0, 3), ("a", "x", 1.0, 2.0, 3), ("c", "y", 1.0, 2.0, 3),
                                      ("c", "y", 1.0, 2.0, 3)],
                                     "category string, merchant string, distance double, amt double, age int")
    pre = features.fit_preprocessor(fit_rows)
    new = spark.createDataFrame([("c", "y", 5.0, 6.0, 7), ("zzz", None, 5.0, 6.0, 7)],
                                "category string, merchant string, distance double, amt double, age int")
    vecs = [list(r[0]) for r in pre.transform(new).select(vector_to_array("features")).collect()]
    assert vecs[0] == [1.0, 0.0, 0.0, 0.0, 1.0, 5.0, 6.0, 7.0]
    assert vecs[1] == [0.0, 0.0, 0.0, 0.0, 0.0, 5.0, 6.0, 7.0]
    slots = features.slots(new, features.vocabulary(fit_rows)).select("category_slot", "merchant_slot").collect()
    assert [tuple(r) for r in slots] == [(0, 1), (None, None)]


def test_vector_entries_of_sparse_dense_and_null_vectors(spark):
    rows = [(1, Vectors.sparse(9, [2, 7], [1.5, 0.0])), (2, Vectors.dense([0.0, 3.0, 4.0])), (3, None), (4, Vectors.dense([]))]
    df = spark.createDataFrame(rows, StructType([StructField("id", IntegerType()), StructField("features", VectorUDT())]))
    found = features.vector_entries(df, keep=["id"])
    assert found.columns == ["id", "position", "value"]
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1.5), (2, 1, 3.0), (2, 2, 4.0)]


@pytest.fixture(scope="module")
def trained(spark, sf001):
    root = training.trained_run_root(spark, sf001)
    return root, RunStore(spark, root).latest()


def test_training_run_is_recorded_after_models(spark, trained):
    root, run = trained
    runs = RunStore(spark, root)
    assert runs.runs().count() == 1
    latest, pre, forest = runs.load_latest()
    assert latest["run_id"] == run["run_id"]
    assert 0.8 <= run["auc"] <= 1.0
    for key in ("precision", "recall", "f1_score", "fraud_precision", "fraud_recall"):
        assert 0.0 <= run[key] <= 1.0


def test_reloaded_pair_scores_identically_and_in_any_partitioning(spark, trained, sf001):
    root, _ = trained
    _, pre, forest = RunStore(spark, root).load_latest()
    prepared = training.prepare(*training.inputs.stores(spark, sf001))
    try:
        a = training.holdout_scores(prepared, pre, forest)
        b = training.holdout_scores(prepared, pre, forest).repartition(5)
        key = ["trans_num", "label"]
        ra = sorted(map(tuple, a.collect()))
        rb = sorted(map(tuple, b.collect()))
        assert ra == rb
        assert all(0.0 <= r[3] <= 1.0 and r[4] == (1.0 if r[3] > 0.5 else 0.0) for r in ra)
        assert rank_auc(a, "probability", "label") >= 0.8
        assert a.select(*key).distinct().count() == a.count()
    finally:
        prepared.release()


def test_missing_models_fail_clearly(spark):
    runs = RunStore(spark, work_dir(spark, "test-empty-runs"))
    run = new_run()
    run["status"] = "RUNNING"
    runs.append(run)
    with pytest.raises(NoModelError, match="no saved models"):
        runs.load_latest()


def test_batch_history_scores_rank_well(spark, sf001):
    scored = training.batch_score_history(spark, sf001).filter(F.col("is_fraud").isin(0.0, 1.0))
    assert rank_auc(scored, "probability", "is_fraud") >= 0.8


def test_assembled_vector_layout(spark, sf001):
    entries = training.assemble_features(spark, sf001)
    vocab = stored.index_categories(spark, sf001)
    kc = vocab.filter("column_name = 'category'").count()
    km = vocab.filter("column_name = 'merchant'").count()
    numeric = entries.filter(F.col("position") >= kc + km)
    assert numeric.agg(F.max("position")).first()[0] <= kc + km + 2
    per_row = entries.filter(F.col("position") < kc + km).groupBy("trans_num", "label").count()
    assert per_row.filter("count != 2").count() == 0


def test_ordered_index_spreads_groups_over_partitions(spark):
    from cardwatch.operators.ordering import ordered_index
    rows = [("g1" if i % 3 else "g2", i % 17, f"v{i:05d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, n int, value string")
    got = ordered_index(df, "g", [F.col("n").desc(), F.col("value").asc()], partitions=7).collect()
    for g in ("g1", "g2"):
        mine = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        want = {r[2]: i for i, r in enumerate(mine)}
        assert {r.value: r.idx for r in got if r.g == g} == want


def test_strict_encoding_drops_the_last_slot_and_rejects_unseen(spark):
    fit_rows = spark.createDataFrame([("b", "x", 1.0, 2.0, 3), ("a", "x", 1.0, 2.0, 3), ("c", "y", 1.0, 2.0, 3),
                                      ("c", "y", 1.0, 2.0, 3)],
                                     "category string, merchant string, distance double, amt double, age int")
    pre = features.fit_preprocessor(fit_rows, handle_invalid="error")
    vecs = [list(r[0]) for r in pre.transform(fit_rows).select(vector_to_array("features")).collect()]
    assert vecs[0][:2] == [0.0, 0.0] and vecs[2][:2] == [1.0, 0.0] and vecs[1][:2] == [0.0, 1.0]
    unseen = spark.createDataFrame([("zzz", "x", 1.0, 2.0, 3)],
                                   "category string, merchant string, distance double, amt double, age int")
    with pytest.raises(Exception):
        pre.transform(unseen).collect()


def test_training_keeps_its_rejects(spark, trained):
    root, run = trained
    rejects = spark.read.parquet(f"{root}/rejects")
    assert rejects.filter(F.col("run_id") == run["run_id"]).count() > 0
    bad = rejects.filter(F.col("age").isNotNull() & ~F.isnan("amt") & F.col("amt").isNotNull()
                         & ~F.isnan("distance") & F.col("distance").isNotNull())
    assert bad.count() == 0


def test_few_rows_are_trained_in_few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        assert [model.forest_partitions(spark.range(n)) for n in (0, 100, 800_001, 50_000_000)] == [16, 16, 17, 200]
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        assert model.forest_partitions(spark.range(800_001)) == 4
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
