"""Streams: publishing, decoding, rejects, scoring sink replays and restarts."""

import math

from pyspark.sql import functions as F

from cardwatch.functions.json import decode_payments
from cardwatch.plans import inputs
from cardwatch.schemas import LABELLED_PAYMENT_SCHEMA
from cardwatch.session import work_dir
from cardwatch.sources.tables import read_history
from cardwatch.sources.topic import publish
from cardwatch.streaming import messages as msg


def _norm(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_publish_round_trip(spark, odd):
    topic = f"{work_dir(spark, 'test-topic')}/t"
    hist = read_history(spark, inputs.table_path(odd, "card_transactions"))
    publish(hist, topic)
    back = decode_payments(spark.read.parquet(topic), LABELLED_PAYMENT_SCHEMA, keep=())
    cols = LABELLED_PAYMENT_SCHEMA.fieldNames()
    got = sorted(map(_norm, back.select(*cols).collect()), key=repr)
    want = sorted(map(_norm, hist.select(*cols).collect()), key=repr)
    assert got == want


def _messages(spark, payloads):
    return spark.createDataFrame([(p, i) for i, p in enumerate(payloads)], "s string, offset long").select(
        F.col("s").cast("binary").alias("value"), F.lit(0).alias("partition"), "offset")


def test_reject_reasons_in_order(spark):
    dim = spark.createDataFrame([("111", 30, 1.0, 2.0), ("222", None, 1.0, 2.0)],
                                "cc_num string, age int, lat double, long double")
    # Messages made up for the test, one per reason, plus a clean one.
    base = '"trans_date": "2025-01-02T00:00:00.000+05:30", "merch_lat": 1.5, "merch_long": 2.5'
    payloads = ['{"cc_num": 111, "trans_time": "10:11:12", "amt": 5.0, ' + base + '}',
                '{"cc_num": 111, "trans_time": "10:11:12", "amt": NaN, ' + base + '}',
                '{"cc_num": 222, "trans_time": "10:11:12", "amt": 5.0, ' + base + '}',
                '{"cc_num": 111, "trans_time": "02/01/2025 10:11:12", "amt": 5.0, ' + base + '}',
                '{"cc_num": 333, "trans_time": "10:11:12", "amt": 5.0, ' + base + '}',
                '{"cc_num": 111.0, "trans_time": "10:11:12", "amt": 5.0, ' + base + '}',
                '{"cc_num": "111", "trans_time": "10:11:12", "amt": 5.0, ' + base]
    got = dict((r.offset, r.reason) for r in msg.rejects(msg.decoded(_messages(spark, payloads)), dim).collect())
    assert got == {1: "bad_number", 2: "bad_number", 3: "bad_time", 4: "unknown_card", 5: "unknown_card",
                   6: "bad_json"}


def test_payloads_at_the_edge_of_json(spark):
    # Payloads made up for the test.
    got = decode_payments(_messages(spark, [
        '{"unix_time": 1704190272.0, "amt": 5}', '{"unix_time": "1704190272", "amt": NaN}', '{"amt": "much", "cc_num": 12}',
        '\n {"amt": 1.5}\n', '{"amt": 1.5} more', "{'amt': 1.5}", '{"amt": 1}, {"amt": 2}', "[]", "", None])).orderBy("offset").collect()
    assert [r.valid_json for r in got] == [True] * 4 + [False] * 6
    assert got[0].unix_time == got[1].unix_time == 1704190272 and got[0].amt == 5.0 and math.isnan(got[1].amt)
    assert got[2].amt is None and got[2].cc_num == "12" and got[3].amt == 1.5


def test_second_publish_continues_the_offsets(spark, odd):
    topic = f"{work_dir(spark, 'test-topic-twice')}/t"
    hist = read_history(spark, inputs.table_path(odd, "card_transactions"))
    publish(hist, topic)
    publish(hist.limit(500), topic)
    msgs = spark.read.parquet(topic)
    assert msgs.count() == hist.count() + 500
    assert msgs.select("partition", "offset").distinct().count() == msgs.count()
