"""Column expressions on small hand-made rows, including malformed ones."""

import datetime as dt
import math

from pyspark.sql import functions as F

from cardwatch.functions import (
    compose_trans_time,
    customer_age,
    decode_payments,
    haversine_km,
    parse_dob,
    parse_event_time,
    trans_day,
)


def test_trans_time_is_strict(spark):
    rows = [("2024-02-30T00:00:00.000+05:30", "01:02:03"), ("2024-01-02T00", "1:02:03"),
            ("2024-01-02", "01:02:03.5"), ("2024-01-02T00:00:00.000+05:30", "10:11:12"),
            ("2024-01-02T00:00:00.000+05:30", "2024-01-02 10:11:12"), (None, "10:00:00"),
            ("2024-01-02T00:00:00.000+05:30", None)]
    df = spark.createDataFrame(rows, "trans_date string, trans_time string")
    got = [r[0] for r in df.select(compose_trans_time()).collect()]
    assert got == [None, None, None, dt.datetime(2024, 1, 2, 10, 11, 12), None, None, None]


def test_event_time_accepts_both_forms(spark):
    rows = [("2024-01-02T00:00:00.000+05:30", "10:11:12"), ("2024-01-05T00:00:00.000+05:30", "2024-01-02 10:11:12"),
            ("2024-01-02T00:00:00.000+05:30", "02/01/2024 10:11:12"), (None, None)]
    df = spark.createDataFrame(rows, "trans_date string, trans_time string")
    got = [r[0] for r in df.select(parse_event_time()).collect()]
    assert got == [dt.datetime(2024, 1, 2, 10, 11, 12)] * 2 + [None, None]


def test_trans_day_keeps_text(spark):
    df = spark.createDataFrame([("2024-02-30T00:00:00.000+05:30",), ("2024-01-02",), (None,)], "trans_date string")
    assert [r[0] for r in df.select(trans_day()).collect()] == ["2024-02-30", "2024-01-02", None]


def test_age_in_365_day_years(spark):
    rows = [("2000-01-05T00:00:00.000+05:30",), ("2000-01-10T00:00:00.000+05:30",),
            ("2025-06-01T00:00:00.000+05:30",), ("2090-01-01T00:00:00.000+05:30",),
            ("01/05/2000",), (None,)]
    df = spark.createDataFrame(rows, "dob string").select(parse_dob("dob").alias("dob"))
    got = [r[0] for r in df.select(customer_age("dob", "2025-01-01")).collect()]
    assert got == [25, 24, 0, -65, None, None]


def test_dob_offset_moves_to_previous_utc_day(spark):
    df = spark.createDataFrame([("1958-10-12T00:00:00.000+05:30",)], "dob string")
    assert df.select(parse_dob()).first()[0] == dt.datetime(1958, 10, 11, 18, 30)


def test_haversine_known_distances_and_symmetry(spark):
    pts = [(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 90.0, 0.0), (0.0, 0.0, 0.0, 180.0),
           (0.0, 179.5, 0.0, -179.5), (None, 0.0, 1.0, 1.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    out = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    assert [r.x for r in out] == [0.0, 111.19, 10007.54, 20015.09, 111.19, None]
    assert all(r.x == r.y for r in out)


def test_decode_handles_odd_payloads(spark):
    # Payloads made up for the test: a truncated object, a bare number,
    # integer and float card numbers, an escaped letter and a NaN amount.
    payloads = ['{"cc_num": 5000000002513503, "first": "Caf\\u00e9", "amt": NaN}',
                '{"cc_num": "5000000002513503", "first": "Café", "extra": 1, "is_fraud": 1.0}',
                '{"cc_num": 4000000017070834.0}', '{bad', '5', None]
    df = spark.createDataFrame([(p,) for p in payloads], "s string").select(
        F.col("s").cast("binary").alias("value"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"))
    rows = decode_payments(df).orderBy("offset").collect()
    assert rows[0].cc_num == "5000000002513503" and rows[0].first == "Café" and math.isnan(rows[0].amt)
    assert rows[1].cc_num == "5000000002513503" and rows[1].first == "Café"
    assert rows[2].cc_num != "4000000017070834"
    assert [r.valid_json for r in rows] == [True, True, True, False, False, False]
    assert all(r.cc_num is None and r.first is None for r in rows[3:])


def test_csv_files_bind_by_position(spark, tmp_path):
    from cardwatch.sources.tables import read_customer_file, read_history

    # Made-up rows: a quoted comma, an offset birth date, a short row and
    # text where a number belongs.
    (tmp_path / "customers.csv").write_text(
        "cc_num,first,last,gender,street,city,state,zip,lat,long,job,dob\n"
        '1,A,B,F,1 Main St,Town,VT,0501,40.5,-70.25,"Nurse, retail",1958-10-12T00:00:00.000+05:30\n'
        "2,C,D,M,2 Main St,Town,VT,05010,abc,-70.25,Clerk,1960-01-01T00:00:00.000+05:30\n"
        "3,E,F\n")
    rows = {r.cc_num: r for r in read_customer_file(spark, str(tmp_path / "customers.csv"), fmt="csv").collect()}
    assert rows["1"].job == "Nurse, retail" and rows["1"].zip == "0501"
    assert rows["1"].dob == dt.datetime(1958, 10, 11, 18, 30)
    assert rows["2"].lat is None and rows["2"].long == -70.25
    assert rows["3"].first == "E" and rows["3"].dob is None
    (tmp_path / "history.csv").write_text(
        "cc_num,first,last,trans_num,trans_date,trans_time,unix_time,category,merchant,amt,merch_lat,merch_long,is_fraud\n"
        "1,A,B,T1,2024-01-02T00:00:00.000+05:30,10:11:12,1704190272,fuel,\"Shop, Inc\",12.5,40.1,-70.2,0\n")
    h = read_history(spark, str(tmp_path / "history.csv"), fmt="csv").first()
    assert h.merchant == "Shop, Inc" and h.amt == 12.5 and h.is_fraud == 0.0 and h.trans_time == "10:11:12"


def test_birth_dates_in_other_forms_are_null(spark):
    rows = [("1958-10-12T00:00:00.000+05:30",), ("1958-10-12T00:00:00.000Z",), ("1958-10-12T00:00:00.0+05:30",),
            ("1958-10-12t00:00:00.000+05:30",), ("10/12/1958",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "dob string").select(parse_dob("dob")).collect()]
    assert got == [dt.datetime(1958, 10, 11, 18, 30), None, None, None, None, None]
