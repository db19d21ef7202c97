"""Pseudonyms against a plain version of the permutation; all personal values are made up for the tests."""

import datetime as dt
import hashlib
import re

from pyspark.sql import functions as F

from cardwatch.llm import pseudonyms


def plain_permutation(value, low, high, key, tag):
    a, b = value % low, value // low
    digest = lambda i, size, half: int(hashlib.sha256(f"{key}|{tag}|{i}|{size}|{half}".encode()).hexdigest()[:14], 16) % size
    for i in range(pseudonyms.ROUNDS):
        if i % 2 == 0:
            a = (a + digest(i, low, b)) % low
        else:
            b = (b + digest(i, high, a)) % high
    return b * low + a


def test_permutation_equals_the_plain_version_and_hits_every_number_once(spark):
    low, high = 7, 30
    new = pseudonyms.permute(F.col("id"), F.lit(low).cast("long"), F.lit(high).cast("long"), F.lit("k"), "t")
    found = [r.new for r in spark.range(low * high).select("id", new.alias("new")).orderBy("id").collect()]
    assert found == [plain_permutation(i, low, high, "k", "t") for i in range(low * high)]
    assert sorted(found) == list(range(low * high)) != found


def hidden(spark, texts, key="key"):
    # the extra columns clash with names inside the operator
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id int, text string, secret string")
    out = pseudonyms.pseudonymise(df, key)
    assert out.columns == df.columns
    return [r.text for r in out.orderBy("doc_id").collect()]


def test_equal_values_stay_linked_in_every_call_and_form(spark):
    texts = ["born 1984-05-06.", "on 06.05.1984, 1984-05-06", "219-09-9999", "card 4111-1111-1111-1111", "+49 30 1234567", "10.1.2.3", "x@y.example"]
    first, second = hidden(spark, texts), hidden(spark, texts)
    assert first == second and hidden(spark, texts, "other") != first
    assert all(a != b for a, b in zip(first, texts, strict=True))
    day = dt.date.fromisoformat(first[0][5:15])
    assert first[1] == f"on {day:%d.%m.%Y}, {day}"
    shift = plain_permutation((dt.date(1984, 5, 6) - dt.date(1970, 1, 1)).days, 189, 773, "key", "date")
    assert day == dt.date(1970, 1, 1) + dt.timedelta(shift)


def test_social_security_numbers_are_checked_and_stay_valid(spark):
    invalid = ["000-12-3456", "666-12-3456", "900-12-3456", "123-00-4567", "123-45-0000"]
    assert hidden(spark, invalid) == invalid
    valid = [f"{a:03d}-{g:02d}-{s:04d}" for a in (1, 78, 665, 667, 899) for g in (1, 99) for s in (1, 4821, 9999)]
    new = hidden(spark, valid)
    assert len(set(new)) == len(valid)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", n) for n in new)


def test_edges_and_the_hidden_key(spark):
    long = "word 4111111111111111 " * 2000
    new = hidden(spark, [None, "", "no values", long, long])
    assert new[:3] == [None, "", "no values"] and new[3] == new[4] and len(set(new[3].split())) == 2 and "4111111111111111" not in new[3]
    empty = pseudonyms.pseudonymise(spark.createDataFrame([], "text string"), "unseen")
    assert empty.count() == 0
    plans = empty._jdf.queryExecution()
    assert "unseen" not in plans.toString() + plans.executedPlan().toString()


def cluster(spark, application):
    class Cluster:
        conf, sparkContext = spark.conf, type("Context", (), {"master": "yarn", "applicationId": application})

    return Cluster


def test_a_cluster_needs_a_secret(spark):
    one, other = cluster(spark, "app-1"), cluster(spark, "app-2")
    key = pseudonyms.secret_key(one)
    assert re.fullmatch("[0-9a-f]{64}", key) and key == pseudonyms.secret_key(one)
    assert len({key, pseudonyms.secret_key(other), pseudonyms.secret_key(spark)}) == 3
    assert key not in str(spark.sql("SET").collect())
    spark.conf.set("spark.cardwatch.pseudonymKey", "chosen")
    try:
        assert pseudonyms.secret_key(one) == pseudonyms.secret_key(other) == "chosen"
    finally:
        spark.conf.unset("spark.cardwatch.pseudonymKey")


def test_addresses_and_words_of_any_length(spark):
    """A domain of thousands of labels, and a long word that might begin an address; both are made up."""
    texts = ["write to x@y." + "b." * 20_000 + "com.", "1" + "a" * 300_000, "a@b.com1x@y.org-c..", "x@y.c, x@-.de"]
    new = hidden(spark, texts)
    mail = r"user[0-9a-f]{16}@example\.invalid"
    assert re.fullmatch(rf"write to {mail}\.", new[0]) and new[1] == texts[1]
    assert re.fullmatch(rf"{mail}{mail}-c\.\.", new[2]) and re.fullmatch(rf"x@y\.c, {mail}", new[3])
