"""Bursts across restarts, the forest's depth, and promotion of a retrained model."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from cardwatch.operators.bursts import card_bursts
from cardwatch.plans import inputs
from cardwatch.session import work_dir
from cardwatch.sources.tables import read_messages
from cardwatch.sources.topic import read_topic_stream
from cardwatch.streaming.bursts import payment_times, watch_bursts


def brute_bursts(rows, gap):
    out = set()
    for card, own in itertools.groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r[0]):
        groups = []
        for r in own:
            if groups and r[1] - groups[-1][-1][1] <= gap:
                groups[-1].append(r)
            else:
                groups.append([r])
        for g in groups:
            payments = {r[2] for r in g}
            if len(payments) > 1:
                out.add((card, g[0][1], g[-1][1], len(payments), len({r[3] for r in g} - {None})))
    return out


def test_bursts_equal_brute_force_with_gaps_at_the_limit(spark):
    draw, start = random.Random(4), datetime(2025, 1, 1)
    rows = [(draw.choice("aaab"), start + timedelta(minutes=30 * draw.randrange(900), seconds=draw.choice((0, 0, 1))), str(draw.randrange(250)),
             draw.choice(("x", "X", None))) for _ in range(400)]  # made-up payments
    rows += rows[:50]
    found = card_bursts(spark.createDataFrame(rows, "cc_num string, trans_time timestamp, trans_num string, merchant string").repartition(5))
    assert {tuple(r) for r in found.collect()} == brute_bursts(rows, timedelta(minutes=60))


def test_bursts_continue_after_a_restart(spark, sf001):
    messages = read_messages(spark, inputs.messages_path(sf001))
    wd = work_dir(spark, "bursts")
    late = F.pmod(F.xxhash64("partition", "offset"), F.lit(2)) == 0
    for part in (late, ~late):
        messages.filter(part).write.mode("append").parquet(f"{wd}/topic")
        found = watch_bursts(read_topic_stream(spark, f"{wd}/topic"), f"{wd}/seen", f"{wd}/checkpoint")
    want = card_bursts(payment_times(messages))
    assert found.count() > 0 and found.exceptAll(want).count() == want.exceptAll(found).count() == 0
