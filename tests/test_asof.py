"""As-of join against a plain search, with a busy key, ties and missing values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fraudlake.operators.asof import as_of_join


def test_equals_plain_search(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [(i, rng.choice(keys), rng.choice([None, *range(0, 400, 5)])) for i in range(400)] + [(5, "hot", 100)]
    events = [(rng.choice(keys), rng.choice([None, *range(-300, 380, 10)]), rng.randrange(50)) for _ in range(60)]
    timed = lambda data, schema, name: spark.createDataFrame(data, schema).withColumn(name, F.timestamp_seconds(name))
    for slice_s in (30, 100_000):
        out = as_of_join(timed(rows, "id int, k string, t long", "t"), timed(events, "k string, at long, v int", "at"), "k", "t", "at", slice_s)
        got = sorted((r.id, r.event and (int(r.s), r.event.v)) for r in out.withColumn("s", F.unix_seconds("event._at")).collect())
        known = lambda k, t: max([(at, v) for key, at, v in events if key == k and at is not None and at <= t], default=None)
        assert got == sorted((i, known(k, t) if k and t is not None else None) for i, k, t in rows)
