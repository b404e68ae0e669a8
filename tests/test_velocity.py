"""Sliding windows and per-card counts, against a brute-force count."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fraudlake.operators import velocity as V

UTC = dt.timezone.utc
T = dt.datetime(2026, 3, 7, 12, 0, tzinfo=UTC)


def _txns(spark, rows):
    data = [(f"t{i}", card, T + dt.timedelta(seconds=s)) for i, (card, s) in enumerate(rows)]
    return spark.createDataFrame(data, "tx_id string, card_id string, event_timestamp timestamp")


def test_one_row_at_a_minute_lies_in_five_windows(spark):
    out = V.assign_windows(_txns(spark, [("A", 0)]), "event_timestamp").collect()
    starts = sorted(r.window_start.replace(tzinfo=UTC) for r in out)
    assert starts == [T - dt.timedelta(minutes=m) for m in (4, 3, 2, 1, 0)]
    assert all(r.window_end - r.window_start == dt.timedelta(seconds=300) for r in out)


def test_burst_across_a_boundary_peaks_at_ten(spark):
    rows = [("A", 298 + i * 0.4) for i in range(10)]
    counts = V.window_counts(_txns(spark, rows), "card_id", "event_timestamp").collect()
    assert max(r.tx_count for r in counts) == 10


def test_threshold_five_then_six(spark):
    five = V.high_velocity_alerts(_txns(spark, [("A", i) for i in range(5)]).withColumn("amount", F.lit(1)))
    six = V.high_velocity_alerts(_txns(spark, [("A", i) for i in range(6)]).withColumn("amount", F.lit(1)))
    assert five.count() == 0
    assert six.count() == 5


def test_counts_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice("ABC"), rng.uniform(-900, 900)) for _ in range(300)]
    rows += [("A", 0.0)] * 3 + [("B", 59.999999), ("B", 60.0)]
    df = _txns(spark, rows)
    got = {(r.tx_id, r.window_start.replace(tzinfo=UTC)): r.window_tx_count
           for r in V.with_window_counts(df, "card_id", "event_timestamp").collect()}
    times = [(f"t{i}", card, T + dt.timedelta(seconds=s)) for i, (card, s) in enumerate(rows)]
    expected = {}
    for tx, card, t in times:
        epoch = int(t.timestamp() * 1_000_000) // 1_000_000
        minute = epoch // 60
        for k in range(minute - 4, minute + 1):
            start = dt.datetime.fromtimestamp(k * 60, UTC)
            n = sum(1 for _, c2, t2 in times if c2 == card and start <= t2 < start + dt.timedelta(seconds=300))
            expected[(tx, start)] = n
    assert got == expected


def test_windows_per_transaction_from_silver(spark):
    silver = spark.createDataFrame(
        [("x", "A", "2026-03-07", T, 3), ("x", "A", "2026-03-07", T, 3), ("x", "A", "2026-03-07",
                                                                          T + dt.timedelta(minutes=1), 7),
         ("y", "B", "2026-03-07", None, None)],
        "tx_id string, card_id string, event_date string, window_start timestamp, window_tx_count bigint",
    ).withColumn("event_date", F.col("event_date").cast("date"))
    out = {r.tx_id: (r.windows, r.max_window_tx_count) for r in V.velocity_per_transaction(silver).collect()}
    assert out == {"x": (2, 7), "y": (0, None)}


def test_other_window_lengths_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.choice("AB"), rng.uniform(-400, 400)) for _ in range(120)]
    df = _txns(spark, rows)
    times = [(f"t{i}", card, T + dt.timedelta(seconds=s)) for i, (card, s) in enumerate(rows)]
    for length, slide in ((120, 30), (60, 60), (600, 120)):
        got = {(r.card_id, r.window_start.replace(tzinfo=UTC)): r.tx_count
               for r in V.window_counts(df, "card_id", "event_timestamp", length, slide).collect()}
        expected = {}
        for _, card, t in times:
            first = (int(t.timestamp() * 1_000_000) // (slide * 1_000_000)) * slide
            for k in range(length // slide):
                start = dt.datetime.fromtimestamp(first - k * slide, UTC)
                expected[(card, start)] = sum(
                    1 for _, c2, t2 in times if c2 == card and start <= t2 < start + dt.timedelta(seconds=length))
        assert got == expected, (length, slide)


def test_window_length_must_be_a_multiple_of_the_slide(spark):
    import pytest

    with pytest.raises(ValueError):
        V.window_counts(_txns(spark, [("A", 0)]), "card_id", "event_timestamp", 100, 60)
