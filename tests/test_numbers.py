"""Half-up rounding from the exact fraction, where binary doubles would round some halves down."""

from __future__ import annotations

from pyspark.sql import functions as F

from fraudlake.functions.numbers import mean_2dp, ratio_pct


def test_halves_round_up(spark):
    rows = [(2001, 200), (1005, 100), (2, 3), (1, 3), (1, 8), (0, 5), (7, 0)]
    df = spark.createDataFrame(rows, "total long, n long")
    out = df.select(mean_2dp(F.col("total"), F.col("n")).alias("mean"),
                    ratio_pct(F.col("total"), F.col("n")).alias("pct")).collect()
    assert [r.mean for r in out] == [10.01, 10.05, 0.67, 0.33, 0.13, 0.0, 0.0]
    assert [r.pct for r in out[2:]] == [66.67, 33.33, 12.5, 0.0, 0.0]


def test_quotients_next_to_a_half_are_exact(spark):
    rows = [(1500, 30_000_001), (666_701, 2_000_003), (1500, 30_000_000)]
    df = spark.createDataFrame(rows, "part long, whole long")
    out = df.select(ratio_pct(F.col("part"), F.col("whole")).alias("pct"), mean_2dp(F.col("part") * 100, F.col("whole")).alias("mean"))
    assert [tuple(r) for r in out.collect()] == [(0.0, 0.0), (33.33, 33.33), (0.01, 0.01)]


def test_amounts_just_under_a_step_stay_below_it(spark):
    from decimal import Decimal

    from fraudlake.functions.risk import amount_factor

    amounts = ["499.999999999", "500", "999.9999999", "1999.999999999", "2000", "123456789012.5"]
    df = spark.createDataFrame([(Decimal(a),) for a in amounts], "amount decimal(38,9)")
    assert [r[0] for r in df.select(amount_factor(F.col("amount"))).collect()] == [0, 5, 5, 15, 20, 20]
