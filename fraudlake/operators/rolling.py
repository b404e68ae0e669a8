"""Active cards and typical amounts over any range of days, from one small stored row a day.

A day's row holds two sketches: one that counts distinct cards (relative error
around 1 %) and one of the amounts (rank error under 1 %). Sketches of several days merge
into that of all their transactions, so no range reads Silver again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sizes of the sketches: 2**13 registers for cards, and the k of the amount quantiles.
CARD_REGISTERS_LOG2, AMOUNT_K = 13, 400
RANGES = (7, 30, 90)
SKETCHES = "summary_date date, cards binary, amounts binary"


def daily_sketches(silver: DataFrame) -> DataFrame:
    """One row per event date; repeated Silver rows of a transaction count once."""
    tx = silver.select("tx_id", "card_id", "event_date", "amount").distinct()
    return tx.where(F.col("event_date").isNotNull()).groupBy(F.col("event_date").alias("summary_date")).agg(
        F.hll_sketch_agg("card_id", CARD_REGISTERS_LOG2).alias("cards"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), AMOUNT_K).alias("amounts"))


def write_sketches(sketches: DataFrame, path: str) -> None:
    """Store the rows, replacing only those of the same days."""
    (sketches.repartition("summary_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("summary_date").parquet(path))


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SKETCHES).parquet(path)


def _metrics() -> list[Column]:
    amounts = F.kll_merge_agg_double("amounts", AMOUNT_K)
    return [F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("cards_estimate"),
            *(F.kll_sketch_get_quantile_double(amounts, F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9)))]


def metrics_between(sketches: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Active cards, median and 90th percentile over one range of days, in one row."""
    return sketches.where(F.col("summary_date").between(first_day, last_day)).agg(*_metrics())


def rolling_metrics(sketches: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """The same for the last ``ranges`` days up to each stored day."""
    ends = sketches.select(F.col("summary_date").alias("end"))
    days = F.explode(F.array(*map(F.lit, ranges))).alias("range_days")
    # Each day adds to the ranges that end on it or up to range_days - 1 days later.
    later = F.explode(F.sequence(F.col("summary_date"), F.date_add("summary_date", F.col("range_days") - 1))).alias("end")
    spread = sketches.select("*", days).select("cards", "amounts", "range_days", later).join(ends, "end")
    return spread.groupBy(F.col("end").alias("summary_date"), "range_days").agg(*_metrics())
