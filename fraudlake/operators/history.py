"""What a card did before each of its transactions, as input for a fraud model or a rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.operators.asof import as_of_join

HOUR, DAY, WEEK = (seconds * 1_000_000 for seconds in (3600, 86_400, 604_800))


def card_history_features(txns: DataFrame) -> DataFrame:
    """Counts, amounts and merchants of the card's strictly earlier transactions, one row per distinct transaction.

    A transaction changes what its card's next ones see twice: as it enters a window of time, and as it
    leaves it. Sums of these changes cost the same for any number of rows in a window. They
    run within weeks, so a busy card spreads over its weeks.
    """
    tx = txns.dropDuplicates(["tx_id"]).select("tx_id", "card_id", "event_timestamp", "amount", "currency", "merchant_id")
    # An earlier transaction counts from the next microsecond on, so simultaneous ones don't.
    at = F.unix_micros("event_timestamp")
    times = tx.select("card_id", F.timestamp_micros(at + 1).alias("known_at"), F.col("event_timestamp").alias("time")).distinct()
    first_visit = tx.groupBy("card_id", "merchant_id").agg(F.min("event_timestamp").alias("first_visit"))
    since = (at - F.unix_micros("event.time")) / 1_000_000
    rows = as_of_join(tx, times, "card_id", "event_timestamp", "known_at").join(first_visit, ["card_id", "merchant_id"]).select(
        "card_id", "currency", "amount", at.alias("at"), F.struct(
            "tx_id", "event_timestamp", (F.col("event_timestamp") == F.col("first_visit")).alias("new_merchant"),
            since.cast("double").alias("seconds_since_previous")).alias("row"))

    sums = ("tx_1h", "tx_24h", "merchants_7d", "amount_24h")

    def change(time: Column, row: Column = F.lit(None), **values: Column) -> Column:
        """A change at ``time``. One whose transaction was in an earlier week is in force as the week starts."""
        week = F.floor(time / WEEK)
        return F.struct(time.alias("at"), week.alias("week"), (week > F.floor(F.col("at") / WEEK)).alias("carried"), row.alias("row"),
                        *[values.get(name, F.lit(None)).alias(name) for name in sums])

    one, gone = F.lit(1), F.lit(-1)
    counted = rows.select("card_id", "currency", F.inline(F.array(
        change(F.col("at"), F.col("row"), tx_1h=one, tx_24h=one, amount_24h=F.col("amount")),
        change(F.col("at") + HOUR, tx_1h=gone), change(F.col("at") + DAY, tx_24h=gone, amount_24h=-F.col("amount")))))
    # A merchant counts from one visit until the next, or for a week.
    next_visit = F.lead("at").over(Window.partitionBy("card_id", "merchant_id").orderBy("at"))
    visits = tx.select("card_id", "merchant_id", at.alias("at")).distinct().withColumn("until", F.least(next_visit, F.col("at") + WEEK))
    visited = visits.select("card_id", F.inline(F.array(
        change(F.col("at"), merchants_7d=one), change(F.col("until"), merchants_7d=gone)))).drop("row", "amount_24h")

    def before(name: str, *keys: str) -> Column:
        week = Window.partitionBy("card_id", "week", *keys).orderBy("at")
        earlier = F.sum(name).over(week.rangeBetween(Window.unboundedPreceding, -1))
        at_start = F.sum(F.when(F.col("carried"), -F.col(name))).over(week.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        return F.coalesce(earlier, F.lit(0)) + F.coalesce(at_start, F.lit(0))

    changes = counted.unionByName(visited, allowMissingColumns=True)
    return changes.select(
        "card_id", "row", *[before(name).cast("bigint").alias(name) for name in sums[:3]],
        before("amount_24h", "currency").cast("decimal(38,9)").alias("amount_24h"),
    ).where(F.col("row").isNotNull()).select(
        "row.tx_id", "card_id", "row.event_timestamp", "tx_1h", "tx_24h", "amount_24h", "merchants_7d", "row.new_merchant",
        "row.seconds_since_previous")


# DuckDB statement of the same result, over views named after the tables.
CARD_HISTORY_FEATURES_SQL = """
WITH tx AS (SELECT *, epoch_us(event_timestamp) AS at FROM card_txns QUALIFY row_number() OVER (PARTITION BY tx_id) = 1)
SELECT a.tx_id, a.card_id, a.event_timestamp,
       count(b.tx_id) FILTER (a.at - b.at <= 3600000000)::BIGINT AS tx_1h,
       count(b.tx_id) FILTER (a.at - b.at <= 86400000000)::BIGINT AS tx_24h,
       coalesce(sum(b.amount) FILTER (a.at - b.at <= 86400000000 AND a.currency = b.currency), 0)::DECIMAL(38,9) AS amount_24h,
       count(DISTINCT b.merchant_id) FILTER (a.at - b.at <= 604800000000)::BIGINT AS merchants_7d,
       count(b.tx_id) FILTER (a.merchant_id = b.merchant_id) = 0 AS new_merchant,
       (a.at - max(b.at)) / 1000000.0 AS seconds_since_previous
FROM tx a LEFT JOIN tx b ON a.card_id = b.card_id AND b.at < a.at
GROUP BY a.tx_id, a.card_id, a.event_timestamp, a.at
"""
