"""As-of join: to each row, the latest earlier event of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.operators.velocity import WINDOW_SECONDS, high_velocity_alerts

SLICE_SECONDS = 86_400


def as_of_join(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str,
               slice_s: int = SLICE_SECONDS) -> DataFrame:
    """Every row of ``rows`` with ``event``, the columns of the ``key``'s latest event at or before ``row_time``.

    ``event`` is null without such an event, and for rows without key or time. Of
    events at one time the greatest counts. Rows and events are merged in
    order of time within slices of ``slice_s`` seconds, so a busy key spreads over
    its slices; what a slice ends with is handed on to later ones through a
    table of one row a slice.
    """
    slice_of = lambda time: F.floor(F.unix_micros(F.col(time)) / (slice_s * 1_000_000)).cast("bigint")
    event = F.struct(F.col(event_time).alias("_at"), *[c for c in events.columns if c not in (key, event_time)])
    known = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).groupBy(
        F.col(key).alias("_key"), slice_of(event_time).alias("_slice"), F.col(event_time).alias("_time")).agg(F.max(event).alias("_event"))

    last = known.groupBy("_key", "_slice").agg(F.max("_event").alias("_event"))
    slices = rows.select(F.col(key).alias("_key"), slice_of(row_time).alias("_slice")).distinct()
    by_slice = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = slices.withColumn("_event", F.lit(None).cast(last.schema["_event"].dataType)).unionByName(last).groupBy(
        "_key", "_slice").agg(F.max("_event").alias("_event"))
    handed = ends.select("_key", "_slice", F.last("_event", ignorenulls=True).over(by_slice).alias("_before"))

    plain = rows.select(F.struct(*rows.columns).alias("_row"), F.col(key).alias("_key"), slice_of(row_time).alias("_slice"),
                        F.col(row_time).alias("_time"))
    merged = plain.unionByName(known, allowMissingColumns=True)
    # Events sort before rows of the same time.
    in_order = Window.partitionBy("_key", "_slice").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    own = merged.withColumn("_own", F.last("_event", ignorenulls=True).over(in_order)).where(F.col("_row").isNotNull())
    found = F.coalesce("_own", "_before")
    return own.join(handed.where(F.col("_before").isNotNull()), ["_key", "_slice"], "left").select(
        "_row.*", F.when(F.col("_key").isNotNull() & F.col("_time").isNotNull(), found).alias("event"))


def last_alert_per_transaction(txns: DataFrame, threshold: int = 5) -> DataFrame:
    """Each distinct transaction with its card's latest alert known by then.

    An alert is known when its window ends, so no transaction meets an alert that it helped to cause.
    """
    distinct = txns.dropDuplicates(["tx_id"]).select("tx_id", "card_id", "event_timestamp", "amount")
    alerts = high_velocity_alerts(txns, threshold).select(
        "card_id", (F.col("window_start") + F.make_dt_interval(secs=F.lit(WINDOW_SECONDS))).alias("alert_time"), "tx_count")
    joined = as_of_join(distinct, alerts, "card_id", "event_timestamp", "alert_time")
    since = (F.unix_micros("event_timestamp") - F.unix_micros("event._at")) / 1_000_000
    return joined.select(*distinct.columns, F.col("event._at").alias("alert_time"),
                         F.col("event.tx_count").alias("alert_tx_count"), since.cast("double").alias("seconds_since_alert"))


# DuckDB statement of the same result, over views named after the tables.
LAST_ALERT_PER_TRANSACTION_SQL = """
WITH tx AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY tx_id) = 1),
alerts AS (
  SELECT card_id, (k * 60 + 300) * 1000000 AS at, count(*)::BIGINT AS n
  FROM (SELECT card_id, (epoch_us(event_timestamp) // 60000000) - i AS k FROM tx, range(0, 5) AS r(i))
  GROUP BY card_id, k HAVING count(*) > 5
),
latest AS (
  SELECT tx.tx_id, max(a.at) AS at, max_by(a.n, a.at) AS n
  FROM tx JOIN alerts a ON a.card_id = tx.card_id AND a.at <= epoch_us(tx.event_timestamp) GROUP BY tx.tx_id
)
SELECT tx.tx_id, tx.card_id, tx.event_timestamp, tx.amount, make_timestamptz(l.at) AS alert_time, l.n AS alert_tx_count,
       (epoch_us(tx.event_timestamp) - l.at) / 1000000.0 AS seconds_since_alert
FROM tx LEFT JOIN latest l ON l.tx_id = tx.tx_id
"""
