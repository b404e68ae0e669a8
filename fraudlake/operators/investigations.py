"""Evidence for fraud investigators: impossible travel, velocity incidents and common points of purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.numbers import ratio_pct
from fraudlake.functions.risk import is_flagged
from fraudlake.operators.velocity import (
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    bucket_of,
    bucket_start,
    high_velocity_alerts,
)

EARTH_RADIUS_KM = 6371.0
#: Simultaneous transactions further apart than this were made in two places.
SAME_PLACE_KM = 0.001


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance between two points given in degrees, by the haversine formula."""
    half_lat = F.sin(F.radians(lat2 - lat1) / 2)
    half_lon = F.sin(F.radians(lon2 - lon1) / 2)
    chord = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def card_travel_speed(txns: DataFrame, limit_kmh: float = 900.0) -> DataFrame:
    """Consecutive transactions of a card that are too far apart for the time between them.

    Rows are paired within each card and day; the last transaction of a card's
    day is handed on to its next active day, so pairs across midnight are found
    while a busy card still spreads over its days.
    """
    places = txns.dropDuplicates(["tx_id"]).select(
        "card_id", F.to_date("event_timestamp").alias("day"),
        F.struct("event_timestamp", "tx_id", "lat", "lon").alias("at"))
    next_day = F.lead("day").over(Window.partitionBy("card_id").orderBy("day"))
    handed_on = (places.groupBy("card_id", "day").agg(F.max("at").alias("at"))
                 .withColumn("day", next_day).where(F.col("day").isNotNull()))
    both = places.withColumn("own", F.lit(True)).unionByName(handed_on.withColumn("own", F.lit(False)))
    previous = F.lag("at").over(Window.partitionBy("card_id", "day").orderBy("at.event_timestamp", "at.tx_id"))
    pairs = both.withColumn("before", previous).where(F.col("own") & F.col("before").isNotNull())
    measured = pairs.select(
        "card_id", F.col("before.tx_id").alias("previous_tx_id"), "at.tx_id", "at.event_timestamp",
        great_circle_km(F.col("before.lat"), F.col("before.lon"), F.col("at.lat"), F.col("at.lon")).alias("distance_km"),
        ((F.unix_micros("at.event_timestamp") - F.unix_micros("before.event_timestamp")) / 1e6).alias("elapsed_seconds"))
    speed = F.when(F.col("elapsed_seconds") > 0, F.col("distance_km") * 3600 / F.col("elapsed_seconds"))
    together = (F.col("elapsed_seconds") == 0) & (F.col("distance_km") > SAME_PLACE_KM)
    return measured.withColumn("speed_kmh", speed).where((F.col("speed_kmh") > limit_kmh) | together)


def velocity_incidents(txns: DataFrame, threshold: int = 5, length_s: int = WINDOW_SECONDS,
                       slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """One row per burst of a card: its overlapping high-velocity alerts merged, with what was bought.

    Alerts start and end on whole slides, so an incident is a run of slide-sized
    buckets. Transactions are summed up per card, bucket and merchant first and
    meet their incident by an equi-join on card and bucket.
    """
    by_time = Window.partitionBy("card_id").orderBy("first")
    alerts = high_velocity_alerts(txns, threshold, length_s, slide_s).withColumn(
        "first", bucket_of(F.col("window_start"), slide_s))
    per_window = length_s // slide_s
    starts = F.coalesce(F.col("first") - F.lag("first").over(by_time) >= per_window, F.lit(True))
    runs = alerts.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_time))
    incidents = runs.groupBy("card_id", "run").agg(
        F.min("first").alias("first"),
        (F.max("first") + per_window).alias("end"),
        F.count("*").alias("alert_windows"),
        F.max("tx_count").alias("peak_tx_count"))

    spent = txns.dropDuplicates(["tx_id"]).groupBy(
        "card_id", bucket_of(F.col("event_timestamp"), slide_s).alias("bucket"), "merchant_id"
    ).agg(F.count("*").alias("transactions"), F.sum("amount").alias("amount"))
    covered = incidents.withColumn("bucket", F.explode(F.sequence(F.col("first"), F.col("end") - 1)))
    return covered.join(spent, ["card_id", "bucket"]).groupBy(
        "card_id",
        bucket_start(F.col("first"), slide_s).alias("incident_start"),
        bucket_start(F.col("end"), slide_s).alias("incident_end"),
        "alert_windows", "peak_tx_count",
    ).agg(
        F.sum("transactions").alias("transactions"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.sum("amount").cast("decimal(38,9)").alias("total_amount"))


def common_purchase_merchants(silver: DataFrame) -> DataFrame:
    """Merchants where cards shopped before their first flagged transaction, with the share of such cards.

    Silver is reduced to one row per card and merchant before cards or
    merchants are compared, so repeated rows and window rows change nothing.
    """
    visits = silver.groupBy("card_id", "merchant_id").agg(
        F.min("event_timestamp").alias("first_seen"),
        F.min(F.when(is_flagged(F.col("risk_zone")), F.col("event_timestamp"))).alias("first_flagged"))
    onsets = visits.groupBy("card_id").agg(F.min("first_flagged").alias("onset"))
    exposed = F.count_if(F.col("first_seen") < F.col("onset"))
    merchants = visits.join(onsets, "card_id").groupBy("merchant_id").agg(
        F.count("*").alias("cards"), exposed.alias("exposed_cards"))
    return merchants.where(F.col("exposed_cards") > 0).withColumn(
        "exposed_pct", ratio_pct(F.col("exposed_cards"), F.col("cards")))


# DuckDB statements of the same results, over views named after the tables.

CARD_TRAVEL_SPEED_SQL = """
WITH tx AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY tx_id) = 1),
pairs AS (
  SELECT card_id, tx_id, event_timestamp, lat, lon, lag(tx_id) OVER w AS previous_tx_id,
         lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, lag(event_timestamp) OVER w AS before
  FROM tx WINDOW w AS (PARTITION BY card_id ORDER BY event_timestamp, tx_id)
),
measured AS (
  SELECT card_id, previous_tx_id, tx_id, event_timestamp,
         2 * 6371 * asin(sqrt(least(1.0, sin(radians(lat - lat0) / 2) ** 2
           + cos(radians(lat)) * cos(radians(lat0)) * sin(radians(lon - lon0) / 2) ** 2))) AS distance_km,
         (epoch_us(event_timestamp) - epoch_us(before)) / 1e6 AS elapsed_seconds
  FROM pairs WHERE previous_tx_id IS NOT NULL
)
SELECT *, CASE WHEN elapsed_seconds > 0 THEN distance_km / (elapsed_seconds / 3600) END AS speed_kmh
FROM measured
WHERE (elapsed_seconds > 0 AND distance_km / (elapsed_seconds / 3600) > 900)
   OR (elapsed_seconds = 0 AND distance_km > 0.001)
"""

VELOCITY_INCIDENTS_SQL = """
WITH tx AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY tx_id) = 1),
alerts AS (
  SELECT card_id, k * 60 AS s, count(*) AS n
  FROM (SELECT card_id, (epoch_us(event_timestamp) // 60000000) - i AS k FROM tx, range(0, 5) AS r(i))
  GROUP BY card_id, k HAVING count(*) > 5
),
marked AS (
  SELECT *, CASE WHEN s < lag(s) OVER (PARTITION BY card_id ORDER BY s) + 300 THEN 0 ELSE 1 END AS starts FROM alerts
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY card_id ORDER BY s) AS run FROM marked),
incidents AS (
  SELECT card_id, to_timestamp(min(s)) AS incident_start, to_timestamp(max(s) + 300) AS incident_end,
         count(*) AS alert_windows, max(n) AS peak_tx_count
  FROM runs GROUP BY card_id, run
)
SELECT i.card_id, incident_start, incident_end, alert_windows, peak_tx_count, count(*) AS transactions,
       count(DISTINCT merchant_id) AS merchants, sum(amount)::DECIMAL(38,9) AS total_amount
FROM incidents i JOIN tx ON tx.card_id = i.card_id
 AND epoch_us(tx.event_timestamp) >= epoch_us(incident_start) AND epoch_us(tx.event_timestamp) < epoch_us(incident_end)
GROUP BY ALL
"""

COMMON_PURCHASE_MERCHANTS_SQL = """
WITH onsets AS (
  SELECT card_id, min(event_timestamp) AS onset FROM enriched_txns
  WHERE risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK') GROUP BY card_id
)
SELECT merchant_id, count(DISTINCT s.card_id) AS cards,
       count(DISTINCT CASE WHEN event_timestamp < onset THEN s.card_id END) AS exposed_cards,
       floor(count(DISTINCT CASE WHEN event_timestamp < onset THEN s.card_id END) * 10000.0
             / count(DISTINCT s.card_id) + 0.5) / 100 AS exposed_pct
FROM enriched_txns s LEFT JOIN onsets o ON s.card_id = o.card_id
GROUP BY merchant_id HAVING count(DISTINCT CASE WHEN event_timestamp < onset THEN s.card_id END) > 0
"""
