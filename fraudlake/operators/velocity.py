"""Sliding-window velocity: how many transactions a card makes in each 300-second window.

Windows are half-open ``[s, s + length)`` with ``s`` a whole multiple of the
slide since the epoch, so each instant lies in ``length / slide`` windows.

Counting is done on pre-aggregated slide-sized buckets rather than on the
windowed rows: rows are first counted per (key, bucket) with a map-side
partial aggregate, and each window's count is the sum of the buckets it
covers. Only those small bucket counts are shuffled by key, so a hot card or a
burst never lands whole on one task, and the five-fold window fan-out happens
after the last shuffle instead of before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_SECONDS = 300
SLIDE_SECONDS = 60


def _per_window(length_s: int, slide_s: int) -> int:
    if length_s <= 0 or slide_s <= 0 or length_s % slide_s:
        raise ValueError("window length must be a positive multiple of the slide")
    return length_s // slide_s


def bucket_of(ts: Column, slide_s: int = SLIDE_SECONDS) -> Column:
    """Index of the slide-sized bucket holding ``ts``: floor division of epoch microseconds.

    The remainder is subtracted first, so the division is of an exact multiple
    and no rounding can move an instant across a bucket edge.
    """
    us = F.unix_micros(ts)
    size = F.lit(slide_s * 1_000_000)
    return ((us - F.pmod(us, size)) / size).cast("bigint")


def bucket_start(bucket: Column, slide_s: int = SLIDE_SECONDS) -> Column:
    return F.timestamp_micros(bucket * F.lit(slide_s * 1_000_000))


def assign_windows(df: DataFrame, time_col: str, length_s: int = WINDOW_SECONDS,
                   slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """One row per input row and window containing ``time_col``, with ``window_start`` and ``window_end``."""
    _per_window(length_s, slide_s)
    w = F.window(F.col(time_col), f"{length_s} seconds", f"{slide_s} seconds")
    return df.select("*", w.alias("_w")).select(
        *df.columns, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))


def _bucket_counts(df: DataFrame, key: str, time_col: str, slide_s: int, distinct_col: str | None) -> DataFrame:
    """Rows (or distinct ``distinct_col`` values) per ``key`` and bucket, aggregated before the shuffle."""
    n = F.count_distinct(distinct_col) if distinct_col else F.count("*")
    return df.groupBy(key, bucket_of(F.col(time_col), slide_s).alias("_b")).agg(n.alias("_n"))


def window_counts(df: DataFrame, key: str, time_col: str, length_s: int = WINDOW_SECONDS,
                  slide_s: int = SLIDE_SECONDS, distinct_col: str | None = None) -> DataFrame:
    """Rows per ``key`` and window holding at least one row: ``key, window_start, window_end, tx_count``.

    With ``distinct_col`` the count is of distinct values of that column
    (repeated rows sharing it are copies and count once).
    """
    n = _per_window(length_s, slide_s)
    buckets = _bucket_counts(df, key, time_col, slide_s, distinct_col)
    spread = buckets.select(key, "_n", F.explode(F.sequence(F.col("_b") - (n - 1), F.col("_b"))).alias("_k"))
    counts = spread.groupBy(key, "_k").agg(F.sum("_n").alias("tx_count"))
    return counts.select(
        key,
        bucket_start(F.col("_k"), slide_s).alias("window_start"),
        (bucket_start(F.col("_k"), slide_s) + F.make_dt_interval(secs=F.lit(length_s))).alias("window_end"),
        F.col("tx_count").cast("bigint").alias("tx_count"),
    )


def bucket_window_counts(df: DataFrame, key: str, time_col: str, length_s: int = WINDOW_SECONDS,
                         slide_s: int = SLIDE_SECONDS, distinct_col: str | None = None) -> DataFrame:
    """Per (key, bucket) that holds rows: the counts of the windows containing that bucket.

    ``_counts[i]`` is the count of the window starting ``i`` buckets before the
    bucket. It is computed with range frames over the per-bucket counts of each
    key, which are bounded by the key's time span, not by its number of rows.
    """
    n = _per_window(length_s, slide_s)
    buckets = _bucket_counts(df, key, time_col, slide_s, distinct_col)
    by_time = Window.partitionBy(key).orderBy("_b")
    counts = [F.sum("_n").over(by_time.rangeBetween(-i, n - 1 - i)) for i in range(n)]
    return buckets.select(key, "_b", F.array(*counts).alias("_counts"))


def counted(df: DataFrame, key: str, time_col: str, length_s: int = WINDOW_SECONDS,
            slide_s: int = SLIDE_SECONDS, distinct_col: str | None = None) -> DataFrame:
    """Every row once, with its bucket ``_b`` and the ``_counts`` of the windows containing it, for :func:`per_window`."""
    _per_window(length_s, slide_s)
    counts = bucket_window_counts(df, key, time_col, length_s, slide_s, distinct_col)
    if distinct_col:
        df = df.dropDuplicates([distinct_col])
    keyed = df.withColumn("_b", bucket_of(F.col(time_col), slide_s))
    return keyed.join(counts, [key, "_b"]).select(*df.columns, "_b", "_counts")


def per_window(rows: DataFrame, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Counted rows once per window, with ``window_start`` and ``window_tx_count``. Best done last: it makes rows many."""
    columns = [c for c in rows.columns if c not in ("_b", "_counts")]
    return rows.select(*columns, "_b", F.posexplode("_counts").alias("_i", "_c")).select(
        *columns,
        bucket_start(F.col("_b") - F.col("_i"), slide_s).alias("window_start"),
        F.col("_c").cast("bigint").alias("window_tx_count"),
    )


def with_window_counts(df: DataFrame, key: str, time_col: str, length_s: int = WINDOW_SECONDS,
                       slide_s: int = SLIDE_SECONDS, distinct_col: str | None = None) -> DataFrame:
    """Every row once per window containing ``time_col``, with ``window_start`` and ``window_tx_count``.

    ``window_tx_count`` is the number of rows with the same ``key`` in that
    window, later rows included. With ``distinct_col``, rows sharing it are
    copies: one copy is kept and counted.
    """
    return per_window(counted(df, key, time_col, length_s, slide_s, distinct_col), slide_s)


def sliding_window_assignment(txns: DataFrame, length_s: int = WINDOW_SECONDS,
                              slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Each distinct transaction in every window containing its event time."""
    distinct = txns.dropDuplicates(["tx_id"]).select("tx_id", "card_id", "event_timestamp")
    return assign_windows(distinct, "event_timestamp", length_s, slide_s).select(
        "tx_id", "window_start", "card_id", "window_end")


def velocity_windows(txns: DataFrame, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Distinct transactions per card and window, for every window holding at least one."""
    return window_counts(txns, "card_id", "event_timestamp", length_s, slide_s, distinct_col="tx_id")


def velocity_rows(txns: DataFrame, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Every distinct transaction once per window, with its card's count in that window."""
    rows = with_window_counts(txns, "card_id", "event_timestamp", length_s, slide_s, distinct_col="tx_id")
    return rows.select("tx_id", "window_start", "card_id", "amount", "currency", "merchant_id",
                       "lat", "lon", "event_timestamp", "window_tx_count")


def high_velocity_alerts(txns: DataFrame, threshold: int = 5, length_s: int = WINDOW_SECONDS,
                         slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Card windows with more than ``threshold`` transactions."""
    return velocity_windows(txns, length_s, slide_s).where(F.col("tx_count") > threshold).select(
        "card_id", "window_start", "tx_count")


def velocity_per_transaction(silver: DataFrame) -> DataFrame:
    """Silver's window rows collapsed to one row per transaction with its largest window count."""
    return silver.groupBy("tx_id").agg(
        F.min("card_id").alias("card_id"),
        F.min("event_date").alias("event_date"),
        F.count_distinct("window_start").alias("windows"),
        F.max("window_tx_count").alias("max_window_tx_count"),
    )


# DuckDB statements of the same results, over views named after the tables.
# A transaction at epoch microsecond t lies in the five windows whose start
# minute k satisfies k <= t / 60 s < k + 5.

_WINDOWED_SQL = """
WITH tx AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY tx_id) = 1),
w AS (
  SELECT tx.*, (epoch_us(event_timestamp) // 60000000) - i AS k
  FROM tx, range(0, 5) AS r(i)
)
"""

SLIDING_WINDOW_ASSIGNMENT_SQL = _WINDOWED_SQL + """
SELECT tx_id, to_timestamp(k * 60) AS window_start, card_id, to_timestamp(k * 60 + 300) AS window_end FROM w
"""

VELOCITY_WINDOWS_SQL = _WINDOWED_SQL + """
SELECT card_id, to_timestamp(k * 60) AS window_start, to_timestamp(k * 60 + 300) AS window_end,
       count(*)::BIGINT AS tx_count
FROM w GROUP BY card_id, k
"""

VELOCITY_ROWS_SQL = _WINDOWED_SQL + """
SELECT tx_id, to_timestamp(k * 60) AS window_start, card_id, amount, currency, merchant_id, lat, lon,
       event_timestamp, (count(*) OVER (PARTITION BY card_id, k))::BIGINT AS window_tx_count
FROM w
"""

HIGH_VELOCITY_ALERTS_SQL = _WINDOWED_SQL + """
SELECT card_id, to_timestamp(k * 60) AS window_start, count(*)::BIGINT AS tx_count
FROM w GROUP BY card_id, k HAVING count(*) > 5
"""


def merchant_burst_alerts(txns: DataFrame, threshold: int = 10, length_s: int = WINDOW_SECONDS,
                          slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Merchant windows with more than ``threshold`` distinct transactions.

    A burst of transactions at one merchant (many cards tried in a few
    minutes) is the merchant-side mirror of card velocity. Counting goes
    through the same per-minute buckets, so a very busy merchant spreads over
    its minutes rather than landing on one task.
    """
    counts = window_counts(txns, "merchant_id", "event_timestamp", length_s, slide_s, distinct_col="tx_id")
    return counts.where(F.col("tx_count") > threshold).select("merchant_id", "window_start", "tx_count")


def multi_zone_cards(silver: DataFrame, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Card windows (on event time) whose transactions fall in more than one risk zone.

    A card used in two distant zones within five minutes suggests a cloned
    card. Rows are first reduced to distinct (card, minute, zone) triples with
    a map-side partial aggregate, so only those small triples are windowed.
    """
    n = _per_window(length_s, slide_s)
    tx = silver.groupBy("tx_id").agg(*[F.min(c).alias(c) for c in ("card_id", "event_timestamp", "risk_zone")])
    triples = tx.groupBy("card_id", bucket_of(F.col("event_timestamp"), slide_s).alias("_b"), "risk_zone").agg(
        F.count("*").alias("_n"))
    spread = triples.select("card_id", "risk_zone", "_n",
                            F.explode(F.sequence(F.col("_b") - (n - 1), F.col("_b"))).alias("_k"))
    per_window = spread.groupBy("card_id", "_k").agg(
        F.count_distinct("risk_zone").alias("zones"),
        F.sum("_n").cast("bigint").alias("transactions"),
        F.array_sort(F.collect_set("risk_zone")).alias("risk_zones"),
    )
    return per_window.where(F.col("zones") > 1).select(
        "card_id", bucket_start(F.col("_k"), slide_s).alias("window_start"), "transactions",
        F.col("zones").cast("bigint").alias("zones"), "risk_zones")


MERCHANT_BURST_ALERTS_SQL = """
WITH tx AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY tx_id) = 1),
w AS (SELECT merchant_id, (epoch_us(event_timestamp) // 60000000) - i AS k FROM tx, range(0, 5) AS r(i))
SELECT merchant_id, to_timestamp(k * 60) AS window_start, count(*)::BIGINT AS tx_count
FROM w GROUP BY merchant_id, k HAVING count(*) > 10
"""

MULTI_ZONE_CARDS_SQL = """
WITH tx AS (SELECT tx_id, min(card_id) AS card_id, min(event_timestamp) AS event_timestamp,
                   min(risk_zone) AS risk_zone FROM enriched_txns GROUP BY tx_id),
w AS (SELECT card_id, risk_zone, (epoch_us(event_timestamp) // 60000000) - i AS k
      FROM tx, range(0, 5) AS r(i))
SELECT card_id, to_timestamp(k * 60) AS window_start, count(*)::BIGINT AS transactions,
       count(DISTINCT risk_zone)::BIGINT AS zones, list_sort(list(DISTINCT risk_zone)) AS risk_zones
FROM w GROUP BY card_id, k HAVING count(DISTINCT risk_zone) > 1
"""
