"""Fraud summaries over Silver: the daily Gold row and the dashboard breakdowns.

Silver holds one row per transaction and sliding window, so most summaries
first collapse it to one row per transaction (``transactions``): a shuffle on
``tx_id`` with map-side partial aggregation. Everything after that aggregates
partially before its own shuffle, so a hot card, merchant or day adds rows to
many tasks rather than to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions import risk as R
from fraudlake.functions.numbers import mean_2dp, money_2dp, ratio_pct

HIGH_VELOCITY_THRESHOLD = 5

GOLD_COLUMNS = ("summary_date", "total_transactions", "total_flagged", "total_amount_processed",
                "total_amount_flagged", "avg_risk_score", "top_risk_zone", "high_velocity_cards",
                "fraud_rate_pct")


def transactions(silver: DataFrame, per_day: bool = False) -> DataFrame:
    """One row per ``tx_id`` (per ``event_date`` and ``tx_id`` when ``per_day``).

    Rows of one transaction agree on every column but ``window_start``,
    ``window_tx_count`` and ``ingestion_timestamp``; the transaction's window
    count is its largest non-null ``window_tx_count`` and ``first_ingested``
    its earliest ingestion time.
    """
    same = ["card_id", "amount", "currency", "merchant_id", "lat", "lon", "event_timestamp",
            "risk_zone", "risk_score"]
    keys = ["tx_id"]
    if per_day:
        keys = ["event_date", "tx_id"]
    else:
        same.append("event_date")
    return silver.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in same],
        F.max("window_tx_count").alias("window_tx_count"),
        F.min("ingestion_timestamp").alias("first_ingested"),
    )


def summarize(rows: DataFrame, group: list[Column], flagged: Column, top_zone_among: Column,
              threshold: int = HIGH_VELOCITY_THRESHOLD, money_scale: int = 2) -> DataFrame:
    """The eight Gold metrics of ``rows`` per ``group``.

    ``group`` holds named grouping columns; ``flagged`` decides which rows count as flagged, and ``top_risk_zone`` is
    the most frequent value of ``top_zone_among`` (NULL entries ignored), a
    tie going to the alphabetically first.
    """
    staged = rows.select(
        *group, "card_id", "amount", "risk_score", "window_tx_count",
        flagged.alias("_flagged"), top_zone_among.alias("_zone"))
    keys = staged.columns[:len(group)]
    f = F.col("_flagged")
    agg = staged.groupBy(*keys).agg(
        F.count("*").alias("total_transactions"),
        F.count_if(f).alias("total_flagged"),
        F.sum("risk_score").alias("_score_sum"),
        F.count_distinct(F.when(F.col("window_tx_count") > threshold, F.col("card_id"))).alias("high_velocity_cards"),
        F.sum("amount").alias("_amount"),
        F.sum(F.when(f, F.col("amount")).otherwise(F.lit(0).cast("decimal(38,9)"))).alias("_flagged_amount"),
        F.mode("_zone", deterministic=True).alias("top_risk_zone"),
    )
    return agg.select(
        *keys,
        "total_transactions",
        "total_flagged",
        money_2dp(F.col("_amount"), money_scale).alias("total_amount_processed"),
        money_2dp(F.col("_flagged_amount"), money_scale).alias("total_amount_flagged"),
        mean_2dp(F.col("_score_sum"), F.col("total_transactions")).alias("avg_risk_score"),
        "top_risk_zone",
        "high_velocity_cards",
        ratio_pct(F.col("total_flagged"), F.col("total_transactions")).alias("fraud_rate_pct"),
    )


def daily_summary(silver: DataFrame, grain: str = "transaction", flagged_by: str = "zone",
                  score_threshold: int = 70, money_scale: int = 2, per_day: bool = False) -> DataFrame:
    """Daily fraud summary per event date.

    ``grain="transaction"`` counts each transaction once; ``grain="window"``
    counts every Silver row, so a transaction weighs once per window it sits
    in. With ``per_day`` a transaction's rows are grouped within each event
    date, so a day's row depends on that day's Silver rows only. ``flagged_by="zone"`` flags HIGH_RISK and MEDIUM_RISK;
    ``flagged_by="score"`` flags a risk score of at least ``score_threshold``.
    """
    if grain == "transaction":
        rows = transactions(silver, per_day=per_day)
    elif grain == "window":
        rows = silver
    else:
        raise ValueError(f"unknown grain {grain!r}")
    if flagged_by == "zone":
        flagged = R.is_flagged(F.col("risk_zone"))
    elif flagged_by == "score":
        flagged = F.coalesce(F.col("risk_score") >= score_threshold, F.lit(False))
    else:
        raise ValueError(f"unknown flag rule {flagged_by!r}")
    top = F.when(flagged, F.col("risk_zone"))
    out = summarize(rows, [F.col("event_date").alias("summary_date")], flagged, top, money_scale=money_scale)
    return out.select(*GOLD_COLUMNS)


def summary_by_publish_time(silver: DataFrame) -> DataFrame:
    """Daily summary by the day transactions were published, with what a refresh by event day misses.

    Silver windows run on publish time, so a transaction's latest window opens
    in its minute of publishing; without windows its first ingestion counts.
    ``missed_*`` cover the transactions of an event day published later.
    """
    tx = silver.groupBy("tx_id", "card_id", "event_date", "amount", "risk_zone", "risk_score").agg(
        F.to_date(F.coalesce(F.max("window_start"), F.min("ingestion_timestamp"))).alias("publish_date"),
        F.max("window_tx_count").alias("window_tx_count"))
    flagged = R.is_flagged(F.col("risk_zone"))
    published = summarize(tx, [F.col("publish_date").alias("summary_date")], flagged,
                          F.when(flagged, F.col("risk_zone"))).select(*GOLD_COLUMNS)
    late = F.col("publish_date") > F.col("event_date")
    missed = tx.groupBy(F.col("event_date").alias("summary_date")).agg(
        F.count_if(late).alias("missed_transactions"),
        F.count_if(late & flagged).alias("missed_flagged"),
        money_2dp(F.sum(F.when(late, F.col("amount")))).alias("missed_amount"))
    both = published.join(missed, "summary_date", "full")
    return both.select("summary_date", *[
        F.col(f.name) if f.name == "top_risk_zone" else F.coalesce(f.name, F.lit(0).cast(f.dataType)).alias(f.name)
        for f in both.schema.fields[1:]])


def zone_daily_breakdown(silver: DataFrame) -> DataFrame:
    """Per day and zone: transactions, exact amount, mean and largest score."""
    return transactions(silver).groupBy("event_date", "risk_zone").agg(
        F.count("*").alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.sum("risk_score").alias("_s"),
        F.max("risk_score").alias("max_risk_score"),
    ).select("event_date", "risk_zone", "transactions", "total_amount",
             mean_2dp(F.col("_s"), F.col("transactions")).alias("avg_risk_score"), "max_risk_score")


def _amounts(rows: DataFrame, keys: list[str]) -> DataFrame:
    flagged = R.is_flagged(F.col("risk_zone"))
    return rows.groupBy(*keys).agg(
        F.count("*").alias("transactions"),
        F.count_if(flagged).alias("flagged"),
        F.sum("amount").alias("total_amount"),
        F.sum(F.when(flagged, F.col("amount")).otherwise(F.lit(0).cast("decimal(38,9)"))).alias("flagged_amount"),
    )


def currency_daily_totals(silver: DataFrame) -> DataFrame:
    """Per day and currency: transactions, flagged ones, and exact processed and flagged amounts."""
    return _amounts(transactions(silver), ["event_date", "currency"])


def merchant_exposure(silver: DataFrame) -> DataFrame:
    """Per merchant and currency over all days: transactions, flagged ones and amounts."""
    return _amounts(transactions(silver), ["merchant_id", "currency"])


def card_daily_activity(silver: DataFrame, threshold: int = HIGH_VELOCITY_THRESHOLD) -> DataFrame:
    """Per card and day: transactions, amount, flagged count and peak window count."""
    flagged = R.is_flagged(F.col("risk_zone"))
    return transactions(silver).groupBy("card_id", "event_date").agg(
        F.count("*").alias("transactions"),
        F.count_if(flagged).alias("flagged"),
        F.sum("amount").alias("total_amount"),
        F.max("window_tx_count").alias("peak_window_tx_count"),
    ).withColumn("high_velocity", F.coalesce(F.col("peak_window_tx_count") > threshold, F.lit(False)))


def card_risk_profile(silver: DataFrame) -> DataFrame:
    """Per card over all days: activity, flagged share, merchants, time span and peak window count."""
    flagged = R.is_flagged(F.col("risk_zone"))
    agg = transactions(silver).groupBy("card_id").agg(
        F.count("*").alias("transactions"),
        F.count_if(flagged).alias("flagged"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.max("window_tx_count").alias("peak_window_tx_count"),
    )
    return agg.select("card_id", "transactions", "flagged",
                      ratio_pct(F.col("flagged"), F.col("transactions")).alias("flagged_pct"),
                      "merchants", "first_seen", "last_seen", "peak_window_tx_count")


def new_cards_daily(silver: DataFrame) -> DataFrame:
    """Per event day: active cards, cards seen for the first time, and flagged transactions of those new cards.

    A burst of never-seen cards with elevated-zone activity is a classic sign
    of a compromised batch of card numbers. Transactions are first reduced to
    one row per (card, day); a card's first day is then a window minimum over
    at most one row per day, so even the busiest card stays a small partition.
    """
    per_card_day = transactions(silver).groupBy("card_id", "event_date").agg(
        F.count_if(R.is_flagged(F.col("risk_zone"))).alias("flagged"))
    first_day = F.min("event_date").over(Window.partitionBy("card_id"))
    marked = per_card_day.withColumn("is_new", F.col("event_date") == first_day)
    return marked.groupBy("event_date").agg(
        F.count("*").alias("active_cards"),
        F.count_if("is_new").alias("new_cards"),
        F.sum(F.when(F.col("is_new"), F.col("flagged")).otherwise(0)).cast("bigint").alias("new_card_flagged"),
    )


def late_silver_rows(silver: DataFrame) -> DataFrame:
    """Transactions first ingested on a later UTC day than their event day."""
    tx = transactions(silver).select(
        "tx_id", "card_id", "event_date", "first_ingested",
        F.datediff(F.to_date("first_ingested"), F.col("event_date")).alias("days_late"))
    return tx.where(F.col("days_late") >= 1)


def score_histogram(silver: DataFrame) -> DataFrame:
    """Per day, the number of transactions at each risk score."""
    return transactions(silver).groupBy("event_date", "risk_score").agg(F.count("*").alias("transactions"))


def hourly_summary(silver: DataFrame) -> DataFrame:
    """Per UTC hour of event time: transactions, flagged ones, fraud rate and exact amount."""
    flagged = R.is_flagged(F.col("risk_zone"))
    agg = transactions(silver).groupBy(F.date_trunc("hour", "event_timestamp").alias("hour_start")).agg(
        F.count("*").alias("transactions"),
        F.count_if(flagged).alias("flagged"),
        F.sum("amount").alias("total_amount"),
    )
    return agg.select("hour_start", "transactions", "flagged",
                      ratio_pct(F.col("flagged"), F.col("transactions")).alias("fraud_rate_pct"), "total_amount")


def approx_distinct_cards_daily(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per day; repeats and hot cards don't bias it."""
    return silver.groupBy(F.col("event_date").alias("summary_date")).agg(
        F.approx_count_distinct("card_id", rsd).alias("cards_estimate"))


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per day and zone.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    partially before the shuffle; rank error is at most 1 / ``accuracy``.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = transactions(silver).groupBy("event_date", "risk_zone").agg(
        F.count("*").alias("transactions"), q.alias("_q"))
    return agg.select("event_date", "risk_zone", "transactions",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def card_lookup(silver: DataFrame, card: str, first_day, last_day) -> DataFrame:
    """One card's transactions over a required range of event dates.

    The date range is mandatory so that the scan is pruned to those event_date
    partitions; a call without it is refused.
    """
    if first_day is None or last_day is None:
        raise ValueError("card_lookup needs a first and last event date")
    rows = silver.where(F.col("event_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
                        & (F.col("card_id") == card))
    return rows.groupBy("tx_id").agg(
        F.min("event_timestamp").alias("event_timestamp"),
        F.min("amount").alias("amount"),
        F.min("currency").alias("currency"),
        F.min("merchant_id").alias("merchant_id"),
        F.min("risk_zone").alias("risk_zone"),
        F.min("risk_score").alias("risk_score"),
        F.max("window_tx_count").alias("max_window_tx_count"),
    )


def silver_day_scan(silver: DataFrame, day) -> DataFrame:
    """One event day of Silver with the columns the Gold refresh reads, selected on the stored event_date."""
    return silver.where(F.col("event_date") == F.lit(day).cast("date")).select(
        "tx_id", "card_id", "amount", "risk_zone", "risk_score", "window_tx_count", "window_start",
        "ingestion_timestamp")


def silver_dedup(silver: DataFrame) -> DataFrame:
    """One copy of each distinct full Silver row (NULLs compare equal)."""
    return silver.dropDuplicates()


def gold_drift_report(gold: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare stored Gold rows with a recomputation, one row per date on either side."""
    metrics = [c for c in GOLD_COLUMNS if c != "summary_date"]
    g = gold.select("summary_date", *[F.col(c).alias(f"g_{c}") for c in metrics], F.lit(True).alias("in_gold"))
    s = recomputed.select("summary_date", *[F.col(c).alias(f"s_{c}") for c in metrics], F.lit(True).alias("in_silver"))
    j = g.join(s, "summary_date", "full_outer")
    same = None
    for c in metrics:
        left, right = F.col(f"g_{c}"), F.col(f"s_{c}")
        if c.startswith("total_amount"):
            left, right = left.cast("decimal(38,9)"), right.cast("decimal(38,9)")
        eq = left.eqNullSafe(right)
        same = eq if same is None else same & eq
    both = F.coalesce(F.col("in_gold"), F.lit(False)) & F.coalesce(F.col("in_silver"), F.lit(False))
    return j.select(
        "summary_date",
        F.coalesce(F.col("in_gold"), F.lit(False)).alias("in_gold"),
        F.coalesce(F.col("in_silver"), F.lit(False)).alias("in_silver"),
        F.col("g_total_transactions").alias("stored_transactions"),
        F.col("s_total_transactions").alias("recomputed_transactions"),
        F.col("g_total_flagged").alias("stored_flagged"),
        F.col("s_total_flagged").alias("recomputed_flagged"),
        (both & same).alias("matches"),
    )


# DuckDB statements of the same summaries, over views named after the tables.
# Rates and means are rounded half up from the exact fraction with integer
# arithmetic, as the Spark code does.

def transactions_sql(where: str = "true", per_day: bool = False) -> str:
    """CTE ``tx``: one row per transaction of the Silver rows matching ``where``."""
    keys = "event_date, tx_id" if per_day else "tx_id"
    return f"""
WITH tx AS (
  SELECT {keys}, min(card_id) AS card_id, min(amount) AS amount, min(currency) AS currency,
         min(merchant_id) AS merchant_id, min(event_timestamp) AS event_timestamp,
         min(risk_zone) AS risk_zone, min(risk_score) AS risk_score,{"" if per_day else " min(event_date) AS event_date,"}
         max(window_tx_count) AS window_tx_count, min(ingestion_timestamp) AS first_ingested
  FROM enriched_txns WHERE {where} GROUP BY {keys}
)
"""


TRANSACTIONS_SQL = transactions_sql()


def _gold_sql(source: str, flagged: str, top_zone_filter: str) -> str:
    return f"""
, rows_ AS (SELECT *, coalesce({flagged}, false) AS flagged FROM {source})
, zones AS (
  SELECT event_date, first(risk_zone ORDER BY n DESC, risk_zone) AS top_risk_zone
  FROM (SELECT event_date, risk_zone, count(*) AS n FROM rows_ WHERE {top_zone_filter}
        GROUP BY event_date, risk_zone) GROUP BY event_date
)
SELECT r.event_date AS summary_date,
       count(*)::BIGINT AS total_transactions,
       count(*) FILTER (WHERE flagged)::BIGINT AS total_flagged,
       round(sum(amount), 2)::DECIMAL(38,2) AS total_amount_processed,
       round(coalesce(sum(amount) FILTER (WHERE flagged), 0), 2)::DECIMAL(38,2) AS total_amount_flagged,
       ((200 * sum(risk_score)::HUGEINT + count(*)) // (2 * count(*)) / 100.0)::DOUBLE AS avg_risk_score,
       any_value(z.top_risk_zone) AS top_risk_zone,
       count(DISTINCT CASE WHEN window_tx_count > 5 THEN card_id END)::BIGINT AS high_velocity_cards,
       ((20000 * count(*) FILTER (WHERE flagged)::HUGEINT + count(*)) // (2 * count(*)) / 100.0)::DOUBLE
         AS fraud_rate_pct
FROM rows_ r LEFT JOIN zones z ON r.event_date = z.event_date
GROUP BY r.event_date
"""


_ZONE_FLAG = "risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK')"

def daily_summary_sql(where: str = "true", per_day: bool = False) -> str:
    """Daily summary at transaction grain of the Silver rows matching ``where``."""
    return transactions_sql(where, per_day) + _gold_sql("tx", _ZONE_FLAG, "flagged")


DAILY_SUMMARY_SQL = daily_summary_sql()

DAILY_SUMMARY_WINDOW_GRAIN_SQL = "WITH base AS (SELECT * FROM enriched_txns)" + _gold_sql(
    "base", _ZONE_FLAG, "flagged")

DAILY_SUMMARY_BY_SCORE_SQL = TRANSACTIONS_SQL + _gold_sql("tx", "risk_score >= 70", "flagged")

ZONE_DAILY_BREAKDOWN_SQL = TRANSACTIONS_SQL + """
SELECT event_date, risk_zone, count(*)::BIGINT AS transactions, sum(amount) AS total_amount,
       ((200 * sum(risk_score)::HUGEINT + count(*)) // (2 * count(*)) / 100.0)::DOUBLE AS avg_risk_score,
       max(risk_score) AS max_risk_score
FROM tx GROUP BY event_date, risk_zone
"""

_AMOUNTS = """count(*)::BIGINT AS transactions,
       count(*) FILTER (WHERE risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK'))::BIGINT AS flagged,
       sum(amount) AS total_amount,
       coalesce(sum(amount) FILTER (WHERE risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK')), 0)::DECIMAL(38,9)
         AS flagged_amount"""

CURRENCY_DAILY_TOTALS_SQL = TRANSACTIONS_SQL + f"""
SELECT event_date, currency, {_AMOUNTS} FROM tx GROUP BY event_date, currency
"""

MERCHANT_EXPOSURE_SQL = TRANSACTIONS_SQL + f"""
SELECT merchant_id, currency, {_AMOUNTS} FROM tx GROUP BY merchant_id, currency
"""

CARD_DAILY_ACTIVITY_SQL = TRANSACTIONS_SQL + """
SELECT card_id, event_date, count(*)::BIGINT AS transactions,
       count(*) FILTER (WHERE risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK'))::BIGINT AS flagged,
       sum(amount) AS total_amount, max(window_tx_count) AS peak_window_tx_count,
       coalesce(max(window_tx_count) > 5, false) AS high_velocity
FROM tx GROUP BY card_id, event_date
"""

CARD_RISK_PROFILE_SQL = TRANSACTIONS_SQL + """
SELECT card_id, count(*)::BIGINT AS transactions,
       count(*) FILTER (WHERE risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK'))::BIGINT AS flagged,
       ((20000 * count(*) FILTER (WHERE risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK'))::HUGEINT + count(*))
         // (2 * count(*)) / 100.0)::DOUBLE AS flagged_pct,
       count(DISTINCT merchant_id)::BIGINT AS merchants,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       max(window_tx_count) AS peak_window_tx_count
FROM tx GROUP BY card_id
"""

NEW_CARDS_DAILY_SQL = TRANSACTIONS_SQL + """
, first AS (SELECT card_id, min(event_date) AS first_day FROM tx GROUP BY card_id)
SELECT t.event_date, count(DISTINCT t.card_id)::BIGINT AS active_cards,
       count(DISTINCT CASE WHEN t.event_date = f.first_day THEN t.card_id END)::BIGINT AS new_cards,
       count(*) FILTER (WHERE t.event_date = f.first_day
                        AND t.risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK'))::BIGINT AS new_card_flagged
FROM tx t JOIN first f ON t.card_id = f.card_id
GROUP BY t.event_date
"""

LATE_SILVER_ROWS_SQL = TRANSACTIONS_SQL + """
SELECT tx_id, card_id, event_date, first_ingested,
       (CAST(first_ingested AT TIME ZONE 'UTC' AS DATE) - event_date)::INTEGER AS days_late
FROM tx WHERE CAST(first_ingested AT TIME ZONE 'UTC' AS DATE) > event_date
"""

SCORE_HISTOGRAM_SQL = TRANSACTIONS_SQL + """
SELECT event_date, risk_score, count(*)::BIGINT AS transactions FROM tx GROUP BY event_date, risk_score
"""

HOURLY_SUMMARY_SQL = TRANSACTIONS_SQL + """
SELECT date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AS hour_start, count(*)::BIGINT AS transactions,
       count(*) FILTER (WHERE risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK'))::BIGINT AS flagged,
       ((20000 * count(*) FILTER (WHERE risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK'))::HUGEINT + count(*))
         // (2 * count(*)) / 100.0)::DOUBLE AS fraud_rate_pct,
       sum(amount) AS total_amount
FROM tx GROUP BY 1
"""

VELOCITY_PER_TRANSACTION_SQL = """
SELECT tx_id, min(card_id) AS card_id, min(event_date) AS event_date,
       count(DISTINCT window_start)::BIGINT AS windows, max(window_tx_count) AS max_window_tx_count
FROM enriched_txns GROUP BY tx_id
"""

CARD_LOOKUP_SQL = """
SELECT tx_id, min(event_timestamp) AS event_timestamp, min(amount) AS amount, min(currency) AS currency,
       min(merchant_id) AS merchant_id, min(risk_zone) AS risk_zone, min(risk_score) AS risk_score,
       max(window_tx_count) AS max_window_tx_count
FROM enriched_txns
WHERE card_id = 'CARD-K9T4W2M8' AND event_date BETWEEN DATE '2025-11-10' AND DATE '2025-11-12'
GROUP BY tx_id
"""

SILVER_DAY_SCAN_SQL = """
SELECT tx_id, card_id, amount, risk_zone, risk_score, window_tx_count, window_start, ingestion_timestamp
FROM enriched_txns WHERE event_date = DATE '2025-11-15'
"""

SILVER_DEDUP_SQL = "SELECT DISTINCT * FROM enriched_txns"

GOLD_DRIFT_REPORT_SQL = f"""
WITH fresh AS ({DAILY_SUMMARY_SQL}),
j AS (
  SELECT coalesce(g.summary_date, s.summary_date) AS summary_date, g.summary_date IS NOT NULL AS in_gold,
         s.summary_date IS NOT NULL AS in_silver, g.total_transactions AS stored_transactions,
         s.total_transactions AS recomputed_transactions, g.total_flagged AS stored_flagged,
         s.total_flagged AS recomputed_flagged,
         g.total_transactions IS NOT DISTINCT FROM s.total_transactions
         AND g.total_flagged IS NOT DISTINCT FROM s.total_flagged
         AND g.total_amount_processed::DECIMAL(38,9) IS NOT DISTINCT FROM s.total_amount_processed::DECIMAL(38,9)
         AND g.total_amount_flagged::DECIMAL(38,9) IS NOT DISTINCT FROM s.total_amount_flagged::DECIMAL(38,9)
         AND g.avg_risk_score IS NOT DISTINCT FROM s.avg_risk_score
         AND g.top_risk_zone IS NOT DISTINCT FROM s.top_risk_zone
         AND g.high_velocity_cards IS NOT DISTINCT FROM s.high_velocity_cards
         AND g.fraud_rate_pct IS NOT DISTINCT FROM s.fraud_rate_pct AS same
  FROM fraud_summary g FULL OUTER JOIN fresh s ON g.summary_date = s.summary_date
)
SELECT summary_date, in_gold, in_silver, stored_transactions, recomputed_transactions, stored_flagged,
       recomputed_flagged, in_gold AND in_silver AND same AS matches
FROM j
"""
