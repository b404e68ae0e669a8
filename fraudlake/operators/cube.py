"""Gold metrics by day, risk zone and currency, with all their totals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.numbers import mean_2dp
from fraudlake.functions.risk import is_flagged
from fraudlake.operators.summary import HIGH_VELOCITY_THRESHOLD

DIMENSIONS = ("summary_date", "risk_zone", "currency")


def gold_cube(silver: DataFrame, threshold: int = HIGH_VELOCITY_THRESHOLD) -> DataFrame:
    """The metrics of every group of the three dimensions and of every subset of them; null means all values.

    Silver is read once and collapsed to transactions, then to one row per card
    and group. Only those rows are multiplied by the eight levels, and each level keeps
    one row a card until its cards are counted, so distinct cards are exact and no
    group gathers its transactions in a task.
    """
    tx = silver.groupBy("tx_id", "card_id", "event_date", "currency", "amount", "risk_zone", "risk_score").agg(
        F.max(F.coalesce(F.col("window_tx_count") > threshold, F.lit(False))).alias("high"))
    sums = lambda *names: [F.sum(n).alias(n) for n in names]
    per_card = tx.groupBy(F.col("event_date").alias("summary_date"), "risk_zone", "currency", "card_id").agg(
        F.count("*").alias("transactions"), F.count_if(is_flagged(F.col("risk_zone"))).alias("flagged"),
        F.sum("amount").alias("total_amount"), F.sum("risk_score").alias("score"), F.max("high").alias("high"))
    levels = [[*some, "card_id"] for n in range(len(DIMENSIONS) + 1) for some in combinations(DIMENSIONS, n)]
    cards = per_card.groupingSets([[F.col(c) for c in level] for level in levels], *DIMENSIONS, "card_id").agg(
        F.grouping_id().alias("level"), *sums("transactions", "flagged", "total_amount", "score"), F.max("high").alias("high"))
    out = cards.groupBy("level", *DIMENSIONS).agg(
        *sums("transactions", "flagged", "total_amount", "score"),
        F.count("card_id").alias("cards"), F.count_if(F.col("high")).alias("high_velocity_cards"))
    return out.select(
        *DIMENSIONS, "transactions", "flagged", "cards", "high_velocity_cards",
        F.col("total_amount").cast("decimal(38,9)").alias("total_amount"),
        mean_2dp(F.col("score"), F.col("transactions")).alias("avg_risk_score"))


# DuckDB statement of the same result, over views named after the tables.
GOLD_CUBE_SQL = """
WITH tx AS (
  SELECT tx_id, card_id, event_date, currency, amount, risk_zone, risk_score, max(coalesce(window_tx_count, 0)) AS w
  FROM enriched_txns GROUP BY ALL
)
SELECT event_date AS summary_date, risk_zone, currency, count(*)::BIGINT AS transactions,
       count(*) FILTER (risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK'))::BIGINT AS flagged,
       count(DISTINCT card_id)::BIGINT AS cards, count(DISTINCT card_id) FILTER (w > 5)::BIGINT AS high_velocity_cards,
       sum(amount)::DECIMAL(38,9) AS total_amount,
       ((sum(risk_score)::HUGEINT * 200 + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_risk_score
FROM tx GROUP BY CUBE (event_date, risk_zone, currency) HAVING count(*) > 0
"""
