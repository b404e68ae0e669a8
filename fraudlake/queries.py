"""Named jobs over a folder of tables, each a function of ``(spark, base)``.

``base`` is the folder holding the tables (``bus_messages.parquet``,
``enriched_txns.parquet`` and so on). Jobs that write tables write them under
a fresh folder inside the session's shared checkpoint folder and return what
they wrote; the others return a lazy DataFrame. Some jobs take a day, a range
of days or a card besides; the defaults are sample values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fraudlake.functions.checks import validate
from fraudlake.operators import asof as A
from fraudlake.operators import cube as CU
from fraudlake.operators import history as H
from fraudlake.operators import investigations as INV
from fraudlake.operators import messages as M
from fraudlake.operators import quality as Q
from fraudlake.operators import rolling as RM
from fraudlake.operators import summary as S
from fraudlake.operators import velocity as V
from fraudlake.plans import gold as G
from fraudlake.plans import publish as P
from fraudlake.plans import replay as RP
from fraudlake.plans import upkeep as U
from fraudlake.schemas import JSON_TIMESTAMP_FORMAT
from fraudlake.session import new_work_dir, prepare, staged
from fraudlake.sources import read_envelope, read_envelope_stream, read_table, table_glob, table_path, with_publish_date
from fraudlake.streaming import views as SV

# Sample parameters of the parameterized jobs.
GOLD_REFRESH_DAYS = (dt.date(2025, 11, 7), dt.date(2025, 11, 20))
CATCH_UP_SINCE = dt.datetime(2025, 11, 14, tzinfo=dt.timezone.utc)
LOOKUP_CARD = "CARD-K9T4W2M8"
LOOKUP_RANGE = (dt.date(2025, 11, 10), dt.date(2025, 11, 12))
SCAN_DAY = dt.date(2025, 11, 15)
RETENTION_AS_OF = dt.date(2025, 12, 3)
LATE_ORIGIN = "batch-bridge"
LOOKUP_BLOCK_ROWS = 250


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_envelope(spark, table_path(base, "bus_messages"))


def _silver(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "enriched_txns")


def _txns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "card_txns")


# Messages and validation

def read_message_envelope(spark: SparkSession, base: str) -> DataFrame:
    return with_publish_date(_messages(spark, base))


def dedup_messages(spark: SparkSession, base: str) -> DataFrame:
    return M.dedup_messages(_messages(spark, base))


def parse_payloads(spark: SparkSession, base: str) -> DataFrame:
    return M.parse_payloads(M.dedup_messages(_messages(spark, base)))


def validate_messages(spark: SparkSession, base: str) -> DataFrame:
    return M.validate_messages(M.dedup_messages(_messages(spark, base))).select(
        "message_id", "publish_time", "rule", "error_type")


def valid_transactions(spark: SparkSession, base: str) -> DataFrame:
    return M.valid_transactions(_messages(spark, base))


def validation_rule_counts(spark: SparkSession, base: str) -> DataFrame:
    return Q.validation_rule_counts(validate(M.dedup_messages(_messages(spark, base))))


def duplicate_transactions(spark: SparkSession, base: str) -> DataFrame:
    return Q.duplicate_transactions(M.valid_transactions(_messages(spark, base)))


def publish_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return Q.publish_lag_quantiles(M.valid_transactions(_messages(spark, base)))


# Scoring


# Velocity

def sliding_window_assignment(spark: SparkSession, base: str) -> DataFrame:
    return V.sliding_window_assignment(_txns(spark, base))


def velocity_windows(spark: SparkSession, base: str) -> DataFrame:
    return V.velocity_windows(_txns(spark, base))


def velocity_rows(spark: SparkSession, base: str) -> DataFrame:
    return V.velocity_rows(_txns(spark, base))


def high_velocity_alerts(spark: SparkSession, base: str) -> DataFrame:
    return V.high_velocity_alerts(_txns(spark, base))


def merchant_burst_alerts(spark: SparkSession, base: str) -> DataFrame:
    return V.merchant_burst_alerts(_txns(spark, base))


def multi_zone_cards(spark: SparkSession, base: str) -> DataFrame:
    return V.multi_zone_cards(_silver(spark, base))


def velocity_per_transaction(spark: SparkSession, base: str) -> DataFrame:
    return V.velocity_per_transaction(_silver(spark, base))


# Summaries

def daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return S.daily_summary(_silver(spark, base))


def daily_summary_window_grain(spark: SparkSession, base: str) -> DataFrame:
    return S.daily_summary(_silver(spark, base), grain="window")


def daily_summary_by_score(spark: SparkSession, base: str) -> DataFrame:
    return S.daily_summary(_silver(spark, base), flagged_by="score")


def zone_daily_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return S.zone_daily_breakdown(_silver(spark, base))


def currency_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return S.currency_daily_totals(_silver(spark, base))


def merchant_exposure(spark: SparkSession, base: str) -> DataFrame:
    return S.merchant_exposure(_silver(spark, base))


def card_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    return S.card_daily_activity(_silver(spark, base))


def card_risk_profile(spark: SparkSession, base: str) -> DataFrame:
    return S.card_risk_profile(_silver(spark, base))


def new_cards_daily(spark: SparkSession, base: str) -> DataFrame:
    return S.new_cards_daily(_silver(spark, base))


def late_silver_rows(spark: SparkSession, base: str) -> DataFrame:
    return S.late_silver_rows(_silver(spark, base))


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    return S.score_histogram(_silver(spark, base))


def hourly_summary(spark: SparkSession, base: str) -> DataFrame:
    return S.hourly_summary(_silver(spark, base))


def approx_distinct_cards_daily(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_distinct_cards_daily(_silver(spark, base))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_amount_quantiles(_silver(spark, base))


def card_lookup(spark: SparkSession, base: str, card: str = LOOKUP_CARD, first_day: dt.date = LOOKUP_RANGE[0],
                last_day: dt.date = LOOKUP_RANGE[1]) -> DataFrame:
    return S.card_lookup(_silver(spark, base), card, first_day, last_day)


def silver_day_scan(spark: SparkSession, base: str, day: dt.date = SCAN_DAY) -> DataFrame:
    return S.silver_day_scan(_silver(spark, base), day)


def gold_drift_report(spark: SparkSession, base: str) -> DataFrame:
    return S.gold_drift_report(read_table(spark, base, "fraud_summary"), S.daily_summary(_silver(spark, base)))


# Gold

def _gold_table(spark: SparkSession, base: str) -> str:
    path = new_work_dir(spark, "gold")
    G.seed_gold(read_table(spark, base, "fraud_summary"), path)
    return path


def gold_refresh(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    """Gold after refreshing ``day``, or the two sample days one after the other."""
    gold = _gold_table(spark, base)
    for refreshed in GOLD_REFRESH_DAYS if day is None else (day,):
        result = G.refresh_day(spark, table_path(base, "enriched_txns"), gold, refreshed)
        if not result.ok:
            raise RuntimeError(result.error)
    return G.read_gold(spark, gold)


def gold_backfill(spark: SparkSession, base: str, first_day: dt.date | None = None,
                  last_day: dt.date | None = None) -> DataFrame:
    gold = _gold_table(spark, base)
    result = G.backfill(spark, table_path(base, "enriched_txns"), gold, first_day, last_day)
    if not result.ok:
        raise RuntimeError(result.error)
    return G.read_gold(spark, gold)


def gold_catch_up(spark: SparkSession, base: str) -> DataFrame:
    """Gold after refreshing the days that received late Silver rows."""
    gold = _gold_table(spark, base)
    result = G.catch_up(spark, _silver(spark, base), gold, CATCH_UP_SINCE)
    if not result.ok:
        raise RuntimeError(result.error)
    return G.read_gold(spark, gold)


def gold_refresh_by_publish_time(spark: SparkSession, base: str) -> DataFrame:
    return S.summary_by_publish_time(_silver(spark, base))


def gold_cube(spark: SparkSession, base: str) -> DataFrame:
    return CU.gold_cube(_silver(spark, base))


def rolling_card_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Store one row of sketches a day and estimate each day's last 7, 30 and 90 days from them."""
    path = new_work_dir(spark, "card-sketches")
    RM.write_sketches(RM.daily_sketches(_silver(spark, base)), path)
    return RM.rolling_metrics(RM.read_sketches(spark, path))


# Investigations

def card_history_features(spark: SparkSession, base: str) -> DataFrame:
    return H.card_history_features(_txns(spark, base))


def payload_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    return Q.payload_schema_drift(RP.archived_messages(read_table(spark, base, "raw_archive")))


def last_alert_per_transaction(spark: SparkSession, base: str) -> DataFrame:
    return A.last_alert_per_transaction(_txns(spark, base))


def card_travel_speed(spark: SparkSession, base: str) -> DataFrame:
    return INV.card_travel_speed(_txns(spark, base))


def velocity_incidents(spark: SparkSession, base: str) -> DataFrame:
    return INV.velocity_incidents(_txns(spark, base))


def common_purchase_merchants(spark: SparkSession, base: str) -> DataFrame:
    return INV.common_purchase_merchants(_silver(spark, base))


# Jobs and upkeep


def bronze_dedup(spark: SparkSession, base: str) -> DataFrame:
    return RP.bronze_dedup(read_table(spark, base, "raw_archive"))


def publish_transactions(spark: SparkSession, base: str) -> DataFrame:
    out = new_work_dir(spark, "feed")
    P.land_feed(P.encode_messages(_txns(spark, base)), out)
    return read_envelope(spark, out)


def retention_sweep(spark: SparkSession, base: str, as_of: dt.date = RETENTION_AS_OF) -> DataFrame:
    tables = {name: read_table(spark, base, name) for name in U.LAYOUTS}
    return U.retention_sweep(spark, tables, new_work_dir(spark, "retention"), as_of)


def table_compaction(spark: SparkSession, base: str) -> DataFrame:
    tables = {name: read_table(spark, base, name) for name in ("raw_archive", "enriched_txns")}
    return U.compact(spark, tables, new_work_dir(spark, "compacted"))


def silver_lookup_layout(spark: SparkSession, base: str) -> DataFrame:
    """Silver written in blocks of 250 rows for lookups by card or by merchant; returns which row is in which block."""
    out = new_work_dir(spark, "silver-lookup")
    silver = _silver(spark, base)
    U.write_lookup_layout(silver, out, LOOKUP_BLOCK_ROWS)
    return spark.read.schema(StructType([*silver.schema.fields, StructField("block", LongType())])).parquet(out).select(
        "tx_id", "card_id", "merchant_id", "event_date", "window_start", "block")


# Dead letters


# Streaming jobs: each reads the feed as a stream, runs until all available
# input is processed, and returns what its sinks hold.


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_envelope_stream(spark, table_glob(base, "bus_messages"))
