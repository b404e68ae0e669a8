"""Gold refresh and backfill: recompute daily summaries from Silver and upsert them by date.

Gold is a Parquet table partitioned by ``summary_date``. An upsert is a write
with dynamic partition overwrite: the days present in the new rows replace
their partitions, other days are untouched, and an empty result writes
nothing. Rerunning a refresh therefore leaves the table as it was. Only one
writer may refresh a Gold table at a time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fraudlake import schemas
from fraudlake.operators.summary import GOLD_COLUMNS, daily_summary, daily_summary_sql
from fraudlake.plans.contracts import enforced
from fraudlake.plans.increment import ingest_increment
from fraudlake.plans.ingest import IngestPaths
from fraudlake.session import prepare, staged


@dataclass(frozen=True)
class RefreshResult:
    """Outcome of a refresh: the days it covered and the Gold rows it wrote, or the failure."""

    first_day: dt.date | None
    last_day: dt.date | None
    rows_affected: int
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.error is None


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.GOLD).parquet(path).select(*GOLD_COLUMNS)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SILVER).parquet(path)


def write_gold(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Upsert ``rows`` into the Gold table at ``path``, replacing only the days they hold."""
    out = enforced(rows.select(*GOLD_COLUMNS), "gold")
    (out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        .partitionBy("summary_date").parquet(path))


def seed_gold(existing: DataFrame, path: str) -> None:
    """Create a Gold table at ``path`` from an existing summary table."""
    existing.select(*GOLD_COLUMNS).write.mode("errorifexists").partitionBy("summary_date").parquet(path)


def gold_rows(silver: DataFrame, first_day, last_day) -> DataFrame:
    """Daily summary rows of Silver event dates ``first_day``..``last_day``, typed as Gold."""
    days = silver.where(F.col("event_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return _as_gold(days)


def _as_gold(silver: DataFrame, grain: str = "transaction") -> DataFrame:
    summary = daily_summary(silver, grain, money_scale=9, per_day=True)
    return summary.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.GOLD.fields])


def message_rows(silver: DataFrame) -> DataFrame:
    """One row per message with its largest window count. Its Silver rows agree on all else, so no rows need sorting."""
    return silver.groupBy("event_date", "message_id", "card_id", "amount", "risk_zone", "risk_score").agg(
        F.max("window_tx_count").alias("window_tx_count"))


def refresh(spark: SparkSession, silver: DataFrame, gold_path: str, first_day, last_day) -> RefreshResult:
    """Recompute days ``first_day``..``last_day`` from ``silver`` and upsert them into Gold."""
    prepare(spark)
    return _upsert(gold_rows(silver, first_day, last_day), gold_path, first_day, last_day)


def _upsert(rows: DataFrame, gold_path: str, first_day=None, last_day=None) -> RefreshResult:
    obs = Observation("gold_refresh")
    try:
        write_gold(rows.observe(obs, F.count(F.lit(1)).alias("rows")), gold_path)
        written = int(obs.get.get("rows", 0) or 0)
    except Exception as exc:
        return RefreshResult(first_day, last_day, 0, f"{type(exc).__name__}: {exc}")
    return RefreshResult(first_day, last_day, written)


def refresh_day(spark: SparkSession, silver_path: str, gold_path: str, day=None) -> RefreshResult:
    """Refresh one day of Gold (default: today in UTC) from the Silver table at ``silver_path``."""
    day = day or dt.datetime.now(dt.timezone.utc).date()
    return refresh(spark, read_silver(spark, silver_path), gold_path, day, day)


def backfill(spark: SparkSession, silver_path: str, gold_path: str, first_day=None, last_day=None) -> RefreshResult:
    """Refresh every day of a range that has Silver rows (default: all Silver event dates)."""
    silver = read_silver(spark, silver_path)
    if first_day is None or last_day is None:
        bounds = silver.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
        if bounds is None or bounds["lo"] is None:
            return RefreshResult(None, None, 0)
        first_day = first_day or bounds["lo"]
        last_day = last_day or bounds["hi"]
    return refresh(spark, silver, gold_path, first_day, last_day)


def catch_up(spark: SparkSession, silver: DataFrame, gold_path: str, since: dt.datetime) -> RefreshResult:
    """Refresh every day whose Silver received rows at or after ``since``, from all its rows old and new."""
    prepare(spark)
    touched = silver.where(F.col("ingestion_timestamp") >= F.lit(since)).select("event_date").distinct()
    return _upsert(_as_gold(silver.join(touched, "event_date", "left_semi")), gold_path)


def ingest_to_gold(spark: SparkSession, messages: DataFrame, paths: IngestPaths, gold_path: str) -> RefreshResult:
    """Ingest ``messages``, then refresh the Gold days they belong to.

    A transaction is one message here: redeliveries count once, a transaction
    published under two message ids counts twice. Messages stored by an earlier
    run are skipped, but their days are compared with Gold again, so a run that
    failed before Gold is made good by the next one. Only days that differ are
    written: a second run over the same messages changes nothing.
    """
    dates = ingest_increment(spark, messages, paths).event_dates
    silver = read_silver(spark, paths.silver).join(dates, "event_date", "left_semi")
    fresh = _as_gold(message_rows(silver), grain="window").select(*GOLD_COLUMNS)
    return _upsert(staged(fresh.subtract(read_gold(spark, gold_path)), "gold-days"), gold_path)


# DuckDB statements of the refreshed Gold tables, over views named after the tables.


def _upsert_sql(day_filter: str) -> str:
    """fraud_summary with the days of Silver matching ``day_filter`` recomputed from those rows only."""
    return f"""
WITH new_rows AS ({daily_summary_sql(day_filter, per_day=True)})
SELECT summary_date, total_transactions, total_flagged,
       total_amount_processed::DECIMAL(38,9) AS total_amount_processed,
       total_amount_flagged::DECIMAL(38,9) AS total_amount_flagged,
       avg_risk_score, top_risk_zone, high_velocity_cards, fraud_rate_pct
FROM new_rows
UNION ALL
SELECT * FROM fraud_summary WHERE summary_date NOT IN (SELECT summary_date FROM new_rows)
"""


GOLD_REFRESH_SQL = _upsert_sql("event_date IN (DATE '2025-11-07', DATE '2025-11-20')")

GOLD_BACKFILL_SQL = _upsert_sql("true")

GOLD_CATCH_UP_SQL = _upsert_sql(
    "event_date IN (SELECT event_date FROM enriched_txns"
    " WHERE ingestion_timestamp >= TIMESTAMPTZ '2025-11-14 00:00:00+00')")
