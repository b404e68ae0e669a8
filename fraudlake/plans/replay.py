"""Rebuild Silver from the Bronze archive, as the ingest would have from the original messages.

Bronze holds the payload as text, so the replay validates text (the UTF-8
check cannot fail). Messages published in the 300 seconds before the range
are read too, so windows at the start of the range count them; they add to
counts but produce no rows. The rebuilt Silver goes to a new location and is
never written over live Silver, whose partitions hold rows published on other
days as well. Validated rows are stored once, as both the window counts and the
rows themselves read them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.checks import validate
from fraudlake.operators.messages import TRANSACTION_COLUMNS
from fraudlake.operators.velocity import SLIDE_SECONDS, WINDOW_SECONDS
from fraudlake.plans.ingest import SILVER_COLUMNS, silver_frame
from fraudlake.session import staged


def archived_messages(bronze: DataFrame) -> DataFrame:
    """One row per archived message, keyed ``message_key``.

    Rows sharing a non-null message id are one message (the earliest ingestion
    wins, then the smallest ingestion id); a row without message id is its own
    message, keyed by its ingestion id.
    """
    key = F.coalesce(F.col("message_id"), F.col("ingestion_id"))
    first = F.min(F.struct("ingestion_timestamp", "ingestion_id", "raw_payload", "publish_time"))
    return bronze.groupBy(F.col("message_id").isNull().alias("unnamed"), key.alias("message_key")).agg(first.alias("m")).select(
        "message_key", F.col("m.raw_payload").alias("raw_payload"), F.col("m.publish_time").alias("publish_time"))


def bronze_dedup(bronze: DataFrame) -> DataFrame:
    """Bronze rows with one row per non-null message id (earliest ingestion, then smallest id)."""
    keyed = bronze.where(F.col("message_id").isNotNull())
    first = F.min(F.struct("ingestion_timestamp", "ingestion_id", "raw_payload", "publish_time"))
    kept = keyed.groupBy("message_id").agg(first.alias("m")).select(
        F.col("m.ingestion_id").alias("ingestion_id"), F.col("m.raw_payload").alias("raw_payload"),
        "message_id", F.col("m.publish_time").alias("publish_time"),
        F.col("m.ingestion_timestamp").alias("ingestion_timestamp"))
    return kept.unionByName(bronze.where(F.col("message_id").isNull()).select(*kept.columns))


def replay(bronze: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None,
           length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Silver rows rebuilt from Bronze for messages published ``first_day``..``last_day`` (UTC, inclusive)."""
    rows = bronze
    lo = hi = None
    if first_day is not None:
        lo = F.lit(dt.datetime.combine(first_day, dt.time(), dt.timezone.utc)).cast("timestamp")
        rows = rows.where(F.col("publish_time") >= lo - F.make_dt_interval(secs=F.lit(length_s)))
    if last_day is not None:
        hi = F.lit(dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)).cast("timestamp")
        rows = rows.where(F.col("publish_time") < hi)
    messages = archived_messages(rows)
    checked = validate(messages, data_col="raw_payload", text_col="raw_payload")
    valid = checked.where(F.col("rule").isNull()).select(
        F.col("message_key").alias("message_id"), "publish_time", *TRANSACTION_COLUMNS)
    silver = silver_frame(staged(valid, "replay-validated"), "publish_time", length_s, slide_s)
    if lo is not None:
        silver = silver.where(F.col("publish_time") >= lo)
    return silver.select(*SILVER_COLUMNS)


# DuckDB statement of the Bronze deduplication, over a view named after the table.
BRONZE_DEDUP_SQL = """
SELECT ingestion_id, raw_payload, message_id, publish_time, ingestion_timestamp
FROM raw_archive
QUALIFY message_id IS NULL
     OR row_number() OVER (PARTITION BY message_id ORDER BY ingestion_timestamp, ingestion_id) = 1
"""
