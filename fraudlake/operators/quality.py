"""Data-quality views of the feed: outcome counts, reconciliation, duplicates and publish lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.checks import canonical_uuid
from fraudlake.functions.payload import FIELDS, json_kind, parse_strict
from fraudlake.session import prepare


def validation_rule_counts(checked: DataFrame) -> DataFrame:
    """Messages per UTC publish date and validation outcome (rule NULL for valid ones)."""
    return checked.groupBy(F.to_date("publish_time").alias("publish_date"), "rule", "error_type").agg(
        F.count("*").alias("messages"))


def rule_counts(checked: DataFrame) -> DataFrame:
    """Messages per validation outcome."""
    return checked.groupBy("rule", "error_type").agg(F.count("*").alias("messages"))


def ingest_reconciliation(checked: DataFrame, silver: DataFrame) -> DataFrame:
    """Per publish day: messages, valid, dead, Silver rows, and whether they balance.

    ``checked`` holds one validated row per distinct message; ``silver`` the
    ingest's Silver rows with their message's ``publish_time``.
    """
    per_day = checked.groupBy(F.to_date("publish_time").alias("publish_date")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("rule").isNull()).alias("valid"),
        F.count_if(F.col("rule").isNotNull()).alias("dead"),
    )
    silver_day = silver.groupBy(F.to_date("publish_time").alias("publish_date")).agg(
        F.count("*").alias("silver_rows"))
    out = per_day.join(silver_day, "publish_date", "full_outer").select(
        "publish_date",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("valid", F.lit(0)).alias("valid"),
        F.coalesce("dead", F.lit(0)).alias("dead"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
    )
    return out.withColumn(
        "balanced",
        (F.col("messages") == F.col("valid") + F.col("dead")) & (F.col("silver_rows") == F.col("valid") * 5))


def duplicate_transactions(valid: DataFrame) -> DataFrame:
    """Transactions (by normalized UUID) that reached the bus under two or more message ids."""
    return valid.groupBy(canonical_uuid(F.col("tx_id")).alias("tx_id")).agg(
        F.count_distinct("message_id").alias("messages"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
    ).where(F.col("messages") >= 2)


def publish_lag_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per publish day: messages, approximate 50/95/99th percentile and largest publish lag in seconds."""
    lag = (F.unix_micros("publish_time") - F.unix_micros("event_timestamp")) / F.lit(1_000_000.0)
    agg = valid.select(F.to_date("publish_time").alias("publish_date"), lag.alias("lag")).groupBy(
        "publish_date").agg(
        F.count("*").alias("messages"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("_q"),
        F.max("lag").alias("max_lag"),
    )
    return agg.select("publish_date", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"), "max_lag")


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Every top-level key and JSON type in the payloads of archived messages, with how many and since when.

    Only payloads that are one JSON object count. ``known`` marks the keys of a transaction.
    """
    prepare(messages.sparkSession)
    fields = F.try_variant_get(parse_strict(F.col("raw_payload")), "$", "map<string,variant>")
    keys = messages.select("publish_time", F.explode(fields).alias("key_name", "value"))
    return keys.groupBy("key_name", json_kind(F.col("value")).alias("json_type")).agg(
        F.count("*").alias("messages"), F.min("publish_time").alias("first_seen"), F.max("publish_time").alias("last_seen"),
    ).withColumn("known", F.col("key_name").isin(*FIELDS))
