"""Declared schemas of the feed and of the Bronze, Silver, Gold and dead-letter tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)

# Message-bus envelope as the ingest reads it.
ENVELOPE = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])

# Typed transaction as the producer builds it.
TRANSACTION = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("event_timestamp", T.TimestampType()),
])

BRONZE = T.StructType([
    T.StructField("ingestion_id", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
])

SILVER = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("risk_zone", T.StringType()),
    T.StructField("risk_score", T.LongType()),
    T.StructField("window_tx_count", T.LongType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
])

GOLD = T.StructType([
    T.StructField("summary_date", T.DateType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("total_flagged", T.LongType()),
    T.StructField("total_amount_processed", MONEY),
    T.StructField("total_amount_flagged", MONEY),
    T.StructField("avg_risk_score", T.DoubleType()),
    T.StructField("top_risk_zone", T.StringType()),
    T.StructField("high_velocity_cards", T.LongType()),
    T.StructField("fraud_rate_pct", T.DoubleType()),
])

DEAD_LETTER = T.StructType([
    T.StructField("original_payload", T.StringType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("pipeline_timestamp", T.TimestampType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("rule", T.IntegerType()),
])

ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("risk_zone", T.StringType()),
    T.StructField("lat_min", T.DoubleType()),
    T.StructField("lat_max", T.DoubleType()),
    T.StructField("lon_min", T.DoubleType()),
    T.StructField("lon_max", T.DoubleType()),
    T.StructField("base_score", T.LongType()),
])

# Timestamp format of the JSON-lines outputs: ISO 8601 with microseconds and offset, so
# publish and pipeline times survive a write and a read unchanged.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Columns that may hold NULL; every other column of a table is required.
NULLABLE = {
    "bronze": {"message_id"},
    "silver": {"window_tx_count", "message_id", "window_start"},
    "gold": {"top_risk_zone"},
}
