"""Encode typed transactions as bus messages, and land messages as a file feed for the ingest."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlake import schemas


def iso_utc(ts: Column) -> Column:
    """ISO 8601 UTC text ending in Z, with microseconds only when they are not zero."""
    micros = F.unix_micros(ts) % 1_000_000
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(micros == 0, F.concat(base, F.lit("Z"))).otherwise(
        F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0"), F.lit("Z")))


def encode_messages(txns: DataFrame, id_prefix: str | None = None) -> DataFrame:
    """One envelope per transaction row (repeated rows stay, each its own message).

    The payload is UTF-8 JSON with exactly the eight transaction keys; amount
    is a JSON number equal to the decimal and lat/lon round-trip to the same
    doubles. Message ids are unique per row and need no shuffle; unless a prefix
    is given, they hold an id of the call, so two calls never share one. The
    publish time is the event time; attributes are NULL.
    """
    if id_prefix is None:
        id_prefix = f"pub-{uuid.uuid4().hex}-"
    payload = F.to_json(F.struct(
        F.col("tx_id"), F.col("card_id"), F.col("amount"), F.col("currency"), F.col("merchant_id"),
        F.col("lat"), F.col("lon"), iso_utc(F.col("event_timestamp")).alias("timestamp")))
    return txns.select(
        F.concat(F.lit(id_prefix), F.monotonically_increasing_id().cast("string")).alias("message_id"),
        F.col("event_timestamp").alias("publish_time"),
        F.encode(payload, "UTF-8").alias("data"),
        F.lit(None).cast(T.MapType(T.StringType(), T.StringType())).alias("attributes"),
    )


def land_feed(messages: DataFrame, path: str, files: int | None = None) -> None:
    """Write envelopes to ``path`` as Parquet files a streaming ingest can read.

    With ``files`` the rows are range-partitioned on publish time into that
    many files, so a stream reading a few files per trigger sees time advance.
    """
    out = messages.select(*[f.name for f in schemas.ENVELOPE.fields])
    if files:
        out = out.repartitionByRange(files, "publish_time")
    out.write.mode("errorifexists").parquet(path)


def repaired_messages(repaired: DataFrame) -> DataFrame:
    """Envelopes of repaired payloads (``original_payload, repaired``), published now.

    The id follows from the original payload, so repairing the same dead letter again gives no further message.
    """
    return repaired.select(
        F.concat(F.lit("repair-"), F.sha2("original_payload", 256)).alias("message_id"),
        F.current_timestamp().alias("publish_time"),
        F.encode("repaired", "UTF-8").alias("data"),
        F.create_map(F.lit("origin"), F.lit("dead-letter-repair")).alias("attributes"))
