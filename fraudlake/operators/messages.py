"""Operators over bus messages: deduplication, parsing, validation and routing.

Every operator takes the envelope DataFrame (``message_id, publish_time, data,
attributes``) and works the same on a batch or a streaming input, except
deduplication, which needs a watermark on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.checks import validate
from fraudlake.functions.ids import name_uuid
from fraudlake.functions.payload import FIELDS, lossy_text

TRANSACTION_COLUMNS = ("tx_id", "card_id", "amount", "currency", "merchant_id", "lat", "lon", "event_timestamp")


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per message id: redeliveries of a message are exact copies, any one will do.

    Spark aggregates partially before the shuffle, so a message id repeated
    many times costs one row per map task, never one hot reducer.
    """
    return messages.dropDuplicates(["message_id"])


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Whether each payload is UTF-8, one JSON value, an object, and the JSON type of each field."""
    checked = validate(messages.select("message_id", "data"))
    return checked.select(
        "message_id", "utf8_ok", "json_ok", "is_object", *[f"{k}_type" for k in FIELDS]
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Every message with the first failing check (``rule``, NULL when valid) and its error fields
    and typed transaction fields."""
    return validate(messages)


def valid_rows(checked: DataFrame) -> DataFrame:
    """Typed transactions of the messages that passed every check."""
    return checked.where(F.col("rule").isNull()).select(
        "message_id", "publish_time", *TRANSACTION_COLUMNS
    )


def dead_letter_rows(checked: DataFrame, payload: Column | None = None) -> DataFrame:
    """Dead-letter records of the messages that failed a check."""
    payload = lossy_text(F.col("data")) if payload is None else payload
    return checked.where(F.col("rule").isNotNull()).select(
        "message_id", "publish_time",
        payload.alias("original_payload"),
        "rule", "error_type", "error_message",
    )


def valid_transactions(messages: DataFrame) -> DataFrame:
    """Typed transactions from every distinct message that passes all checks."""
    return valid_rows(validate(dedup_messages(messages)))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Dead-letter records for every distinct message that fails a check."""
    return dead_letter_rows(validate(dedup_messages(messages)))


def bronze_rows(messages: DataFrame) -> DataFrame:
    """Bronze archive rows: the payload decoded with U+FFFD for bad bytes, and a stable ingestion id.

    ``ingestion_id`` is a name-based UUID of the message id, so a rerun or a
    redelivery archives the message under the same id.
    """
    return messages.select(
        name_uuid(F.col("message_id")).alias("ingestion_id"),
        lossy_text(F.col("data")).alias("raw_payload"),
        "message_id",
        "publish_time",
        F.to_date("publish_time").alias("publish_date"),
    )
