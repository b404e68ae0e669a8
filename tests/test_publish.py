"""Encoding transactions as messages round-trips through the checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fraudlake import schemas
from fraudlake.operators import messages as M
from fraudlake.plans.publish import encode_messages


def test_encoded_messages_validate_and_parse_back(spark):
    # Transactions made up for the test.
    utc = dt.timezone.utc
    rows = [
        ("3c9be1f4-70d2-4a5b-8e16-92af0c7d4b58", "CARD-H7RW2PXK", Decimal("150.000000000"), "CAD", "MERCH-001",
         43.65, -79.38, dt.datetime(2026, 3, 7, 12, 0, tzinfo=utc)),
        ("6ba7b810-9dad-11d1-80b4-00c04fd430c8", "CARD-H7RW2PXK\n", Decimal("999999.990000000"), "USD",
         "Épicerie Zoë n°1", 1e-7, -179.999999999, dt.datetime(2026, 3, 7, 12, 0, 0, 5, tzinfo=utc)),
        ("6ba7b810-9dad-11d1-80b4-00c04fd430c8", "CARD-H7RW2PXK\n", Decimal("999999.990000000"), "USD",
         "Épicerie Zoë n°1", 1e-7, -179.999999999, dt.datetime(2026, 3, 7, 12, 0, 0, 5, tzinfo=utc)),
    ]
    txns = spark.createDataFrame(rows, schemas.TRANSACTION)
    msgs = encode_messages(txns)
    assert msgs.select("message_id").distinct().count() == 3
    checked = M.validate_messages(msgs).collect()
    assert all(r.rule is None for r in checked)
    back = sorted((r.tx_id, r.card_id, r.amount, r.currency, r.merchant_id, r.lat, r.lon,
                   r.event_timestamp.replace(tzinfo=utc)) for r in checked)
    assert back == sorted(rows)


def test_two_calls_share_no_message_id(spark):
    # A transaction made up for the test.
    row = ("0b9fd1b6-6f2a-4f57-9c39-0d6f6ad1c001", "CARD-Q7M2X9L4", Decimal("12.5"), "EUR", "Kiosk 7", 48.2, 16.4,
           dt.datetime(2026, 4, 18, 9, 15, tzinfo=dt.timezone.utc))
    txns = spark.createDataFrame([row], schemas.TRANSACTION)
    both = encode_messages(txns).unionByName(encode_messages(txns))
    assert M.dedup_messages(both).count() == 2
