"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import json

from fraudlake import schemas

# A made-up transaction; ids, card and merchant are invented for the tests.
BASE_TX = {
    "tx_id": "7d0f3c1e-58ab-4e26-9c44-0b1e6a2f9d35",
    "card_id": "CARD-QM47TKE2",
    "amount": 72.25,
    "currency": "EUR",
    "merchant_id": "corner-bakery",
    "lat": 48.2,
    "lon": 16.37,
    "timestamp": "2026-03-07T12:00:00Z",
}

T0 = dt.datetime(2026, 3, 7, 12, 0, tzinfo=dt.timezone.utc)
_MISSING = object()


def payload(**overrides) -> bytes:
    """UTF-8 JSON of the base transaction with fields replaced (or removed with ``_MISSING``)."""
    rec = dict(BASE_TX)
    for k, v in overrides.items():
        if v is _MISSING:
            rec.pop(k, None)
        else:
            rec[k] = v
    return json.dumps(rec).encode("utf-8")


def envelopes(spark, payloads, start=T0, step_s=1):
    """An envelope DataFrame with one message per payload, ids m0, m1, ... one second apart."""
    rows = [(f"m{i}", start + dt.timedelta(seconds=i * step_s), p, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


MISSING = _MISSING
