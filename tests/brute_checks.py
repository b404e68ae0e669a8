"""Brute-force statement of the payload checks in plain Python, used as a test oracle.

It reads each payload with Python's own strict decoders and states every rule
literally, one message at a time. The engine must agree with it on every row.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

CARD = re.compile(r"CARD-[A-Z0-9]{8}\n?")
TS = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?)?(Z|[+-]\d{2}:\d{2})?")
HEX32 = re.compile(r"[0-9a-fA-F]{32}")

FIELDS = ("tx_id", "card_id", "amount", "currency", "merchant_id", "lat", "lon", "timestamp")


def _reject_constant(name):
    raise ValueError(name)


def parse(data: bytes):
    """(utf8_ok, json_ok, value)."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return False, False, None
    try:
        return True, True, json.loads(text)
    except ValueError:
        return True, False, None


def kind(rec: dict, key: str) -> str:
    if key not in rec:
        return "missing"
    v = rec[key]
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def iso(text: str):
    m = TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micro = int((frac or "")[:6].ljust(6, "0"))
        t = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro, tzinfo=timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 23 or om > 59:
            return None
        off = timedelta(hours=oh, minutes=om)
        t = t - off if zone[0] == "+" else t + off
    return t


def rule_of(data: bytes) -> int | None:
    ok, jok, rec = parse(data)
    if not ok:
        return 1
    if not jok:
        return 2
    if not isinstance(rec, dict):
        return 3
    k = {f: kind(rec, f) for f in FIELDS}
    if k["tx_id"] != "string":
        return 4
    hexed = rec["tx_id"].replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "")
    if not HEX32.fullmatch(hexed):
        return 5
    if k["card_id"] not in ("missing", "string"):
        return 6
    if k["card_id"] == "missing" or not CARD.fullmatch(rec["card_id"]):
        return 7
    if k["amount"] not in ("number", "boolean"):
        return 8
    a = float(rec["amount"])
    if math.isnan(a) or not (0 < a < 1_000_000):
        return 9
    m = rec.get("merchant_id")
    if not isinstance(m, str) or m.strip() == "":
        return 10
    if k["currency"] in ("array", "object"):
        return 11
    if rec.get("currency") not in ("CAD", "USD", "EUR", "GBP"):
        return 12
    if k["lat"] not in ("number", "boolean"):
        return 13
    if k["lon"] not in ("number", "boolean"):
        return 14
    if math.isnan(float(rec["lat"])) or not (-90 <= rec["lat"] <= 90):
        return 15
    if math.isnan(float(rec["lon"])) or not (-180 <= rec["lon"] <= 180):
        return 16
    if k["timestamp"] == "missing":
        return 17
    if k["timestamp"] != "string":
        return 18
    if iso(rec["timestamp"]) is None:
        return 19
    return None
