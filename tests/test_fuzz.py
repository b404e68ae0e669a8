"""Randomly mutated payloads, all checked in one job, must agree with the brute-force checks."""

from __future__ import annotations

import json
import random

import brute_checks as rc
from helpers import BASE_TX, envelopes
from fraudlake.operators import messages as M

# Values and fragments made up for the test: odd JSON values, near-miss ids,
# odd timestamps and corrupting byte sequences.
VALUES = [
    None, True, False, 0, -1, 1, 1.5, 1e308, -0.0, 999999.999999, 1000000, 12345678901234567890,
    "", " ", "\t", "\u3000", "\x1c", "\x1f\x1e", "\u1680", "\u2028", "\u202f\u205f", "\u180e", "\u200b",
    "\ufeff", "\x85", "\xa0x", "x", "CAD", "cad", "USD ", "CARD-H7RW2PXK", "CARD-H7RW2PXK\n",
    "CARD-H7RW2PXK\n\n", "CARD-A1B2C3D", "{3c9be1f4-70d2-4a5b-8e16-92af0c7d4b58}",
    "urn:uuid:3c9be1f4-70d2-4a5b-8e16-92af0c7d4b58", "3c9be1f470d24a5b8e1692af0c7d4b58",
    "3c9be1f4-70d2-4a5b-8e16-92af0c7d4b5g", "2026-03-07", "2026-03-07T12", "2026-03-07 12:30",
    "2026-03-07T12:30:59.9999999", "2026-03-07T12:30:59+23:59", "2026-03-07T12:30:59-24:00",
    "2026-13-01", "2026-02-29", "2024-02-29T00:00:00Z", "0000-01-01", "2026-03-07T12:00:00z",
    "2026-03-07T25:00", "NaN", [], [1], {}, {"a": None},
]
RAW_NUMBERS = [b"NaN", b"Infinity", b"-Infinity", b"-NaN", b"1e999", b"01", b"1.", b"-", b"+1", b"0x10"]
CORRUPTIONS = [b"\xff", b"\xef\xbb\xbf", b"\xed\xa0\x80", b"\xc3", b" x", b"]", b",", b"\n", b"'", b"\x00"]


def _mutate(rng: random.Random) -> bytes:
    rec = dict(BASE_TX)
    for _ in range(rng.randint(0, 3)):
        key = rng.choice(list(BASE_TX))
        if rng.random() < 0.15:
            rec.pop(key, None)
        else:
            rec[key] = rng.choice(VALUES)
    if rng.random() < 0.1:
        rec["note"] = "".join(rng.choice("ab \"\\NaNInfinity{}[]:,é") for _ in range(rng.randint(0, 40)))
    text = json.dumps(rec, ensure_ascii=rng.random() < 0.5,
                      separators=rng.choice([(",", ":"), (", ", ": ")]))
    data = text.encode("utf-8")
    roll = rng.random()
    if roll < 0.15:
        key = rng.choice(list(BASE_TX))
        marker = f'"{key}": '.encode() if b'": ' in data else f'"{key}":'.encode()
        at = data.find(marker)
        if at >= 0:
            start = at + len(marker)
            end = start
            while end < len(data) and data[end:end + 1] not in (b",", b"}"):
                end += 1
            if data[start:start + 1] not in (b"[", b"{", b'"'):
                data = data[:start] + rng.choice(RAW_NUMBERS) + data[end:]
    elif roll < 0.3:
        pos = rng.randint(0, len(data))
        data = data[:pos] + rng.choice(CORRUPTIONS) + data[pos:]
    elif roll < 0.35:
        data = b" \t\r\n"[: rng.randint(0, 4)] + data + b" \n"[: rng.randint(0, 2)]
    elif roll < 0.4:
        data = data[: rng.randint(0, len(data))]
    return data


def test_mutated_payloads_agree_with_brute_force(spark):
    rng = random.Random(20260307)
    payloads = [_mutate(rng) for _ in range(3000)]
    rows = M.validate_messages(envelopes(spark, payloads)).select("message_id", "rule").collect()
    got = {r.message_id: r.rule for r in rows}
    mismatches = [(payloads[i], got[f"m{i}"], rc.rule_of(payloads[i]))
                  for i in range(len(payloads)) if got[f"m{i}"] != rc.rule_of(payloads[i])]
    assert not mismatches, mismatches[:5]
