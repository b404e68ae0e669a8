"""Payload parsing and the nineteen ordered checks."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

import brute_checks as rc
from helpers import MISSING, envelopes, payload
from fraudlake.operators import messages as M
from fraudlake.sources import read_envelope, table_path

# Payloads made up for the test, including deliberately corrupted bytes and text.
CASES = [
    (payload(), None),
    # Each rule just beyond its edge
    (payload(tx_id=7), 4),
    (payload(tx_id="7d0f3c1e-58ab-4e26-9c44-0b1e6a2f9d3"), 5),
    (payload(card_id="CARD-QM47TKE"), 7),
    (payload(card_id="CARD-QM47TKE22"), 7),
    (payload(card_id="CARD-qM47TKE2"), 7),
    (payload(amount=[72.25]), 8),
    (payload(amount=-0.01), 9),
    (payload(amount=0.01), None),
    (payload(merchant_id=3), 10),
    (payload(merchant_id=""), 10),
    (payload(currency="eur"), 12),
    (payload(currency="EURO"), 12),
    (payload(lat=90.0001), 15),
    (payload(lat=-90.0001), 15),
    (payload(lon=180.0001), 16),
    (payload(timestamp="2026-13-01T00:00:00Z"), 19),
    (payload(tx_id=None), 4),
    # Parsing
    (b"a\xff", 1),
    (b"", 2),
    (b'{"a":1} x', 2),
    (b"{'a':1}", 2),
    (b"[1]", 3),
    (b"\xef\xbb\xbf" + payload(), 2),
    (b"   ", 2),
    (b'"just a string"', 3),
    # Null against missing
    (payload(card_id=None), 6),
    (payload(card_id=MISSING), 7),
    (payload(timestamp=MISSING), 17),
    # Types
    (payload(amount="150"), 8),
    (payload(amount=True), None),
    (payload(currency=[]), 11),
    (payload(currency={"c": 1}), 11),
    (payload(card_id=12345678), 6),
    # Boundaries
    (payload(amount=1000000), 9),
    (payload(amount=999999.99), None),
    (payload(lat=90, lon=180), None),
    (payload(lat=-90, lon=-180), None),
    # Order: the latitude type fails before the longitude type, the longitude type before the ranges
    (payload(lat=91, lon="x"), 14),
    # Leniency
    (payload(tx_id="6ba7b810-9dad-11d1-80b4-00c04fd430c8"), None),
    (payload(tx_id="{3c9be1f4-70d2-4a5b-8e16-92af0c7d4b58}"), None),
    (payload(tx_id="urn:uuid:3c9be1f4-70d2-4a5b-8e16-92af0c7d4b58"), None),
    (payload(tx_id="3C9BE1F470D24A5B8E1692AF0C7D4B58"), None),
    (payload(card_id="CARD-H7RW2PXK\n"), None),
    (payload(card_id="CARD-H7RW2PXK\r"), 7),
    (payload(timestamp="2026-03-07"), None),
    (payload(timestamp="2026-03-07T12:00:00"), None),
    (payload(timestamp="2026-03-07T12:00:00.123456789+05:30"), None),
    # Strictness
    (payload(merchant_id="\t"), 10),
    (payload(merchant_id="　 "), 10),
    (payload(timestamp="2026"), 19),
    (payload(timestamp="2026-02-30T00:00:00Z"), 19),
    (payload(timestamp=1700000000), 18),
    # Non-finite numbers are numbers that fail the range checks
    (payload().replace(b'"amount": 72.25', b'"amount": NaN'), 9),
    (payload().replace(b'"lat": 48.2', b'"lat": Infinity'), 15),
    (payload().replace(b'"lon": 16.37', b'"lon": -Infinity'), 16),
    (payload().replace(b'"amount": 72.25', b'"amount": -NaN'), 2),
    (payload(merchant_id="NaN Infinity"), None),
    # Duplicate keys: the last one counts
    (payload()[:-1] + b', "amount": -1}', 9),
    (payload(amount=-1)[:-1] + b', "amount": 5}', None),
]


@pytest.fixture(scope="module")
def checked(spark):
    df = envelopes(spark, [c[0] for c in CASES])
    return {r.message_id: r for r in M.validate_messages(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule_of_each_case(checked, i):
    data, expected = CASES[i]
    row = checked[f"m{i}"]
    assert row.rule == expected, (data, row.rule, row.error_message)
    assert rc.rule_of(data) == expected


def test_error_types_and_messages(checked):
    by_rule = {}
    for i, (_, rule) in enumerate(CASES):
        if rule is not None:
            by_rule.setdefault(rule, checked[f"m{i}"])
    assert by_rule[4].error_type == "AssertionError"
    assert by_rule[4].error_message == "tx_id is missing or not a string"
    assert by_rule[5].error_type == "ValueError"
    assert by_rule[6].error_type == "TypeError"
    assert by_rule[8].error_message == "amount is missing or not a number"
    assert by_rule[9].error_message == "amount is not in range"
    assert by_rule[10].error_message == "merchant_id is missing or empty"
    assert by_rule[15].error_message == "latitude is out of range"
    assert by_rule[16].error_message == "longitude is out of range"
    assert by_rule[17].error_type == "KeyError" and by_rule[17].error_message == "'timestamp'"
    assert by_rule[18].error_type == "AttributeError"
    assert by_rule[19].error_type == "ValueError"
    assert by_rule[1].error_type == "UnicodeDecodeError"
    assert by_rule[2].error_type == "JSONDecodeError"
    assert by_rule[3].error_type == "AttributeError"
    for r in by_rule.values():
        assert r.error_message


def test_card_and_currency_messages(spark):
    df = envelopes(spark, [payload(card_id="CARD-7"), payload(card_id=MISSING), payload(currency="SEK"),
                           payload(currency=None), payload(currency=MISSING), payload(currency=5)])
    msgs = [r.error_message for r in M.validate_messages(df).orderBy("message_id").collect()]
    assert msgs == ["card_id failed reject: CARD-7", "card_id failed reject: None", "currency SEK is not allowed",
                    "currency None is not allowed", "currency None is not allowed", "currency 5 is not allowed"]


def test_typed_fields_of_valid_messages(spark):
    df = envelopes(spark, [
        payload(),
        payload(amount=True, timestamp="2026-03-07T12:00:00.123456789+05:30"),
        payload(timestamp="2026-03-07", card_id="CARD-H7RW2PXK\n", amount=12),
    ])
    rows = M.valid_transactions(df).orderBy("message_id").collect()
    assert [r.amount for r in rows] == [72.25, 1, 12]
    utc = dt.timezone.utc
    assert rows[0].event_timestamp.replace(tzinfo=utc) == dt.datetime(2026, 3, 7, 12, 0, tzinfo=utc)
    assert rows[1].event_timestamp == dt.datetime(2026, 3, 7, 6, 30, 0, 123456)
    assert rows[2].event_timestamp == dt.datetime(2026, 3, 7)
    assert rows[2].card_id == "CARD-H7RW2PXK\n"
    assert rows[0].lat == 48.2 and rows[0].lon == 16.37


def test_parse_payload_types(spark):
    df = envelopes(spark, [
        payload(amount=True, currency=None, merchant_id=[1], lat={"x": 1}, card_id=MISSING),
        payload().replace(b'"amount": 72.25', b'"amount": NaN'),
        b"[1]",
        b"\x80",
    ])
    rows = M.parse_payloads(df).orderBy("message_id").collect()
    a = rows[0]
    assert (a.utf8_ok, a.json_ok, a.is_object) == (True, True, True)
    assert (a.amount_type, a.currency_type, a.merchant_id_type, a.lat_type, a.card_id_type, a.lon_type,
            a.tx_id_type) == ("boolean", "null", "array", "object", "missing", "number", "string")
    assert rows[1].amount_type == "number" and rows[1].json_ok
    assert (rows[2].json_ok, rows[2].is_object, rows[2].tx_id_type) == (True, False, None)
    assert (rows[3].utf8_ok, rows[3].json_ok) == (False, False)


def test_dead_letter_payload_is_lossy_decoded(spark):
    df = envelopes(spark, [b"ab\xe2\x82cd\x80\x80"])
    row = M.dead_letters(df).collect()[0]
    assert row.original_payload == b"ab\xe2\x82cd\x80\x80".decode("utf-8", errors="replace")
    assert row.rule == 1


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_checks_agree_with_brute_force_on_tables(spark, tables, scale):
    messages = read_envelope(spark, table_path(tables(scale), "bus_messages"))
    rows = M.validate_messages(M.dedup_messages(messages)).select(
        "data", "rule", "event_timestamp", "amount", "card_id").collect()
    assert rows
    mismatches = [(bytes(r.data)[:80], r.rule) for r in rows if rc.rule_of(bytes(r.data)) != r.rule]
    assert not mismatches, mismatches[:5]
    for r in rows:
        if r.rule is None:
            rec = json.loads(bytes(r.data))
            assert r.event_timestamp.replace(tzinfo=dt.timezone.utc) == rc.iso(rec["timestamp"]), rec["timestamp"]
            assert r.card_id == rec["card_id"]
            assert float(r.amount) == pytest.approx(float(rec["amount"]), abs=1e-9)


def test_valid_filter_does_not_copy_the_parse(spark):
    df = envelopes(spark, [payload()])
    plan = M.valid_transactions(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Filter") == 1
    assert plan.index("Filter isnull(rule") < plan.index("Generate inline")


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_parse_report_agrees_with_brute_force_on_tables(spark, tables, scale):
    messages = read_envelope(spark, table_path(tables(scale), "bus_messages"))
    report = {r.message_id: r for r in M.parse_payloads(M.dedup_messages(messages)).collect()}
    data = {r.message_id: bytes(r.data) for r in M.dedup_messages(messages).select("message_id", "data").collect()}
    assert report.keys() == data.keys()
    for mid, raw in data.items():
        ok, jok, rec = rc.parse(raw)
        r = report[mid]
        is_obj = jok and isinstance(rec, dict)
        assert (r.utf8_ok, r.json_ok, r.is_object) == (ok, jok, is_obj), raw[:80]
        for k in rc.FIELDS:
            assert getattr(r, f"{k}_type") == (rc.kind(rec, k) if is_obj else None), (k, raw[:80])
