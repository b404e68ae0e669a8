"""Repaired dead letters and the schema report of payloads, against plain Python."""

from __future__ import annotations

import json
import re

from brute_checks import rule_of
from fraudlake import queries as q
from fraudlake.plans.replay import archived_messages
from fraudlake.sources import read_table

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _repaired(text: str) -> str:
    text = text.removeprefix("﻿")
    try:
        record = json.loads(text)
    except ValueError:
        return text
    if not isinstance(record, dict):
        return text
    for key in ("amount", "lat", "lon"):
        if isinstance(record.get(key), str) and NUMBER.fullmatch(record[key]):
            record[key] = json.loads(record[key])
    for key in ("card_id", "currency"):
        if isinstance(record.get(key), str):
            record[key] = re.sub("[a-z]", lambda m: m[0].upper(), record[key].strip())
    return json.dumps(record)


def test_schema_report_equals_plain_python(spark, tables):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object", type(None): "null"}
    for scale in ("odd", "sf0.001"):
        seen: dict[tuple, list] = {}
        for r in archived_messages(read_table(spark, tables(scale), "raw_archive")).collect():
            try:
                record = json.loads(r.raw_payload)
            except ValueError:
                continue
            for key, value in record.items() if isinstance(record, dict) else ():
                seen.setdefault((key, kinds[type(value)]), []).append(r.publish_time)
        got = {(r.key_name, r.json_type): (r.messages, r.first_seen, r.last_seen) for r in q.payload_schema_drift(spark, tables(scale)).collect()}
        assert got == {k: (len(t), min(t), max(t)) for k, t in seen.items()} and len(got) > 8
