"""Dead letters, duplicates and data-quality views."""

from __future__ import annotations

import datetime as dt

from helpers import envelopes, payload
from fraudlake.operators import messages as M
from fraudlake.operators import quality as Q


def test_duplicate_transactions_normalize_uuid_spelling(spark):
    df = envelopes(spark, [
        payload(tx_id="3c9be1f4-70d2-4a5b-8e16-92af0c7d4b58"),
        payload(tx_id="{3C9BE1F4-70D2-4A5B-8E16-92AF0C7D4B58}"),
        payload(tx_id="urn:uuid:3c9be1f470d24a5b8e1692af0c7d4b58"),
        payload(tx_id="6ba7b810-9dad-11d1-80b4-00c04fd430c8"),
    ])
    out = Q.duplicate_transactions(M.valid_transactions(df)).collect()
    assert len(out) == 1
    assert out[0].tx_id == "3c9be1f4-70d2-4a5b-8e16-92af0c7d4b58" and out[0].messages == 3


def test_publish_lag_is_seconds_between_event_and_publish(spark):
    df = envelopes(spark, [payload(timestamp="2026-03-07T11:59:00Z")])
    r = Q.publish_lag_quantiles(M.valid_transactions(df)).collect()[0]
    assert (r.messages, r.p50, r.max_lag) == (1, 60.0, 60.0)
    assert r.publish_date == dt.date(2026, 3, 7)


def test_duplicate_transactions_on_tables_match_brute_force(spark, tables):
    import uuid

    from fraudlake import queries as q

    folder = tables("sf0.01")
    valid = q.valid_transactions(spark, folder).select("message_id", "tx_id", "publish_time").collect()
    groups = {}
    for r in valid:
        key = str(uuid.UUID(r.tx_id.replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "")))
        groups.setdefault(key, []).append(r)
    expected = {k: (len({x.message_id for x in v}), min(x.publish_time for x in v), max(x.publish_time for x in v))
                for k, v in groups.items() if len({x.message_id for x in v}) >= 2}
    got = {r.tx_id: (r.messages, r.first_publish, r.last_publish)
           for r in q.duplicate_transactions(spark, folder).collect()}
    assert got == expected and got


def test_rule_counts_add_up_per_day(spark, tables):
    from fraudlake import queries as q

    folder = tables("odd")
    counts = q.validation_rule_counts(spark, folder).groupBy("publish_date").sum("messages").collect()
    per_day = q.read_message_envelope(spark, folder).dropDuplicates(["message_id"]).groupBy(
        "publish_date").count().collect()
    assert {r["publish_date"]: r["sum(messages)"] for r in counts} == {r["publish_date"]: r["count"] for r in per_day}
