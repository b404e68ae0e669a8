"""From bus messages to Gold in one run, and the summary by publish day."""

from __future__ import annotations

from fraudlake import queries as q
from fraudlake.operators.messages import valid_transactions
from fraudlake.sources import read_table


def test_publish_days_hold_every_transaction_once(spark, tables):
    for scale in ("odd", "sf0.001"):
        base = tables(scale)
        out = q.gold_refresh_by_publish_time(spark, base).collect()
        silver = read_table(spark, base, "enriched_txns").toPandas()
        keys = ["tx_id", "card_id", "event_date", "amount", "risk_zone", "risk_score"]
        tx = silver.groupby(keys, dropna=False).agg(w=("window_start", "max"), i=("ingestion_timestamp", "min")).reset_index()
        published = tx["w"].fillna(tx["i"]).dt.date
        late = tx[published > tx["event_date"]]
        assert {r.summary_date for r in out} == {*published, *tx["event_date"]}
        assert {r.summary_date: r.total_transactions for r in out if r.total_transactions} == published.value_counts().to_dict()
        assert {r.summary_date: r.missed_transactions for r in out if r.missed_transactions} == late["event_date"].value_counts().to_dict()
        assert sum(r.missed_amount for r in out) == round(sum(late["amount"]), 2)
