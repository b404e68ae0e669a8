"""Card history: windows across week edges, simultaneous transactions, and busy cards."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fraudlake.operators.history import card_history_features

# A Thursday midnight, where weeks since the epoch meet.
EDGE = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def _transactions(spark, rows):
    """One made-up card's transactions from (hours from the edge, merchant, currency)."""
    return spark.createDataFrame(
        [(f"t{i}", "CARD-AAAA0001", Decimal(i + 1), currency, merchant, 0.0, 0.0, EDGE + dt.timedelta(hours=h))
         for i, (h, merchant, currency) in enumerate(rows)],
        "tx_id string, card_id string, amount decimal(38,9), currency string, merchant_id string, lat double, lon double, event_timestamp timestamp")


def test_windows_reach_over_the_edge_of_a_week(spark):
    rows = [(-168, "a", "EUR"), (-23, "b", "EUR"), (-1, "a", "USD"), (0, "c", "EUR"), (0, "a", "EUR"), (1, "a", "EUR"), (167, "b", "USD"), (168, "a", "USD"), (400, "c", "USD")]
    got = {r.tx_id: r for r in card_history_features(_transactions(spark, rows)).collect()}
    for i, (at, merchant, currency) in enumerate(rows):
        earlier = [(n + 1, at - h, m, c) for n, (h, m, c) in enumerate(rows) if h < at]
        assert (got[f"t{i}"].tx_1h, got[f"t{i}"].tx_24h, got[f"t{i}"].merchants_7d, got[f"t{i}"].amount_24h, got[f"t{i}"].new_merchant) == (
            sum(ago <= 1 for _, ago, _, _ in earlier), sum(ago <= 24 for _, ago, _, _ in earlier),
            len({m for _, ago, m, _ in earlier if ago <= 168}), sum(n for n, ago, _, c in earlier if ago <= 24 and c == currency),
            all(m != merchant for _, _, m, _ in earlier))


def test_no_row_carries_the_merchants_of_its_window(spark):
    plan = card_history_features(_transactions(spark, [(0, "a", "EUR")]))._jdf.queryExecution().executedPlan().toString()
    assert "sum(merchants_7d" in plan and "collect_" not in plan
