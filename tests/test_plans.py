"""Physical-plan properties that keep the jobs scalable: pruning, pushdown, partial aggregation, shuffle keys."""

from __future__ import annotations

import datetime as dt
import re

from fraudlake.operators import summary as S
from fraudlake.operators import velocity as V
from fraudlake.plans import gold as G
from fraudlake.sources import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _partitioned_silver(spark, tables, tmp_path):
    path = str(tmp_path / "silver")
    read_table(spark, tables("sf0.001"), "enriched_txns").write.partitionBy("event_date").parquet(path)
    return G.read_silver(spark, path)


def test_day_and_card_filters_reach_the_scan(spark, tables, tmp_path):
    silver = _partitioned_silver(spark, tables, tmp_path)
    day = _plan(G.gold_rows(silver, dt.date(2025, 11, 7), dt.date(2025, 11, 7)))
    assert re.search(r"PartitionFilters: \[[^\]]*event_date[^\]]*2025-11-07", day)
    lookup = _plan(S.card_lookup(silver, "CARD-K9T4W2M8", dt.date(2025, 11, 10), dt.date(2025, 11, 12)))
    assert re.search(r"PartitionFilters: \[[^\]]*2025-11-10", lookup)
    assert "EqualTo(card_id,CARD-K9T4W2M8)" in lookup


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(S.daily_summary(read_table(spark, tables("sf0.001"), "enriched_txns")))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    names = {c.split("#")[0] for c in columns.split(",")}
    assert names == {"tx_id", "card_id", "amount", "risk_zone", "risk_score", "window_tx_count", "event_date"}


def test_transaction_collapse_aggregates_before_its_shuffle(spark, tables):
    plan = _plan(S.transactions(read_table(spark, tables("sf0.001"), "enriched_txns")))
    exchange = plan.index("Exchange hashpartitioning(tx_id")
    assert "partial_min" in plan[exchange:]


def test_window_counts_join_on_card_and_minute(spark):
    t = dt.datetime(2026, 3, 7, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(f"t{i}", "HOT" if i % 3 else f"C{i}", t + dt.timedelta(seconds=i)) for i in range(300)]
    df = spark.createDataFrame(rows, "tx_id string, card_id string, event_timestamp timestamp")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(V.with_window_counts(df, "card_id", "event_timestamp"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"Exchange hashpartitioning\(card_id#\d+, _b#\d+", plan)
    assert not re.search(r"Exchange hashpartitioning\(card_id#\d+, \d+\)[^\n]*\n[^\n]*SortMergeJoin", plan)
