"""Retention, compaction and table contracts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudlake import schemas
from fraudlake.plans import upkeep as U

UTC = dt.timezone.utc


def _bronze(spark, days):
    rows = [(f"id{i}", "{}", None if i % 3 == 0 else f"m{i}", dt.datetime.combine(d, dt.time(1), UTC),
             dt.datetime.combine(d, dt.time(2), UTC)) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, schemas.BRONZE)


def test_retention_drops_only_old_partitions(spark, tmp_path):
    as_of = dt.date(2026, 6, 1)
    days = [as_of - dt.timedelta(days=n) for n in (0, 10, 90, 91, 200)] * 2
    out = U.retention_sweep(spark, {"raw_archive": _bronze(spark, days)}, str(tmp_path / "t"), as_of).collect()
    assert sorted((r.partition_date, r.row_count) for r in out) == [
        (as_of - dt.timedelta(days=90), 2), (as_of - dt.timedelta(days=10), 2), (as_of, 2)]
    left = sorted(os.listdir(tmp_path / "t" / "raw_archive"))
    assert [d for d in left if d.startswith("publish_date=")] == [
        f"publish_date={as_of - dt.timedelta(days=90)}", f"publish_date={as_of - dt.timedelta(days=10)}",
        f"publish_date={as_of}"]


def test_expired_partitions_are_listed_and_left_alone(spark, tmp_path):
    today = dt.datetime.now(UTC).date()
    layout, path = U.LAYOUTS["raw_archive"], str(tmp_path / "live")
    rows = _bronze(spark, [today - dt.timedelta(days=n) for n in (0, 89, 92, 400)])
    U.write_partitioned(rows.unionByName(rows.limit(1).withColumn("publish_time", F.lit(None).cast("timestamp"))), layout, path)
    before = sorted(os.listdir(path))
    old = [today - dt.timedelta(days=n) for n in (400, 92)]
    found = U.expired_partitions(spark, path, layout)
    assert list(found) == old and all(f.endswith(f"publish_date={day}") for day, f in found.items())
    assert U.expired_partitions(spark, path, layout, today - dt.timedelta(days=320)) == {}
    assert sorted(os.listdir(path)) == before


def test_compaction_keeps_every_row(spark, tmp_path):
    days = [dt.date(2026, 1, 1 + (i % 3)) for i in range(30)]
    df = _bronze(spark, days).repartition(6)
    df = df.unionByName(df.limit(2))
    out = U.compact(spark, {"raw_archive": df}, str(tmp_path / "c"))
    assert sum(r.row_count for r in out.collect()) == 32
    back = spark.read.parquet(str(tmp_path / "c" / "raw_archive")).drop("publish_date")
    assert sorted(back.collect()) == sorted(df.collect())


def test_lookups_by_card_or_merchant_read_few_blocks(spark, tables, tmp_path):
    from collections import Counter

    from fraudlake.sources import read_table

    silver, path, size = read_table(spark, tables("sf0.01"), "enriched_txns"), str(tmp_path / "lookup"), 50
    U.write_lookup_layout(silver, path, size)
    written = spark.read.parquet(path)
    assert Counter(map(tuple, written.drop("block").collect())) == Counter(map(tuple, silver.collect()))
    rows = written.select("block", "card_id", "merchant_id", F.input_file_name().alias("file")).toPandas()
    blocks = rows.groupby("block")
    assert blocks.size().max() <= size and len(blocks) <= 2 * len(rows) / size + 1
    assert (blocks["file"].nunique() == 1).all() and rows["file"].nunique() == len(blocks)
    for key in ("card_id", "merchant_id"):
        low, high, held = blocks[key].min(), blocks[key].max(), blocks[key].apply(set)
        wasted = [sum((low <= v) & (v <= high)) - sum(v in some for some in held) for v in rows[key].unique()]
        assert sum(wasted) / len(wasted) <= 3 * len(blocks) ** 0.5


def test_lookup_blocks_are_sorted_by_several_tasks(spark):
    from fraudlake.plans.upkeep import lookup_blocks

    rows = spark.range(600_000).selectExpr("'card-' || id % 997 AS card_id", "'shop-' || id % 89 AS merchant_id")
    per_task = lookup_blocks(rows, 250).groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 500_000
