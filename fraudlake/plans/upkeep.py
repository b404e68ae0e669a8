"""Table upkeep: partition layout, retention and compaction of the day-partitioned tables.

Each table is laid out by one date column. Retention drops whole partitions
older than a cutoff and never rewrites a kept one. Compaction rewrites a table
into a new batch location with few files per partition, sorted by the table's
clustering keys so that Parquet statistics can skip row groups; it never
touches a streaming sink's folder, whose readers follow the sink's own log.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Folder value of rows whose partition date is null.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """How a table is partitioned (a date column and the SQL expression deriving it) and clustered."""

    name: str
    partition_column: str
    partition_value: str
    cluster_keys: tuple[str, ...]
    retention_days: int


LAYOUTS = {
    "raw_archive": Layout("raw_archive", "publish_date", "to_date(publish_time)", ("ingestion_id",), 90),
    "enriched_txns": Layout("enriched_txns", "event_date", "event_date", ("card_id", "risk_zone"), 90),
    "fraud_summary": Layout("fraud_summary", "summary_date", "summary_date", (), 90),
    "dead_letter_log": Layout("dead_letter_log", "pipeline_date", "to_date(pipeline_timestamp)", (), 30),
}


def with_partition(df: DataFrame, layout: Layout) -> DataFrame:
    if layout.partition_column in df.columns:
        return df
    return df.withColumn(layout.partition_column, F.expr(layout.partition_value))


def write_partitioned(df: DataFrame, layout: Layout, path: str) -> None:
    """Write ``df`` as a new table at ``path``, partitioned by the layout's date and clustered by its keys.

    Range partitioning on (date, keys) spreads a large day over several
    tasks, each writing one sorted file per day it covers.
    """
    out = with_partition(df, layout)
    keys = [layout.partition_column, *layout.cluster_keys]
    out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    out.write.mode("errorifexists").partitionBy(layout.partition_column).parquet(path)


def partition_counts(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Rows per partition date of the table at ``path``."""
    df = spark.read.parquet(path)
    return df.groupBy(F.col(layout.partition_column).cast("date").alias("partition_date")).agg(
        F.count("*").alias("row_count")).select(
        F.lit(layout.name).alias("table_name"), "partition_date", "row_count")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def expired_partitions(spark: SparkSession, path: str, layout: Layout,
                       as_of: dt.date | None = None) -> dict[dt.date, str]:
    """Partition folders of the table at ``path`` past their retention on ``as_of`` (default: today, UTC), by date.

    Only folder names are read. Nothing is deleted: the owner of a live table
    removes the folders listed here. Rows without a date never expire.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    cutoff = as_of - dt.timedelta(days=layout.retention_days)
    root, fs = _fs(spark, path)
    prefix = f"{layout.partition_column}="
    folders = {}
    for status in fs.listStatus(root):
        value = status.getPath().getName().removeprefix(prefix)
        if status.isDirectory() and status.getPath().getName() == prefix + value and value != NO_DATE:
            folders[dt.date.fromisoformat(value)] = status.getPath().toString()
    return {day: folders[day] for day in sorted(folders) if day < cutoff}


def _expire_partitions(spark: SparkSession, path: str, layout: Layout, as_of: dt.date) -> None:
    """Delete the expired partitions of a table that the same call wrote; kept ones are not touched."""
    _, fs = _fs(spark, path)
    for folder in expired_partitions(spark, path, layout, as_of).values():
        fs.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder), True)


def retention_sweep(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                    as_of: dt.date | None = None) -> DataFrame:
    """Lay the tables out by their partition dates under ``root``, expire old partitions, report the rest.

    Each table is written to a new folder under ``root`` (the write fails if it
    exists), and partitions are dropped only from that folder.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    reports = []
    for name, df in tables.items():
        layout = LAYOUTS[name]
        path = f"{root.rstrip('/')}/{name}"
        with_partition(df, layout).write.mode("errorifexists").partitionBy(layout.partition_column).parquet(path)
        _expire_partitions(spark, path, layout, as_of)
        reports.append(partition_counts(spark, path, layout))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def compact(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Rewrite each table into a new batch location with sorted files; report rows per partition."""
    reports = []
    for name, df in tables.items():
        layout = LAYOUTS[name]
        path = f"{root.rstrip('/')}/{name}"
        write_partitioned(df, layout, path)
        reports.append(partition_counts(spark, path, layout))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# DuckDB statements of the partition reports, over views named after the tables.

_PARTITIONS_SQL = """
SELECT 'raw_archive' AS table_name, CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS partition_date,
       count(*)::BIGINT AS row_count FROM raw_archive GROUP BY 2
UNION ALL
SELECT 'enriched_txns', event_date, count(*)::BIGINT FROM enriched_txns GROUP BY 2
"""

TABLE_COMPACTION_SQL = _PARTITIONS_SQL

RETENTION_SWEEP_SQL = """
SELECT * FROM (
  SELECT 'raw_archive' AS table_name, CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS partition_date,
         count(*)::BIGINT AS row_count FROM raw_archive GROUP BY 2
  UNION ALL
  SELECT 'enriched_txns', event_date, count(*)::BIGINT FROM enriched_txns GROUP BY 2
  UNION ALL
  SELECT 'fraud_summary', summary_date, count(*)::BIGINT FROM fraud_summary GROUP BY 2
) WHERE partition_date >= DATE '2025-12-03' - INTERVAL 90 DAY
UNION ALL
SELECT 'dead_letter_log', CAST(pipeline_timestamp AT TIME ZONE 'UTC' AS DATE), count(*)::BIGINT
FROM dead_letter_log
WHERE CAST(pipeline_timestamp AT TIME ZONE 'UTC' AS DATE) >= DATE '2025-12-03' - INTERVAL 30 DAY
GROUP BY 2
"""


#: Rows that a task sorts and writes, about 100 MB of them.
ROWS_PER_TASK = 250_000


def lookup_blocks(silver: DataFrame, block_rows: int, keys: tuple[str, str] = ("card_id", "merchant_id")) -> DataFrame:
    """Silver with a ``block`` number: at most ``block_rows`` rows each, that span few values of both keys.

    Rows are cut by the first key into about as many strips as a strip has blocks, and
    each strip by the second key. So a lookup by either key needs about the square root of all blocks.
    Rows come out sorted by block, a task's blocks after those of the one before.
    """
    rows = silver.count()
    blocks = 1 + rows // block_rows
    strips = max(1, round(blocks**0.5))
    first, second = keys
    # Equal values stay in one strip, so a busy one makes its strip larger; the second cut spreads it over tasks.
    strip = F.spark_partition_id().alias("_strip")
    cut = silver.repartitionByRange(strips, first).select("*", strip)
    order = ["_strip", second, first]
    dealt = cut.repartitionByRange(max(1, min(blocks // 2, rows // ROWS_PER_TASK)), *order).sortWithinPartitions(*order)
    # The id counts a task's rows in its lower 33 bits, below the task's own number.
    row = F.monotonically_increasing_id()
    place = row.bitwiseAND(F.lit((1 << 33) - 1))
    return dealt.withColumn("block", row - place + F.floor(place / block_rows)).drop("_strip")


def write_lookup_layout(silver: DataFrame, path: str, block_rows: int) -> None:
    """Write Silver in such blocks to a new location, one file a block, whose statistics let readers skip it."""
    lookup_blocks(silver, block_rows).write.mode("errorifexists").option("maxRecordsPerFile", block_rows).parquet(path)
