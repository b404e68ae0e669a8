"""Velocity counts that are emitted when a window closes and corrected when messages come later still."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlake.operators.velocity import SLIDE_SECONDS, WINDOW_SECONDS, bucket_of, bucket_start
from fraudlake.streaming.ingest import WATERMARK_DELAY, StreamPaths, _start, deduplicated
from fraudlake.streaming.windows import Held, OpenWindows


def closing_counts(held: Held, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Counts per card and window that a micro-batch emits: of the windows it closes, and of its messages for closed ones.

    The latter are corrections. Messages are counted per slide first, so a busy card's window is never one task's.
    """
    buckets = held.messages.groupBy("card_id", bucket_of(F.col("publish_time"), slide_s).alias("_b"), "arrived").agg(F.count("*").alias("n"))
    spread = buckets.select(
        "card_id", "arrived", "n", F.explode(F.sequence(F.col("_b") - (held.length_s // slide_s - 1), F.col("_b"))).alias("bucket"))
    start = bucket_start(F.col("bucket"), slide_s)
    due = spread.withColumn("correction", held.closed(start)).where(held.closes(start) | (F.col("correction") & F.col("arrived")))
    return due.groupBy("card_id", "bucket", "correction").agg(F.sum("n").alias("n"))


def corrected_velocity_query(messages: DataFrame, paths: StreamPaths, delay: str = WATERMARK_DELAY, available_now: bool = True,
                             length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> StreamingQuery:
    """Write counts and corrections to Parquet, per micro-batch in folders of their own (``correction=false`` and ``true``).

    Redelivered messages never count, however late, so all message ids stay in state; messages are held until their windows close.
    """
    name = "corrected_velocity"
    windows = OpenWindows(messages.sparkSession, paths.held(name), ("card_id",), delay, length_s, slide_s)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = closing_counts(windows.arrive(batch, batch_id, distinct=True), slide_s)
        counts.write.mode("overwrite").partitionBy("correction").parquet(f"{paths.sink(name)}/batch_id={batch_id}")

    distinct = deduplicated(messages.select("message_id", "publish_time", "data"))
    return _start(distinct.writeStream.foreachBatch(write), name, paths, available_now)


def read_corrected_velocity(spark: SparkSession, paths: StreamPaths, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Per card and window, the count first emitted, the corrections since, and their sum."""
    rows = spark.read.schema("card_id string, bucket long, n long, correction boolean").parquet(paths.sink("corrected_velocity"))
    part = lambda late, name: F.coalesce(F.sum(F.when(F.col("correction") == late, F.col("n"))), F.lit(0)).alias(name)
    return rows.groupBy("card_id", "bucket").agg(
        part(False, "emitted_count"), part(True, "correction_count"), F.sum("n").alias("tx_count")
    ).select("card_id", bucket_start(F.col("bucket"), slide_s).alias("window_start"), "emitted_count", "correction_count", "tx_count")
