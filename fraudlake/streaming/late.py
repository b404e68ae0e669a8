"""Late-data report: how a watermark's streaming velocity counts differ from the exact batch counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def late_data_report(stream_counts: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Per card and window: the exact count, the streamed count, and what the watermark did.

    ``status`` is ``counted`` when the stream emitted the exact count,
    ``late_dropped`` when it emitted a smaller one (late messages that arrived
    after the window closed), and ``not_emitted`` when the window never closed
    before the input ended (or every message of it came late); such a window
    has no late drops to count.
    """
    s = stream_counts.select("card_id", "window_start", F.col("tx_count").alias("stream_count"))
    b = batch_counts.select("card_id", "window_start", F.col("tx_count").alias("batch_count"))
    j = b.join(s, ["card_id", "window_start"], "full_outer")
    return j.select(
        "card_id", "window_start",
        F.coalesce("batch_count", F.lit(0)).cast("bigint").alias("batch_count"),
        F.col("stream_count").cast("bigint").alias("stream_count"),
        F.coalesce(F.col("batch_count") - F.col("stream_count"), F.lit(0)).cast("bigint").alias("late_dropped"),
        F.when(F.col("stream_count").isNull(), F.lit("not_emitted"))
        .when(F.col("stream_count") == F.col("batch_count"), F.lit("counted"))
        .otherwise(F.lit("late_dropped")).alias("status"),
    )
