"""Streaming views of the feed: velocity counts and alerts, dedup, and live running counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlake.functions.checks import validate
from fraudlake.operators.messages import valid_rows
from fraudlake.operators.risk import with_default_zone, with_score
from fraudlake.operators.velocity import window_counts
from fraudlake.streaming.ingest import StreamPaths, _start, deduplicated
from fraudlake.streaming.windows import OpenWindows


VELOCITY_SCHEMA = "card_id string, window_start timestamp, tx_count bigint"


def velocity_query(messages: DataFrame, paths: StreamPaths, threshold: int | None = None,
                   delay: str = "60 seconds", name: str = "velocity", available_now: bool = True) -> StreamingQuery:
    """Write each closed (card, window) count to Parquet, a folder per micro-batch; with ``threshold``, only counts above it."""
    windows = OpenWindows(messages.sparkSession, paths.held(name), ("card_id",), delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        held = windows.arrive(batch.select("message_id", "publish_time", "data"), batch_id)
        counts = window_counts(held.messages, "card_id", "publish_time").where(held.closes(F.col("window_start")))
        if threshold is not None:
            counts = counts.where(F.col("tx_count") > threshold)
        counts.select("card_id", "window_start", "tx_count").write.mode("overwrite").parquet(f"{paths.sink(name)}/batch_id={batch_id}")

    return _start(messages.writeStream.foreachBatch(write), name, paths, available_now)


def read_velocity(spark, paths: StreamPaths, name: str = "velocity") -> DataFrame:
    """Counts written by :func:`velocity_query` so far."""
    if not _exists(spark, paths.sink(name)):
        return spark.createDataFrame([], VELOCITY_SCHEMA)
    return spark.read.schema(VELOCITY_SCHEMA).parquet(paths.sink(name)).select("card_id", "window_start", "tx_count")


def dedup_query(messages: DataFrame, paths: StreamPaths, retention: str | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Append each message id once, whatever the distance between its redeliveries."""
    writer = deduplicated(messages, retention).writeStream.format("parquet").outputMode("append").option(
        "path", paths.sink("messages"))
    return _start(writer, "messages", paths, available_now)


def _snapshot_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
    return write


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


RULE_COUNTS_SCHEMA = "rule int, error_type string, messages bigint"
ZONE_COUNTS_SCHEMA = "event_date date, risk_zone string, transactions bigint, total_amount decimal(38,9), " \
    "max_risk_score bigint"


def rule_counts_query(messages: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Running count of distinct messages per validation outcome; each micro-batch writes a full snapshot."""
    counts = validate(deduplicated(messages)).groupBy("rule", "error_type").agg(F.count("*").alias("messages"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(paths.sink("rule_counts")))
    return _start(writer, "rule_counts", paths, available_now)


def zone_counts_query(messages: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Running per event day and zone: transactions, exact amount and largest score of valid messages."""
    valid = with_score(with_default_zone(valid_rows(validate(deduplicated(messages)))))
    counts = valid.groupBy(F.to_date("event_timestamp").alias("event_date"), "risk_zone").agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("total_amount"),
        F.max("risk_score").alias("max_risk_score"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(paths.sink("zone_counts")))
    return _start(writer, "zone_counts", paths, available_now)


def latest_snapshot(spark, folder: str, schema: str) -> DataFrame:
    """The snapshot written by the last micro-batch of a running-count query (empty before the first)."""
    if not _exists(spark, folder):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(folder)
    last = df.agg(F.max("batch_id").alias("b"))
    return df.join(last, df["batch_id"] == last["b"], "left_semi").drop("batch_id")


SESSION_COLUMNS = ("card_id", "session_start", "session_end", "transactions", "total_amount", "max_risk_score")
SESSIONS_SCHEMA = ("card_id string, session_start timestamp, session_end timestamp, transactions bigint, "
                   "total_amount decimal(38,9), max_risk_score bigint")
# Seconds of quiet after a transaction that end a session, by zone.
PAUSES = {"STANDARD": 300, "MEDIUM_RISK": 600, "HIGH_RISK": 900}


def merged_sessions(parts: DataFrame, *within: Column) -> DataFrame:
    """Join sessions of a card whose times overlap, directly or through others; times that only meet don't.

    With ``within``, only parts that agree on those columns are joined. Merging is free of
    order, so parts may be merged in any groups first and together later.
    """
    keys = ["card_id", *[f"_k{i}" for i in range(len(within))]]
    keyed = parts.select("*", *[c.alias(k) for c, k in zip(within, keys[1:])])
    by_time = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("session_start") < reach, 0).otherwise(1)
    numbered = keyed.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("transactions").alias("transactions"), F.sum("total_amount").cast("decimal(38,9)").alias("total_amount"),
        F.max("max_risk_score").alias("max_risk_score")).select(*SESSION_COLUMNS)


def card_sessions_query(messages: DataFrame, paths: StreamPaths, pauses: dict[str, int] = PAUSES,
                        available_now: bool = True) -> StreamingQuery:
    """Bursts of each card's activity: a row for each session within a micro-batch, in a folder named after the batch.

    A replayed batch replaces its folder. A busy card's messages are joined within hours first, so
    no task holds all of them. No message is dropped for being late.
    """
    scored = with_score(with_default_zone(valid_rows(validate(deduplicated(messages)))))
    pause = F.element_at(F.create_map(*[F.lit(x) for item in pauses.items() for x in item]), F.col("risk_zone"))
    covers = scored.select(
        "card_id", F.col("publish_time").alias("session_start"),
        (F.col("publish_time") + F.make_dt_interval(secs=pause)).alias("session_end"), F.lit(1).cast("bigint").alias("transactions"),
        F.col("amount").alias("total_amount"), F.col("risk_score").alias("max_risk_score"))

    def write(batch: DataFrame, batch_id: int) -> None:
        hourly = merged_sessions(batch, F.date_trunc("hour", "session_start"))
        merged_sessions(hourly).write.mode("overwrite").parquet(f"{paths.sink('sessions')}/batch_id={batch_id}")

    return _start(covers.writeStream.foreachBatch(write), "sessions", paths, available_now)


def read_card_sessions(spark, paths: StreamPaths) -> DataFrame:
    """Sessions over all micro-batches so far: a late message extends a session, or makes one of two."""
    folder = paths.sink("sessions")
    if not _exists(spark, folder):
        return spark.createDataFrame([], SESSIONS_SCHEMA)
    return merged_sessions(spark.read.schema(SESSIONS_SCHEMA).parquet(folder))
