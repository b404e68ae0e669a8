"""Stream drills over bus_messages landed as a multi-file feed in table order.

The table is one Parquet file, which a file stream reads in one micro-batch.
These drills first lay its rows out as several files, in table order, so that
the stream sees the feed arrive over several micro-batches.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlake.functions.checks import validate
from fraudlake.operators.messages import dedup_messages, valid_rows
from fraudlake.operators.velocity import window_counts
from fraudlake.session import new_work_dir, prepare
from fraudlake.sources import read_envelope, read_envelope_stream, table_path
from fraudlake.streaming import corrections as SC
from fraudlake.streaming import ingest as SI
from fraudlake.streaming import views as SV
from fraudlake.streaming.late import late_data_report

CHUNKS = 8


def stage_chunks(spark: SparkSession, messages: DataFrame, staging: str, chunks: int = CHUNKS) -> list[str]:
    """Write ``messages``, as read from a table, as ``chunks`` files, each a run of table order; return them in order.

    Table order is that of the table's files by name, and of the rows in them. A row's place
    follows from the sizes of the files before its own, so nothing is sorted. A file is one micro-batch,
    in which the order of rows does not matter.
    """
    rows = messages.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy("_file").agg(F.count("*").alias("_n"))
    places = files.select("_file", (F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")).alias("_before"),
                          F.sum("_n").over(Window.partitionBy()).alias("_all"))
    chunk = F.expr(f"int((_before + _row) * {chunks} div _all)").alias("_chunk")
    placed = rows.join(F.broadcast(places), "_file").select(*messages.columns, chunk)
    placed.repartitionById(chunks, "_chunk").drop("_chunk").write.parquet(staging)
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(staging)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().toString() for st in fs.listStatus(root) if st.getPath().getName().startswith("part-"))
    return names


def release(spark: SparkSession, files: list[str], feed: str, first_index: int = 0) -> None:
    """Move staged files into the feed folder with increasing modification times, in order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base_ms = int(time.time() * 1000)
    for n, f in enumerate(files):
        src = jvm.org.apache.hadoop.fs.Path(f)
        fs = src.getFileSystem(conf)
        dst = jvm.org.apache.hadoop.fs.Path(f"{feed}/chunk-{first_index + n:05d}.parquet")
        fs.mkdirs(dst.getParent())
        fs.rename(src, dst)
        fs.setTimes(dst, base_ms + n * 1000, -1)


def ingest_stream_restart(spark: SparkSession, base: str) -> DataFrame:
    """Stop the streaming ingest while it still has input, then resume from its checkpoints to the end."""
    prepare(spark)
    root = new_work_dir(spark, "restart-drill")
    feed = f"{root}/feed"
    messages = read_envelope(spark, table_path(base, "bus_messages"))
    paths = SI.StreamPaths(f"{root}/sinks")
    files = stage_chunks(spark, messages, f"{root}/staging")
    release(spark, files, feed)
    bronze, dead_letters, silver = SI.ingest_stream(spark, f"{feed}/chunk-*", paths, max_files_per_trigger=1, available_now=False)
    for query in (bronze, silver, dead_letters):  # dead letters come from Silver's micro-batches
        while query.isActive and not any("addBatch" in p["durationMs"] for p in query.recentProgress):
            time.sleep(0.05)
        query.stop()
        if query.exception() is not None:
            raise query.exception()
    SI.await_all(SI.ingest_stream(spark, f"{feed}/chunk-*", paths, max_files_per_trigger=1))
    bronze = spark.read.schema(SI.BRONZE_SINK_SCHEMA).parquet(paths.sink("bronze"))
    dead = spark.read.schema("message_id string").json(paths.sink("dead_letters"))
    silver = SI.read_silver_sink(spark, paths)

    def row(name, df, keys):
        return df.agg(F.lit(name).alias("output"), F.count("*").alias("row_count"),
                      F.count_distinct(*keys).alias("distinct_keys"))

    return (row("bronze", bronze, ["message_id"])
            .unionByName(row("dead_letters", dead, ["message_id"]))
            .unionByName(row("silver", silver, ["message_id", "window_start"])))


def stream_late_data(spark: SparkSession, base: str, delay: str = "60 seconds") -> DataFrame:
    """Stream velocity over the feed in eight micro-batches against the exact batch counts."""
    prepare(spark)
    root = new_work_dir(spark, "late-data")
    feed = f"{root}/feed"
    messages = read_envelope(spark, table_path(base, "bus_messages"))
    release(spark, stage_chunks(spark, messages, f"{root}/staging"), feed)
    paths = SI.StreamPaths(f"{root}/sinks")
    stream = read_envelope_stream(spark, f"{feed}/chunk-*", max_files_per_trigger=1)
    SI.await_all([SV.velocity_query(stream, paths, delay=delay)])
    streamed = SV.read_velocity(spark, paths)
    valid = valid_rows(validate(dedup_messages(messages)))
    exact = window_counts(valid, "card_id", "publish_time")
    return late_data_report(streamed, exact)


def stream_velocity_corrected(spark: SparkSession, base: str) -> DataFrame:
    """Velocity counts of the feed in eight micro-batches, with the corrections that late messages make."""
    prepare(spark)
    root = new_work_dir(spark, "corrected-velocity")
    feed = f"{root}/feed"
    release(spark, stage_chunks(spark, read_envelope(spark, table_path(base, "bus_messages")), f"{root}/staging"), feed)
    paths = SI.StreamPaths(f"{root}/sinks")
    SI.await_all([SC.corrected_velocity_query(read_envelope_stream(spark, f"{feed}/chunk-*", max_files_per_trigger=1), paths)])
    return SC.read_corrected_velocity(spark, paths)
