"""Messages of sliding windows that are still open, kept as a Parquet table from one micro-batch to the next.

Window counts need every message of a window at once. Held in a stream's own state, a message
takes an entry for each of its windows. Here it is one row, stored once when it arrives, and the windows
that a micro-batch closes are counted by the operators that the batch ingest uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions.checks import validate
from fraudlake.functions.payload import lossy_text
from fraudlake.operators.messages import dedup_messages
from fraudlake.operators.velocity import SLIDE_SECONDS, WINDOW_SECONDS, bucket_of, bucket_start
from fraudlake.session import path_exists

NEVER = -(1 << 62)

# What a dead letter tells beyond its message id and publish time.
REJECT_COLUMNS = ("original_payload", "rule", "error_type", "error_message")


@dataclass(frozen=True)
class Held:
    """Valid messages at hand in a micro-batch; ``arrived`` marks those that came with it.

    ``before`` and ``after`` are the watermarks before and after the micro-batch, in epoch microseconds.
    ``rejected`` has the dead letters of the micro-batch, if the table keeps them.
    """

    messages: DataFrame
    rejected: DataFrame | None
    before: int
    after: int
    length_s: int

    def _end(self, window_start: Column) -> Column:
        return F.unix_micros(window_start) + F.lit(self.length_s * 1_000_000)

    def closes(self, window_start: Column) -> Column:
        """Whether the window closes with this micro-batch."""
        return (self._end(window_start) > self.before) & (self._end(window_start) <= self.after)

    def closed(self, window_start: Column) -> Column:
        """Whether an earlier micro-batch closed the window."""
        return self._end(window_start) <= self.before


class OpenWindows:
    """The table of held messages of one streaming query, a folder per micro-batch under ``folder``.

    A replayed micro-batch starts from the folder before its own and replaces its own. Folders
    that no replay can need are removed if this object wrote them. With ``rejects`` the table also keeps why
    messages were rejected, so that another sink needs no validation of its own.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: tuple[str, ...], delay: str,
                 length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS, rejects: bool = False):
        self.spark, self.folder, self.columns, self.delay = spark, folder, columns, delay
        self.length_s, self.slide_s, self.rejects = length_s, slide_s, rejects
        self._written: set[int] = set()

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def _watermark(self, held: DataFrame) -> int:
        """The latest publish time less the delay. The message that has it is always held, as its windows are open."""
        latest = held.agg(F.unix_micros(F.max("publish_time") - F.expr(f"interval {self.delay}")).alias("at")).first()
        return NEVER if latest.at is None else latest.at

    def arrive(self, batch: DataFrame, batch_id: int, distinct: bool = False) -> Held:
        """Validate and store the messages of a micro-batch with the earlier ones that open windows need.

        Redeliveries are dropped while a window of their message is open; later they only fall
        into closed windows. ``distinct`` says that ``batch`` has none.
        """
        messages = batch if distinct else dedup_messages(batch)
        before, kept = NEVER, None
        if path_exists(self.spark, self._path(batch_id - 1)):
            earlier = batch.sparkSession.read.parquet(self._path(batch_id - 1))
            before = self._watermark(earlier)
            last = bucket_start(bucket_of(F.col("publish_time"), self.slide_s), self.slide_s)
            kept = earlier.where(F.unix_micros(last) + self.length_s * 1_000_000 > before).withColumn("arrived", F.lit(False))
            if not distinct:
                messages = messages.join(kept.select("message_id"), "message_id", "left_anti")
        payload = F.when(F.col("rule").isNotNull(), lossy_text(F.col("data"))).alias("original_payload")
        rows = validate(messages).select(
            "message_id", "publish_time", *self.columns, *([payload, *REJECT_COLUMNS[1:]] if self.rejects else []),
            F.col("rule").isNull().alias("valid"), F.lit(True).alias("arrived"))
        (rows if kept is None else rows.unionByName(kept, allowMissingColumns=True)).write.mode("overwrite").parquet(self._path(batch_id))
        self._written.add(batch_id)
        self._forget(batch_id - 2)
        held = self.spark.read.schema(rows.schema).parquet(self._path(batch_id))
        rejected = held.where("arrived and not valid").select("message_id", "publish_time", *REJECT_COLUMNS) if self.rejects else None
        valid = held.where("valid").drop("valid", *REJECT_COLUMNS)
        return Held(valid, rejected, before, self._watermark(held), self.length_s)

    def _forget(self, batch_id: int) -> None:
        if batch_id in self._written:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path(batch_id))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(batch_id)
