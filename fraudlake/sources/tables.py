"""Table readers.

Every reader takes the folder that holds the tables and enforces the declared
schema instead of inferring one, so a column of the wrong type fails the read
rather than flowing on silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake import schemas
from fraudlake.session import prepare

_DECLARED = {
    "bus_messages": schemas.ENVELOPE,
    "card_txns": schemas.TRANSACTION,
    "raw_archive": schemas.BRONZE,
    "enriched_txns": schemas.SILVER,
    "fraud_summary": schemas.GOLD,
    "dead_letter_log": schemas.DEAD_LETTER,
    "risk_zones": schemas.ZONES,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def table_glob(base: str, name: str) -> str:
    """A glob that matches exactly table ``name`` inside ``base``, whether it is one file or a folder.

    Streaming file sources watch folders; a glob lets one watch a single-file
    table as well.
    """
    return f"{base.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    prepare(spark)
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(base, name))


def with_publish_date(messages: DataFrame) -> DataFrame:
    """Add ``publish_date``, the UTC date of ``publish_time``."""
    return messages.withColumn("publish_date", F.to_date("publish_time"))


def read_envelope(spark: SparkSession, path: str) -> DataFrame:
    """Bus messages from ``path`` with the fixed envelope schema."""
    prepare(spark)
    return spark.read.schema(schemas.ENVELOPE).parquet(path)


def read_envelope_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bus messages from ``path`` as a stream, with the fixed envelope schema.

    ``path`` is a folder (or a file) of Parquet envelopes; new files are picked
    up in arrival order, ``max_files_per_trigger`` at a time when given.
    """
    prepare(spark)
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
