"""Readers: declared schemas, single-file tables as stream sources, and landing a feed."""

from __future__ import annotations

import os

from helpers import envelopes, payload
from fraudlake.plans.publish import land_feed
from fraudlake.sources import read_envelope, read_envelope_stream, table_glob, with_publish_date


def test_table_glob_streams_a_single_file_table(spark, tables):
    folder = tables("sf0.001")
    stream = read_envelope_stream(spark, table_glob(folder, "bus_messages"))
    assert stream.isStreaming
    query = stream.writeStream.format("memory").queryName("feed_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    streamed = spark.sql("SELECT count(*) AS n FROM feed_rows").collect()[0].n
    assert streamed == read_envelope(spark, os.path.join(folder, "bus_messages.parquet")).count()


def test_envelope_keeps_null_and_empty_maps(spark, tmp_path):
    import datetime as dt

    from fraudlake import schemas

    t = dt.datetime(2026, 3, 7, 23, 59, 59, tzinfo=dt.timezone.utc)
    rows = [("a", t, payload(), None), ("b", t, payload(), {}), ("c", t, payload(), {"origin": "x"})]
    path = str(tmp_path / "env")
    spark.createDataFrame(rows, schemas.ENVELOPE).write.parquet(path)
    got = {r.message_id: (r.attributes, str(r.publish_date)) for r in with_publish_date(read_envelope(spark, path)).collect()}
    assert got == {"a": (None, "2026-03-07"), "b": ({}, "2026-03-07"), "c": ({"origin": "x"}, "2026-03-07")}


def test_land_feed_writes_the_requested_files(spark, tmp_path):
    msgs = envelopes(spark, [payload(tx_id=f"00000000-0000-4000-8000-{i:012d}") for i in range(40)])
    out = str(tmp_path / "feed")
    land_feed(msgs, out, files=4)
    parts = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert 1 <= len(parts) <= 4
    assert read_envelope(spark, out).count() == 40
