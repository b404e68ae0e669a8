"""Structured Streaming jobs: equal to batch after a flush, restartable, and honest about late rows."""

from __future__ import annotations

import datetime as dt
import os

from helpers import T0, payload
from fraudlake import schemas
from fraudlake.operators.velocity import window_counts


def _write_file(spark, folder, name, rows, order):
    df = spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1)
    path = os.path.join(folder, name)
    df.write.parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            target = os.path.join(folder, f"{name}.parquet")
            os.rename(os.path.join(path, f), target)
            os.utime(target, (1_700_000_000 + order, 1_700_000_000 + order))


def _msg(i, seconds, card="CARD-H7RW2PXK", body=None):
    """A made-up message; ``body`` replaces the payload (some tests pass corrupted ones)."""
    data = body if body is not None else payload(card_id=card, tx_id=f"00000000-0000-4000-8000-{i:012d}")
    return (f"m{i}", T0 + dt.timedelta(seconds=seconds), data, None)


def _feed(tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    return str(folder)


def test_late_data_report_statuses(spark):
    from fraudlake.streaming.late import late_data_report

    w0 = dt.datetime(2026, 3, 7, 12, 0)
    w1 = dt.datetime(2026, 3, 7, 12, 1)
    schema = "card_id string, window_start timestamp, tx_count bigint"
    batch = spark.createDataFrame([("A", w0, 3), ("A", w1, 2), ("B", w0, 1)], schema)
    stream = spark.createDataFrame([("A", w0, 3), ("A", w1, 1)], schema)
    got = {(r.card_id, r.window_start): (r.batch_count, r.stream_count, r.late_dropped, r.status)
           for r in late_data_report(stream, batch).collect()}
    assert got == {("A", w0): (3, 3, 0, "counted"), ("A", w1): (2, 1, 1, "late_dropped"),
                   ("B", w0): (1, None, 0, "not_emitted")}


def test_feed_follows_the_table_s_files_by_name(spark, tmp_path):
    from fraudlake.sources import read_envelope
    from fraudlake.streaming.drills import stage_chunks

    table = _feed(tmp_path)
    _write_file(spark, table, "a", [_msg(i, i) for i in range(3)], 1)
    _write_file(spark, table, "b", [_msg(i, i) for i in range(3, 40)], 2)  # larger files are read first
    chunks = stage_chunks(spark, read_envelope(spark, table), str(tmp_path / "staging"), 4)
    ids = [sorted(int(r.message_id[1:]) for r in spark.read.parquet(c).collect()) for c in chunks]
    assert ids == [list(range(n, n + 10)) for n in range(0, 40, 10)]
