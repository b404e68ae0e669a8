"""End-to-end batch jobs on small inputs built by the tests: ingest sinks and replay from Bronze."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import  payload
from fraudlake import __main__ as command
from fraudlake import queries as Q
from fraudlake import schemas
from fraudlake.plans import replay as RP

UTC = dt.timezone.utc


def test_replay_counts_lead_in_messages_but_emits_only_the_range(spark):
    day = dt.date(2026, 3, 7)
    start = dt.datetime.combine(day, dt.time(), UTC)

    def row(i, seconds, mid):
        data = payload(tx_id=f"00000000-0000-4000-8000-{i:012d}").decode()
        t = start + dt.timedelta(seconds=seconds)
        return (f"ing-{i}", data, mid, t, t + dt.timedelta(seconds=1))

    bronze = spark.createDataFrame([
        row(0, -100, "a"),        # published in the 300 s before the range: counts, emits nothing
        row(1, -400, "b"),        # earlier still: ignored
        row(2, 30, "c"),
        row(3, 30, "c"),          # the same message archived twice
        row(4, 40, None),         # no message id: keyed by its ingestion id
        row(5, 86400 + 10, "d"),  # after the range
    ], schemas.BRONZE)
    out = RP.replay(bronze, day, day)
    got = {(r.message_id, r.window_start.replace(tzinfo=UTC)): r.window_tx_count for r in out.collect()}
    assert {m for m, _ in got} == {"c", "ing-4"}
    assert len(got) == 10
    assert got[("c", start - dt.timedelta(minutes=2))] == 3
    assert got[("c", start - dt.timedelta(minutes=1))] == 2
    assert got[("c", start)] == 2


def test_command_line_parameters(monkeypatch):
    calls = []

    def run(*argv):
        monkeypatch.setattr(command, "SparkSession", FakeSession)
        command.main([*argv])
        return calls[-1]

    class FakeSession:
        class builder:
            appName = staticmethod(lambda name: FakeSession.builder)
            getOrCreate = staticmethod(lambda: "session")

    class Shown:
        def show(self, *args, **kwargs):
            pass

    def job(name):
        real = getattr(Q, name)

        def fake(spark, base, **given):
            calls.append(given)
            return Shown()

        fake.__name__, fake.__signature__ = name, command.inspect.signature(real)
        return fake

    monkeypatch.setattr(command, "jobs", lambda: {n: job(n) for n in ("gold_refresh", "card_lookup", "daily_summary")})
    assert run("gold_refresh", "t") == {"day": dt.datetime.now(UTC).date()}
    assert run("gold_refresh", "t", "--day", "2026-03-07") == {"day": dt.date(2026, 3, 7)}
    assert run("card_lookup", "t", "--card", "C", "--first-day", "2026-03-01", "--last-day", "2026-03-02") == {
        "card": "C", "first_day": dt.date(2026, 3, 1), "last_day": dt.date(2026, 3, 2)}
    for wrong in (["card_lookup", "t", "--card", "C"], ["daily_summary", "t", "--day", "2026-03-07"]):
        with pytest.raises(SystemExit):
            command.main(wrong)
