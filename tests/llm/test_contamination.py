"""Benchmark passages against a plain search of every window."""

from __future__ import annotations

import random
import re

import numpy as np

from fraudlake.llm import contamination
from fraudlake.llm.fm_index import FmIndex


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text: str | None, items: list[tuple], window: int) -> tuple[int, set[int], list[str]]:
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        phrase = _words(item_text)
        size = min(window, len(phrase))
        windows = {tuple(phrase[at : at + size]) for at in range(len(phrase) - size + 1)} if phrase else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(item or "")
    return len(words), hit, sorted(found)


def _inputs(rng: random.Random) -> tuple[list, list]:
    draw = lambda most: rng.choice([" ", "\n", "-"]).join(rng.choices(["a", "B", "ü", "7", "cc"], k=rng.randint(0, most)))
    items = [(rng.choice(["i1", "i2", "i10", None]), draw(7)) for _ in range(8)] + [("none", None), ("marks", "!?")]
    texts = [draw(60) for _ in range(30)]
    return [*enumerate([*texts, texts[0], None, "", "...", "a " * 3000])], items


def test_passages_equal_plain_search(spark):
    for seed, window in ((1, 3), (2, 5), (3, 1)):
        rows, items = _inputs(random.Random(seed))
        docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, found string")
        benchmark = spark.createDataFrame(items, "item_id string, text string")
        for r in contamination.find_passages(docs, benchmark, window=window).collect():
            hit = {at for span in r.found.spans for at in range(span.start, span.end)}
            assert (r.found.n_words, hit, r.found.items) == _expected(r.text, items, window)


def test_benchmark_in_blocks_and_small_shards_give_the_same(spark, monkeypatch):
    from pyspark.sql import functions as F

    rows, items = _inputs(random.Random(6))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    columns = ["doc_id", "found.*", contamination.hit_words(F.col("found.spans"))]
    once = contamination.find_passages(docs, benchmark, window=4).select(*columns).collect()
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 30)
    monkeypatch.setattr(contamination, "SHARD_BYTES", 50)
    assert sorted(contamination.find_passages(docs, benchmark, window=4).select(*columns).collect()) == sorted(once)


def test_passages_are_cut_out(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([("Well: one TWO, three four! Then five.",), ("one two",), (None,)], "text string")
    benchmark = spark.createDataFrame([(1, "One two three"), (2, "two three four")], "item_id int, text string")
    found = contamination.find_passages(docs, benchmark, window=3)
    cut = found.select(contamination.without_passages(F.col("text"), F.col("found.spans")).alias("text"))
    assert [r.text for r in cut.collect()] == ["Well: ! Then five.", "one two", None]


def test_no_benchmark_and_no_texts(spark):
    docs = spark.createDataFrame([("a b c",)], "text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert contamination.find_passages(docs, none).select("found.*").collect() == [(3, [], [])]
    assert contamination.find_passages(docs.limit(0), none).collect() == []


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for size in (2, 3, 30):
        symbols = np.r_[rng.integers(0, size, 800), 0]
        symbols[500:700] = symbols[100:300]
        lengths = rng.integers(1, 5, 50)
        phrases = np.where(np.arange(4) < lengths[:, None], rng.integers(1, size, (50, 4)), 0)
        index = FmIndex(symbols, size)
        for phrase, length, low, high in zip(phrases, lengths, *index.search(phrases, lengths)):
            expected = [at for at in range(len(symbols) - length) if (symbols[at : at + length] == phrase[:length]).all()]
            assert sorted(index.locate(np.arange(low, max(low, high)))) == expected
