"""The source audit against a plain count with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from fraudlake.llm import source_divergence


def _expected(rows: list[tuple], least: int, most: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    kept = {lang: sorted(t for t, n in found.items() if n >= least) for lang, found in docs.items()}
    for lang, _ in counts:
        kept.setdefault(lang, [])

    def shares(count: Counter, terms: list[str]) -> dict[str, int]:
        total = sum(count[t] for t in terms) + 5 * len(terms)
        return {t: 1 + 10**9 * (count[t] + 5) // total for t in terms}

    out = set()
    for (lang, source), count in counts.items():
        terms, own = kept[lang], shares(count, kept[lang])
        others = {s: shares(c, terms) for (l, s), c in counts.items() if l == lang and s != source}
        whole = shares(sum((c for (l, _), c in counts.items() if l == lang), Counter()), terms)
        pairs = [(s, sum(abs(own[t] - p[t]) for t in terms)) for s, p in others.items()]
        ahead = [(t, own[t] - whole[t]) for t in terms if count[t] and own[t] > whole[t]]
        for part, found in (("pair", pairs), ("term", ahead)):
            found = sorted(found, key=lambda x: (-x[1], x[0].encode()))[: None if part == "pair" else most]
            out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(found, 1)}
    return out


def _rows(rng: random.Random) -> list[tuple]:
    words = ["The", "the", "of", "Él", "él", "x1y", "ring", "\U0001f600", "￮", "end\x00", "A'b", *"abcdefghijkl"]
    text = lambda: rng.choice([" ", "\n", "--"]).join(rng.choices(words, k=rng.randint(0, 12)))
    rows = [(text(), rng.choice(["en", "de"]), rng.choice(["s1", "s2", "s3"])) for _ in range(300)]
    return [*rows, *rows[:5], (None, "en", "s4"), ("the of", None, None), ("", "fr", "s1"), ("the", "fr", "s2"), ("the " * 9000, "en", "s1")]


def test_audit_equals_plain_counts(spark):
    rows = _rows(random.Random(2))
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    for most in (50, 3):
        got = source_divergence.audit_sources(docs, least_docs=8, most_terms=most)
        assert {tuple(r) for r in got.collect()} == _expected(rows, 8, most)


def test_shards_and_slices_give_the_same(spark, monkeypatch):
    rows = _rows(random.Random(4))
    monkeypatch.setattr(source_divergence, "SHARD_ROWS", 20)
    monkeypatch.setattr(source_divergence, "CELLS", 9)
    weighed = source_divergence.audit_sources(spark.createDataFrame(rows, "text string, lang string, source string"), least_docs=8)
    assert {tuple(r) for r in weighed.collect()} == _expected(rows, 8, 50)


def test_shares_are_exact_for_large_counts():
    import numpy as np

    total = 8_999_999_999_999_999
    for count in (0, 1, 123_456_789_012_345, total - 5):
        assert source_divergence.shares(np.array([count]), np.array([total]))[0] == 1 + 10**9 * (count + 5) // total


def test_partial_counts_leave_early_and_add_up(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(source_divergence, "PARTIAL_ROWS", 3)
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 10)
    texts = ["b a", "c d a a", None, "", "e f g h i"] * 3
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 15, "source": ["s"] * 15, "text": pa.array(texts, pa.string())})
    total = Counter()
    for part in source_divergence.partial_counts(iter([batch])):
        total.update({(r["term"], "n"): r["n"] for r in part.to_pylist()})
        total.update({(r["term"], "docs"): r["docs"] for r in part.to_pylist()})
    assert total == Counter({(t, k): 3 for t in "bcdefghi" for k in ("n", "docs")} | {("a", "n"): 9, ("a", "docs"): 6})


def test_empty_table(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
