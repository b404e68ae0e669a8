"""Spelling variants against edit distances of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fraudlake.llm import spelling


def _near(a: str, b: str) -> bool:
    """Exactly one inserted, deleted or replaced character apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[first + (len(a) == len(b)) :] == b[first + 1 :]


def _expected(counts: dict[str, int], times: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    return {w: (n, len(near[w]), form[w], form[w] and counts[form[w]], root(w)) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    counts: dict[str, int] = {}
    for letters in ("ab", "abcdefgh", "aéß"):
        for _ in range(250):
            word = "".join(rng.choices(letters, k=rng.randint(7, 12)))
            counts[word] = rng.choice([2, 2, 3, 20, 200, 2000])
            cut = rng.randrange(len(word))
            if len(word) > 7:
                counts.setdefault(word[:cut] + word[cut + 1 :], 2)
    counts |= {"a" * k: 10**i for i, k in enumerate((12, 11, 10, 9, 8, 7))}  # one chain of forms
    counts |= {"x" * 5000 + "y" * 3: 3, "x" * 5001 + "y" * 3: 30}
    table = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(table, times=10).collect()}
    assert got == _expected(counts, 10)


def test_character_tables_may_be_cut_between_lists(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELLS", 40)
    counts = {"letters": 50, "leters": 2, "lettters": 2, "letterz": 3, "mletters": 1, "somethin": 1, "something": 70}
    counts = {w: n for w, n in counts.items() if len(w) >= 7}
    pool = spelling._entries(spark.createDataFrame([*counts.items()], "word string, n long"), 7).toPandas()
    near = spelling._near_in_pool(pool)
    assert {(r.word, r.near, r.n_near) for r in near.itertuples() if r.word != "letters"} == {
        ("lettters", "letters", 1), ("letterz", "letters", 1), ("mletters", "letters", 1), ("somethin", "something", 1), ("something", "somethin", 1)}


def test_words_are_counted_over_texts(spark):
    docs = spark.createDataFrame([("Über-Largest LARGEST, largest1x",), (None,), ("",), ("a b largest",)], "text string")
    words = docs.select(F.explode(spelling.words_of(F.col("text"))).alias("word"))
    assert [r.word for r in words.collect()] == ["Über", "largest", "largest", "largest", "x", "a", "b", "largest"]
    assert [tuple(r) for r in spelling.count_words(words).collect()] == [("largest", 4)]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
