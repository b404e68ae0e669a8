"""Language identification by known words, backing off to character n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
LETTERS = r"\p{L}[\p{L}\p{M}]*"
LONGEST_GRAM = 5
KNOWN_AT_ONCE = 150_000


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word between boundary marks."""
    marked = f"<{word}>"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass
class Table:
    """Log frequencies: a row per item, a column per language."""

    places: dict[str, int]
    logs: np.ndarray


class LanguageModel:
    """Log frequencies per language of words and of n-grams, the longest first."""

    def __init__(self, languages: list[str], words: Table, by_size: dict[int, Table]):
        self.languages, self.words, self.by_size = languages, words, by_size
        self.known: dict[str, int] = {}
        # The last column says whether the word is familiar.
        self.scores = np.zeros((KNOWN_AT_ONCE, len(languages) + 1))

    def word_score(self, word: str) -> tuple[np.ndarray | float, bool]:
        """Log score per language: the word's own, else of its longest known n-grams, else nothing.

        Also whether the word is familiar: known itself, or by an n-gram of full length.
        """
        place = self.words.places.get(word)
        if place is not None:
            return self.words.logs[place], True
        for size, table in self.by_size.items():
            rows = [row for row in map(table.places.get, grams(word, size)) if row is not None]
            if rows:
                return table.logs[rows].sum(axis=0) / len(rows), size == LONGEST_GRAM
        return 0.0, False

    def _places(self, words: list[str]) -> np.ndarray:
        """Rows of ``scores`` for the words, each different word scored once while it is remembered."""
        fresh = set(words).difference(self.known)
        if len(self.known) + len(fresh) > len(self.scores):
            self.known.clear()
            fresh = set(words)
        for word in fresh:
            score, familiar = self.word_score(word)
            self.scores[len(self.known), :-1] = score
            self.scores[len(self.known), -1] = familiar
            self.known[word] = len(self.known)
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Most likely language, its share of the likelihood, and the share of familiar words; ``und`` and 0 without a letter."""
        words = WORD.findall((text or "").lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        total = np.zeros(len(self.languages) + 1)
        for at in range(0, len(words), KNOWN_AT_ONCE):
            total += self.scores[self._places(words[at : at + KNOWN_AT_ONCE])].sum(axis=0)
        likelihood = np.exp(total[:-1] - total[:-1].max())
        best = int(np.argmax(likelihood))
        return self.languages[best], float(likelihood[best] / likelihood.sum()), float(total[-1] / len(words))


def _log_table(counts: DataFrame, item: str, languages: list[str], least: int) -> Table:
    """Log frequencies of the items counted ``least`` times or more in a language; elsewhere that of a tenth of an occurrence."""
    totals = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    rows = counts.filter(F.col("n") >= least).select("lang", item, "n").toPandas()
    places = {name: place for place, name in enumerate(rows[item].unique())}
    logs = np.full((len(places), len(languages)), math.log(0.1 / max(totals.values(), default=1)))
    column = rows["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(dtype=np.int64)
    total = rows["lang"].map(totals).to_numpy(dtype=np.float64)
    logs[rows[item].map(places).to_numpy(dtype=np.int64), column] = np.log(rows["n"].to_numpy(dtype=np.float64) / total)
    return Table(places, logs)


def fit(
    labelled: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 2000,
    least: int = 2,
) -> LanguageModel:
    """Learn word and n-gram frequencies from about ``rows_per_language`` texts per language.

    Texts are drawn by a hash of ``key``, whole. Rows with a null text or
    language are left out; without any row the model knows no language and
    answers ``und``. Every word and n-gram that a language has ``least`` times in them is known.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna(
        subset=["text", "lang"]
    )
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], Table({}, np.zeros((0, 0))), {})
    share = F.create_map(*(F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, rows_per_language / n))))
    drawn = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    words = (
        rows.filter(drawn)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
        .persist()
    )
    marked = F.concat(F.lit("<"), "word", F.lit(">"))
    languages, tables = sorted(sizes), {}
    for size in range(1, LONGEST_GRAM + 1):
        starts = F.sequence(F.lit(1), F.length(marked) - size + 1)
        pieces = F.transform(starts, lambda i: F.substring(marked, i, F.lit(size)))
        counts = (
            words.filter(F.length(marked) >= size)
            .select("lang", F.explode(pieces).alias("gram"), "n")
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
        )
        tables[size] = _log_table(counts, "gram", languages, least)
    known = _log_table(words, "word", languages, least)
    words.unpersist()
    return LanguageModel(languages, known, {size: tables[size] for size in sorted(tables, reverse=True)})


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiar`` (both 0 to 1) to every row; existing columns of these names are replaced.

    ``score`` only weighs the learned languages against each other, so a text in any
    other language may well get a high one. ``familiar``, the share of words that the model knows
    whole or by an n-gram of full length, is low there. Null texts and texts without a letter
    get ``und``, 0 and 0. Equal scores go to the language first in alphabetical order.
    """
    results = ("lang_pred", "score", "familiar")
    tables = [(table.places, table.logs) for table in (model.words, *model.by_size.values())]
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, list(model.by_size), tables))

    @F.pandas_udf("lang_pred string, score double, familiar double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, sizes, (words, *by_size) = shared.value
        own = LanguageModel(languages, Table(*words), {n: Table(*table) for n, table in zip(sizes, by_size)})
        for texts in batches:
            yield pd.DataFrame([own.predict(t) for t in texts], columns=results)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in results]
    call: Column = predicted.asNondeterministic()(F.col(text_col))  # a filter on the result does not run it again
    return docs.select(*kept, call.alias("_language")).select(*kept, *(F.col(f"_language.{c}") for c in results))
