"""Passages of benchmark items inside training texts, found through an FM-index per shard of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fraudlake.llm.fm_index import BREAK, FmIndex
from fraudlake.session import staged

#: Digits, letters and everything beyond ASCII make up words; A-Z count as a-z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Parts the words of one text from those of the next; no word holds it.
NEXT_TEXT = b"\x00"
TEXT_END = -1
#: Text behind one index, and benchmark text searched for in one pass.
SHARD_BYTES, BLOCK_CHARS = 4_000_000, 4_000_000
RANGES = "array<struct<start:long,end:long>>"


def words_of(texts: list[str]) -> list[bytes]:
    """Words of all texts in order, each text followed by :data:`NEXT_TEXT`."""
    return b"".join(text.encode().translate(TO_WORDS) + b" %b " % NEXT_TEXT for text in texts).split()


@dataclass
class Phrases:
    """Different word windows of benchmark items, as numbers from ``places``, and the items that hold each."""

    places: dict[bytes, int]
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    first_owner: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, items: list[str], texts: list[str], window: int) -> Phrases:
        """All windows of ``window`` words; an item with fewer words is one window, one without any none."""
        names, item_of = np.unique(np.array(items, dtype=object), return_inverse=True)
        places = {NEXT_TEXT: TEXT_END}
        windows: dict[tuple[int, ...], dict[int, None]] = {}
        for item, text in zip(item_of.tolist(), texts):
            ids = [places.setdefault(word, len(places)) for word in words_of([text])[:-1]]
            for at in range(max(len(ids) - window, 0) + 1 if ids else 0):
                windows.setdefault(tuple(ids[at : at + window]), {})[item] = None
        lengths = np.fromiter(map(len, windows), dtype=np.int64, count=len(windows))
        words = np.zeros((len(windows), window), dtype=np.int64)
        words[np.arange(window) < lengths[:, None]] = np.fromiter(chain.from_iterable(windows), dtype=np.int64)
        held = np.cumsum([0, *map(len, windows.values())])
        owners = np.fromiter(chain.from_iterable(windows.values()), dtype=np.int64, count=held[-1])
        return cls(places, words, lengths, names, held, owners)


def _ranges(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from each ``first`` on, so many as ``counts`` says, and which of them each belongs to."""
    which = np.repeat(np.arange(len(first)), counts)
    return np.arange(len(which)) + np.repeat(first - np.cumsum(counts) + counts, counts), which


def search_shard(texts: list[str], phrases: Phrases) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[list[str]]]:
    """For each text: its number of words, the merged ranges of words in any phrase, and the items found.

    The shard is indexed over the phrases' vocabulary; other words and the ends of texts are breaks.
    """
    words = words_of(texts)
    ids = np.fromiter(map(phrases.places.get, words, repeat(BREAK)), dtype=np.int64, count=len(words))
    ends = np.flatnonzero(ids == TEXT_END)
    ids[ends] = BREAK
    starts = np.r_[0, ends[:-1] + 1]
    spans, items = [[] for _ in texts], [[] for _ in texts]
    indexed = np.flatnonzero((ids != BREAK) | (np.r_[BREAK + 1, ids[:-1]] != BREAK))
    index = FmIndex(ids[indexed], len(phrases.places))
    low, high = index.search(phrases.words, phrases.lengths)
    rows, phrase = _ranges(low, np.maximum(high - low, 0))
    if len(rows):
        first = indexed[index.locate(rows)]
        change = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + phrases.lengths[phrase], minlength=len(words) + 1)
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
        for start, end in edges.reshape(-1, 2).tolist():
            text = int(np.searchsorted(ends, start))
            spans[text].append((start - int(starts[text]), end - int(starts[text])))
        text, phrase = np.divmod(np.unique(np.searchsorted(ends, first) * len(phrases.words) + phrase), len(phrases.words))
        owner, which = _ranges(phrases.first_owner[phrase], np.diff(phrases.first_owner)[phrase])
        for text, item in zip(*np.divmod(np.unique(text[which] * len(phrases.items) + phrases.owners[owner]), len(phrases.items))):
            items[text].append(phrases.items[item])
    return ends - starts, spans, items


def _shards(texts: pd.Series) -> Iterator[list[str]]:
    """Texts in lists of a few megabytes, null ones as empty."""
    shard, size = [], 0
    for text in texts:
        shard.append(text or "")
        size += len(shard[-1])
        if size >= SHARD_BYTES:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _search(phrases: Phrases, text: Column) -> Column:
    from pyspark.sql import SparkSession

    # Plain parts, as tasks carry this module's functions but may not import its classes.
    parts = (phrases.places, phrases.words, phrases.lengths, phrases.items, phrases.first_owner, phrases.owners)
    shared = SparkSession.active().sparkContext.broadcast(parts)

    @F.pandas_udf(f"n_words long, spans {RANGES}, items array<string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own, names = Phrases(*shared.value), ("n_words", "spans", "items")
        for texts in batches:
            results = [pd.DataFrame(dict(zip(names, search_shard(shard, own)))) for shard in _shards(texts)]
            yield pd.concat(results) if results else pd.DataFrame(columns=names)

    return found(text)


def _merged(ranges: Column) -> Column:
    """Sorted, disjoint ranges that cover the same words."""
    def add(done: Column, new: Column) -> Column:
        last = F.element_at(done, -1)
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["end"] < new["start"])
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], new["end"]).alias("end"))
        return F.when(apart, F.concat(done, F.array(new))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    return F.aggregate(F.array_sort(ranges), F.array().cast(RANGES), add)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a benchmark item in every text.

    Replaces ``found`` or adds it: a struct of ``n_words``; ``spans``, the merged
    ranges of words to remove, numbered from 0, end exclusive; and ``items``, the
    ids of the items found, as strings in order. An item of fewer words is searched
    for whole. Rows stay as they are, repeated ones too. Null texts have no words;
    items without an id count as one item named by the empty string.

    Each task indexes its texts a few megabytes at a time, so texts are never
    shuffled. The phrases of a benchmark go to every task in blocks of
    bounded size, one pass over the texts each; a usual benchmark is one block.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.length(item_text_col)), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_CHARS
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.coalesce(item_text_col, F.lit("")).alias("text")
    )
    rows = docs
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        found = _search(Phrases.of(part["item"].tolist(), part["text"].tolist(), window), F.col(text_col))
        if block:
            both = rows.withColumn("found", F.struct(F.col("found").alias("old"), found.alias("new")))
            rows = staged(both, "passages").withColumn(
                "found",
                F.struct(
                    F.col("found.new.n_words").alias("n_words"),
                    _merged(F.concat("found.old.spans", "found.new.spans")).alias("spans"),
                    F.array_sort(F.array_union("found.old.items", "found.new.items")).alias("items"),
                ),
            )
        else:
            rows = rows.withColumn("found", found)
    return rows


def hit_words(spans: Column) -> Column:
    """Number of words in disjoint ranges."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])


@F.pandas_udf(StringType())
def without_passages(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the words of the given ranges and what stands between them; null stays null."""

    def cut(text: str | None, ranges: np.ndarray | None) -> str | None:
        if not text or ranges is None or not len(ranges):
            return text
        places = [match.span() for match in WORD.finditer(text)]
        kept, at = [], 0
        for span in ranges:
            kept.append(text[at : places[span["start"]][0]])
            at = places[span["end"] - 1][1]
        return "".join([*kept, text[at:]])

    return pd.Series(list(map(cut, texts, spans)), dtype=object)
