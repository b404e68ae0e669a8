"""Spelling variants: words one edit apart, found by edit-distance rows over sorted word lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.session import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"([a-zÀ-ÿ]+)"
#: Entries of sorted lists in one pool, and characters compared at once.
POOL_ENTRIES, CELLS = 100_000, 4_000_000
#: Stands for a place behind a word's end in the word looked for; no word holds it.
NO_CHAR = 1


def words_of(text: Column) -> Column:
    """Runs of Latin letters in a text, as an array, with A-Z lower-cased; null has none."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD)), F.array().cast("array<string>"))


def _entries(words: DataFrame, least_length: int) -> DataFrame:
    """Each word in the sorted lists where words one edit away stand beside it: ``list, whole, long, rest, word, n``.

    Cut the shorter of two such words, of length k, into thirds: the edit leaves
    at least two of them as they are. So both words stand in the list of what they
    share, with a rest to compare. ``whole`` marks the lists of a common beginning.
    """
    length, entries = F.length("word"), []
    for longer in (0, 1):
        k = length - longer
        third = F.floor(k / 3).cast("int")
        head, tail = k - third, length - third
        start, end = F.left("word", third), F.right("word", third)
        for kind, shared, rest in (
            ("head", F.left("word", head), F.substr("word", head + 1)),
            ("tail", F.right("word", head), F.left("word", length - head)),
            ("ends", F.concat(start, end), F.substr("word", third + 1, tail - third)),
        ):
            entries.append(F.struct(F.concat_ws(" ", F.lit(kind), k, shared).alias("list"), k.alias("k"), F.lit(kind == "head").alias("whole"), F.lit(longer == 1).alias("long"), rest.alias("rest")))
    return words.select("word", "n", F.explode(F.array(*entries)).alias("e")).filter(F.col("e.k") >= least_length).select("e.*", "word", "n")


def near_entries(rests: np.ndarray, last: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of entries one edit apart within each list of a sorted sequence.

    ``rests`` has a row of characters an entry, filled up with zeros; ``last`` the end
    of its list. For each entry the ones behind it are scanned, by beginnings they
    share: three cells of the edit matrix, those next to its diagonal, are worked
    out once a beginning, and entries whose beginning is over one edit away are skipped
    together. Where ``whole`` is false, pairs whose edit comes last are left to another list.
    """
    count, width = rests.shape
    at = np.arange(count)
    # ends[d][i]: first entry behind i that is of another list or parts from it within d characters.
    parts = np.r_[last[:-1] == at[1:], True]
    ends = np.empty((width + 1, count), dtype=np.int64)
    for depth in range(width + 1):
        if depth:
            parts[:-1] |= rests[1:, depth - 1] != rests[:-1, depth - 1]
        stops = np.flatnonzero(parts)
        ends[depth] = stops[np.searchsorted(stops, at)] + 1
    sizes = (rests > 0).sum(axis=1)
    wanted = np.concatenate([rests, np.zeros((count, 2), dtype=rests.dtype)], axis=1)
    wanted[wanted == 0] = NO_CHAR
    # One row a beginning still in reach: whose scan it is, the entries with it, their common length, and the cells.
    scan, low, high, common = at, at + 1, last, np.zeros(count, dtype=np.int64)
    left, here, right = np.full(count, 2), np.zeros(count, dtype=np.int64), np.ones(count, dtype=np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for depth in range(width + 1):
        nexts = []
        open_ = low < high
        while open_.any():
            scan, low, high, common, left, here, right = (a[open_] for a in (scan, low, high, common, left, here, right))
            char = rests[low, depth] if depth < width else np.zeros(len(low), dtype=rests.dtype)
            over = char == 0  # the entry ends here
            if over.any():
                size = sizes[scan[over]] - depth
                edits = np.select([size == -1, size == 0, size == 1], [left[over], here[over], right[over]], 2)
                good = (edits == 1) & (whole[scan[over]] | (common[over] < sizes[scan[over]]))
                found.append((scan[over][good], low[over][good]))
            before = wanted[scan, depth - 1] if depth else NO_CHAR
            new_left = np.minimum(left + (before != char), here + 1)
            new_here = np.minimum(np.minimum(here + (wanted[scan, depth] != char), right + 1), new_left + 1)
            after = wanted[scan, np.minimum(depth + 1, width + 1)]
            new_right = np.minimum(right + (after != char), new_here + 1)
            reach = ~over & (np.minimum(np.minimum(new_left, new_here), new_right) <= 1)
            end = np.where(over, low + 1, np.minimum(ends[min(depth + 1, width), low], high))
            same = common + ((common == depth) & (wanted[scan, depth] == char))
            nexts.append([a[reach] for a in (scan, low, end, same, new_left, new_here, new_right)])
            low = end
            open_ = low < high
        if not nexts:
            break
        scan, low, high, common, left, here, right = (np.concatenate(parts_) for parts_ in zip(*nexts))
    if not found:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return tuple(np.concatenate(ends_) for ends_ in zip(*found))


def _slices(lists: np.ndarray, sizes: np.ndarray) -> Iterator[slice]:
    """Whole lists at a time, as many as keep the character table small."""
    starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
    begun, widest = 0, 0
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(lists)]):
        wider = max(widest, int(sizes[start:end].max()))
        if start > begun and (end - begun) * (wider + 1) > CELLS:
            yield slice(begun, start)
            begun, wider = start, int(sizes[start:end].max())
        widest = wider
    yield slice(begun, len(lists))


def _near_in_pool(pool: pd.DataFrame) -> pd.DataFrame:
    """For each word of a pool with near ones in it: how many, and the most frequent of them."""
    pool = pool.sort_values(["k", "list", "rest"], ignore_index=True)
    lists, rests, words, n = (pool[c].to_numpy() for c in ("list", "rest", "word", "n"))
    results = []
    for part in _slices(lists, pool["rest"].str.len().to_numpy()):
        texts = rests[part].astype(str)
        chars = texts.view(np.uint32).reshape(len(texts), -1) if texts.itemsize else np.zeros((len(texts), 1), np.uint32)
        starts = np.flatnonzero(np.r_[True, lists[part][1:] != lists[part][:-1]])
        last = np.repeat(np.r_[starts[1:], len(texts)], np.diff(np.r_[starts, len(texts)]))
        one, other = near_entries(chars, last, pool["whole"].to_numpy()[part])
        long = pool["long"].to_numpy()[part]
        short = ~(long[one] & long[other])  # two longer ones meet in their own list
        pairs = np.concatenate([one[short], other[short]]) + part.start, np.concatenate([other[short], one[short]]) + part.start
        results.append(pd.DataFrame({"word": words[pairs[0]], "near": words[pairs[1]], "near_n": n[pairs[1]]}))
    found = pd.concat(results).sort_values(["word", "near_n", "near"], ascending=[True, False, True])
    best = found.drop_duplicates("word").set_index("word")
    best["n_near"] = found.groupby("word", sort=False).size()
    return best.reset_index()


def count_words(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n`` of the long enough, repeated words in column ``word``, which has one occurrence a row."""
    every = words.filter(F.length("word") >= least_length)
    return every.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def spelling_variants(counts: DataFrame, times: int = 10, least_length: int = 7) -> DataFrame:
    """Group words (``word, n``, no word twice) with the more frequent spelling that they stray from.

    Two words are near if one inserted, deleted or replaced code point parts them. A
    word's ``form`` is its near word with the largest count (of equal ones the first in
    code-point order) if that is at least ``times`` the word's own, else null. Adds
    ``n_near``, ``form``, ``form_n`` and ``root``: the end of the chain of forms, the word
    itself without one. Words under ``least_length`` (3 at least) must not occur; null words are left out.

    Each word stands in six sorted lists keyed by at least half of its characters,
    so a list holds few words even of a large vocabulary. Tasks send one row a word and pool.
    """
    counts = staged(counts.filter(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n")), "word-counts")
    pools = 1 + 6 * counts.count() // POOL_ENTRIES
    pooled = _entries(counts, least_length).withColumn("pool", F.pmod(F.xxhash64("list"), F.lit(pools)))
    near = pooled.groupBy("pool").applyInPandas(_near_in_pool, "word string, near string, near_n long, n_near long")
    best = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    is_form = -F.col("best.n") >= times * F.col("n")
    words = staged(
        counts.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each pass doubles the steps taken. Counts grow tenfold a step, so a few passes reach every end.
    forms = words.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = forms.join(ahead, "root", "left")
        if stepped.filter(F.col("further").isNotNull()).isEmpty():
            break
        forms = staged(stepped.select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return words.join(forms, "word", "left").withColumn("root", F.coalesce("root", "word"))
