"""Near-duplicate texts by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.components import connected_components
from fraudlake.session import staged

BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit integer.

    A-Z are lower-cased and words end at ASCII white space. Every run of
    ``shingle_words`` words votes with its XXH64 (repeats vote again); a bit is
    set if more than half of the votes set it. A shorter text has one vote, its
    whole word sequence; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at : at + 65536]
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column | str, shingle_words: int = 4) -> Column:
    """:func:`fingerprint` of a text column, as a long column."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


#: From here on, two wide segments find the same pairs with less work than three.
MANY_FINGERPRINTS = 100_000_000


def _balls(max_bits: int, segments: int) -> list[tuple[int, int, int]]:
    """Segment number, segment mask and flipped bits of every probe.

    If two fingerprints differ in ``max_bits = segments * q + a`` bits at most,
    then one of the first ``a + 1`` segments differs in ``q`` bits at most, or
    one of the others in ``q - 1`` at most.
    """
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    q, a = divmod(max_bits, segments)
    probes = []
    for number in range(segments):
        bits = range(edges[number], edges[number + 1])
        mask = sum(1 << i for i in bits)
        for size in range(q + (number <= a)):
            probes += [(number, mask, sum(1 << i for i in flips)) for flips in combinations(bits, size)]
    return probes


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _table(rows: list[tuple[int, ...]], names: tuple[str, ...]) -> Column:
    """An array literal of structs, for exploding."""
    fields = lambda row: F.struct(*(F.lit(_signed(v)).cast("long").alias(n) for n, v in zip(names, row)))
    return F.array(*map(fields, rows))


def close_pairs(fingerprints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Pairs of distinct fingerprints that differ in ``max_bits`` bits at most.

    ``fingerprints`` has one long column without repeats. Each fingerprint is
    filed under its value in every segment, and looks up the small Hamming ball
    around its own value there; matches are verified on all 64 bits inside the
    join, so only true pairs leave it. Returns ``a, b``; a pair may come twice.

    Two wide segments look up larger balls in far shorter lists than three, and
    suit more than about 100 million different fingerprints. The pairs found
    are the same.
    """
    fp = F.col(fingerprints.columns[0])
    probes = _balls(max_bits, segments)
    filed = sorted({(number, mask) for number, mask, _ in probes})
    index = fingerprints.select(fp.alias("b"), F.explode(_table(filed, ("segment", "mask"))).alias("s")).select(
        "b", F.col("s.segment").alias("segment"), F.col("b").bitwiseAND(F.col("s.mask")).alias("value")
    )
    # Of two values that differ, the one with the lowest differing bit set looks up the other.
    lowest = [(number, mask, flips, flips & -flips) for number, mask, flips in probes]
    lookups = (
        fingerprints.select(fp.alias("a"), F.explode(_table(lowest, ("segment", "mask", "flips", "low"))).alias("s"))
        .filter(F.col("a").bitwiseAND(F.col("s.low")) == F.col("s.low"))
        .select(
            "a",
            F.col("s.segment").alias("segment"),
            F.col("a").bitwiseAND(F.col("s.mask")).bitwiseXOR(F.col("s.flips")).alias("value"),
        )
    )
    verified = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return lookups.join(index, ["segment", "value"]).filter(verified).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``id_col, fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id of the group, for every row. Copies share
    a fingerprint and are compared once. Null texts count as empty, and all
    empty texts form one group. Repeated rows stay; a null id is never a
    ``component_id`` unless its group has no other. Other columns are ignored.
    """
    rows = staged(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fp")),
        "fingerprints",
    )
    kinds = staged(rows.groupBy("fp").agg(F.min("id").alias("first_id")), "fingerprint-kinds")
    segments = 2 if kinds.count() > MANY_FINGERPRINTS else 3
    groups = connected_components(close_pairs(kinds.select("fp"), max_bits, segments))
    linked = groups.join(kinds, F.col("node") == F.col("fp")).select("fp", "root", "first_id")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    merged = linked.join(smallest, "root").select("fp", "component_id")
    labels = kinds.join(merged, "fp", "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.join(labels, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
