"""How far the word use of each source departs from the other sources and from its language as a whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.session import staged

#: What stands between terms: ASCII other than letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares of a term are whole numbers out of so many, each count raised by PRIOR; found by THOUSANDS steps of long division.
SCALE, PRIOR, THOUSANDS = 1_000_000_000, 5, 3
SLICE_BYTES, PARTIAL_ROWS = 4_000_000, 500_000
#: Counted terms in one shard, and cells of terms by sources weighed at once.
SHARD_ROWS, CELLS = 200_000, 2_000_000
COUNTS = "lang string, source string, term string, n long, docs long"


def _slices(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Rows of a batch in tables of a few megabytes of text; a longer text has one of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield pa.Table.from_batches([batch.slice(start, end - start)])


def term_counts(table: pa.Table) -> pa.Table:
    """Occurrences and texts of each term by language and source."""
    words = pc.split_pattern_regex(pc.ascii_lower(table["text"]), BETWEEN_TERMS).combine_chunks()
    text_of, terms = pc.list_parent_indices(words), pc.list_flatten(words).dictionary_encode()
    found = pa.table({"text_of": text_of, "term": terms.indices}).filter(pc.not_equal(pc.take(terms.dictionary, terms.indices), ""))
    by_text = found.group_by(["text_of", "term"]).aggregate([([], "count_all")])
    place = by_text["text_of"]
    by_text = by_text.append_column("lang", table["lang"].take(place)).append_column("source", table["source"].take(place))
    counts = by_text.group_by(["lang", "source", "term"]).aggregate([("count_all", "sum"), ([], "count_all")])
    term = terms.dictionary.take(counts["term"].combine_chunks())
    return pa.table({"lang": counts["lang"], "source": counts["source"], "term": term, "n": counts["count_all_sum"], "docs": counts["count_all"]})


def _added(parts: list[pa.Table]) -> pa.Table:
    keys = ["lang", "source", "term"]
    total = pa.concat_tables(parts).group_by(keys).aggregate([("n", "sum"), ("docs", "sum")])
    return total.select([*keys, "n_sum", "docs_sum"]).rename_columns([*keys, "n", "docs"])


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's texts, added up until they pass a bounded number of rows."""
    parts: list[pa.Table] = []
    for batch in batches:
        for table in _slices(batch):
            parts.append(term_counts(table))
            if sum(part.num_rows for part in parts) > PARTIAL_ROWS:
                parts = [_added(parts)]
                if parts[0].num_rows > PARTIAL_ROWS // 2:
                    yield from parts.pop().to_batches()
    if parts:
        yield from _added(parts).to_batches()


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + PRIOR) / total), exact for totals up to 9e15."""
    share, rest = np.zeros(np.broadcast(counts, totals).shape, dtype=np.int64), counts + PRIOR
    for _ in range(THOUSANDS):
        digit, rest = np.divmod(rest * 1000, np.maximum(totals, 1))
        share = share * 1000 + digit
    return share + 1


def shard_divergences(most: int):
    """A function for one shard of a language's terms: sums over pairs of sources, and each source's foremost terms."""

    def weighed(counts: pa.Table, groups: pa.Table) -> pa.Table:
        groups = groups.to_pandas()
        sources, totals = groups["source"].tolist(), (groups["n"] + PRIOR * groups["n_terms"]).to_numpy(dtype=np.int64)
        whole = int(groups["lang_n"].iloc[0] + PRIOR * groups["n_terms"].iloc[0])
        terms = counts["term"].combine_chunks().dictionary_encode() if counts.num_rows else pa.array([], pa.string()).dictionary_encode()
        names = np.array(terms.dictionary.to_pylist(), dtype=object)
        row, n = terms.indices.to_numpy(), counts["n"].to_numpy()
        column = pc.index_in(counts["source"], pa.array(sources)).to_numpy()
        order = np.argsort(row, kind="stable")
        row, n, column = row[order], n[order], column[order]
        pairs = np.zeros((len(sources), len(sources)), dtype=np.int64)
        step = max(1, CELLS // len(sources))
        found = []
        for first in range(0, len(names), step):
            size = min(step, len(names) - first)
            here = slice(*np.searchsorted(row, [first, first + size]))
            table = np.zeros((len(sources), size), dtype=np.int64)
            table[column[here], row[here] - first] = n[here]
            own, lang = shares(table, totals[:, None]), shares(table.sum(axis=0), np.int64(whole))
            for i in range(len(sources)):
                pairs[i] += np.abs(own - own[i]).sum(axis=1)
                ahead = np.flatnonzero((table[i] > 0) & (own[i] > lang))
                value = own[i, ahead] - lang[ahead]
                if len(ahead) > most:  # ties with the last one stay; the ranking decides
                    enough = value >= np.partition(value, -most)[-most]
                    ahead, value = ahead[enough], value[enough]
                found.append((np.full(len(ahead), i), names[first + ahead], value))
        one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
        names_of = np.array(sources, dtype=object)
        source = np.concatenate([one, *(f[0] for f in found)]).astype(np.int64)
        return pa.table(
            {
                "lang": pa.array([groups["lang"].iloc[0]] * len(source), pa.string()),
                "source": pa.array(names_of[source], pa.string()),
                "part": pa.array(["pair"] * len(one) + ["term"] * (len(source) - len(one)), pa.string()),
                "item": pa.array(np.concatenate([names_of[other], *(f[1] for f in found)]), pa.string()),
                "value": pa.array(np.concatenate([pairs[one, other], *(f[2] for f in found)]).astype(np.int64)),
            }
        )

    return weighed


def audit_sources(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_docs: int = 30,
    most_terms: int = 50,
) -> DataFrame:
    """Compare the term shares of every source with those of the other sources of its language and of the language.

    Terms are runs of letters and characters beyond ASCII, A-Z lower-cased; a
    language keeps those in at least ``least_docs`` of its texts. Returns ``lang,
    source, part, item, value, rank``, with ranks from 1 by falling value, then by
    item. Part ``pair`` has each other source of the language and the summed
    difference of all shares, 0 if no term is kept. Part ``term`` has the terms that
    the source uses more than its language, at most ``most_terms`` of them.

    Null texts, languages and sources count as empty strings; a repeated row
    counts as a text of its own; an empty table gives no rows. Tasks send only counts, so
    neither a common term nor a large source gathers its texts anywhere.
    """
    filled = lambda column, name: F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
    own = docs.select(filled(lang_col, "lang"), filled(source_col, "source"), filled(text_col, "text"))
    counted = own.mapInArrow(partial_counts, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_docs = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = staged(counted.withColumn("in_docs", in_docs).filter(F.col("in_docs") >= least_docs).select("lang", "source", "term", "n"), "source-terms")
    shards = 1 + kept.count() // SHARD_ROWS
    shard_of = lambda key: F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")

    by_lang = kept.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count_distinct("term").alias("n_terms"))
    groups = own.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    groups = groups.join(by_lang, "lang", "left").na.fill(0, ["n", "lang_n", "n_terms"])
    everywhere = groups.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    weighed = (
        kept.withColumn("shard", shard_of("term"))
        .groupBy("lang", "shard")
        .cogroup(everywhere.groupBy("lang", "shard"))
        .applyInArrow(shard_divergences(most_terms), "lang string, source string, part string, item string, value long")
    )
    summed = weighed.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).filter((F.col("part") == "pair") | (F.col("rank") <= most_terms))
