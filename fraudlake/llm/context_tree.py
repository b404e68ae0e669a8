"""Language-model scores by context-tree weighting over bytes, beside a word-frequency score."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.session import staged

#: Byte that no UTF-8 text holds: it stands before a text's start and ends the text.
EDGE = b"\xff"
LOG10_2 = np.log10(2.0)
#: Text taken at once for counting, and for scoring, which holds more arrays over it.
BLOCK_BYTES, SCORED_BYTES = 4_000_000, 1_000_000
#: Size of the table of recent answers, and the odd number whose products spread runs over it.
CACHE_BITS, SPREAD = 22, 0x9E3779B97F4A7C15
WORDS_AT_ONCE = 1_000_000
#: Contexts of up to so many bytes are weighed in the driver; the tree above each of them lies in one pool.
TOP = 2
POOL_RUNS = 100_000
#: Sorted node keys of one context length, with their zeros and ones.
Nodes = tuple[np.ndarray, np.ndarray, np.ndarray]


def byte_runs(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every text, and its end, each behind its ``depth`` bytes of context.

    A run is one integer whose lowest byte is the byte itself and the next one
    up its predecessor. Also returns where each text's runs start.
    """
    edge = EDGE * depth
    data = np.frombuffer(edge + edge.join(texts) + EDGE, dtype=np.uint8)
    runs = np.zeros(len(data) - depth, dtype=np.int64)
    for i in range(depth + 1):
        runs = runs << 8 | data[i : i + len(runs)]
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum([0, *sizes[:-1]])
    # Between two texts lie depth - 1 more edge bytes, which no text contains.
    return runs[np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)) * (depth - 1), sizes)], starts


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x >= 0.5, by Stirling's series eight steps up."""
    shift = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _bit_nodes(runs: np.ndarray, counts: np.ndarray) -> Nodes:
    """Split each byte into eight binary decisions: node keys with their zeros and ones.

    A node is a context and the bits of the byte so far behind a leading 1.
    """
    context, byte = runs >> 8 << 8, runs & 255
    keys, totals = [], []
    for bit in range(8):
        node = context | 1 << bit | byte >> 8 - bit
        one = byte >> 7 - bit & 1
        first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        keys.append(node[first])
        totals.append(np.stack([np.add.reduceat(counts * (1 - one), first), np.add.reduceat(counts * one, first)]))
    key, (zeros, ones) = np.concatenate(keys), np.concatenate(totals, axis=1)
    order = np.argsort(key)
    return key[order], zeros[order], ones[order]


def _weigh(nodes: list[Nodes], first: int, total: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """Weigh the nodes of the context lengths from ``first`` up.

    The probability of a node's data is half its own KT estimate and half the
    product over its longer contexts; for the longest ones it is ``total``, or
    their estimate alone. Returns its log for the shortest contexts, and for
    each length the share of the nodes' own estimates in that sum.
    """
    total = _kt(*nodes[-1][1:]) if total is None else total
    stops = [np.ones(len(total))]
    for i in range(len(nodes) - 2, -1, -1):
        key, zeros, ones = nodes[i]
        own = _kt(zeros, ones) - np.log(2)
        parent = np.searchsorted(key, nodes[i + 1][0] & (1 << 8 * (first + i + 1)) - 1)
        total = np.logaddexp(own, np.bincount(parent, total, minlength=len(key)) - np.log(2))
        stops.append(np.exp(own - total))
    return total, stops[::-1]


def _predict(
    nodes: list[Nodes], stops: list[np.ndarray], first: int, mixed: np.ndarray, left: np.ndarray
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Keys and chances of a 1 for each context length from ``first`` up.

    A prediction follows the contexts of a byte from the shortest on, and at
    each takes the KT estimate by its share. Past the last context known, the
    estimate there takes what is left. ``mixed`` and ``left`` are what the
    shorter contexts gave and left to the first nodes; also returns the same
    for the last ones.
    """
    levels = []
    for i, ((key, zeros, ones), stop) in enumerate(zip(nodes, stops)):
        if i:
            parent = np.searchsorted(nodes[i - 1][0], key & (1 << 8 * (first + i)) - 1)
            mixed, left = after[0][parent], after[1][parent]
        estimate = (ones + 0.5) / (zeros + ones + 1)
        levels.append((key, (mixed + left * estimate).astype(np.float32)))
        after = mixed + left * stop * estimate, left * (1 - stop)
    return levels, mixed, left


def _pool_nodes(runs: np.ndarray, counts: np.ndarray, first: int, depth: int) -> list[Nodes]:
    """Nodes of every context length from ``first`` to ``depth``, from different runs of the full length."""
    return [_bit_nodes(*_merged([(runs & (1 << 8 * (level + 1)) - 1, counts)])) for level in range(first, depth + 1)]


@dataclass
class ContextTree:
    """A context tree over all counted runs (``run, n``), which stay in a stored table.

    ``size`` is the number of different runs. ``levels`` has, for each context
    length below :data:`TOP`, sorted node keys and the chance of a 1 there, and
    ``start`` the nodes of the next length with what the shorter ones give and
    leave to them. Neither grows with the corpus beyond the contexts of so few bytes.
    """

    runs: DataFrame
    depth: int
    size: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    start: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def build(cls, runs: DataFrame, depth: int) -> ContextTree:
        """Weigh the long contexts in pools by their last bytes, and the short ones from the pools' results."""
        top, size = min(TOP, depth), runs.count()

        def weighed(pool: pd.DataFrame) -> pd.DataFrame:
            nodes = _pool_nodes(pool["run"].to_numpy(), pool["n"].to_numpy(), top, depth)
            key, zeros, ones = nodes[0]
            return pd.DataFrame({"node": key, "zeros": zeros, "ones": ones, "total": _weigh(nodes, top)[0]})

        pooled = _pooled(runs, top, size).groupBy("pool")
        found = pooled.applyInPandas(weighed, "node long, zeros long, ones long, total double").toPandas()
        found = found.sort_values("node")
        nodes = [tuple(found[c].to_numpy() for c in ("node", "zeros", "ones"))]
        for level in range(top - 1, -1, -1):
            longer, *bits = nodes[0]
            key, which = np.unique(longer & (1 << 8 * (level + 1)) - 1, return_inverse=True)
            nodes.insert(0, (key, *(np.bincount(which, b, minlength=len(key)) for b in bits)))
        _, stops = _weigh(nodes, 0, found["total"].to_numpy())
        none = np.zeros(len(nodes[0][0]))
        levels, mixed, left = _predict(nodes, stops, 0, none, none + 1)
        return cls(runs, depth, size, levels[:-1], (nodes[-1][0], mixed, left))

    def answers(self, wanted: DataFrame) -> DataFrame:
        """``run, log2``: log2 probability of the last byte of each run of a one-column table without repeats."""
        top, depth = min(TOP, self.depth), self.depth
        shared = wanted.sparkSession.sparkContext.broadcast((self.levels, self.start))

        def answered(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            levels, (keys, mixed, left) = shared.value
            if len(known) and len(asked):
                nodes = _pool_nodes(known["run"].to_numpy(), known["n"].to_numpy(), top, depth)
                at = np.searchsorted(keys, nodes[0][0])
                levels = levels + _predict(nodes, _weigh(nodes, top)[1], top, mixed[at], left[at])[0]
            runs = asked["run"].to_numpy(dtype=np.int64)
            return pd.DataFrame({"run": runs, "log2": _log2(levels, runs)})

        size = self.size + wanted.count()
        known, asked = (_pooled(table, top, size).groupBy("pool") for table in (self.runs, wanted))
        return known.cogroup(asked).applyInPandas(answered, "run long, log2 double")

    def log2(self, runs: np.ndarray) -> np.ndarray:
        """:meth:`answers` for a few runs at hand."""
        wanted = self.runs.sparkSession.createDataFrame(pd.DataFrame({"run": np.unique(runs)}))
        found = self.answers(wanted).toPandas().sort_values("run")
        return found["log2"].to_numpy()[np.searchsorted(found["run"], runs)]

    def frequent(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The most frequent runs, ``most`` of them or somewhat fewer, sorted, and their log2 probabilities."""
        scale = F.floor(F.log2("n") * 8)
        room, least = most, None
        for step, runs in sorted(self.runs.groupBy(scale).count().collect(), reverse=True):
            room -= runs
            if room < 0:
                break
            least = step
        if least is None:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.float32)
        found = self.answers(self.runs.filter(scale >= least).select("run")).toPandas().sort_values("run")
        return found["run"].to_numpy(), found["log2"].to_numpy(dtype=np.float32)


def _pooled(runs: DataFrame, top: int, size: int) -> DataFrame:
    """Deal runs into pools by the last ``top`` bytes of their contexts, for ``size`` runs in all."""
    last = F.shiftright("run", 8).bitwiseAND(F.lit((1 << 8 * top) - 1))
    return runs.withColumn("pool", F.pmod(F.xxhash64(last), F.lit(1 + size // POOL_RUNS)))


def _log2(levels: list[tuple[np.ndarray, np.ndarray]], runs: np.ndarray) -> np.ndarray:
    """Log2 probability of the last byte of each run, each bit by the longest context known."""
    total = np.zeros(len(runs))
    byte = runs & 255
    for bit in range(8):
        node = runs >> 8 << 8 | 1 << bit | byte >> 8 - bit
        chance = np.full(len(runs), 0.5)
        open_ = np.arange(len(runs))
        for level in range(len(levels) - 1, -1, -1):
            keys, chances = levels[level]
            wanted = node[open_] & (1 << 8 * (level + 1)) - 1
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[at] == wanted
            chance[open_[hit]] = chances[at[hit]]
            open_ = open_[~hit]
        total += np.log2(np.where(byte >> 7 - bit & 1, chance, 1 - chance))
    return total


class RunTable:
    """Sorted runs and their log2 probabilities, with a quick table of those asked for lately."""

    def __init__(self, runs: np.ndarray, logs: np.ndarray):
        self.runs, self.all_logs = runs, logs
        self.keys = np.full(1 << CACHE_BITS, -1, dtype=np.int64)
        self.logs = np.zeros(1 << CACHE_BITS, dtype=np.float32)

    def _find(self, runs: np.ndarray) -> np.ndarray:
        if not len(self.runs):
            return np.full(len(runs), np.nan, dtype=np.float32)
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        return np.where(self.runs[at] == runs, self.all_logs[at], np.float32(np.nan))

    def log2(self, runs: np.ndarray) -> np.ndarray:
        """Log2 probability of the last byte of each run, NaN for runs that are not in the table."""
        spread = runs.view(np.uint64) * np.uint64(SPREAD)
        slot = (spread >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        found = self.logs[slot]
        missed = np.flatnonzero(self.keys[slot] != runs)
        if len(missed):
            fresh, which = np.unique(runs[missed], return_inverse=True)
            found[missed] = self._find(fresh)[which]
            self.keys[slot[missed]] = runs[missed]
            self.logs[slot[missed]] = found[missed]
        return found


def _words(text: bytes) -> list[bytes]:
    """Words with A-Z lower-cased, split at ASCII white space, and an empty one for the end."""
    return [*text.lower().split(), b""]


def _blocks(texts: Iterator[bytes], most: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Texts in lists of a few megabytes, so that arrays over their bytes stay small."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up counts of the same run."""
    runs, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return runs, np.bincount(which, np.concatenate([p[1] for p in parts])).astype(np.int64)


def count_corpus(texts: DataFrame, depth: int) -> DataFrame:
    """Counts of all words and of all byte runs of a one-column table of texts, stored.

    Returns ``word, run, n``, with either ``word`` or ``run``. Every task adds
    up its own counts first.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter[bytes] = Counter()
        runs: list[tuple[np.ndarray, np.ndarray]] = []
        word_rows = lambda: pd.DataFrame({"word": [w.decode() for w in words], "run": None, "n": list(words.values())})
        for block in _blocks((t or "").encode("utf-8", "replace") for batch in batches for t in batch.iloc[:, 0]):
            for text in block:
                words.update(_words(text))
            if len(words) > WORDS_AT_ONCE:
                yield word_rows()
                words.clear()
            runs.append(np.unique(byte_runs(block, depth)[0], return_counts=True))
            if len(runs) == 8:
                runs = [_merged(runs)]
        yield word_rows()
        if runs:
            run, n = _merged(runs)
            yield pd.DataFrame({"word": None, "run": run, "n": n})

    counts = texts.mapInPandas(counted, "word string, run long, n long")
    return staged(counts.groupBy("word", "run").agg(F.sum("n").alias("n")), "corpus-counts")


@dataclass
class CorpusModel:
    """Word counts (``word, n``) with their sum and number, and the weighted context tree, None without texts."""

    words: DataFrame
    tokens: int
    types: int
    tree: ContextTree | None


def fit(docs: DataFrame, text_col: str = "text", depth: int = 5) -> CorpusModel:
    """Count every text and weigh the tree of all contexts of up to ``depth`` bytes (6 at most).

    Null texts count as empty.
    """
    counts = count_corpus(docs.select(text_col), depth)
    words = counts.filter(F.col("word").isNotNull()).select("word", "n")
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    runs = counts.filter(F.col("run").isNotNull()).select("run", "n")
    return CorpusModel(words, tokens, types, None if runs.isEmpty() else ContextTree.build(runs, depth))


def _frequent_words(model: CorpusModel, frequent: int, divisor: float) -> dict[bytes, float]:
    """Log10 frequency of the words that make up one in ``frequent`` tokens or more."""
    often = model.words.filter(F.col("n") * frequent >= model.tokens).toPandas()
    logs = np.log10((often["n"].to_numpy(dtype=float) + 0.1) / divisor)
    return dict(zip((w.encode() for w in often["word"]), logs.tolist()))


def score(
    docs: DataFrame,
    model: CorpusModel,
    text_col: str = "text",
    frequent: int = 2_000_000,
    frequent_runs: int = 1 << 19,
) -> DataFrame:
    """Replace the text of every row by its scores.

    ``score`` is the log10 probability that the tree gives to the text's bytes
    and its end, ``bits_per_byte`` the code length that follows from it.
    ``base_score`` adds up log10((c + 0.1) / (N + 0.1 (V + 1))) over the words and
    the end, with c the count of each in the corpus, N their sum and V their
    number. ``n_tokens`` counts them, ``n_known`` those with c > 0.

    Words that make up one in ``frequent`` tokens or more, so at most that many,
    go to every task, and so do the tree's answers for the ``frequent_runs`` most
    frequent byte runs; the rest are looked up by joins, with the same result.
    Null texts count as empty; repeated rows stay. An untrained tree gives each
    bit one half.
    """
    spark, tree = docs.sparkSession, model.tree
    divisor = model.tokens + 0.1 * (model.types + 1)
    depth, answers = (0, None) if tree is None else (tree.depth, tree.frequent(frequent_runs))
    shared = spark.sparkContext.broadcast((_frequent_words(model, frequent, divisor), answers))
    result = "n_tokens long, n_frequent long, frequent_score double, n_bytes long, bits double"

    @F.pandas_udf(f"{result}, rare array<string>, rare_runs array<long>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table, answers = shared.value
        known_runs = answers and RunTable(*answers)
        for texts in batches:
            rows: list[tuple] = []
            for block in _blocks(((t or "").encode("utf-8", "replace") for t in texts), SCORED_BYTES):
                rare_runs = [[]] * len(block)
                if known_runs:
                    runs, starts = byte_runs(block, depth)
                    logs = known_runs.log2(runs).astype(np.float64)
                    missing = np.flatnonzero(np.isnan(logs))
                    if len(missing):
                        logs[missing] = 0
                        rare_runs = np.split(runs[missing], np.searchsorted(missing, starts[1:]))
                    bits = -np.add.reduceat(logs, starts)
                else:
                    bits = np.array([8.0 * (len(text) + 1) for text in block])
                for text, length, unknown in zip(block, bits.tolist(), rare_runs):
                    words = _words(text)
                    found = list(map(table.get, words))
                    rare = [w.decode() for w, f in zip(words, found) if f is None] if None in found else []
                    known = sum(f for f in found if f is not None) if rare else sum(found)
                    rows.append((len(words), len(words) - len(rare), known, len(text) + 1, length, rare, unknown))
            names = ["n_tokens", "n_frequent", "frequent_score", "n_bytes", "bits", "rare", "rare_runs"]
            yield pd.DataFrame(rows, columns=names)

    results = ("n_tokens", "n_known", "base_score", "score", "bits_per_byte")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *results)]
    rows = staged(
        docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), scored(F.col(text_col)).alias("s")).withColumn(
            "key", F.monotonically_increasing_id()
        ),
        "text-scores",
    )
    rare = rows.select("key", F.explode("s.rare").alias("word")).join(model.words, "word", "left")
    count = F.coalesce("n", F.lit(0))
    looked_up = rare.groupBy("key").agg(
        F.sum(F.log10((count + 0.1) / F.lit(divisor))).alias("rare_score"), F.count_if(count > 0).alias("n_rare")
    )
    either = lambda name: F.coalesce(F.col(name), F.lit(0))
    scores = rows.join(looked_up, "key", "left")
    if tree is None:
        bits = F.col("s.bits")
    else:
        unknown = rows.select("key", F.explode("s.rare_runs").alias("run"))
        answered = staged(tree.answers(staged(unknown.select("run").distinct(), "rare-runs")), "rare-run-answers")
        rest = unknown.join(answered, "run").groupBy("key").agg(F.sum("log2").alias("rare_log2"))
        scores, bits = scores.join(rest, "key", "left"), F.col("s.bits") - either("rare_log2")
    return scores.select(
        *(F.col(f"row.`{c}`") for c in docs.columns if c not in (text_col, *results)),
        F.col("s.n_tokens").alias("n_tokens"),
        (F.col("s.n_frequent") + either("n_rare")).alias("n_known"),
        (F.col("s.frequent_score") + either("rare_score")).alias("base_score"),
        (bits * F.lit(-float(LOG10_2))).alias("score"),
        (bits / F.col("s.n_bytes")).alias("bits_per_byte"),
    )
