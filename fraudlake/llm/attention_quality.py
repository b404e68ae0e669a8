"""Text quality from document labels, by attention-based multiple-instance learning."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 64
WORD_BUCKETS, SHAPE_BUCKETS = 192, 63
FEATURES = WORD_BUCKETS + SHAPE_BUCKETS + 1
HIDDEN, GATE = 32, 16
KNOWN_AT_ONCE = 500_000
SHAPES = (
    (regex.compile(r"\p{Ll}+"), "a"),
    (regex.compile(r"\p{Lu}{2,}"), "B"),
    (regex.compile(r"\p{Lu}"), "A"),
    (regex.compile(r"\p{Nd}+"), "0"),
)

Weights = dict[str, np.ndarray]


def word_features(word: str) -> int:
    """Two hash buckets of a word, packed: its lower-case form, and the kinds of characters in it."""
    shape = word
    for pattern, mark in SHAPES:
        shape = pattern.sub(mark, shape)
    own = zlib.crc32(word.lower().encode("utf-8", "replace")) % WORD_BUCKETS
    return own << 8 | WORD_BUCKETS + zlib.crc32(shape[:8].encode("utf-8", "replace")) % SHAPE_BUCKETS


def passages(text: str | None, known: dict[str, int]) -> np.ndarray:
    """A row of features per passage of 64 words: root shares of the buckets, and of repeated neighbours.

    An empty text is one passage without features.
    """
    words = (text or "").split()
    if not words:
        return np.zeros((1, FEATURES), dtype=np.float32)
    if len(known) > KNOWN_AT_ONCE:
        known.clear()
    for word in words:
        if word not in known:
            known[word] = word_features(word)
    packed = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
    passage = np.arange(len(words)) // PASSAGE_WORDS
    again = np.flatnonzero(packed[1:] == packed[:-1]) + 1
    at = [passage * FEATURES + (packed >> 8), passage * FEATURES + (packed & 255), passage[again] * FEATURES + FEATURES - 1]
    count = int(passage[-1]) + 1
    totals = np.bincount(np.concatenate(at), minlength=count * FEATURES).reshape(count, FEATURES)
    return np.sqrt(totals / np.bincount(passage)[:, None]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(w: Weights, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Encode passages, weigh them within their document by gated attention, score the weighted sum.

    Document ``i`` has the rows of ``x`` from ``starts[i]`` to the next start.
    """
    doc = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
    h = np.tanh(x @ w["encode"] + w["encode0"])
    t, g = np.tanh(h @ w["view"]), _sigmoid(h @ w["gate"])
    logits = (t * g) @ w["attend"]
    share = np.exp(logits - np.maximum.reduceat(logits, starts)[doc])
    share /= np.add.reduceat(share, starts)[doc]
    z = np.add.reduceat(share[:, None] * h, starts)
    return {"doc": doc, "h": h, "t": t, "g": g, "share": share, "z": z, "score": _sigmoid(z @ w["score"] + w["score0"])}


def gradients(w: Weights, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradients of the mean log loss."""
    f = forward(w, x, starts)
    error = (f["score"] - labels) / len(labels)
    dz = (error[:, None] * w["score"])[f["doc"]]
    pull = (dz * f["h"]).sum(axis=1)
    dlogit = f["share"] * (pull - np.add.reduceat(f["share"] * pull, starts)[f["doc"]])
    both = dlogit[:, None] * w["attend"]
    dt = both * f["g"] * (1 - f["t"] ** 2)
    dg = both * f["t"] * f["g"] * (1 - f["g"])
    dh = (f["share"][:, None] * dz + dt @ w["view"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
    return {
        "encode": x.T @ dh,
        "encode0": dh.sum(axis=0),
        "view": f["h"].T @ dt,
        "gate": f["h"].T @ dg,
        "attend": (f["t"] * f["g"]).T @ dlogit,
        "score": f["z"].T @ error,
        "score0": error.sum(keepdims=True),
    }


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int = 1200, batch: int = 64, rate: float = 0.005) -> Weights:
    """Fit the network to labelled documents (arrays of passages) with ``steps`` steps of Adam."""
    rng = np.random.default_rng(7)
    shapes = {"encode": (FEATURES, HIDDEN), "view": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "attend": (GATE,), "score": (HIDDEN,)}
    w = {name: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for name, shape in shapes.items()}
    w |= {"encode0": np.zeros(HIDDEN, np.float32), "score0": np.zeros(1, np.float32)}
    mean, spread = ({name: np.zeros_like(v) for name, v in w.items()} for _ in range(2))
    order = np.array([], dtype=np.int64)
    for step in range(1, steps + 1 if bags else 1):
        if not len(order):
            order = rng.permutation(len(bags))
        some, order = order[:batch], order[batch:]
        starts = np.cumsum([0, *(len(bags[i]) for i in some[:-1])])
        slopes = gradients(w, np.concatenate([bags[i] for i in some]), starts, labels[some])
        pace = rate * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for name, slope in slopes.items():
            mean[name] += 0.1 * (slope - mean[name])
            spread[name] += 0.001 * (slope**2 - spread[name])
            w[name] = (w[name] - pace * mean[name] / (np.sqrt(spread[name]) + 1e-8)).astype(np.float32)
    return w


def fit(labelled: DataFrame, key: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = 6000) -> Weights:
    """Learn from about ``rows`` labelled texts, drawn whole by a hash of ``key``.

    Rows with a null label are left out. Without labelled rows every text
    scores 0.5.
    """
    known = labelled.filter(F.col(label_col).isNotNull())
    share = min(1.0, rows / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
    sample = drawn.select(F.col(key).alias("key"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    table = sample.toPandas().sort_values(["key", "label"])
    features: dict[str, int] = {}
    weights = train([passages(t, features) for t in table["text"]], table["label"].to_numpy(dtype=np.float32))
    return weights if len(table) else {name: np.zeros_like(v) for name, v in weights.items()}


def score_quality(docs: DataFrame, weights: Weights, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, the chance of label 1) to every row, whatever its text; null counts as empty.

    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            found = []
            for at in range(0, len(texts), 64):
                bags = [passages(t, known) for t in texts.iloc[at : at + 64]]
                starts = np.cumsum([0, *map(len, bags[:-1])])
                found.append(forward(shared.value, np.concatenate(bags), starts)["score"])
            yield pd.Series(np.concatenate(found) if found else [], dtype="float64")

    kept = [F.col(f"`{c}`") for c in docs.columns if c != "score"]
    return docs.select(*kept, scores.asNondeterministic()(F.col(text_col)).alias("score"))
