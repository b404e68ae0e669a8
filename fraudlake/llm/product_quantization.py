"""Near-duplicate vectors by product quantisation: inverted lists, table lookups, exact rerank."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.components import connected_components
from fraudlake.session import staged

SAMPLE_ROWS = 20_000
LIST_ROWS, MOST_LISTS = 1000, 4096
PART_DIMENSIONS, PART_CODES = 8, 256
BLOCK_ROWS = 2048


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * x @ centres.T, axis=1)


def k_means(x: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centres of at most ``count`` clusters; the start is drawn with a fixed seed."""
    centres = x[np.random.default_rng(7).permutation(len(x))[:count]]
    for _ in range(rounds):
        own = _nearest(x, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, column, minlength=len(centres)) for column in x.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


@dataclass
class Quantizer:
    """Centres of the inverted lists, and for each part of the dimensions the centres of its residuals."""

    lists: np.ndarray
    parts: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantizer:
        """Learn both levels from unit vectors."""
        centres = k_means(sample, lists)
        residuals = sample - centres[_nearest(sample, centres)]
        edges = range(0, sample.shape[1], PART_DIMENSIONS)
        return cls(centres, [k_means(residuals[:, i : i + PART_DIMENSIONS], PART_CODES) for i in edges])

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, code per part, and distance between each vector and what its codes stand for."""
        own = _nearest(x, self.lists)
        residuals = x - self.lists[own]
        codes = np.empty((len(x), len(self.parts)), dtype=np.uint8)
        squares = np.zeros(len(x))
        for i, centres in enumerate(self.parts):
            part = residuals[:, i * PART_DIMENSIONS : (i + 1) * PART_DIMENSIONS]
            codes[:, i] = _nearest(part, centres)
            squares += ((part - centres[codes[:, i]]) ** 2).sum(axis=1)
        return own, codes, np.sqrt(squares)

    def probes(self, x: np.ndarray, radius: float) -> list[np.ndarray]:
        """Lists that may hold a vector within ``radius`` of each row of ``x``.

        A neighbour lies in another list only beyond the plane between the two
        centres. Most of a small step is across that plane's direction, so
        planes within four standard deviations of a step of that length count.
        """
        squares = (self.lists**2).sum(axis=1) - 2 * x @ self.lists.T
        own = np.argmin(squares, axis=1)
        gaps = np.sqrt(np.maximum(_squared_distances(self.lists, self.lists), 1e-12))
        reach = radius * min(1.0, 4 / np.sqrt(x.shape[1]))
        near = squares - squares[np.arange(len(x)), own][:, None] <= 2 * reach * gaps[own]
        near[np.arange(len(x)), own] = True
        return [np.flatnonzero(row) for row in near]

    def candidates(self, x: np.ndarray, number: int, codes: np.ndarray, errors: np.ndarray, radius: float) -> np.ndarray:
        """Pairs (row of ``x``, row of the list) that may lie within ``radius``, by table lookup.

        The tables hold each query's squared distances to the centres of every
        part. A coded vector is off by its known error at most, so no pair
        within the radius is lost.
        """
        residuals = x - self.lists[number]
        total = np.zeros((len(x), len(codes)), dtype=np.float32)
        for i, centres in enumerate(self.parts):
            part = residuals[:, i * PART_DIMENSIONS : (i + 1) * PART_DIMENSIONS]
            total += _squared_distances(part, centres).astype(np.float32)[:, codes[:, i]]
        return np.argwhere(total <= ((radius + errors) ** 2 + 1e-4).astype(np.float32))


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked_rows(pairs: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest id that each end of ``pairs`` reaches through them: rows of (id, root).

    ``left`` and ``right`` are the ids of the two sides. The result has a row
    per end, not per pair.
    """
    ids, place = np.unique(np.concatenate([left[pairs[:, 0]], right[pairs[:, 1]]]), return_inverse=True)
    a, b = place[: len(pairs)], place[len(pairs) :]
    root = np.arange(len(ids))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return np.column_stack([ids, ids[root]])
        root = new


def _comparable(vector: Column, label: Column) -> Column:
    """Whether a vector has a label, a direction, and finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _links(kinds: DataFrame, quantizer: Quantizer, threshold: float) -> DataFrame:
    """Search all lists; returns ``id, root, links`` with linear many rows, several per id."""
    radius = float(np.sqrt(2 - 2 * threshold))
    shared = kinds.sparkSession.sparkContext.broadcast((quantizer.lists, quantizer.parts))

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Quantizer(*shared.value)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                some = batch.iloc[at : at + BLOCK_ROWS]
                x = _units(some["vector"])
                lists, codes, errors = own.encode(x)
                yield some.assign(
                    list=lists, codes=[c.tobytes() for c in codes], error=errors, probes=own.probes(x, radius)
                )

    schema = "id long, label string, vector array<double>, copies long, list int, codes binary, error double, probes array<int>"
    index = staged(kinds.mapInPandas(coded, schema), "vector-codes")
    probing = index.select("id", "label", "vector", F.explode("probes").alias("list"))

    # A long list is compared in blocks: each block of it meets each block of its queries once.
    key = ["label", "list"]
    blocks = lambda rows, name: rows.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))
    sizes = blocks(index, "rows").join(blocks(probing, "queries"), key)
    dealt = lambda own, other: (
        F.pmod(F.xxhash64("id"), F.col(own)).alias(own[0]),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other[0]),
    )
    rows = index.drop("probes").join(sizes, key).select("id", *key, "vector", "copies", "codes", "error", *dealt("rows", "queries"))
    queries = probing.join(sizes, key).select("id", *key, "vector", *dealt("queries", "rows"))
    queries = queries.toDF(*queries.columns)  # columns of its own, as both sides stem from one table

    def compared(block: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            x, y = _units(queries["vector"]), _units(rows["vector"])
            left, right = queries["id"].to_numpy(), rows["id"].to_numpy()
            codes = np.frombuffer(b"".join(rows["codes"]), dtype=np.uint8).reshape(len(rows), -1)
            pairs = Quantizer(*shared.value).candidates(x, int(block[1]), codes, rows["error"].to_numpy(), radius)
            pairs = pairs[left[pairs[:, 0]] != right[pairs[:, 1]]]
            close = [
                some[np.einsum("ij,ij->i", x[some[:, 0]], y[some[:, 1]]) >= threshold]
                for some in np.array_split(pairs, 1 + len(pairs) // 100_000)
            ]
            pairs = np.concatenate(close)
            if len(pairs):
                links = np.bincount(pairs[:, 0], rows["copies"].to_numpy()[pairs[:, 1]], minlength=len(left))
                some = np.flatnonzero(links)
                found = [(i, i, n) for i, n in zip(left[some].tolist(), links[some].astype(int).tolist())]
                found += [(i, root, 0) for i, root in linked_rows(pairs, left, right).tolist() if i != root]
        return pd.DataFrame(found, columns=["id", "root", "links"])

    by = [*key, "q", "r"]
    return queries.groupBy(*by).cogroup(rows.groupBy(*by)).applyInPandas(compared, "id long, root long, links long")


def _fitted(kinds: DataFrame, count: int) -> Quantizer:
    """A quantizer for ``count`` vectors of one length, learned from a sample drawn by id."""
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE_ROWS / count)
    sample = kinds.filter(drawn).select("id", "vector").toPandas().sort_values("id")
    sample = sample if len(sample) else kinds.select("id", "vector").limit(1).toPandas()
    return Quantizer.fit(_units(sample["vector"]), min(MOST_LISTS, 1 + count // LIST_ROWS))


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.98,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    Returns a row per row of ``vectors``: ``id_col`` (a whole number),
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id reachable by links) and ``kept`` (the row has that id). Equal vectors
    are searched once and counted as often as they come. Vectors that are null or
    all zero, that hold a null or non-finite number, or have no label, have no links.

    Vectors of each length are searched on their own. Their lists and codes are fitted
    on about 20,000 vectors; all are indexed, and all are queries. There is about one
    list per 1000 vectors, up to 4096.
    """
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0))
    rows = staged(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"))
        .withColumn("usable", _comparable(F.col("vector"), F.col("label"))),
        "vectors",
    )
    usable = rows.filter("usable")
    kinds = staged(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-kinds")
    width = F.size("vector")
    found_links = kinds.select("id", F.col("id").alias("root"), F.lit(0).cast("long").alias("links")).limit(0)
    for length, count in sorted(kinds.groupBy(width).count().collect()):
        own = kinds.filter(width == length)
        found_links = found_links.union(_links(own.select("id", "label", "vector", "copies"), _fitted(own, count), threshold))

    links = staged(found_links, "vector-links")
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("id", "root"))
    found = (
        kinds.join(totals, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )
    )
    matched = rows.filter("usable").join(found, ["label", "vector"], "left")
    alone = rows.filter("not usable").select("id", F.lit(None).cast("long").alias("n_links"), F.lit(None).cast("long").alias("component_id"))
    every = matched.select("id", "n_links", "component_id").union(alone)
    return every.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
