"""Near-duplicate texts and vectors against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import xxhash

from fraudlake.llm.components import connected_components
from fraudlake.llm.product_quantization import near_duplicate_vectors
from fraudlake.llm.simhash import close_pairs, near_duplicates


def groups(items, linked):
    """Smallest item reachable from each, by comparing all pairs."""
    root = {x: x for x in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (2, 1)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("segments", [2, 3])
def test_close_pairs_are_all_pairs_within_the_distance(spark, segments):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(12)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), 4, segments).collect()
    distance = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    expected = {frozenset((a, b)) for a in signed for b in signed if a != b and distance(a, b) <= 4}
    assert {frozenset((r.a, r.b)) for r in found} == expected and expected


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(5, base), (3, base + " more"), (9, base.upper()), (4, None), (8, " \n"), (1, "a b"), (1, "a b"), (7, "x")]
    docs = spark.createDataFrame([(i, t, "taken", 0) for i, t in rows], "doc_id long, text string, fp string, id int")
    found = sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(1, 1), (1, 1), (3, 3), (4, 4), (5, 3), (7, 7), (8, 4), (9, 3)]
    one = near_duplicates(docs.filter("doc_id = 7")).first()
    assert one.fingerprint == f"{xxhash.xxh64_intdigest(b'x', 42):016x}"
    assert near_duplicates(docs.limit(0)).count() == 0


def test_vectors_against_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    vectors = [(centres[i % 20] + rng.normal(size=16) * 0.09).tolist() for i in range(200)]
    vectors += [vectors[0], [3 * x for x in vectors[1]], None, [0.0] * 16, [math.nan] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v, None if i == 5 else i % 2) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:202] if label is not None}
    linked = lambda a, b: a != b and a % 2 == b % 2 and good[a] @ good[b] >= 0.98
    root = groups(list(good), linked)
    links = {a: sum(linked(a, b) for b in good) for a in good}
    assert sum(found[i].n_links for i in good) >= 0.9 * sum(links.values()) > 0
    assert all(found[i].n_links <= links[i] for i in good)
    assert sum(found[i].component_id == root[i] for i in good) >= 0.9 * len(good)
    assert len(found) == len(rows)
    assert all(r.n_links == 0 and r.component_id == i and r.kept for i, r in found.items() if i not in good)


def test_vectors_of_every_length_are_searched(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [2.0, 4.01]), (4, [1.0, 2.0, 0.0]), (5, [1.0, 2.0, 0.0]), (6, [9.0])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(vectors).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 4), 5: (1, 4), 6: (0, 6)}
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0
