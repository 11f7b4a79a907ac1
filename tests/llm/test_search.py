"""The vector search against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from wayfarer.llm import search


def _best(rows: list[tuple], asked: set[int], k: int) -> dict[int, list[tuple]]:
    """(vec_id, score) of each query's k best, computed with whole numbers of any size."""
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for q, a in whole:
        if q in asked:
            scores = [(-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q]
            out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("scale", [1, 300, 2_000_000])
def test_matches_of_all_pairs(spark, monkeypatch, scale):
    """Random vectors with ties, copies, short and empty ones, and rows that take no part; large ones pass the range of floats."""
    monkeypatch.setattr(search, "HELD", 60)
    rng = random.Random(scale)
    rows = [(i, [rng.choice([-1.0, 0.0, 0.25, rng.random()]) * scale for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, rows[i % 3][1]) for i in range(150)] + [(600, []), (601, [1.0]), (650, [2.0, -1.0])]
    rows += [(700, None), (701, [1.0, None]), (702, [math.nan]), (750, [math.inf]), (None, [1.0])]
    rng.shuffle(rows)
    vectors = search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 rank", "2 id"))
    got = {}
    for r in sorted(search.top_matches(vectors, vectors.where("id % 50 = 0")).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got == _best(rows, set(range(0, 1000, 50)), 5)


def test_blocks_below_the_kth_score_are_left_out():
    """Made-up clusters along the axes: only the query's own cluster can hold its best matches."""
    vectors = np.repeat(np.eye(8, dtype=np.int64) * 100, 2 * search.BLOCK, axis=0)
    held = search.Candidates(np.arange(len(vectors)), vectors)
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            seen.append(at)
            return super().__getitem__(at)

    held.ids = held.ids.view(Watched)
    _, found, score = held.best(np.array([-1]), np.eye(8, dtype=np.int64)[3:4], 5)
    assert sorted(found.tolist()) == list(range(6 * search.BLOCK, 6 * search.BLOCK + 5)) and set(score) == {100}
    assert {s.start // search.BLOCK for s in seen if isinstance(s, slice)} <= {6, 7}


def test_few_and_no_candidates(spark):
    vectors = spark.createDataFrame([(50, [1]), (50, [1]), (51, [3]), (51, [3])], "id long, terms array<long>")
    assert [tuple(r) for r in search.top_matches(vectors, vectors.where("id = 50")).orderBy("rank").collect()] == [(50, 1, 51, 3), (50, 2, 51, 3)]
    assert search.top_matches(vectors.where("false"), vectors).count() == search.top_matches(vectors, vectors.where("false")).count() == 0
