"""Vector codes against the same rule applied point by point."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitchlens.llm.vector_codes import encode_vectors, hilbert_places, nearest_entries, shortlists

SCHEMA = "vec_id long, embedding array<double>, label int, digest string, part int, codes string"


def expected(vectors, parts, entries, rounds, scale):
    """Codebooks and (codes, error) of each vector, in plain integers; `vectors` in the order of their ids."""
    ints = [[int(np.floor(x * scale)) for x in v] for v in vectors]
    size = len(ints[0]) // parts
    cut = [[v[p * size : (p + 1) * size] for v in ints] for p in range(parts)]
    books = [[list(v) for v in own[:entries]] for own in cut]

    def nearest(part, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, e)), n) for n, e in enumerate(books[part]))

    for _ in range(rounds):
        for part, own in enumerate(cut):
            groups = {}
            for point in own:
                groups.setdefault(nearest(part, point)[1], []).append(point)
            for entry, points in groups.items():
                books[part][entry] = [sum(c) // len(points) for c in zip(*points)]
    found = [[nearest(p, cut[p][n]) for p in range(parts)] for n in range(len(ints))]
    return books, [([e for _, e in f], sum(d for d, _ in f)) for f in found]


@pytest.mark.parametrize("spread", [0.01, 1.0, 3e6])
def test_equals_the_plain_rule(spark, spread):
    rng = random.Random(3)
    vectors = [[rng.choice([0.0, rng.gauss(0, spread)]) for _ in range(6)] for _ in range(300)]
    vectors += [vectors[7]] * 40 + [[spread] * 6] * 10
    bad = [None, [], [float("nan")] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("inf")] * 6, [1e300] * 6, [1.0] * 4]
    rows = [(n, v, n % 3, "x", 9, "y") for n, v in enumerate(vectors)]
    rows += [(-1 - n, v, None, None, None, None) for n, v in enumerate(bad)]
    rng.shuffle(rows)
    got = encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), "vec_id", "embedding", 2, 16, 3, 10)
    books, codes = expected(vectors, 2, 16, 3, 10)
    assert got.codebooks.tolist() == books
    found = {r.id: (r.codes, r.error) for r in got.rows.collect()}
    assert found == dict(enumerate(codes))
    assert got.rows.select("row.codes", "row.part").distinct().collect() == [("y", 9)]


def test_repeated_rows_few_rows_and_none(spark):
    rows = [(1, [1.0, 2.0], 5), (1, [1.0, 2.0], 5), (1, [3.0, 4.0], 6), (None, [9.0, 9.0], 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = encode_vectors(vectors, "vec_id", "embedding", 2).rows.collect()
    assert sorted((r.row.label, r.codes, r.error) for r in got) == [(5, [0, 0], 0), (5, [0, 0], 0), (6, [2, 2], 0), (7, [3, 3], 0)]
    for none in (vectors.limit(0), vectors.selectExpr("vec_id", "array(float('nan'), 1f) embedding")):
        assert encode_vectors(none, "vec_id", "embedding", 2).rows.collect() == []
    with pytest.raises(ValueError):
        encode_vectors(vectors, "vec_id", "embedding", 3)


def test_the_curve_visits_neighbours():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    places = hilbert_places(grid, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_short_lists_hold_the_nearest_entry_of_every_point():
    rng = np.random.default_rng(1)
    for _ in range(200):
        book, points = rng.integers(-9, 9, (12, 3)), rng.integers(-9, 9, (5, 3)) // 2
        able = shortlists(points.min(axis=0)[None], points.max(axis=0)[None], book)[0]
        assert able[nearest_entries(points, book)[0]].all()
