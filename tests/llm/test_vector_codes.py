"""Vector codes against a plain version with all distances."""

from __future__ import annotations

import numpy as np
import pytest

from carelake.llm.vector_codes import choose_pivots, compress_vectors, nearest_entries, pivot_distances


def plain_nearest(parts, entries):
    squares = ((parts[:, None] - entries) ** 2).sum(-1)
    return squares.argmin(1), squares.min(1)


@pytest.mark.parametrize("spread", [3, 1000, 2**27])
def test_pivots_find_the_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    parts, entries = (rng.integers(-spread, spread + 1, (n, 5)) for n in (3000, 70))
    entries[40:50] = entries[:10]  # ties go to the lower index
    pivots = choose_pivots(entries, 6)
    found = nearest_entries(parts, pivot_distances(parts, pivots), entries, pivots)
    assert all(np.array_equal(a, b) for a, b in zip(found, plain_nearest(parts, entries)))


def test_codes_equal_the_plain_version(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(700, 8)) * np.where(rng.random((700, 1)) < 0.01, 50, 1)).astype(np.float32)
    vectors[100:150] = vectors[3]
    rows = [(int(i), v.tolist(), int(i) % 3 or None) for i, v in zip(rng.permutation(700), vectors)]
    odd = [
        (-1, None, 1), (-2, [None] * 8, 1), (-3, [float("nan")] * 8, 1), (-4, [1.0] * 7 + [float("inf")], 1), (5000, [1.0] * 4, 1),
    ]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>, code int").repartition(5)
    coded, codebooks = compress_vectors(table, "id", "vector", parts=2, entries=16)
    whole = {i: np.floor(np.array(v) * 1024).astype(np.int64).reshape(2, 4) for i, v, _ in rows}
    parts = np.stack([whole[i] for i in sorted(whole)])
    expected = parts[:16].transpose(1, 0, 2).copy()
    for _ in range(4):
        for p in range(2):
            index, _ = plain_nearest(parts[:, p], expected[p])
            for entry in set(index):
                own = parts[index == entry, p]
                expected[p, entry] = [int(s) // len(own) for s in own.sum(0)]
    assert np.array_equal(codebooks, expected)
    found = {r.id: (tuple(r.code), r.error) for r in coded.collect()}
    last = [plain_nearest(parts[:, p], expected[p]) for p in range(2)]
    assert found == {i: ((last[0][0][i], last[1][0][i]), last[0][1][i] + last[1][1][i]) for i in range(700)}
    assert coded.columns == ["id", "code", "error"]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1e30, -1e30]), (1, [0.0, 0.5])], "id long, vector array<double>")
    coded, codebooks = compress_vectors(table, "id", "vector", parts=2)
    assert codebooks.shape == (2, 3, 1) and coded.count() == 3
    coded, codebooks = compress_vectors(table.limit(0), "id", "vector", parts=2)
    assert coded.count() == 0 and codebooks.size == 0
    with pytest.raises(ValueError):
        compress_vectors(table, "id", "vector", parts=4)
