"""Codes are those of a comparison with every codebook entry."""

import numpy as np
import pytest

from roadtally.llm import vector_codes as vc

RNG = np.random.default_rng(5)


def by_hand(points, books):
    apart = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
    return apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)


@pytest.mark.parametrize("spread", [1, 40, 10**6])
@pytest.mark.parametrize("entries", [1, 3, 64])
def test_nearest_entries_with_ties(spread, entries):
    points = RNG.integers(-spread, spread + 1, (700, 2, 3))
    books = RNG.integers(-spread, spread + 1, (2, entries, 3))
    points[0] *= 100
    codes, error = vc.assign(points, books)
    want, apart = by_hand(points, books)
    assert (codes == want).all() and (error == apart).all()


def test_codebooks_follow_the_vectors(spark):
    width, parts = 10, 4  # filled up to twelve components
    data = RNG.normal(0, 1, (300, width))
    rows = [(i, v.tolist(), "own") for i, v in enumerate(data)]
    # Made-up rows that can't be coded, and repeated ones.
    bad = [None, [None] * width, [float("nan")] * width, [1.0] * 9 + [float("inf")], [0.5], []]
    odd = [(1000 + i, v, "own") for i, v in enumerate(bad)]
    rows += [(7, rows[7][1], "own"), (None, rows[9][1], "own")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code string")
    coded, books = vc.encode_vectors(spark, table.repartition(5), parts=parts, entries=20)
    points = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)
    points = np.pad(points, ((0, 0), (0, 2))).reshape(-1, parts, 3)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))[:20]
    want = points[order].transpose(1, 0, 2).copy()
    for _ in range(vc.ROUNDS):
        codes, _error = by_hand(points, want)
        for part, entry in np.ndindex(want.shape[:2]):
            mine = points[codes[:, part] == entry, part]
            if len(mine):
                want[part, entry] = mine.sum(axis=0) // len(mine)
    assert (books == want).all()
    codes, error = by_hand(points, want)
    found = sorted((r["vec_id"] or -1, bytes(r["code"]), r["error"]) for r in coded.collect())
    assert found == sorted((r[0] or -1, bytes(c.astype(np.uint8)), e)
                           for r, c, e in zip(rows, codes, error.tolist(), strict=True))
    back = vc.decode(codes, books)[:, :width]
    assert np.abs(back - data[[r[0] if r[0] is not None else 9 for r in rows]]).mean() < 0.6


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    coded, books = vc.encode_vectors(spark, table)
    assert coded.count() == 0 and books.size == 0
