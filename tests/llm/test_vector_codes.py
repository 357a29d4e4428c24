"""Codes and codebooks equal plain rounds over all parts and entries."""

import hashlib
import math
import random

import numpy as np

from pmqc.llm import vector_codes
from tests.llm.tables import write_tables


def plain(rows, parts=16, entries=64, rounds=2):
    """{row number: (code, error)} and the codebooks, comparing every part with every entry."""
    rows = sorted(rows)
    width = len(rows[0][1]) // parts
    cut = [[[math.floor(256 * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for _, v in rows]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(c[p], e, strict=True)), k) for k, e in enumerate(books[p])) for p in range(parts)] for c in cut]

    for _ in range(rounds):
        best = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                mine = [c[p] for c, b in zip(cut, best, strict=True) if b[p][1] == k]
                if mine:
                    books[p][k] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    codes = [("".join(f"{k:02x}" for _, k in b), sum(d for d, _ in b)) for b in assign()]
    return {r[0]: c for r, c in zip(rows, codes, strict=True)}, books


def table(spark, rows):
    return write_tables(embeddings=spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, codes string"))


def test_equals_plain_rounds(spark):
    rng = random.Random(1)
    # Few different values, so that equally near entries occur.
    good = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) if i % 2 else np.float32(rng.gauss(0, 1)).item() for _ in range(32)]) for i in range(0, 900, 3)]
    bad = [(1, None), (2, [0.5] * 31 + [None]), (4, [float("nan")] + [0.5] * 31), (5, [float("-inf")] * 32)]
    labels = {i: rng.choice([None, 1, 2]) for i, _ in good + bad}
    got = vector_codes.compressed_embeddings(spark, table(spark, [(i, v, labels[i], "x") for i, v in bad + good[::-1]])).collect()
    want, books = plain(good)
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(good)
    totals = {}
    for i, (_, error) in want.items():
        totals[labels[i]] = totals.get(labels[i], 0) + error
    assert all(r.label_error == totals[labels[r.vec_id]] for r in got)
    flat = ",".join(str(x) for part in books for entry in part for x in entry)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(flat.encode()).hexdigest()}


def test_only_moved_entries_are_compared_with_the_same_result():
    rng = np.random.default_rng(2)
    for _ in range(200):
        rows, entries = rng.integers(-3, 4, (50, 2)), rng.integers(-3, 4, (9, 2))
        after = entries.copy()
        some = rng.random(9) < 0.4
        after[some] = rng.integers(-3, 4, (some.sum(), 2))
        again = vector_codes.nearest_again(rows, after, (after != entries).any(axis=1), *vector_codes.nearest(rows, entries))
        for a, b in zip(again, vector_codes.nearest(rows, after), strict=True):
            assert (a == b).all()


def test_large_components_stay_exact():
    far = 1 << 24
    rows, entries = np.array([[far, -far, 1]]), np.array([[-far, far, 0], [-far, far, 1]])
    assert vector_codes.distances(rows, entries).tolist() == [[8 * far**2 + 1, 8 * far**2]]


def test_few_empty_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    rows, books = vector_codes.compressed(spark.createDataFrame([], schema))
    assert rows.count() == 0 and books.size == 0
    odd = [(None, [1.0]), (3, []), (3, [1e300, -1e300]), (3, [1e300, -1e300])]
    rows, books = vector_codes.compressed(spark.createDataFrame(odd, schema))
    assert books.shape == (16, 4, 1) and sum(sum(r.apart) for r in rows.collect()) == 0 and rows.count() == 4
    empty = table(spark, [(1, None, 1, "x")])
    assert vector_codes.compressed_embeddings(spark, empty).count() == 0


def test_restored_vectors_are_close(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 32))
    vectors = {i: (centres[i % 5] + rng.normal(size=32) * 0.01).tolist() for i in range(500)}
    rows, books = vector_codes.compressed(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"))
    for r in vector_codes.restored(rows, books).collect():
        assert np.abs(np.array(r.embedding) - vectors[r.vec_id]).max() < 0.1
