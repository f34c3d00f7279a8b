"""Compressed vectors against plain k-means on rows that the test makes up."""

import hashlib

import numpy as np

from tripsentinel.llm import vector_codes


def plain_codes(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    parts = np.array([v for _, v in sorted(rows)]).reshape(len(rows), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()

    def assign():
        apart = ((parts.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2).sum(axis=0)

    for _ in range(4):
        codes, _ = assign()
        for part in range(4):
            for entry in set(codes[part]):
                own = parts[codes[part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    codes, error = assign()
    return ["".join(f"{c:02x}" for c in row) for row in codes.T], error, books


def test_codes_equal_plain_k_means(spark):
    draw = np.random.default_rng(4)
    vectors = [v.tolist() for v in draw.normal(scale=0.1, size=(1500, 8))] + [[0.125] * 8] * 700 + [[-0.5] * 4 + [0.5] * 4] * 3
    labels = [int(i) for i in draw.integers(0, 3, len(vectors))]
    rows = [(i, v, label if label else None, "clash") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(-5 - i, v, 1, "clash") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    got = sorted(vector_codes.compressed(table.repartition(5)).collect())
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(np.int64)
    codes, errors, books = plain_codes(list(enumerate(whole.tolist())))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = {label: int(sum(e for e, own in zip(errors, labels) if own == label)) for label in set(labels)}
    assert got == [(i, c, int(e), by_label[label], digest) for i, (c, e, label) in enumerate(zip(codes, errors, labels))]


def test_few_short_repeated_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    rows = [(1, [1.0, 2.0, 3.0], 0), (1, [1.0, 2.0, 3.0], 0), (2, [], None), (3, [0.5], None)]
    got = sorted(vector_codes.compressed(spark.createDataFrame(rows, schema)).collect())
    assert [row["vec_id"] for row in got] == [1, 1, 2, 3] and all(row["error"] == 0 for row in got)
    assert vector_codes.compressed(spark.createDataFrame([(1, None, 0)], schema)).count() == 0


def test_balls_skip_no_nearer_entry():
    draw = np.random.default_rng(9)
    entries, points = draw.integers(-9, 9, (256, 3)), draw.integers(-12, 12, (4000, 3))
    apart = ((points[:, None] - entries) ** 2).sum(axis=2)
    found, best = vector_codes.Balls(entries).nearest(points, draw.integers(0, 256, len(points)))
    assert (found == apart.argmin(axis=1)).all() and (best == apart.min(axis=1)).all()
