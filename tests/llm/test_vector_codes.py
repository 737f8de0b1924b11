"""Vector codes against a plain version that compares every part with every entry, and on odd rows."""

from __future__ import annotations

import math
import os
from hashlib import sha256

import numpy as np
import pytest

from tests.conftest import data_root
from voltide.llm.vector_codes import compressed, vector_codes_job

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain(rows, parts=4, entries=256, rounds=4):
    kept = [(i, np.floor(np.array(v, np.float64) * 1024).astype(np.int64), label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    x = np.array([v for _, v, _ in kept]).reshape(len(kept), parts, -1)
    book = x[:entries].copy()

    def nearest():
        return np.stack([((x[:, None, p] - book[None, :, p]) ** 2).sum(-1).argmin(-1) for p in range(parts)], 1)

    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for e in range(len(book)):
                if (codes[:, p] == e).any():
                    book[e, p] = x[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    codes = nearest()
    errors = sum(((x[:, p] - book[codes[:, p], p]) ** 2).sum(-1) for p in range(parts))
    totals: dict = {}
    for (_, _, label), e in zip(kept, errors):
        totals[label] = totals.get(label, 0) + int(e)
    digest = sha256(",".join(map(str, book.transpose(1, 0, 2).ravel())).encode()).hexdigest()
    return [(i, bytes(c.astype(np.uint8).tolist()).hex(), int(e), totals[label], digest) for (i, _, label), c, e in zip(kept, codes, errors)]


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_codes_equal_a_full_comparison(spark, name):
    data = os.path.join(data_root(), name)
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{data}/embeddings.parquet").collect()]
    got = [tuple(r) for r in vector_codes_job(spark, data).collect()]
    assert sorted(got) == plain(rows)


def test_bounds_spare_comparisons(spark):
    # Two tight clouds far apart: after the first rounds nothing has to be compared again.
    rng = np.random.default_rng(5)
    points = [(i, (rng.normal(0, 0.01, 8) + 9 * (i % 2)).tolist(), None, None) for i in range(400)]
    rows, _ = compressed(spark.createDataFrame(points, SCHEMA), entries=2)
    assert rows.agg({"compared": "sum"}).first()[0] == 0 and rows.count() == 400


def test_odd_rows(spark, tmp_path):
    odd = [(5, None, 1, "x"), (6, [1.0, None, 0.0, 0.0], 1, None), (7, [float("nan"), 0.0, 0.0, 0.0], 1, None), (8, [float("inf"), 0.0, 0.0, 0.0], 1, None)]
    good = [(3, [-0.0001, 0.5, 1.0, 2.0], None, "x"), (1, [0.0, 0.0, 0.0, 0.0], None, "x"), (2, [0.0, 0.0, 0.0, 0.0], 4, "x"), (2, [0.0, 0.0, 0.0, 0.0], 4, "x")]
    for rows, n in ((odd + good, 4), (odd, 0)):
        folder = str(tmp_path / str(n))
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
        got = [tuple(r) for r in vector_codes_job(spark, folder).collect()]
        assert len(got) == n and (not n or sorted(got) == sorted(plain([r[:3] for r in rows])))
    with pytest.raises(ValueError, match="equal lengths"):
        compressed(spark.createDataFrame([(1, [1.0] * 8, 1, None), (2, [1.0] * 4, 1, None)], SCHEMA))
