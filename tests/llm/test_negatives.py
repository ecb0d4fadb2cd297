"""Hard negatives against all pairs, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropwatch.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


@pytest.mark.parametrize("shape", [(70, 64, 130), (33, 65, 1), (200, 40, 99), (1, 3, 2)])
def test_products_are_exact(shape):
    draw = np.random.default_rng(0)
    a, b = draw.integers(-2 ** 26, 2 ** 26, shape[:2]), draw.integers(-2 ** 26, 2 ** 26, shape[1:])
    assert (negatives.product(a, b) == a @ b).all()


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "TILE", 16)
    monkeypatch.setattr(negatives, "LISTS", 2)
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in abs(draw.normal(size=12)).round(1)], int(i % 10 < 4), "") for i in range(300)]
    rows += [(300, None, 1, ""), (301, [float("nan")] * 12, 1, ""), (302, [None] * 12, 1, ""), (303, rows[0][1], None, ""),
             (304, rows[0][1], 0, ""), (305, [], 2, ""), (306, [0.5] * 5, 3, "")]
    found = negatives.hard_negatives(spark.createDataFrame(rows + rows[:40], SCHEMA), F.col("vec_id") % 20 == 0, k=3).collect()

    whole = {i: (np.floor(256 * np.pad(v, (0, 12 - len(v)))).astype(int), label)
             for i, v, label, _ in rows if i not in (300, 301, 302, 303)}
    want = set()
    for q, (a, label) in whole.items():
        if q % 20 == 0:
            scores = sorted((-int(v @ a), i) for i, (v, _) in whole.items() if i != q)
            for p, positive in [(-s, i) for s, i in scores if whole[i][1] == label][:3]:
                below = [(-s, i) for s, i in scores if whole[i][1] != label and 80 * p <= -100 * s <= 100 * p][:3]
                want |= {(q, positive, rank, i, p, s) for rank, (s, i) in enumerate(below, 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 50


def test_no_vectors_have_no_negatives(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") > 0).count() == 0
