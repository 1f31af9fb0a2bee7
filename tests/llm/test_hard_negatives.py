import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows: list, positives: int = 5, negatives: int = 5, low: int = 80) -> list:
    """Every anchor compared with every row."""
    rows = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), label) for i, v, label, *_ in rows]
    result = []
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, v, other in rows if i != anchor)
        for best, positive, _ in [row for row in scored if row[2] == label][:positives]:
            inside = [row for row in scored if row[2] != label and low * -best <= -100 * row[0] <= 100 * -best]
            result += [(anchor, positive, rank + 1, i, -best, -s) for rank, (s, i, _) in enumerate(inside[:negatives])]
    return sorted(result)


def mined(spark, rows: list, **options) -> list:
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(tuple(r) for r in H.mine(vectors, F.col("vec_id") % 10 == 0, **options).collect())


@pytest.mark.parametrize("dimensions", [3, 64, 70])
def test_equals_comparing_all_pairs(spark, dimensions, monkeypatch):
    monkeypatch.setattr(H, "ANCHORS", 7)
    monkeypatch.setattr(H, "PAIRS", 100)
    rng = np.random.default_rng(dimensions)
    centres = rng.standard_normal((4, dimensions))
    vectors = centres[rng.integers(0, 4, 150)] + 0.4 * rng.standard_normal((150, dimensions))
    vectors[50:70] = vectors[50]  # ties
    rows = [(i, v.tolist(), int(rng.integers(0, 3)), "x") for i, v in enumerate(vectors)]
    assert mined(spark, rows) == plain(rows)
    assert mined(spark, rows, positives=2, negatives=1, low_percent=50) == plain(rows, 2, 1, 50)


def test_intervals_hold_and_settle_most_pairs():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((5, 256))
    vectors = np.floor((centres[rng.integers(0, 5, 1200)] + 0.2 * rng.standard_normal((1200, 256))) * 256)
    turn, ids, labels = H.rotation(256), np.arange(1200), np.arange(1200) % 2
    anchors = H.prepared(ids[:40], labels[:40], vectors[:40], turn)
    least, most = H.intervals(anchors, slice(None), H.coded(ids, labels, vectors, turn))
    scores = vectors[:40] @ vectors.T
    assert (least <= scores).all() and (scores <= most).all()
    ends = np.full((1, 40), np.inf)
    blocks = (H.coded(ids[i:i + 50], labels[i:i + 50], vectors[i:i + 50], turn) for i in range(0, 1200, 50))
    _, scored = H.search(anchors, -ends, ends, True, 5, blocks)
    assert scored < 0.2 * 40 * 1200


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1, None), (1, [0.9, 0.1], 1, None), (2, [0.85, 0.2], 2, None), (2, [0.85, 0.2], 2, None),
            (3, None, 1, None), (4, [1.0, None], 1, None), (5, [float("nan"), 1.0], 2, None), (6, [1.0, 0.0], None, None),
            (None, [1.0, 0.0], 2, None), (7, [1.0], 2, None), (8, [], 2, None)]
    score = 256 * 217
    assert mined(spark, rows) == [(0, 1, 1, 2, 256 * 230, score), (0, 1, 2, 2, 256 * 230, score)]
    assert mined(spark, rows[:1]) == [] and mined(spark, []) == []
    far = [(0, [-1.0, 0.0], 1, None), (1, [1.0, 0.0], 1, None), (2, [0.9, 0.0], 2, None)]
    assert mined(spark, far) == []
