import math
import random

from clubhouse.llm import negatives


def _expected(rows, is_anchor):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    for anchor in filter(is_anchor, whole):
        ranked = sorted((-score(anchor, i), i) for i in whole if i != anchor)
        same = [(i, -s) for s, i in ranked if whole[i][0] == whole[anchor][0]][:5]
        for positive, high in same:
            fits = [(i, -s) for s, i in ranked if whole[i][0] != whole[anchor][0] and 50 * high <= -100 * s <= 95 * high]
            yield from ((anchor, positive, rank, i, high, s) for rank, (i, s) in enumerate(fits[:3], 1))


def test_hard_negatives_equal_a_full_scan(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    near = lambda c: [x + rng.gauss(0, 0.3) for x in centres[c]]
    rows = [(i, near(i % 6), rng.randrange(3)) for i in range(900)]
    rows += [(i, rows[7][1], i % 2) for i in range(900, 1500)] + [(1500, [0.0] * 8, 1), (1510, [1.0, -2.0], 2), (1520, near(1), 77)]
    odd = [(None, near(0), 1), (1530, None, 1), (1540, near(0), None), (1550, [1.0, None], 1), (1560, [math.nan] * 8, 1), (1570, [math.inf] * 8, 1)]
    columns = "vec_id long, embedding array<double>, label int, norm int, block string"
    table = spark.createDataFrame([(*row, 1, "x") for row in [*rows, *odd, rows[10]]], columns)
    expected = sorted(_expected(rows, lambda i: i % 10 == 0))
    assert len(expected) > 500
    for sizes in ({}, {"block_rows": 200, "references": 5}):
        found = negatives.hard_negatives(table, "vec_id % 10 = 0", **sizes).collect()
        assert sorted(map(tuple, found)) == expected
    assert negatives.hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0
    assert negatives.hard_negatives(table.where("vec_id = 10"), "vec_id % 10 = 0").count() == 0


def test_bounds_leave_out_far_windows_only():
    import numpy as np

    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 12)) * 200
    vectors = np.floor(np.repeat(centres, 600, axis=0) + draw.normal(size=(2400, 12)) * 10).astype(np.int64)
    norm = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip((vectors / norm[:, None]) @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T, -1, 1))
    rows = negatives.Rows(np.arange(2400), np.zeros(2400, np.int64), vectors, norm, angles)
    block, anchors = negatives.Block(rows), rows.pick(np.arange(0, 2400, 100))
    lower, upper = block.bounds(anchors)
    skipped = 0
    for window, cut in enumerate(block.cuts):
        scores = negatives.exact_scores(anchors.vectors, block.rows.vectors[cut : cut + 256])
        assert (scores >= lower[:, [window]]).all() and (scores <= upper[:, [window]]).all()
        skipped += (upper[:, window] < 0.5 * anchors.norm**2).sum()
    assert skipped > upper.size / 2
