"""Hard negatives against a plain search of all rows, on small invented vectors."""

import numpy as np

from supplyscope.llm import hard_negatives
from supplyscope.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def plain(rows, positives=5, negatives=3, low=50, high=95, every=5):
    rows = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label, _ in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in rows:
        if anchor % every:
            continue
        order = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive in [(-s, i) for s, i, other in order if other == label][:positives]:
            fit = [(i, -s) for s, i, other in order if other != label and low * score <= 100 * -s <= high * score]
            found += [(anchor, positive, k, i, score, s) for k, (i, s) in enumerate(fit[:negatives], 1)]
    return sorted(found)


def test_equals_a_search_of_all_rows(spark):
    rng = np.random.default_rng(5)
    middle = rng.normal(size=(4, 6))
    vectors = [(middle[k % 4] + rng.normal(scale=0.8, size=6)).round(2).tolist() for k in range(700)]
    rows = [(k, v, k % 3, "clash") for k, v in enumerate(vectors)]
    # Many copies of one vector tie with each other, and some rows take no part.
    rows += [(1000 + k, vectors[0], k % 2, None) for k in range(300)]
    rows += [(2000, None, 1, None), (2005, vectors[1], None, None), (2010, [1.0, None], 1, None), (2015, [float("nan")] * 6, 1, None), (2020, [float("inf")] * 6, 2, None)]
    rows += [(2025, [], 1, None), (2030, [3.5, -1.0], 1, None)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 5 = 0")
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_pages_outside_the_wanted_scores_are_not_read(monkeypatch):
    read = []
    monkeypatch.setattr(hard_negatives, "PAGE", 2)
    monkeypatch.setattr(hard_negatives, "_inner_products", lambda a, b, exact: read.append(b.tolist()) or (a @ b.T).astype(np.int64))
    vectors = np.array([[9.0], [10.0], [100.0], [101.0], [1000.0], [1001.0]])
    slab = dict(ids=np.arange(6), labels=np.zeros(6, np.int64), vectors=vectors, lows=vectors[::2], highs=vectors[1::2])
    block = dict(anchor_ids=np.array([7]), anchor_labels=np.array([1]), anchors=np.ones((1, 1)), owners=np.array([0]), positive_ids=np.array([8]), positive_scores=np.array([190]))
    search = hard_negatives._BlockSearch({k: v.tobytes() for k, v in block.items()}, 3, (50, 95))
    search.visit({k: v.tobytes() for k, v in slab.items()})
    assert read == [[[100.0], [101.0]]]
    assert search.results().column("vec_id").to_pylist() == [3, 2]


def test_scores_beyond_double_precision_are_exact(spark):
    big = float(2**22)
    rows = [(0, [big, 1.0], 1), (1, [big, 0.0], 1), (2, [big / 2, 0.00390625], 2), (3, [big / 2, 0.0], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = mine_hard_negatives(frame, "vec_id = 0", positives=1).collect()
    assert [(r.negative_id, r.negative_score) for r in found] == [(2, 2**59 + 256), (3, 2**59)]


def test_without_rows_there_are_no_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, "vec_id % 5 = 0").collect() == []
