"""Hard negatives against a brute-force version, on made-up vectors."""

import math
import random

from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives as module
from ledgerline.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank int"


def brute_force(rows, every):
    whole = {i: ([math.floor(256 * x) for x in v], y) for i, v, y, *_ in rows
             if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (v, label) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, y) for i, (w, y) in whole.items() if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            fit = [(i, -s) for s, i, y in scored if y != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fit, 1)]
    return sorted(out)


def test_negatives_of_made_up_vectors(spark, monkeypatch):
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", 5)
    draw = random.Random(2)
    rows = []
    for i in range(900):
        label = draw.randrange(3)
        rows.append((i, [draw.gauss(label == d, 0.4) for d in range(5)], label))
    rows += [(i, [1.0, 0.5, 0.0, 0.0, 0.0], i % 2) for i in range(1000, 1100)]  # many ties
    rows += [(1200, [0.0] * 5, 1), (1260, None, 1), (1320, [1.0] * 5, None), (1380, [float("inf")] * 5, 1), (1440, [1.0, None, 0.0, 0.0, 0.0], 2), (None, [1.0] * 5, 1),
             (1500, [0.5] * 5, 77)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = hard_negatives(frame.repartition(3), F.col("vec_id") % 60 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 60)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 60 == 0).count() == 0


def test_reading_stops_before_the_end(spark):
    draw = module.np.random.default_rng(3)
    points = module.np.concatenate((draw.normal(size=(20_000, 3)), [[90.0, 90, 90]] * 5)).round()
    lists = module.SortedLists(points, module.np.arange(len(points)), module.np.zeros(len(points)))
    unmet, window = module.np.ones(len(points), bool), module.Ranking(5)
    added = []
    window_add = window.add
    window.add = lambda scores, ids: (added.append(len(ids)), window_add(scores, ids))
    lists.search(module.np.array([1.0, 2, 1]), unmet, [window])
    assert window.ids.tolist() == [*range(20_000, 20_005)] and sum(added) < 200
