"""Source mixing: targets, the knapsack and the picked documents."""

from itertools import product

import pytest

from ledgerline.llm.mixing import fill_budget, mix_sources


def best_below(lengths, counts, budget):
    sums = {sum(x * t for x, t in zip(lengths, taken)) for taken in product(*(range(n + 1) for n in counts))}
    return max(s for s in sums if s <= budget)


@pytest.mark.parametrize("lengths,counts,budget", [([3, 5], [2, 2], 9), ([4, 6, 10], [1, 3, 1], 17), ([7], [3], 6), ([2, 9], [4, 1], 11)])
def test_budget_is_filled_as_well_as_a_full_search_can(lengths, counts, budget):
    taken = fill_budget(lengths, counts, budget)
    assert all(0 <= t <= n for t, n in zip(taken, counts))
    assert sum(x * t for x, t in zip(lengths, taken)) <= budget
    assert budget - sum(x * t for x, t in zip(lengths, taken)) <= budget - best_below(lengths, counts, budget) + max(lengths)


def test_targets_share_the_total_and_stop_at_three_passes(spark):
    rows = [(i, "w " * 10, "a") for i in range(30)] + [(100 + i, "w w", "b") for i in range(5)] + [(200, "w " * 90, None), (201, None, "b"), (202, "", None)]
    out = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas().set_index("doc_id")
    assert len(out) == len(rows) and out["size"].sum() == 400
    a, b, c = out.loc[0], out.loc[100], out.loc[200]
    assert b.target == 30 and (out.loc[[100, 101, 201], "copies"] == 3).all()
    assert c.target == pytest.approx(270) and a.target == pytest.approx(100)  # 370 * 3 / 4 is too much for c; what is over goes to a
    assert out["target"].groupby(out["source_size"]).first().sum() == pytest.approx(400)
    assert abs(out.loc[range(30), "taken"].sum() - a.target) < 10


def test_reruns_agree_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(i, "x " * (i % 7), "ab"[i % 2], "y") for i in range(200)], "doc_id long, text string, source string, size string")
    first, again = (mix_sources(docs.repartition(n)).orderBy("doc_id").collect() for n in (1, 5))
    assert first == again
    assert mix_sources(docs.limit(0)).count() == 0
