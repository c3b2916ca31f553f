"""Vector search against brute force, and URL rules."""

import random

from pyspark.sql import functions as F

from ledgerline.llm.urls import judge_urls
from ledgerline.llm.vectors import top_scores


def test_best_partners_of_each_query(spark):
    draw = random.Random(1)
    rows = [(i, [draw.choice((-1.0, -0.5, 0.0, 0.25, 1.0)) for _ in range(6)]) for i in range(300)]
    odd = [(400, None), (420, [1.0, None]), (440, [float("nan")] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in top_scores(frame, F.col("vec_id") % 20 == 0, k=7).collect())
    whole = [(i, [int(64 * x) for x in v]) for i, v in rows]
    want = []
    for q, v in whole[::20]:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert got == sorted(want)
    assert top_scores(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_the_longest_rule_decides(spark):
    urls = ["http://A.example.ORG/es/x?y", "https://example.org/en/12", "https://example.org/en/2", "x://notexample.org", "http://shop.com/de/", "http://shop.com/fr/a#b",
            "http://other.net/x?a=1", "no scheme", None, "", "http://com?/de/"]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()}
    assert [got[i].rule for i in range(11)] == ["example.org/es/", "example.org/en/1", "org/", None, "com/de/", "com/fr/", None, None, None, None, None]
    assert [got[i].verdict for i in (0, 1, 2, 4, 5)] == ["block", "block", "allow", "block", "allow"]
    assert (got[0].host, got[0].path) == ("a.example.org", "/es/x") and (got[8].host, got[8].path) == ("", "")
    assert all(r.verdict in ("allow", "block") for r in got.values())
