"""Line chains against an enumeration of all labellings, and quality of unseen made-up documents."""

import itertools
import random

import numpy as np

from ledgerline.llm.quality import QualityModel, fit_quality, line_features, score_quality


def test_marginals_equal_those_of_all_labellings():
    draw = np.random.default_rng(5)
    features, docs_at = draw.normal(size=(12, 3)), np.array([0, 1, 1, 8, 12])
    model = QualityModel(np.array([1.0, -0.5, 2.0]), draw.normal(size=(2, 2)), np.zeros(2), 0.0)
    one, pairs = model.marginals(features, docs_at)
    speaks = features @ model.weights
    for start, end in zip(docs_at[:-1], docs_at[1:]):
        want, want_pairs, total = np.zeros((end - start, 2)), np.zeros((end - start, 2, 2)), 0.0
        for labels in itertools.product((0, 1), repeat=end - start):
            weight = np.exp(sum(y * s for y, s in zip(labels, speaks[start:end])) + sum(model.links[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            for i, y in enumerate(labels):
                want[i, y] += weight
                if i:
                    want_pairs[i, labels[i - 1], y] += weight
        assert np.allclose(one[start:end] * total, want) and np.allclose(pairs[start:end] * total, want_pairs)


def test_features_stay_within_their_document():
    texts = [b"One line.\n\n  \nSecond $$$ LINE here\n", b"", b"last last last"]
    offsets = np.cumsum([0] + [len(t) for t in texts])
    features, lengths, at = line_features(np.frombuffer(b"".join(texts), np.uint8), offsets)
    own = (features.shape[1] - 1) // 3
    assert at.tolist() == [0, 2, 2, 3] and lengths.tolist() == [9, 20, 14]
    assert (features[1, 1 + own:1 + 2 * own] == features[0, 1:1 + own]).all() and (features[0, 1 + 2 * own:] == features[1, 1:1 + own]).all()
    assert not features[2, 1 + own:].any() and not features[1, 1 + 2 * own:].any() and not features[0, 1 + own:1 + 2 * own].any()


def test_quality_of_unseen_documents(spark):
    draw = random.Random(6)

    def line(bad):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(4, 12))]
        return " ".join(w + draw.choice(("$$", "##")) if draw.random() < 0.5 else w.upper() for w in words) if bad else " ".join(words) + "."

    rows = []
    for i in range(500):
        bad = i % 3 == 0
        rows.append((i, "\n".join(line(bad and draw.random() < 0.8) for _ in range(draw.randint(3, 12))), int(not bad), "x", 0.5))
    odd = [(900, None, None, "x", 0.5), (901, " \n\t", None, "x", 0.5), (902, (line(False) + "\n") * 30_000, None, "x", 0.5), (902, "$$ ## $$", None, "x", 0.5), (None, "a b c.", 1, "x", 0.5)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, quality int, n string, score double").repartition(3).cache()
    labels = docs.where("doc_id < 350").select("doc_id", "quality")
    got = {}
    for r in score_quality(docs, fit_quality(docs, labels)).collect():
        got.setdefault(r.doc_id, []).append(r)
    assert sum(got[i][0].predicted == q for i, _, q, *_ in rows[350:]) >= 145
    assert got[900][0].score == got[901][0].score == 0 and sorted(r.predicted for r in got[902]) == [0, 1] and None in got
    assert all(0 <= r.score <= 1 for rs in got.values() for r in rs)
    one_class = score_quality(docs, fit_quality(docs, labels.where("quality = 1"))).where("doc_id = 3").first()
    assert one_class.predicted == 1
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels.limit(0))).count() == 0
