"""Operators on texts against brute force, on small made-up documents with odd rows among them."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import decontamination
from ledgerline.llm.decontamination import benchmark_matches, drop_leaks
from ledgerline.llm.language import identify_language, learn_dictionaries
from ledgerline.llm.near_duplicates import in_blocks, keep_one_of_each_group, near_duplicates
from ledgerline.llm.personal import replace_personal_data
from ledgerline.llm.repeated_passages import HEAD, by_bucket, remove_repeated_passages
from ledgerline.llm.toxicity import _words_after, drop_toxic, fit_curve, fit_toxicity, labelled_documents, logistic_fit, score_toxicity

# the extra columns have names that operators use themselves
SCHEMA = "doc_id long, text string, n long, node string, score string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(400)]
    base = [draw.choices(words, k=draw.choice((3, 12, 60, 300))) for _ in range(40)]
    out = [" ".join(x) for x in base]
    for x in base[:25]:  # near copies, some below the threshold
        y = list(x)
        for _ in range(draw.randint(0, max(len(x) // 20, 1))):
            y[draw.randrange(len(y))] = draw.choice(words)
        out.append(" ".join(y).upper().replace("É", "é"))
        out.append(" ".join(draw.choices(words, k=20) + x[:40]))
    return [None, "", " \t\n", "one", "ONE", *out, out[0], out[30], " ".join(draw.choices(words, k=4000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


def components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    links = [(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets[:i]) if x and 100 * len(x & y) >= 75 * len(x | y)]
    least, before = list(range(len(texts))), None
    while least != before:
        before = list(least)
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    return sets, least


def test_near_duplicates(docs, texts):
    sets, least = components(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(x), least[i]) for i, x in enumerate(sets)}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(least))


def test_many_documents_about_as_similar_as_the_threshold(spark):
    # each shares most of one text, so that all meet, and only some pairs are similar enough
    draw = random.Random(1)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(12), draw.choice((2, 3, 3, 3))):
            words[at * 10 + 5] = f"x{draw.randrange(30)}"
        texts.append(" ".join(words))
    _, least = components(texts)
    assert len(set(least)) == 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in sorted(near_duplicates(docs).collect(), key=lambda r: r.doc_id)] == least


def test_large_clusters_are_compared_in_blocks(spark):
    sizes = [10] * 6 + [12] * 5 + [40] * 3
    rows = spark.createDataFrame([(c, 100 * c + i, n, i) for c in (1, 2) for i, n in enumerate(sizes)], "cluster long, node long, n long, part long")
    tiles = {}
    for r in in_blocks(rows, 75, most=30).collect():
        tiles.setdefault(r.tile, set()).add(r.node)
    met = {(a, b) for nodes in tiles.values() for a in nodes for b in nodes}
    assert all((c + a, c + b) in met for c in (100, 200) for a, m in enumerate(sizes) for b, n in enumerate(sizes) if 4 * min(m, n) >= 3 * max(m, n))
    assert not any(a // 100 != b // 100 for a, b in met) and in_blocks(rows, 75).select("tile").distinct().count() == 2


def test_repeated_passages(docs, texts):
    data = [(t or "").encode() for t in texts]
    first = {}
    for i, t in enumerate(data):
        for j in range(len(t) - 49):
            first.setdefault(t[j:j + 50], i)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, t in enumerate(data):
        gone = bytearray(len(t))
        for j in range(len(t) - 49):
            if first[t[j:j + 50]] < i:
                gone[j:j + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(t, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].kept_sha256) == (len(t), len(t) - len(kept), hashlib.sha256(kept).hexdigest())
        assert got[i].n_spans == len([x for x in bytes(gone).split(b"\0") if x])


def test_pieces_go_out_in_one_row_a_bucket():
    data = np.frombuffer(b"same-text|other|same-text", np.uint8)
    heads = np.zeros(3, HEAD)
    heads["minimizer"], heads["doc"], heads["bytes"], heads["at"] = (4, 5, 4), (1, 2, 3), (9, 5, 9), (0, 10, 16)
    rows = [r for batch in by_bucket(data, heads, np.array([7, 8, 7], np.uint64), 2) for r in batch.to_pylist()]
    assert [(r["bucket"], r["texts"]) for r in rows] == [(0, b"same-text"), (1, b"other")]
    assert [np.frombuffer(r["heads"], HEAD)[["doc", "at"]].tolist() for r in rows] == [[(1, 0), (3, 0)], [(2, 0)]]


def test_benchmark_items_are_found_with_a_few_edits(spark):
    item = "Which of these rivers flows through the largest number of countries on its way?"
    rows = [(1, f"see {item} indeed"), (2, "x" + item.upper().replace("RIVERS", "RIVRES")), (3, "Which of these rivers flows north?"), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in benchmark_matches(docs, items).collect()} == {(1, 7, 0), (2, 7, 2)}
    assert sorted(r.doc_id for r in drop_leaks(docs, items).collect()) == [3, 4, 5]
    assert benchmark_matches(docs, items.limit(0)).count() == 0


def test_short_items_match_as_whole_words_and_long_ones_within_their_edits(spark):
    draw = random.Random(5)
    long = "".join(draw.choices("abcdfgh ijkl", k=6000))
    strayed = "".join(c + ("#" if i % 40 == 39 else "") for i, c in enumerate(long))     # 149 insertions inside, of 300 allowed
    broken = "".join("#" if i % 12 == 11 else c for i, c in enumerate(long))             # 500 changes
    texts = ["What is Pi?", "so: WHAT IS PI? 3.14", "what is pi?no", "xwhat is pi?", "e", "(é) e", "é", "we", f"{long[:90]} {strayed} end", broken, None, ""]
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    items = spark.createDataFrame([(1, "what is pi?"), (2, "What is pi?"), (3, "E"), (4, long), (5, ""), (6, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_matches(docs, items).collect()}
    assert set(got) == {(i, k) for i in (0, 1, 2) for k in (1, 2)} | {(4, 3), (5, 3), (8, 4)}
    assert got[8, 4].edits == 149 and got[1, 1].end_byte == 15


def test_counting_shared_grams_in_parts_changes_nothing(monkeypatch):
    draw = random.Random(7)
    opening = "the same opening stands before each of these many items and "
    items = [(opening + "".join(draw.choices("abcdefg ", k=60))).encode() for _ in range(50)]
    texts = [items[3] + b" " + opening.encode() * 5, items[7][:-3] + b"xyz", opening.encode()]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    index = decontamination.ItemIndex(pa.array(range(50)), items)
    whole = sorted(index.matches(data, offsets))
    monkeypatch.setattr(decontamination, "COUNTED_AT_ONCE", 100)
    assert sorted(index.matches(data, offsets)) == whole and {(d, i) for d, i, *_ in whole} == {(0, 3), (1, 7)}


def test_personal_data_is_replaced_alike_everywhere(spark):
    # the people and numbers are made up for this test
    rows = [(1, "Write to jo.doe@mail.example or Mrs Jane Doe."), (2, "jo.doe@mail.example, 10.1.2.3"), (3, None), (4, "nothing here"), (4, "nothing here")]
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    got = sorted(replace_personal_data(docs).collect(), key=lambda r: r.doc_id)
    assert [r.n_replaced for r in got] == [2, 2, 0, 0, 0] and got[2].text is None and got[3].text == "nothing here"
    mail = re.search(r"\S+@\S+", got[0].text)[0]
    assert mail in got[1].text and "jo.doe" not in got[0].text + got[1].text and "10.1.2.3" not in got[1].text
    assert re.search(r"Mrs [A-Z][a-z]+ [A-Z][a-z]+\.$", got[0].text) and "Jane Doe" not in got[0].text


def test_phone_numbers_of_many_formats_and_untitled_names_are_replaced(spark):
    # the people and numbers are made up for this test
    phones = ["415-555-0123", "+14155550123", "(415) 555-0123", "1-415-555-0123", "+33 1 23 45 67 89", "+33123456789", "0033 1 23 45 67 89", "01 23 45 67 89",
              "+44 (0)20 7946 0958", "+442079460958", "020 7946 0958", "0171/1234567", "+49 30 1234567", "138 1234 5678", "(030) 1234567"]
    plain = "on 01.02.2024 10:30, 2024-01-15, 12 345 678 of 1990-2000, 978-3-16-148410-0"
    names = "Jane Doe came. Mrs Jane Doe left; Doe's friend calls her Jane, not Janet Doering."
    rows = [*enumerate(phones), (100, plain), (101, names), (102, "Jane Doe"), (103, "415-555-0123,415-555-0124/+1 415 555 0125 12 times")]
    got = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame([(i, t, 1, "x", "y") for i, t in rows], SCHEMA)).collect()}
    digits = {p: re.sub("[^0-9]", "", got[i].text) for i, p in enumerate(phones)}
    for i, p in enumerate(phones):
        assert got[i].n_replaced == 1 and got[i].text != p and re.sub("[0-9]", "0", got[i].text) == re.sub("[0-9]", "0", p), p
    assert len({digits[p][-10:] for p in phones[:4]}) == 1 and digits["+14155550123"][0] == "1"
    assert digits["+33 1 23 45 67 89"] == digits["+33123456789"] == digits["0033 1 23 45 67 89"][2:] and digits["+33123456789"][:2] == "33"
    assert digits["+44 (0)20 7946 0958"] == "440" + digits["+442079460958"][2:]
    assert got[100].text == plain and got[102].text == "Jane Doe" and got[103].n_replaced == 3 and got[103].text.endswith(" 12 times")
    first, last = re.search(r"Mrs (\w+) (\w+) left", got[101].text).groups()
    assert got[101].text == f"{first} {last} came. Mrs {first} {last} left; {last}'s friend calls her {first}, not Janet Doering." and last != "Doe"


def test_languages_and_toxicity_are_told_apart_on_unseen_texts(spark):
    # invented words stand for languages and for insults
    draw = random.Random(5)
    sounds = {"aa": ["ka", "ro", "mi", "tu", "ne"], "bb": ["sch", "ung", "ein", "ver", "ß"]}
    rows = []
    for i in range(600):
        lang, toxic = "ab"[i % 2] * 2, int(i % 3 == 0)
        words = ["".join(draw.choices(sounds[lang], k=draw.randint(1, 3))) for _ in range(60)]
        for _ in range(4 * toxic):
            words[draw.randrange(60)] = "zworg" + draw.choice(["", "o", "ist", "en"])
        rows.append((i, " ".join(words), lang, toxic))
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "12 !", None, None)], "doc_id long, text string, lang string, toxic int").cache()
    known = docs.where("doc_id < 400")
    langs = {r.doc_id: r.lang_pred for r in identify_language(docs, learn_dictionaries(known)).collect()}
    assert langs[900] == langs[901] == "und" and all(langs[i] == lang for i, _, lang, _ in rows[400:])
    found = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, known.select("doc_id", "toxic"))).collect()}
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == 602
    assert sum(found[i].predicted == toxic for i, _, _, toxic in rows[400:]) >= 196


def test_toxicity_learns_from_every_label(spark):
    docs = spark.range(12_000).selectExpr("id as doc_id", "concat('word ', id) as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 50 = 0) as toxic")
    known = labelled_documents(docs, labels)
    assert {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()} == {0: 11_760, 1: 240}


def test_copied_passages_send_each_pair_of_words_once():
    batch = pa.RecordBatch.from_pydict({"toxic": [0, 1, 0, 0], "text": ["red green " * 500, "Green red", "Red GREEN, red", None]})
    found = [(x["after"] & 1, x["word"]) for out in _words_after(iter([batch])) for x in out.to_pylist()]
    # by class: a word at the beginning, and after each different word
    assert sorted(found) == [(0, b" green "), (0, b" red "), (0, b" red "), (1, b" green "), (1, b" red ")]


def test_documents_below_the_toxic_threshold_keep_all_columns(spark):
    # invented words stand for insults
    names = ["".join("abcdefghij"[int(x)] for x in str(i)) for i in range(300)]
    rows = [(i, f"{name} {'green' if i % 3 else 'zworgo'}", [i], None) for i, name in enumerate(names)]
    docs = spark.createDataFrame([*rows, (300, None, None, "x")], "doc_id long, text string, tags array<long>, score string").cache()
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0 and text is not null) as toxic"))
    kept = {r.doc_id for r in score_toxicity(docs, model).where("predicted = 0").collect()}
    assert 0 < len(kept) < 301
    found = drop_toxic(docs, model)
    assert "MapInArrow" not in found._jdf.queryExecution().toString()  # whole documents don't pass through Python
    assert found.columns == docs.columns and sorted(found.collect()) == sorted(docs.where(docs.doc_id.isin(kept)).collect())


def test_curve_over_rows_equals_curve_in_memory(spark):
    rows = [(i % 7 / 3, i % 5 / 2, int(i % 7 + i % 3 > 4)) for i in range(200)]
    found = fit_curve(spark.createDataFrame(rows, "a double, b double, y int"), ["a", "b"], "y")
    data = np.array(rows)
    assert np.allclose(found, logistic_fit(data[:, :2], data[:, 2], np.ones(200)), atol=1e-6)
