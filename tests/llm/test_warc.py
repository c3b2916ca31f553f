"""WARC archives: exact round trips and the assembly of records into captures."""

import hashlib

import pytest

from ledgerline.llm import warc


def test_captures_come_back_exactly(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 60
    pages = [(1, "http://a/", long), (2, "http://b/\r\nX: y", long), (3, None, None), (4, "u", "short"), (5, "u", "short"), (6, "u", long + "x")]
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    records = warc.read_records(spark, str(tmp_path / "w"), payloads=True)
    got = {r.capture_id: r for r in warc.assemble_captures(records).collect()}
    assert len(got) == 6 and all(r.n_records == 3 and r.request and r.metadata for r in got.values())
    answers = {int(r.response.page_id): r.response for r in got.values()}
    assert set(answers) == set(range(1, 7))
    assert answers[1].record_type == "revisit" and answers[1].refers_to == answers[2].record_id and answers[1].refers_to_page_id == "2"
    for i, _, html in pages[1:]:
        data = (html or "").encode()
        assert bytes(answers[i].payload) == data and answers[i].payload_digest == hashlib.sha1(data).hexdigest()


def test_pages_without_an_id_or_with_the_same_stay_apart(spark, tmp_path):
    long = "x" * 2000
    pages = [(None, "u", "a"), (None, "u", "a"), (None, None, long), (7, "v", long), (7, "v", long), (7, "w", "b"), (8, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = warc.archive_pages(spark, str(tmp_path)).collect()
    assert all(r.n_records == 3 for r in got)
    content = lambda i, url, html: (str(i), str(url), hashlib.sha1((html or "").encode()).hexdigest())
    assert sorted((str(r.page_id), str(r.url), r.payload_digest) for r in got) == sorted(content(*p) for p in pages)
    assert sorted((r.record_type, r.refers_to) for r in got if r.payload_bytes == 2000) == [("response", None), ("revisit", 7), ("revisit", 7)]


def test_links_in_either_direction_and_lone_records(spark):
    rows = [("r1", "response", ["q1"]), ("q1", "request", []), ("m1", "metadata", ["q1"]), ("q2", "request", ["lost"]), ("r3", "revisit", None)]
    frame = spark.createDataFrame(rows, "record_id string, record_type string, concurrent_to array<string>")
    got = {r.capture_id: r for r in warc.assemble_captures(frame).collect()}
    assert set(got) == {"r1", "q2", "r3"}
    assert got["r1"].metadata.record_id == "m1" and got["r1"].n_records == 3 and got["q2"].response is None
    assert warc.assemble_captures(frame.limit(0)).count() == 0


def test_archives_are_parsed_once(spark, tmp_path):
    warc.write_captures(spark.createDataFrame([(1, "u", "a"), (2, "u", "b")], "page_id long, url string, html string"), str(tmp_path / "w"))
    parsed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    records = warc.read_records(spark, str(tmp_path / "w"))
    got = warc.assemble_captures(records.mapInArrow(counted, records.schema)).collect()
    assert len(got) == 2 and parsed.value == 6


def test_a_broken_archive_is_an_error():
    with pytest.raises(ValueError):
        list(warc.parse_records(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\nshort"))
