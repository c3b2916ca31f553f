"""WARC archives: write captures, read records back, and assemble each capture's records into one nested row.

A capture has a request, a response (or a revisit, where an equal payload is
already stored) and a metadata record. They are separate records, tied by
WARC-Concurrent-To, and may lie in any file and in any order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import read_columns
from ledgerline.session import shared_path
from ledgerline.sources.tables import read_table

LINE = "\r\n"
RECORD_END = LINE * 2
RECORDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.list_(pa.string())),
    ("refers_to", pa.string()), ("page_id", pa.string()), ("refers_to_page_id", pa.string()), ("target_uri", pa.string()), ("declared_digest", pa.string()), ("declared_bytes", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])
RECORDS_DDL = ("record_id string, record_type string, concurrent_to array<string>, refers_to string, page_id string, refers_to_page_id string, "
               "target_uri string, declared_digest string, declared_bytes long, payload_bytes long, payload_digest string, payload binary")


def _record(kind: str, record_id: Column, block: Column, date: str, **headers: Column) -> Column:
    """One record without its end mark; headers whose value is null are left out."""
    named = [F.concat(F.lit(f"WARC-{name.replace('_', '-')}: "), value) for name, value in headers.items()]
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id),
                                F.lit(f"WARC-Date: {date}"), *named, F.concat(F.lit("Content-Length: "), F.octet_length(block))),
                    F.lit(LINE * 2), block)


def write_captures(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   smallest_revisit: int = 1000, date: str = "2026-01-01T00:00:00Z", captures_per_file: int = 2000) -> None:
    """Write each page's request, response or revisit, and metadata record as gzipped WARC files under path.

    Every row is a capture with record ids of its own; the page's id, which may
    be null or repeated, is in the header WARC-Page-ID. Of equal payloads with
    at least smallest_revisit bytes only that of the largest id is stored; the
    other captures revisit it. Null html is an empty payload, a null url leaves
    out the target. An empty table writes an archive without records.
    """
    spark, rows_path = pages.sparkSession, shared_path(pages.sparkSession, "captures")
    rows = read_columns(pages, page_id=id_col, url=url_col, html=html_col).select(
        "page_id", F.regexp_replace("url", "[\r\n]", "%0A").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    # stored, as the ids are random and the records name each other
    (rows.withColumn("capture", F.expr("uuid()")).withColumn("digest", F.sha1("html")).withColumn("bytes", F.octet_length("html"))
     .write.option("compression", "zstd").parquet(rows_path))
    rows = spark.read.parquet(rows_path)
    stored = (rows.where(F.col("bytes") >= smallest_revisit).groupBy("digest")
              .agg(F.max(F.struct("page_id", "capture")).alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(stored, "digest", "left").withColumn("revisit", F.coalesce(F.col("original.capture") != F.col("capture"), F.lit(False)))

    def name(role: str, of: str = "capture") -> Column:
        return F.concat(F.lit("<urn:capture:"), F.col(of), F.lit(f":{role}>"))

    def page(of: str) -> Column:
        return F.regexp_replace(F.col(of).cast("string"), "[\r\n]", "%0A")

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("bytes"), F.lit(LINE * 2))
    common = {"Target_URI": F.col("url"), "Page_ID": page("page_id")}
    answer = F.when(F.col("revisit"), _record(
        "revisit", name("response"), http, date, Refers_To=name("response", "original.capture"), Refers_To_Page_ID=page("original.page_id"), Payload_Digest=F.concat(F.lit("sha1:"), "digest"),
        Profile=F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), **common)).otherwise(_record(
            "response", name("response"), F.concat(http, "html"), date, Payload_Digest=F.concat(F.lit("sha1:"), "digest"), **common))
    request = _record("request", name("request"), F.lit(f"GET / HTTP/1.1{LINE * 2}"), date, Concurrent_To=name("response"), **common)
    metadata = _record("metadata", name("metadata"), F.concat(F.lit("payload-bytes: "), F.col("bytes"), F.lit(LINE)), date,
                       Concurrent_To=name("request"), **common)
    (rows.select(F.concat_ws(RECORD_END, request, answer, metadata).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", captures_per_file).text(path))


def parse_records(archive, payloads: bool = False) -> Iterator[dict]:
    """Records of one WARC file, plain or gzipped, read one at a time; ValueError where it is broken off or isn't WARC."""
    stream = io.BytesIO(archive)
    if stream.getbuffer()[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))

    while mark := stream.readline():
        if not mark.strip():
            continue
        if not mark.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {mark[:40]!r}")
        pairs = []
        while line := stream.readline().strip(b"\r\n"):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            pairs.append((key.strip().lower(), value.strip()))
        head = dict(pairs)
        length = int(head["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"{head.get('warc-record-id')} breaks off after {len(block)} of {length} bytes")
        declared = None
        if head["warc-type"] in ("response", "revisit") and block.startswith(b"HTTP/"):
            http, _, block = block.partition(b"\r\n\r\n")
            sizes = [x.partition(b":")[2] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            declared = int(sizes[0]) if sizes and sizes[0].strip().isdigit() else None
        yield {"record_id": head.get("warc-record-id"), "record_type": head["warc-type"],
               "concurrent_to": [v for k, v in pairs if k == "warc-concurrent-to"], "refers_to": head.get("warc-refers-to"),
               "page_id": head.get("warc-page-id"), "refers_to_page_id": head.get("warc-refers-to-page-id"),
               "target_uri": head.get("warc-target-uri"), "declared_digest": head.get("warc-payload-digest"), "declared_bytes": declared,
               "payload_bytes": len(block), "payload_digest": hashlib.sha1(block).hexdigest(), "payload": block if payloads else None}


def read_records(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """All records of the WARC files under path, one row each; with payloads only if asked for."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for record in parse_records(archive.as_buffer(), payloads):
                    rows.append(record)
                    held += record["payload_bytes"] if payloads else 1000
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS_DDL)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id (its response's record id), request, response and metadata (structs or null).

    A request belongs to the response that it names as concurrent, or that
    names it; a metadata record to the response that it names, or to that of
    the request it names. Records that lead to no response are captures of
    their own with a null response. Of several requests or metadata records
    the one with the smallest record id is kept; n_records counts them all.
    """
    # stored, as every join below reads them, and would otherwise parse all archives again
    spark, path = records.sparkSession, shared_path(records.sparkSession, "records")
    records.write.option("compression", "zstd").parquet(path)
    records = spark.read.schema(records.schema).parquet(path)
    answers = F.col("record_type").isin("response", "revisit", "resource")
    named = F.explode(F.array_distinct(F.concat(F.array("record_id"), F.coalesce("concurrent_to", F.array().cast("array<string>")))))
    known = records.where(answers).select(F.col("record_id").alias("capture_id"), named.alias("name"))

    def resolved(kind: Column, names: DataFrame) -> DataFrame:
        keys = records.where(kind).select("record_id", named.alias("name"))
        return keys.join(names, "name").groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))

    requests = resolved(F.col("record_type") == "request", known)
    others = resolved(~answers & (F.col("record_type") != "request"),
                      known.unionByName(requests.withColumnRenamed("record_id", "name")))
    tied = records.join(requests.unionByName(others), "record_id", "left").withColumn("capture_id", F.coalesce("capture_id", "record_id"))
    whole = F.struct("record_id", *(c for c in records.columns if c != "record_id"))
    return tied.groupBy("capture_id").agg(
        F.min(F.when(F.col("record_type") == "request", whole)).alias("request"), F.min(F.when(answers, whole)).alias("response"),
        F.min(F.when(F.col("record_type") == "metadata", whole)).alias("metadata"), F.count("*").alias("n_records"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages under root to an archive, read it back, and tell what it holds of each page."""
    path = shared_path(spark, "warc")
    write_captures(read_table(spark, root, "pages"), path)
    revisit = F.col("response.record_type") == "revisit"
    return assemble_captures(read_records(spark, path)).select(
        F.col("response.page_id").cast("long").alias("page_id"),
        F.when(revisit, F.col("response.declared_bytes")).otherwise(F.col("response.payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("response.declared_digest", ":", -1)).otherwise(F.col("response.payload_digest")).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.col("response.refers_to_page_id").cast("long").alias("refers_to"),
        F.col("response.target_uri").alias("url"), "n_records")
