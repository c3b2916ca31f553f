"""Merges that are replayed, keys that are long or missing, and report lines with missing fields; all rows are made up."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.fingerprint import hash_timestamp
from ledgerline.operators.merge import merge_insert_new, merge_upsert
from ledgerline.plans.shipments import RESEND, SALE, TEMU
from ledgerline.plans.temu import REPRICE_COLUMNS, apply_reprice

REFUND = ("report_hash string, file_name string, row_no int, row_id long, platform string, platform_site string, shop_name_en string, "
          "warehouse_name string, refund_orig_order_no string, refund_orig_ref_no string, rma_product_sku string, "
          "refund_amount decimal(18,6), rma_created_at timestamp_ntz, currency_code string")


def refund(batch, order_no, currency="EUR"):
    return (batch, "f.xlsx", 1, 1, "amazon", "DE", "s", "w", order_no, "", "K1", Decimal("5"), datetime(2026, 3, 29, 2, 30), currency)


def test_a_missing_key_part_is_inserted_once(spark):
    rows = spark.createDataFrame([(None, "a", 1), ("p", "a", 2)], "k string, l string, n int")
    assert merge_insert_new(merge_insert_new(None, rows, ["k", "l"], ["n"]), rows, ["k", "l"], ["n"]).count() == 2


def test_upsert_without_an_order_still_overwrites(spark):
    old, new = (spark.createDataFrame([(1, v)], "k int, v string") for v in "ab")
    assert merge_upsert(old, new, ["k"]).collect()[0].v == "b"


def test_hashed_times_do_not_depend_on_the_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = spark.sql("select timestamp_ntz'2026-03-29 02:30:00.25' t").select(hash_timestamp("t").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.t == "2026-03-29 02:30:00"


def test_repricing_joins_temu_sales_alone(spark):
    kinds = [(TEMU, SALE), (TEMU, SALE), (TEMU, RESEND), (TEMU, None), ("amazon", SALE), (None, None)]
    stored = spark.createDataFrame([(f"h{i}", *kind, Decimal(1)) for i, kind in enumerate(kinds)],
                                   "line_hash string, platform string, order_type string, order_total_pay decimal(18,6)")
    new = stored.where("platform = 'semitemu' and order_type is not null")
    new = new.select("line_hash", (F.col("line_hash") != "h1").alias("changed"), *[F.lit(Decimal(2)).cast("decimal(18,6)").alias(c) for c in REPRICE_COLUMNS])
    out = apply_reprice(stored, new.where("line_hash < 'h2'"))
    assert {r.line_hash: int(r.order_total_pay) for r in out.collect()} == {"h0": 2, "h1": 1, "h2": 1, "h3": 1, "h4": 1, "h5": 1}
    # the other lines are added after the join, not sent through it
    assert out._jdf.queryExecution().optimizedPlan().toString().startswith("Union")
