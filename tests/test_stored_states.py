"""Jobs whose result depends on the order of imports: the stored profit table, closed months, resend families, net profit and repaired returns.

All orders, shops and amounts are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from ledgerline.plans.corrections import closed_month_corrections
from ledgerline.plans.net_profit import order_net_profit
from ledgerline.plans.profit_store import read_profit, update_profit
from ledgerline.plans.returns import apply_shop_repairs, ingest_returns, repair_stored_returns, unknown_shops
from ledgerline.plans.shipments import RESEND, SALE, conform_shipments, with_line_hash

D = Decimal
COLUMNS = {
    "row_id": "long", "import_batch": "string", "file_name": "string", "row_no": "int", "order_no": "string", "warehouse_sku": "string", "order_type": "string",
    "order_total_base": "decimal(18,6)", "gross_profit_base": "decimal(18,6)", "warehouse_sku_qty": "int", "ship_time": "timestamp_ntz", "warehouse_name": "string",
    **dict.fromkeys(("platform", "platform_site", "shop_name_en", "shop_alias", "ref_no", "platform_sku", "item_id", "shipping_method", "gross_margin_rate"), "string"),
    **dict.fromkeys(("order_total_pay", "order_goods_base", "first_leg_shipping_base", "first_leg_tax_base", "delivery_shipping_base"), "decimal(18,6)"),
}


def export(spark, *rows):
    """Shipment export rows from the given cells; all others are empty."""
    full = [{"row_id": i, "file_name": "f", "row_no": i, "warehouse_sku": "A1", "order_type": SALE} | r for i, r in enumerate(rows, 1)]
    return spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in full], ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))


def test_the_last_eligible_version_makes_the_profit_row(spark, tmp_path):
    def line(batch, order, total, **more):
        return {"import_batch": batch, "order_no": order, "order_total_base": None if total is None else D(total), "gross_profit_base": D(1)} | more

    batches = {"20260101_1": [line("20260101_1", "kept", 10), line("20260101_1", "never", 0), line("20260101_1", "twice", 5), line("20260101_1", "twice", 0)],
               "20260102_1": [line("20260102_1", "kept", 12), line("20260102_1", "resent", None, order_type=RESEND), line("20260102_1", "twice", 7)],
               "20260103_1": [line("20260103_1", "kept", 0), line("20260103_1", None, 9)]}
    store = str(tmp_path / "profit")

    def table():
        return sorted((r.import_batch, int(r.order_total_base)) for r in read_profit(spark, store).collect())

    for rows in batches.values():
        update_profit(store, export(spark, *rows))
    want = [("20260102_1", 0), ("20260102_1", 7), ("20260102_1", 12)]
    assert table() == want
    untouched = {f: f.stat().st_mtime_ns for f in (tmp_path / "profit" / "batch=20260102_1").iterdir()}
    for name in ("20260101_1", "20260103_1", "20260101_1"):  # replays, old and new
        update_profit(store, export(spark, *batches[name]))
    assert table() == want and untouched == {f: f.stat().st_mtime_ns for f in (tmp_path / "profit" / "batch=20260102_1").iterdir()}
    at_once = str(tmp_path / "at-once")
    update_profit(at_once, export(spark, *sum(batches.values(), [])))
    assert sorted(map(tuple, read_profit(spark, at_once).collect())) == sorted(map(tuple, read_profit(spark, store).collect()))


def test_what_changes_after_the_month_is_closed(spark):
    def line(batch, order, shipped, total, qty=1):
        return {"import_batch": batch, "order_no": order, "ship_time": shipped and dt.datetime.fromisoformat(shipped), "order_total_base": total and D(total), "warehouse_sku_qty": qty}

    early, late = "20260203_235959", "20260204_000000"
    rows = [line(early, "same", "2026-01-31 23:00", 5), line(late, "same", "2026-01-30", 5),
            line(late, "late", "2026-01-10", 6),
            line(early, "moved", "2026-01-10", 7), line(late, "moved", "2026-02-01", 8),
            line(early, "changed", "2026-01-10", 1), line(early, "changed", "2026-01-10", 2), line(late, "changed", "2026-01-10", None),
            line(early, "counted", "2026-01-10", 3), line(late, "counted", "2026-01-10", 3, qty=2),
            line(early, "unshipped", None, 4), line(late, "unshipped", "2026-03-01", 4)]
    frame = export(spark, *rows)
    names = {r.line_hash: r.order_no for r in with_line_hash(conform_shipments(frame)).collect()}
    got = {(names[r.line_hash], str(r.stat_month), r.change, r.closed_total and int(r.closed_total), r.current_total and int(r.current_total))
           for r in closed_month_corrections(frame).collect()}
    assert got == {("late", "2026-01-31", "late", None, 6), ("moved", "2026-01-31", "left", 7, None), ("changed", "2026-01-31", "changed", 2, None),
                   ("counted", "2026-01-31", "changed", 3, 3)}
    assert closed_month_corrections(frame, lag_days=4).count() == 0


def test_each_refund_counts_once(spark):
    lines = spark.createDataFrame([("O1", "S", D(10), D(4)), ("O1", "S", D(20), D(5)), ("O2", "S", D(1), D(1)), ("O3", None, D(1), D(1))],
                                  "order_no string, product_sku string, order_total_base decimal(18,6), line_profit decimal(18,6)")
    refunds = spark.createDataFrame([("O1", "S", D(3), "EUR"), ("O1", "S", D(10), " usd"), ("O1", "S", D(9), "GBP"), ("O1", "S", None, "EUR"), ("O1", "T", D(5), "EUR"), ("O3", None, D(5), "EUR")],
                                    "refund_orig_order_no string, rma_product_sku string, refund_amount decimal(18,6), currency_code string")
    got = {(r.order_no, float(r.sales), float(r.costed_profit), float(r.refund), float(r.net_profit)) for r in order_net_profit(lines, refunds).collect()}
    assert got == {("O1", 30, 9, 11.6, -2.6), ("O2", 1, 1, 0, 1), ("O3", 1, 1, 0, 1)}


@pytest.fixture
def returned(spark):
    names = ["row_id", "file_name", "row_no", "return_doc_no", "warehouse_sku", "return_tracking_no", "orig_order_no", "orig_ref_no", "platform", "shop_name_en", "shop_alias", "platform_site", "creator"]
    rows = [(1, "f", 1, "D1", "S", None, "O1", None, None, "Oak", "OAK-1", None, "Ann"), (2, "f", 2, "D2", "S", None, "O2", None, "otto", "Oak", "OAK-1", "DE", None),
            (3, "f", 3, "D3", "S", None, "O3", None, None, "Nowhere", None, None, None), (4, "f", 4, "D4", "S", None, "O4", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'row_id' else 'int' if c == 'row_no' else 'string'}" for c in names))


def test_repaired_returns_survive_another_import(spark, returned, tmp_path):
    shops = spark.createDataFrame([(5, "amazon", "FR", "Oak", "OAK-1", 1, "Bo", "EU", "FR1"), (4, "amazon", "DE", "Oak", "OAK-2", 1, "Cy", "EU", "DE1")],
                                  "id long, platform string, platform_site string, shop_name_en string, shop_alias string, shop_status int, ops_owner string, market_region string, market_code string")
    table = repair_stored_returns(returned, shops, str(tmp_path / "returns"))
    shown = ("row_id", "platform", "shop_name_en", "platform_site", "market_region", "market_code", "check_lock")
    got = sorted(tuple(r) for r in table.select(*shown).collect())
    assert got == [(1, "amazon", "Oak", "FR", "EU", "FR1", 1), (2, "otto", "Oak", "DE", None, None, 0), (3, None, "Nowhere", None, None, None, 0), (4, None, None, None, None, None, 0)]
    again = ingest_returns(returned, shops, apply_shop_repairs(table, shops))
    assert sorted(tuple(r) for r in again.select(*shown).collect()) == got
    assert [tuple(r) for r in unknown_shops(table, shops).collect()] == [("Nowhere", 1, 3)]


def test_text_is_not_trimmed_again_where_it_was_cut(spark):
    first, second = "x" * 63 + " tail", "x" * 63
    rows = export(spark, *({"import_batch": "b", "order_no": "O", "platform_site": s} for s in (first, second, first[:64])))
    hashes = {r.row_id: r.line_hash for r in with_line_hash(conform_shipments(rows)).collect()}
    assert hashes[1] != hashes[2] == hashes[3]
