"""Rule-table fees, dated lookup loads, master changes, price sheets and order details on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.operators.dated import load_dated
from ledgerline.plans.masters import detect_master_changes, ingest_order_details, ingest_price_sheets
from ledgerline.plans.profit import TARIFF_RATE_COLUMNS
from ledgerline.plans.tariffs import compare_tariff_sources

D = Decimal


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


# ---------------------------------------------------------------- dated loads

STATE = "k string, v int, effective_date date, expired_date date"
SHEET = "k string, v int, o int"


def test_first_load_opens_every_key_last_row_wins(spark):
    inc = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 5, 1)], SHEET)
    out = load_dated(None, inc, ["k"], ["v"], dt.date(2026, 7, 1), ["o"])
    assert rows(out, "k", "v", "effective_date", "expired_date", "load_outcome") == [
        ("a", 2, dt.date(2026, 7, 1), None, "new"), ("b", 5, dt.date(2026, 7, 1), None, "new")]


def test_changed_row_closes_open_one_and_unchanged_stays(spark):
    state = spark.createDataFrame([
        ("a", 1, dt.date(2025, 1, 1), None),            # changes
        ("b", 5, dt.date(2025, 1, 1), None),            # unchanged
        ("c", 7, dt.date(2024, 1, 1), dt.date(2025, 1, 1)),  # already closed history
        ("d", 9, dt.date(2025, 1, 1), None),            # not in the sheet
    ], STATE)
    inc = spark.createDataFrame([("a", 2, 1), ("b", 5, 1), ("e", None, 1)], SHEET)
    day = dt.date(2026, 7, 1)
    out = load_dated(state, inc, ["k"], ["v"], day, ["o"])
    assert rows(out, "k", "v", "effective_date", "expired_date", "load_outcome") == sorted([
        ("a", 1, dt.date(2025, 1, 1), day, "closed"), ("a", 2, day, None, "changed"),
        ("b", 5, dt.date(2025, 1, 1), None, "unchanged"),
        ("c", 7, dt.date(2024, 1, 1), dt.date(2025, 1, 1), "kept"),
        ("d", 9, dt.date(2025, 1, 1), None, "kept"), ("e", None, day, None, "new")], key=repr)


def test_reloading_the_same_sheet_changes_nothing(spark):
    inc = spark.createDataFrame([("a", 1, 1), ("b", None, 1)], SHEET)
    day = dt.date(2026, 7, 1)
    once = load_dated(None, inc, ["k"], ["v"], day, ["o"]).drop("load_outcome")
    twice = load_dated(once, inc, ["k"], ["v"], day, ["o"])
    assert rows(twice, "k", "v", "effective_date", "expired_date") == rows(once, "k", "v", "effective_date",
                                                                           "expired_date")
    assert {r.load_outcome for r in twice.collect()} == {"unchanged"}


# ---------------------------------------------------------------- review fees

REFUNDS = "refund_type string, refund_amount decimal(18,6), currency_code string"


# ---------------------------------------------------------------- relisting cost

RETURNS = ("row_id long, return_doc_no string, product_sku string, warehouse_sku string, platform string, "
           "platform_site string, disposition string, received_qty string, return_qty decimal(18,6)")
PRODUCTS = "_sku string, purchase_price_cny decimal(18,6)"


# ---------------------------------------------------------------- last-mile bands


def test_tariff_sources_differ_only_where_the_table_has_its_own_column(spark):
    lines = spark.createDataFrame([(site, sku, qty, lev) for site in ("US", "gb", "DE", "CA", "AU", "JP") for sku, qty, lev in (("S-nw", 73, 0), ("S", None, 0), ("S", 5, 1), ("T", 1, 0))],
                                  "platform_site string, warehouse_sku string, shipped_qty int, distribution_lev int").selectExpr("*", "'' as shop_alias", "'' as warehouse_name")
    rates = dict(zip(TARIFF_RATE_COLUMNS, (1, 2, 3, 4, None, 5, 6, 7, 8, 9)))
    tariffs = spark.createDataFrame([("S", *(None if v is None else D(v) for v in rates.values()))], "product_sku string, " + ", ".join(f"{c} decimal(18,6)" for c in rates))
    got = {r.market: tuple(x if x is None else int(x) for x in r[2:]) for r in compare_tariff_sources(lines, tariffs).collect()}
    assert got == {"US": (1, 20, 20, 60, 60), "UK": (1, 30, 30, 70, 70), "EU": (1, 10, 10, 50, 50), "CA": (1, 10, 40, 50, 80), "AU": (1, 10, 10, 50, 80), "JP": (1, 10, None, 50, 90)}


# ---------------------------------------------------------------- master changes

SHEET_COLS = ("sheet_row int, product_sku string, product_id string, category_l2 string, category_l3 string, "
              "supplier string, purchase_price_cny decimal(18,6), first_leg_eu_au_cny decimal(18,6), "
              "first_leg_us_cny decimal(18,6), first_leg_uk_cny decimal(18,6), first_leg_ca_cny decimal(18,6), "
              "first_leg_jp_cny decimal(18,6), duty_eu_cny decimal(18,6), duty_us_cny decimal(18,6), "
              "duty_uk_cny decimal(18,6), duty_ca_au_cny decimal(18,6), duty_jp_cny decimal(18,6)")


def _sheet_row(i, sku, price, pid="P"):
    return (i, sku, pid, "c2", "c3", "s", price, *([D(1)] * 5), *([None] * 5))


def test_master_changes_by_content_hash(spark):
    old = spark.createDataFrame([_sheet_row(1, "A", D(1)), _sheet_row(2, "B", D(2)), _sheet_row(3, "C", D(3))],
                                SHEET_COLS)
    new = spark.createDataFrame([_sheet_row(1, "A", D("1.000")), _sheet_row(2, "B", D(2)),
                                 _sheet_row(5, "B", D(2), pid="P2"), _sheet_row(6, "D ", D(4))], SHEET_COLS)
    out = detect_master_changes(old, new)
    assert rows(out, "product_sku", "change") == [("A", "unchanged"), ("B", "changed"), ("C", "removed"),
                                                  ("D", "added")]


# ---------------------------------------------------------------- price sheets

def test_price_sheet_packs_rate_columns(spark):
    sheet = spark.createDataFrame([(7, " S1 ", D(5), D(1), None, D(2))],
                                  "sheet_row int, product_sku string, purchase_price_cny decimal(18,6), "
                                  "first_leg_us_cny decimal(18,6), first_leg_mx_cny decimal(18,6), "
                                  "duty_us_cny decimal(18,6)")
    r = ingest_price_sheets(sheet, "b1").collect()[0]
    assert (r.import_batch_id, r.source_row_no, r.sku) == ("b1", 7, "S1")
    assert r.first_leg_cny == {"us": D("1.000000")}
    assert r.duty_cny == {"us": D("2.000000")}


# ---------------------------------------------------------------- order details

ITEMS = ("id long, order_no string, sku_id string, quantity int, currency string, declared_price decimal(10,2), "
         "sales_revenue decimal(10,2), shipping_income decimal(10,2), expected_income decimal(10,2)")
SHIPS = ("row_id long, ref_no string, order_no string, platform string, warehouse_sku string, platform_sku string, "
         "shop_name_en string, shop_alias string, platform_site string")


def test_order_details_dedupe_by_hash_and_fill_from_first_shipment(spark):
    items = spark.createDataFrame([
        (1, "PO-1", "s1", 1, "eur", D("9.99"), D("9.99"), D(0), D("9.99")),
        (2, "PO-1", "s1", 1, "EUR", D("9.99"), D("9.99"), D(0), D("9.99")),   # same content: one row
        (3, "PO-2", "s2", 2, "USD", D("5"), D("10"), D(1), D("11")),
        (4, "", "s3", 1, "USD", D("5"), D("5"), D(0), D("5")),               # blank reference never joins
    ], ITEMS)
    ships = spark.createDataFrame([
        (20, "PO-1", "ERP-B", "semitemu", "AMZN.GR.W1#2", "p", "ShopB", "B", "DE"),
        (10, "PO-1", "ERP-A", "semitemu", "W1", "p", "ShopA", "A", "DE"),
        (30, "PO-2", "ERP-C", "amazon", "W2", "p", "ShopC", "C", "UK"),      # not Temu
        (40, "", "ERP-D", "semitemu", "W3", "p", "ShopD", "D", "UK"),
    ], SHIPS)
    out = ingest_order_details(items, ships)
    assert out.count() == 3
    assert rows(out, "ref_no", "order_no", "shop_name_en", "fill_outcome") == sorted([
        ("PO-1", "ERP-A", "ShopA", "filled"), ("PO-2", None, None, "no_shipment"),
        (None, None, None, "no_shipment")], key=repr)
