"""Merges, matches, as-of lookups and business steps on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerline.operators.merge import merge_upsert
from ledgerline.operators.topone import keep_one_per_key
from ledgerline.plans.profit import apply_delivery_fees, apply_first_leg_costs
from ledgerline.plans.returns import match_returns, repair_return_shops
from ledgerline.plans.shipments import derive_bundles


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_last_row_wins_nulls_included(spark):
    target = spark.createDataFrame([("k", 5, "keep")], "k string, v int, extra string")
    source = spark.createDataFrame([("k", 7, 1), ("k", None, 2), ("n", 1, 1)], "k string, v int, o int")
    out = merge_upsert(target, source, ["k"], order=["o"])
    assert rows(out, "k", "v", "extra") == [("k", None, "keep"), ("n", 1, None)]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int").withColumn("o", F.lit(1))
    once = merge_upsert(target, source, ["k"], order=["o"]).drop("o")
    twice = merge_upsert(once, source, ["k"], order=["o"]).drop("o")
    assert rows(once, "k", "v") == rows(twice, "k", "v") == [("a", 1), ("b", 3), ("c", 4)]


def test_guarded_merge_keeps_protected_columns(spark):
    target = spark.createDataFrame([("k", 9, "a", 1), ("m", 1, "x", 0)], "k string, price int, h string, lock int")
    source = spark.createDataFrame([("k", 5, "b"), ("m", 2, "y")], "k string, price int, h string")
    out = merge_upsert(target, source, ["k"], guard=F.col("t_lock") == 1, guarded=["price"])
    assert rows(out, "k", "price", "h") == [("k", 9, "b"), ("m", 2, "y")]


def test_top_one_is_partition_independent(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(60)], "k int, o int")
    a = keep_one_per_key(df, ["k"], ["o"], "last")
    b = keep_one_per_key(df.repartition(7), ["k"], ["o"], "last")
    assert rows(a, "k", "o") == rows(b, "k", "o") == [(0, 57), (1, 58), (2, 59)]


def _shipments(spark, data):
    return spark.createDataFrame(
        data, "row_id long, order_no string, provider_order_no string, warehouse_sku string, ship_time timestamp")


def test_match_rule_one_beats_rule_two(spark):
    returns = spark.createDataFrame([(1, "R1", "P1", "SKU")],
                                    "row_id long, orig_sales_order_no string, orig_order_no string, "
                                    "warehouse_sku string")
    ships = _shipments(spark, [(10, "R1", None, "OTHER", None), (11, None, "P1", "SKU", None)])
    got = rows(match_returns(returns, ships), "row_id", "rule", "shipment_row_id", "candidates", "sku_match")
    assert got == [(1, 1, 10, 1, False)]


def test_pick_sku_match_before_recency(spark):
    returns = spark.createDataFrame([(1, None, "O1", "SKU"), (2, None, "O2", "SKU"), (3, None, "ZZ", "SKU")],
                                    "row_id long, orig_sales_order_no string, orig_order_no string, "
                                    "warehouse_sku string")
    t = dt.datetime
    ships = _shipments(spark, [(1, "O1", None, "SKU", t(2026, 1, 1)), (2, "O1", None, "SKU", t(2026, 2, 1)),
                               (3, "O1", None, "OTHER", t(2026, 3, 1)),
                               (4, "O2", None, "X", None), (5, "O2", None, "Y", t(2026, 1, 1))])
    got = rows(match_returns(returns, ships), "row_id", "rule", "shipment_row_id", "candidates", "sku_match")
    assert got == [(1, 3, 1, 3, True), (2, 3, 5, 2, False), (3, None, None, 0, False)]


def test_shop_pick_prefers_alias(spark):
    enriched = spark.createDataFrame([(1, "Shop", None, "ALIAS", None, None)],
                                     "row_id long, shop_name_en string, platform string, shop_alias string, "
                                     "platform_site string, creator string")
    shops = spark.createDataFrame([(1, "Shop", None, 1, "amazon", "DE", "o1"), (2, "Shop", "ALIAS", 0, "otto", "DE", "o2")],
                                  "id long, shop_name_en string, shop_alias string, shop_status int, platform string, "
                                  "platform_site string, ops_owner string")
    got = rows(repair_return_shops(enriched, shops), "row_id", "shop_id", "reason", "platform", "sales_owner",
               "check_lock")
    assert got == [(1, 2, "alias", "otto", "o2", 1)]


def test_bundle_quantities(spark):
    lines = spark.createDataFrame([("S", "O", "A+B,A+B", "A", 2, "一票多件多个"), ("S", "O", "A+B,A+B", "B", 4, "一票多件多个")],
                                  "shop_name_en string, order_no string, platform_sku string, warehouse_sku string, "
                                  "warehouse_sku_qty int, order_offline_type string")
    got = derive_bundles(lines).collect()[0]
    assert got["repeat"] == 2
    assert [(c["product_sku"], c["qty"]) for c in got["components"]] == [("A", 1), ("B", 2)]


def _profit(spark, qty, dist=0):
    return spark.createDataFrame(
        [("h", "DE", None, "WH", "SKU1", qty, Decimal("0"), Decimal("0"), "init", dist)],
        "line_hash string, platform_site string, shop_alias string, warehouse_name string, warehouse_sku string, "
        "shipped_qty int, first_leg_shipping_base decimal(18,6), first_leg_tax_base decimal(18,6), calc_node string, "
        "distribution_lev int")


def _tariffs(spark, freight):
    cols = ["first_leg_eu_au_cny", "first_leg_us_cny", "first_leg_uk_cny", "first_leg_ca_cny", "first_leg_jp_cny",
            "duty_eu_cny", "duty_us_cny", "duty_uk_cny", "duty_ca_au_cny", "duty_jp_cny"]
    vals = [Decimal(freight), None, None, None, None, Decimal("7.3"), None, None, None, None]
    return spark.createDataFrame([("SKU1", *vals)], "product_sku string, " + ", ".join(f"{c} decimal(18,6)"
                                                                                       for c in cols))


def test_first_leg_costs(spark):
    got = rows(apply_first_leg_costs(_profit(spark, 3), _tariffs(spark, "12.5")), "first_leg_shipping_base",
               "first_leg_tax_base", "calc_node")
    assert got == [(Decimal("5.136986"), Decimal("3.000000"), "first_leg")]
    got = rows(apply_first_leg_costs(_profit(spark, 3), _tariffs(spark, "0")), "first_leg_shipping_base",
               "first_leg_tax_base", "calc_node")
    assert got == [(Decimal("0.000000"), Decimal("3.000000"), "first_leg_tax")]
    got = rows(apply_first_leg_costs(_profit(spark, 3, dist=1), _tariffs(spark, "12.5")), "first_leg_shipping_base",
               "calc_node", "freight_outcome")
    assert got == [(Decimal("0.000000"), "first_leg", "distribution")]


def test_delivery_fees_sum_every_match(spark):
    profit = spark.createDataFrame(
        [("h1", "111-222-333-1", "amazon", "FBA", "P1", Decimal("0"), "init"),
         ("h2", "111-222-333-2", "amazon", "FBA", "p1", Decimal("0"), "init"),
         ("h3", "999-222-333", "amazon", "FBA", "P1", Decimal("0"), "init")],
        "line_hash string, order_no string, platform string, shipping_method string, platform_sku string, "
        "delivery_shipping_base decimal(18,6), calc_node string")
    settlements = spark.createDataFrame(
        [("111-222-333", "P1", "P1", "FBA", Decimal("-3"), "EUR", None),
         ("111-222-333", "p1", "p1", "FBA", Decimal("1"), "EUR", None),
         ("111-222-333", "Q", "Q", "FBA", Decimal("-5"), "EUR", None)],
        "amazon_order_id string, seller_sku string, platform_sku string, fulfillment_channel string, "
        "fba_fees decimal(18,6), currency string, fx_rate_cny decimal(18,8)")
    got = rows(apply_delivery_fees(profit, settlements), "line_hash", "delivery_shipping_base", "calc_node",
               "matched_settlements")
    assert got == [("h1", Decimal("4.000000"), "delivery_flag", 2), ("h2", Decimal("4.000000"), "delivery_flag", 2),
                   ("h3", Decimal("0.000000"), "init", 0)]
