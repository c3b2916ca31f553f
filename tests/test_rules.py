"""Column rules checked on small hand-built rows, including odd ones (blanks, odd spaces, control characters)."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.fingerprint import fingerprint, hash_decimal, hash_text
from ledgerline.functions.money import cost_market, fixed_rate, normalize_currency, settlement_fee_eur, to_eur_fixed
from ledgerline.functions.numbers import parse_rate
from ledgerline.functions.skus import (canonical_listing_sku, clean_seller_sku, extract_resale_skus,
                                       return_product_sku, settlement_order_key, settlement_sku_key, tariff_key)
from ledgerline.functions.text import clean_text, normalize_id_list, split_warehouse_label
from ledgerline.plans.profit import unit_cost_eur


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def py_hash(fields: dict) -> str:
    raw = json.dumps(fields, ensure_ascii=False, separators=(",", ":"), sort_keys=True)
    return hashlib.sha256(raw.encode("utf-8")).hexdigest()


def test_fingerprint_known_value(spark):
    df = spark.createDataFrame([("amazon", None, "shop_a"), ("amazon", "  ", " shop_a\t")],
                               "platform string, platform_site string, shop_name_en string")
    h = df.select(fingerprint({c: hash_text(F.col(c)) for c in df.columns})).collect()
    assert {r[0] for r in h} == {"662b763774bb48bbeffdc0706e0c8e024148448dc0b8d373076280851326fc56"}


def test_fingerprint_equals_python_json(spark):
    # Made-up text with quotes, backslashes, control characters, emoji and wide spaces.
    values = ["店铺\u001f\"\\x\t😀", "a\\u001Fb", "\\\u000bz", "普通 text", "\u3000trim me\u3000", "x\u2028y/z\x7f"]
    df = spark.createDataFrame([(v, "k") for v in values], "a string, b string")
    got = [r[0] for r in df.select(fingerprint({"a": hash_text("a"), "b": hash_text("b")})).collect()]
    want = [py_hash({"a": v.strip() or None, "b": "k"}) for v in values]
    assert got == want


def test_hash_decimal_plain_without_trailing_zeros(spark):
    got = one_col(spark, [Decimal("12.5"), Decimal("100"), Decimal("0"), Decimal("-0.25")], hash_decimal,
                  "decimal(18,6)")
    assert got == ["12.5", "100", "0", "-0.25"]


def test_clean_text_trims_unicode_space_and_cuts(spark):
    got = one_col(spark, ["\u3000ab\t", "   ", None, "abcdef", "\u00a0x y\u2003"], lambda c: clean_text(c, 4))
    assert got == ["ab", None, None, "abcd", "x y"]


def test_item_ids_sorted_as_text(spark):
    got = one_col(spark, ["9，10, 9", ",", " 42 ", None, "b,a,,c"], normalize_id_list)
    assert got == ["10,9,9", None, "42", None, "a,b,c"]


def test_seller_sku_levels(spark):
    loose = one_col(spark, ["amzn.gr.A100-x_y", "A100#2", "amzn.grA-1", "  ", "AMZN.GR.B2_q"],
                    lambda c: clean_seller_sku(c, "loose"))
    assert loose == ["A100", "A100#2", "amzn.grA", None, "B2"]
    strict = one_col(spark, ["A100#2", "A100BCFBAFL", "amzn.gr.A100#2"], lambda c: clean_seller_sku(c, "strict"))
    assert strict == ["A100", "A100", "A100#2"]


def test_resale_skus(spark):
    df = spark.createDataFrame([("AMZN.GR.A100#2", "amzn.gr.P9-1"), ("A100#2", "X#1"), (" ", None)],
                               "wh string, ps string")
    prod, plat = extract_resale_skus("wh", "ps")
    got = [tuple(r) for r in df.select(prod, plat).collect()]
    assert got == [("A100", "P9"), ("A100#2", "X#1"), (None, None)]


def test_listing_and_settlement_keys(spark):
    assert one_col(spark, ["A+B -1,A+B -2", "A-1", " x -12 "], canonical_listing_sku) == ["A+B", "A-1", "x"]
    assert one_col(spark, ["111-222-333-1", "111-222", None], settlement_order_key) == ["111-222-333", "111-222",
                                                                                      None]
    assert one_col(spark, ["A100BCFBAFL", "x#3", None], settlement_sku_key) == ["a100bcfbafl", "x", ""]


def test_affixes_and_labels(spark):
    assert one_col(spark, ["900008-A100", "A100", " "], return_product_sku) == ["A100", None, None]
    assert one_col(spark, ["A100-nw", "A1-NW-NW", "a1"], tariff_key) == ["A100", "A1-NW", "a1"]
    df = spark.createDataFrame([("[W1] North",), ("[W1]",), ("North",), ("  ",)], "v string")
    name, code = split_warehouse_label("v")
    assert [tuple(r) for r in df.select(name, code).collect()] == [("North", "W1"), ("W1", "W1"), ("North", None),
                                                                   (None, None)]


def test_cost_market(spark):
    df = spark.createDataFrame([("us", None, None), ("US", "DLZ-US", None), ("US", None, "HY-DLZ-DE-1"),
                                ("GB", None, None), (None, None, None), ("jp", None, None)],
                               "site string, alias string, wh string")
    got = [r[0] for r in df.select(cost_market("site", "alias", "wh")).collect()]
    assert got == ["US", "EU", "EU", "UK", "EU", "JP"]


def test_fixed_rates(spark):
    df = spark.createDataFrame([("RMB", Decimal("730")), ("usd", Decimal("10")), ("GBP", Decimal("10")),
                                ("€", None)], "cur string, amt decimal(18,6)")
    cur = normalize_currency("cur")
    rate = fixed_rate(cur)
    got = [tuple(r) for r in df.select(cur, rate, to_eur_fixed(F.col("amt"), rate)).collect()]
    assert got == [("CNY", Decimal("0.13698630"), Decimal("99.999999")),
                   ("USD", Decimal("0.86000000"), Decimal("8.600000")),
                   ("GBP", None, None),
                   ("EUR", Decimal("1.00000000"), Decimal("0.000000"))]


def test_settlement_fee(spark):
    df = spark.createDataFrame([(Decimal("-1.825"), "USD", Decimal("7.1")), (Decimal("-3"), "EUR", None),
                                (Decimal("2"), "GBP", None), (None, "USD", None), (Decimal("7.3"), "RMB", None)],
                               "fee decimal(18,6), cur string, fx decimal(18,8)")
    fee, missing = settlement_fee_eur(F.col("fee"), F.col("cur"), F.col("fx"))
    got = [tuple(r) for r in df.select(fee, missing).collect()]
    assert got == [(Decimal("1.775000"), False), (Decimal("3.000000"), False), (Decimal("0.000000"), True),
                   (None, False), (Decimal("1.000000"), False)]


def test_margin_rates(spark):
    got = one_col(spark, ["22.5%", "0.225", "x%", "#DIV/0!", " 1,234.5 ", "", "12.3456789%", "123456.7"],
                  parse_rate)
    assert got == [Decimal("0.225000"), Decimal("0.225000"), None, None, Decimal("1234.500000"), None,
                   Decimal("0.123457"), None]


def test_unit_cost_half_up(spark):
    df = spark.createDataFrame([(Decimal("12.5"), 3), (Decimal("7.3"), 3), (Decimal("0"), 3)],
                               "rate decimal(18,6), qty int")
    got = [r[0] for r in df.select(unit_cost_eur(F.col("rate"), F.col("qty"))).collect()]
    assert got == [Decimal("5.136986"), Decimal("3.000000"), Decimal("0.000000")]
