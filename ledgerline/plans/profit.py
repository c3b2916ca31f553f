"""The order-line profit table: initial rows, shop market, first-leg costs and FBA delivery fees.

The steps are one lazy plan. Each step is a left join to a lookup that has at
most one row per key, followed by a projection, so no step multiplies rows and
the plan does not grow by joining back to its own input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import CNY_PER_EUR, cost_market, settlement_fee_eur
from ledgerline.functions.numbers import div_round, money, parse_rate
from ledgerline.functions.skus import extract_resale_skus, profit_sku_key, settlement_order_key, tariff_key
from ledgerline.functions.sqltext import sql_clean, sql_trim
from ledgerline.functions.text import col_, utrim
from ledgerline.operators.broadcast import broadcast_if_small
from ledgerline.operators.topone import keep_one_per_key
from ledgerline.plans.shipments import RESEND, TEMU, profit_eligible, shipment_table
from ledgerline.sources.tables import read_table

# Shipment columns the profit steps need.
PROFIT_SOURCE_COLUMNS = [
    "row_id", "import_batch", "order_no", "ref_no", "order_type", "platform", "platform_site", "shop_name_en",
    "shop_alias", "warehouse_name", "warehouse_sku", "platform_sku", "warehouse_sku_qty", "order_total_base",
    "order_total_pay", "order_goods_base", "first_leg_shipping_base", "first_leg_tax_base",
    "delivery_shipping_base", "gross_profit_base", "gross_margin_rate", "shipping_method", "ship_time",
    "distribution_lev", "purchase_cost_base", "platform_fee_base", "fba_fee_base",
]

INIT_PROFIT_COLUMNS = [
    "line_hash", "order_no", "order_type", "platform", "product_sku", "platform_sku", "shipped_qty",
    "order_total_base", "first_leg_shipping_base", "first_leg_tax_base", "delivery_shipping_base",
    "gross_profit_base", "refund_amount_base", "vat_fee_base", "net_profit_base", "gross_margin_rate", "calc_node",
    "distribution_lev",
]

TARIFF_RATE_COLUMNS = [
    "first_leg_eu_au_cny", "first_leg_us_cny", "first_leg_uk_cny", "first_leg_ca_cny", "first_leg_jp_cny",
    "duty_eu_cny", "duty_us_cny", "duty_uk_cny", "duty_ca_au_cny", "duty_jp_cny",
]

def _zero() -> Column:
    return F.lit(0).cast("decimal(18,6)")


def _money0(c: str) -> Column:
    return F.coalesce(F.col(c), _zero()).cast("decimal(18,6)")


def init_profit(stored: DataFrame) -> DataFrame:
    """One profit row per eligible stored shipment line.

    Imported amounts are copied with NULL as 0; the product and platform SKUs
    of resale lines are cleaned; VAT and refunds start at 0; net profit equals
    the imported gross profit; the progress marker is ``init``. The raw
    warehouse SKU, site, shop and shipping columns are carried for later steps.
    """
    eligible = stored.where(profit_eligible(F.col("order_type"), F.col("order_total_base")))
    prod, plat = extract_resale_skus("warehouse_sku", "platform_sku")
    return eligible.select(
        "line_hash", "row_id", F.col("import_batch").alias("report_hash"), "order_no", "ref_no", "order_type",
        "platform", "platform_site", "shop_name_en", "shop_alias", "warehouse_name", "warehouse_sku",
        "shipping_method", "ship_time",
        prod.alias("product_sku"), plat.alias("platform_sku"),
        F.col("warehouse_sku_qty").alias("shipped_qty"),
        _money0("order_total_base").alias("order_total_base"),
        _money0("order_total_pay").alias("order_total_pay"),
        _money0("order_goods_base").alias("order_goods_base"),
        _money0("first_leg_shipping_base").alias("first_leg_shipping_base"),
        _money0("first_leg_tax_base").alias("first_leg_tax_base"),
        _money0("delivery_shipping_base").alias("delivery_shipping_base"),
        _money0("gross_profit_base").alias("gross_profit_base"),
        *[_money0(c).alias(c) for c in ("purchase_cost_base", "platform_fee_base", "fba_fee_base")
          if c in stored.columns],
        _zero().alias("refund_amount_base"), _zero().alias("vat_fee_base"),
        _money0("gross_profit_base").alias("net_profit_base"),
        parse_rate("gross_margin_rate").alias("gross_margin_rate"),
        F.lit("init").alias("calc_node"),
        F.col("distribution_lev").cast("int").alias("distribution_lev"))


def profit_rows(spark: SparkSession, root: str) -> DataFrame:
    """init_profit over the shipment table built from ``root``."""
    return init_profit(shipment_table(spark, root, PROFIT_SOURCE_COLUMNS))


def init_profit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return profit_rows(spark, root).select(*INIT_PROFIT_COLUMNS)


def extract_resale_skus_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "shipment_lines", ["row_id", "warehouse_sku", "platform_sku"])
    prod, plat = extract_resale_skus("warehouse_sku", "platform_sku")
    return raw.select("row_id", prod.alias("product_sku"), plat.alias("platform_sku_clean"))


def classify_market_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "shipment_lines", ["row_id", "platform_site", "shop_alias", "warehouse_name"])
    return raw.select("row_id", cost_market("platform_site", "shop_alias", "warehouse_name").alias("market"))


# ---------------------------------------------------------------- tariffs and first-leg costs

def tariff_rates(sku_sheet: DataFrame) -> DataFrame:
    """One tariff row per cleaned SKU: the last sheet row wins whole, NULL rates included."""
    keyed = sku_sheet.select(tariff_key("product_sku").alias("product_sku"), "sheet_row", *TARIFF_RATE_COLUMNS)
    keyed = keyed.where(F.col("product_sku").isNotNull())
    return keep_one_per_key(keyed, ["product_sku"], ["sheet_row"], keep="last").drop("sheet_row")


def tariff_rates_from_tables(spark: SparkSession, root: str) -> DataFrame:
    sheet = read_table(spark, root, "sku_master", ["product_sku", "sheet_row", *TARIFF_RATE_COLUMNS])
    return tariff_rates(sheet)


def _market_rate(market: Column, prefix: str) -> Column:
    """US and UK use their own columns; every other market uses the EU column."""
    eu = "first_leg_eu_au_cny" if prefix == "first_leg" else "duty_eu_cny"
    return (F.when(market == "US", F.col(f"_t_{prefix}_us_cny"))
            .when(market == "UK", F.col(f"_t_{prefix}_uk_cny"))
            .otherwise(F.col(f"_t_{eu}")))


def unit_cost_eur(rate: Column, qty: Column) -> Column:
    """Unit CNY rate × quantity ÷ 7.3, half-up at 6 places."""
    return div_round(rate.cast("decimal(18,6)") * qty.cast("decimal(10,0)"), money(CNY_PER_EUR))


def apply_first_leg_costs(profit: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Inbound freight and duty in EUR, with the progress marker and a costing outcome per kind.

    Adds market, first_leg_shipping_base, first_leg_tax_base, calc_node,
    freight_outcome, duty_outcome, freight_zero and duty_zero.
    """
    t = tariffs.select(F.col("product_sku").alias("_t_key"), F.lit(True).alias("_t_found"),
                       *[F.col(c).alias("_t_" + c) for c in TARIFF_RATE_COLUMNS])
    p = profit.withColumn("market", cost_market("platform_site", "shop_alias", "warehouse_name")) \
              .withColumn("_key", tariff_key("warehouse_sku"))
    j = p.join(broadcast_if_small(t), p["_key"] == t["_t_key"], "left")
    dist = F.col("distribution_lev") == 1
    qty_ok = F.coalesce(F.col("shipped_qty") > 0, F.lit(False))
    found = F.coalesce(F.col("_t_found"), F.lit(False))
    blank_sku = F.col("_key").isNull()
    f_rate, d_rate = _market_rate(F.col("market"), "first_leg"), _market_rate(F.col("market"), "duty")

    def outcome(rate: Column) -> Column:
        return (F.when(blank_sku, "missing_sku").when(dist, "distribution").when(~qty_ok, "missing_cost")
                .when(~found, "missing_pricing").when(rate.isNull(), "missing_cost").otherwise("updated"))

    j = j.withColumn("freight_outcome", outcome(f_rate)).withColumn("duty_outcome", outcome(d_rate))
    f_new = unit_cost_eur(f_rate, F.col("shipped_qty"))
    d_new = unit_cost_eur(d_rate, F.col("shipped_qty"))
    f_upd = F.col("freight_outcome") == "updated"
    d_upd = F.col("duty_outcome") == "updated"
    freight = F.when(f_upd, f_new).otherwise(F.col("first_leg_shipping_base")).cast("decimal(18,6)")
    duty = F.when(d_upd, d_new).otherwise(F.col("first_leg_tax_base")).cast("decimal(18,6)")
    j = j.withColumn("first_leg_shipping_base", freight).withColumn("first_leg_tax_base", duty)
    node1 = F.when(f_upd, F.lit("first_leg_shipping")).otherwise(F.col("calc_node"))
    node2 = F.when(d_upd, F.when(F.col("first_leg_shipping_base") != 0, F.lit("first_leg"))
                   .otherwise(F.lit("first_leg_tax"))).otherwise(node1)
    both = (F.col("first_leg_shipping_base") != 0) & (F.col("first_leg_tax_base") != 0)
    node = F.when(dist, F.lit("first_leg")).when(both, F.lit("first_leg")).otherwise(node2)
    j = (j.withColumn("calc_node", node)
         .withColumn("freight_zero", f_upd & (F.col("first_leg_shipping_base") == 0))
         .withColumn("duty_zero", d_upd & (F.col("first_leg_tax_base") == 0)))
    return j.drop("_key", "_t_key", "_t_found", *["_t_" + c for c in TARIFF_RATE_COLUMNS])


def costed_profit(spark: SparkSession, root: str) -> DataFrame:
    tariffs = tariff_rates_from_tables(spark, root)
    return apply_first_leg_costs(profit_rows(spark, root), tariffs)


def apply_first_leg_costs_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return costed_profit(spark, root).select("line_hash", "market", "first_leg_shipping_base", "first_leg_tax_base",
                                             "calc_node")


def costing_counts(costed: DataFrame) -> DataFrame:
    """Rows per (cost kind, outcome), and how many updated rows computed 0."""
    kinds = F.array(
        F.struct(F.lit("freight").alias("kind"), F.col("freight_outcome").alias("outcome"),
                 F.col("freight_zero").alias("zero")),
        F.struct(F.lit("duty").alias("kind"), F.col("duty_outcome").alias("outcome"),
                 F.col("duty_zero").alias("zero")))
    return (costed.select(F.inline(kinds))
            .groupBy("kind", "outcome")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce("zero", F.lit(False))).alias("zero_results")))


def costing_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return costing_counts(costed_profit(spark, root))


def pending_costs(profit: DataFrame) -> DataFrame:
    """Which rows still need freight or duty costing, from their marker and current amounts."""
    dist = F.col("distribution_lev") == 1
    node = F.col("calc_node")
    needs_freight = F.when(dist, node != "first_leg").otherwise(
        (F.col("first_leg_shipping_base") == 0) | ~node.isin("first_leg_shipping", "first_leg"))
    needs_duty = F.when(dist, F.lit(False)).otherwise((F.col("first_leg_tax_base") == 0) | (node != "first_leg"))
    return (profit.select("line_hash", needs_freight.alias("needs_freight"), needs_duty.alias("needs_duty"))
            .where(F.col("needs_freight") | F.col("needs_duty")))


def pending_cost_worklist_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return pending_costs(profit_rows(spark, root))


def hot_sku_cost_share(costed: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` product SKUs by EUR sales with their share of all sales and their first-leg cost."""
    per_sku = costed.groupBy("product_sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_total_base").cast("decimal(28,6)").alias("sales"),
        F.sum(F.col("first_leg_shipping_base") + F.col("first_leg_tax_base")).cast("decimal(28,6)").alias("first_leg"))
    total = costed.agg(F.sum("order_total_base").alias("_total")).withColumn("_one", F.lit(1))
    top = per_sku.orderBy(F.desc("sales"), F.asc_nulls_first("product_sku")).limit(k).withColumn("_one", F.lit(1))
    ranked = top.join(F.broadcast(total), "_one").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("sales"), F.asc_nulls_first("product_sku"))))
    return ranked.select(F.col("rank").cast("int"), "product_sku", "lines", "sales", "first_leg",
                         (F.col("sales").cast("double") / F.col("_total").cast("double")).alias("sales_share"))


def hot_sku_cost_share_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return hot_sku_cost_share(costed_profit(spark, root))


# ---------------------------------------------------------------- shop market

def shop_key(platform: Column | str, site: Column | str, shop: Column | str) -> list[Column]:
    """Shop join key: trimmed, NULL site or name as '', compared ignoring case and accents.

    A NULL platform stays NULL, so it never matches.
    """
    return [F.collate(utrim(platform), "UNICODE_CI_AI"),
            F.collate(F.coalesce(utrim(site), F.lit("")), "UNICODE_CI_AI"),
            F.collate(F.coalesce(utrim(shop), F.lit("")), "UNICODE_CI_AI")]


def shops_by_key(shops: DataFrame, columns: list[str]) -> DataFrame:
    """One shop per collated key: the lowest id."""
    k = shop_key("platform", "platform_site", "shop_name_en")
    keyed = shops.select(k[0].alias("_sk0"), k[1].alias("_sk1"), k[2].alias("_sk2"), "id", *columns)
    keyed = keyed.where(F.col("_sk0").isNotNull())
    return keep_one_per_key(keyed, ["_sk0", "_sk1", "_sk2"], ["id"], keep="first")


def join_shop(rows: DataFrame, shops: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with the listed columns of their shop (NULL when none), prefixed ``shop_``."""
    one = shops_by_key(shops, columns).select(
        "_sk0", "_sk1", "_sk2", *[F.col(c).alias("shop_" + c) for c in ["id", *columns]])
    k = shop_key("platform", "platform_site", "shop_name_en")
    keyed = rows.select("*", k[0].alias("_sk0"), k[1].alias("_sk1"), k[2].alias("_sk2"))
    return keyed.join(broadcast_if_small(one), ["_sk0", "_sk1", "_sk2"], "left").drop("_sk0", "_sk1", "_sk2")


def assign_profit_market(profit: DataFrame, shops: DataFrame) -> DataFrame:
    """Market region and code of each line's shop; unmatched lines get NULL."""
    j = join_shop(profit, shops, ["market_region", "market_code"])
    return (j.withColumn("market_region", F.col("shop_market_region"))
            .withColumn("market_code", F.col("shop_market_code"))
            .drop("shop_id", "shop_market_region", "shop_market_code"))


def _shops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shops")


def assign_profit_market_from_tables(spark: SparkSession, root: str) -> DataFrame:
    j = assign_profit_market(profit_rows(spark, root), _shops(spark, root))
    return j.select("line_hash", "market_region", "market_code")


def apply_vat(profit: DataFrame, shops: DataFrame, mode: str = "inclusive") -> DataFrame:
    """VAT per line from the shop's rate: t·r/(1+r) for tax-inclusive totals, t·r otherwise."""
    if mode not in ("inclusive", "exclusive"):
        raise ValueError(f"mode must be 'inclusive' or 'exclusive', not {mode!r}")
    j = join_shop(profit, shops, ["vat_rate"])
    r = F.col("shop_vat_rate").cast("decimal(18,6)")
    t = F.col("order_total_base").cast("decimal(18,6)")
    fee = div_round(t * r, F.lit(1) + r) if mode == "inclusive" else F.round(t * r, 6).cast("decimal(18,6)")
    return j.withColumn("vat_rate", r).withColumn("vat_fee_base", F.when(r.isNotNull(), fee)) \
            .drop("shop_id", "shop_vat_rate")


def apply_vat_from_tables(spark: SparkSession, root: str, mode: str = "inclusive") -> DataFrame:
    return apply_vat(profit_rows(spark, root), _shops(spark, root), mode).select("line_hash", "vat_rate",
                                                                                 "vat_fee_base")


def exclude_disabled_shops(rows: DataFrame, shops: DataFrame) -> DataFrame:
    """Drop rows whose shop key matches any disabled shop (even if an enabled one matches too)."""
    disabled = shops.where(F.col("shop_status") == 0)
    k = shop_key("platform", "platform_site", "shop_name_en")
    dk = disabled.select(k[0].alias("_sk0"), k[1].alias("_sk1"), k[2].alias("_sk2")).where(
        F.col("_sk0").isNotNull()).distinct()
    keyed = rows.select("*", k[0].alias("_sk0"), k[1].alias("_sk1"), k[2].alias("_sk2"))
    return keyed.join(broadcast_if_small(dk), ["_sk0", "_sk1", "_sk2"], "left_anti").drop("_sk0", "_sk1", "_sk2")


def exclude_disabled_shops_from_tables(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "shipment_lines", ["row_id", "platform", "platform_site", "shop_name_en"])
    return exclude_disabled_shops(rows, _shops(spark, root)).select("row_id")


# ---------------------------------------------------------------- FBA delivery fees

def delivery_fee_settlements(settlements: DataFrame) -> DataFrame:
    """FBA settlement fees in EUR, pre-aggregated per (order id, lower-cased SKU, SKU key).

    Rows sharing all three keys match exactly the same lines, so summing them
    first shrinks the join side without changing any line's total.
    """
    fee, _ = settlement_fee_eur(F.col("fba_fees"), F.col("currency"), F.col("fx_rate_cny"))
    rows = (settlements
            .where((F.col("fulfillment_channel") == "FBA") & F.col("amazon_order_id").isNotNull()
                   & F.col("platform_sku").isNotNull() & F.col("fba_fees").isNotNull() & (F.col("fba_fees") != 0))
            .select(F.col("amazon_order_id").alias("_s_order"),
                    F.lower(F.coalesce("seller_sku", F.lit(""))).alias("_s_sku"),
                    profit_sku_key("platform_sku").alias("_s_key"), fee.alias("_fee")))
    return rows.groupBy("_s_order", "_s_sku", "_s_key").agg(F.sum("_fee").alias("_fee"),
                                                            F.count(F.lit(1)).alias("_n"))


def is_fba_candidate() -> Column:
    return ((F.col("platform") == "amazon") & (F.col("shipping_method") == "FBA")
            & (F.col("delivery_shipping_base") == 0))


def apply_delivery_fees(profit: DataFrame, settlements: DataFrame) -> DataFrame:
    """Fill FBA Amazon lines lacking a delivery cost with their matched settlement fees in EUR.

    A settlement matches on the order id (the line's order number up to its
    third '-') and on either the lower-cased SKU or the SKU key. The fees of
    all matches are summed and rounded once; matched lines get the marker
    ``delivery_flag``; other lines pass through unchanged. Every line is
    joined once on its order key, with the candidate test in the join
    condition, and summed per line on the join's own partitioning, so the
    profit plan is evaluated once. Adds ``matched_settlements``.
    """
    cand = is_fba_candidate()
    p = (profit.withColumn("_cand", F.coalesce(cand, F.lit(False)))
         .withColumn("_order_key", settlement_order_key("order_no"))
         .withColumn("_p_sku", F.lower(F.coalesce("platform_sku", F.lit(""))))
         .withColumn("_p_key", profit_sku_key("platform_sku")))
    s = delivery_fee_settlements(settlements)
    cond = (p["_cand"] & (p["_order_key"] == s["_s_order"])
            & ((p["_p_sku"] == s["_s_sku"]) | (p["_p_key"] == s["_s_key"])))
    j = p.join(s, cond, "left")
    carry = [c for c in profit.columns if c != "line_hash"]
    agg = j.groupBy("_order_key", "line_hash").agg(
        *[F.first(c).alias(c) for c in carry],
        F.sum("_fee").alias("_fee_sum"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("matched_settlements"))
    matched = F.col("matched_settlements") > 0
    return (agg.withColumn("delivery_shipping_base",
                           F.when(matched, F.round(F.col("_fee_sum"), 6)).otherwise(F.col("delivery_shipping_base"))
                           .cast("decimal(18,6)"))
            .withColumn("calc_node", F.when(matched, F.lit("delivery_flag")).otherwise(F.col("calc_node")))
            .select("line_hash", *carry, "matched_settlements"))


def apply_delivery_fees_from_tables(spark: SparkSession, root: str) -> DataFrame:
    from ledgerline.plans.settlements import settlement_table
    cand = profit_rows(spark, root).where(is_fba_candidate())
    out = apply_delivery_fees(cand, settlement_table(spark, root))
    return out.select("line_hash", "delivery_shipping_base", "calc_node", "matched_settlements")


# ---------------------------------------------------------------- the finished table

ORDER_SKU_PROFIT_COLUMNS = [
    "line_hash", "report_hash", "order_no", "ref_no", "order_type", "platform", "platform_site", "shop_name_en",
    "product_sku", "platform_sku", "warehouse_sku", "warehouse_name", "shipping_method", "ship_time", "shipped_qty",
    "market_region", "market_code", "distribution_lev", "order_total_pay", "order_total_base", "order_goods_base",
    "first_leg_shipping_base", "first_leg_tax_base", "delivery_shipping_base", "gross_profit_base",
    "refund_amount_base", "vat_fee_base", "net_profit_base", "gross_margin_rate", "calc_node",
]


def order_sku_profit(stored: DataFrame, shops: DataFrame, items: DataFrame, tariffs: DataFrame,
                     settlements: DataFrame) -> DataFrame:
    """The finished order-line profit table.

    Steps in order: initial rows, shop market, distribution flag (already on
    the stored lines), Temu price overrides from protected items, first-leg
    freight then duty, and FBA delivery fees last since they set the marker.
    """
    from ledgerline.plans.temu import override_temu_prices
    p = init_profit(stored)
    p = assign_profit_market(p, shops)
    p = override_temu_prices(p, items)
    p = apply_first_leg_costs(p, tariffs)
    return apply_delivery_fees(p.select(*ORDER_SKU_PROFIT_COLUMNS), settlements).select(*ORDER_SKU_PROFIT_COLUMNS)


def order_sku_profit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    from ledgerline.plans.settlements import settlement_table
    stored = shipment_table(spark, root, PROFIT_SOURCE_COLUMNS)
    items = read_table(spark, root, "marketplace_orders")
    return order_sku_profit(stored, _shops(spark, root), items, tariff_rates_from_tables(spark, root),
                            settlement_table(spark, root))


_SITE = f"upper({sql_trim('platform_site')})"

# The cost market of every shipment line, as reference SQL over the raw table.
CLASSIFY_MARKET_SQL = f"""
SELECT row_id,
       CASE WHEN {_SITE} = 'US' THEN
                 CASE WHEN coalesce({sql_trim('shop_alias')} = 'DLZ-US', false)
                        OR coalesce(contains(warehouse_name, 'HY-DLZ-DE'), false)
                        OR coalesce(contains(warehouse_name, '德国'), false)
                      THEN 'EU' ELSE 'US' END
            WHEN {_SITE} IN ('UK', 'GB') THEN 'UK'
            WHEN {_SITE} IN ('CA', 'JP', 'AU') THEN {_SITE}
            ELSE 'EU' END AS market
FROM shipment_lines
"""

# Per-SKU tariff rates: the last sheet row of each cleaned key.
TARIFF_RATES_SQL = f"""
WITH k AS (
  SELECT nullif(regexp_replace({sql_trim('product_sku')}, '(?i)-NW\\z', ''), '') AS product_sku, sheet_row,
         {", ".join(TARIFF_RATE_COLUMNS)}
  FROM sku_master)
SELECT product_sku, {", ".join(TARIFF_RATE_COLUMNS)}
FROM k WHERE product_sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_sku ORDER BY sheet_row DESC) = 1
"""

# Shipment lines dropped when any disabled shop shares their case- and accent-insensitive key.
EXCLUDE_DISABLED_SHOPS_SQL = f"""
WITH d AS (
  SELECT DISTINCT lower(strip_accents({sql_trim('platform')})) AS p,
         lower(strip_accents(coalesce({sql_trim('platform_site')}, ''))) AS s,
         lower(strip_accents(coalesce({sql_trim('shop_name_en')}, ''))) AS n
  FROM shops WHERE shop_status = 0 AND platform IS NOT NULL)
SELECT l.row_id FROM shipment_lines l
WHERE NOT EXISTS (
  SELECT 1 FROM d
  WHERE d.p = lower(strip_accents({sql_trim('l.platform')}))
    AND d.s = lower(strip_accents(coalesce({sql_trim('l.platform_site')}, '')))
    AND d.n = lower(strip_accents(coalesce({sql_trim('l.shop_name_en')}, ''))))
"""
