"""Master and lookup data: SKU master changes, dated lookup loads, price sheets and Temu order details."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.fingerprint import add_fingerprint, hash_decimal, hash_text
from ledgerline.functions.skus import tariff_key
from ledgerline.functions.sqltext import sql_clean, sql_trim
from ledgerline.functions.text import clean_text, utrim
from ledgerline.operators.dated import load_dated
from ledgerline.operators.merge import merge_upsert
from ledgerline.operators.topone import keep_one_per_key
from ledgerline.plans.lookups import PRODUCT_ATTRIBUTES
from ledgerline.plans.profit import TARIFF_RATE_COLUMNS
from ledgerline.sources.tables import read_table

MASTER_TEXT = ["product_id", "category_l2", "category_l3", "supplier"]
MASTER_AMOUNTS = ["purchase_price_cny", *TARIFF_RATE_COLUMNS]


# ---------------------------------------------------------------- SKU master changes

def master_versions(sheet: DataFrame) -> DataFrame:
    """One row per SKU (the last sheet row counts) with a content hash of every attribute and rate."""
    rows = sheet.withColumn("product_sku", utrim("product_sku")).where(F.col("product_sku") != "")
    last = keep_one_per_key(rows, ["product_sku"], ["sheet_row"], keep="last")
    fields = {c: hash_text(F.col(c)) for c in MASTER_TEXT}
    fields.update({c: hash_decimal(F.col(c)) for c in MASTER_AMOUNTS})
    return add_fingerprint(last, "content_hash", fields)


def detect_master_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per SKU of either load: ``added``, ``removed``, ``changed`` or ``unchanged``, by content hash.

    Both loads are cut to one row per SKU first, so the full outer join on the
    SKU never multiplies rows.
    """
    o = master_versions(old).select("product_sku", F.col("content_hash").alias("old_hash"),
                                    F.col("sheet_row").alias("old_sheet_row"))
    n = master_versions(new).select("product_sku", F.col("content_hash").alias("new_hash"),
                                    F.col("sheet_row").alias("new_sheet_row"))
    j = o.join(n, "product_sku", "full_outer")
    change = (F.when(F.col("old_hash").isNull(), "added").when(F.col("new_hash").isNull(), "removed")
              .when(F.col("old_hash") == F.col("new_hash"), "unchanged").otherwise("changed"))
    return j.select("product_sku", change.alias("change"), "old_hash", "new_hash", "old_sheet_row",
                    "new_sheet_row")


# ---------------------------------------------------------------- dated lookup loads

LAST_MILE = "尾程"          # logistics type: last-mile delivery
MEDIUM_FREIGHT = "MF"       # logistics category loaded as the last-mile fee table

LOOKUP_LOAD_COLUMNS = ["lookup", "load_outcome", "rows"]


def product_rows(sheet: DataFrame) -> DataFrame:
    """Product table rows from the SKU sheet: key is the SKU without ``-NW``; empty text is NULL."""
    return sheet.select(tariff_key("product_sku").alias("sku"), "sheet_row",
                        *[F.nullif(utrim(c), F.lit("")).alias(c) for c in PRODUCT_ATTRIBUTES[:-1]],
                        F.col("purchase_price_cny").cast("decimal(18,6)").alias("purchase_price_cny")) \
        .where(F.col("sku").isNotNull())


def price_rows(sheet: DataFrame) -> DataFrame:
    return sheet.select(tariff_key("product_sku").alias("sku"), "sheet_row",
                        *[F.col(c).cast("decimal(18,6)").alias(c) for c in MASTER_AMOUNTS]) \
        .where(F.col("sku").isNotNull())


def last_mile_rows(fees: DataFrame) -> DataFrame:
    """Last-mile fee sheet rows: type 尾程, category MF, keyed by SKU and site."""
    f = fees.where((utrim("logistics_type") == LAST_MILE) & (utrim("logistics_category") == MEDIUM_FREIGHT))
    return f.select(utrim("sku").alias("sku"), F.upper(utrim("site_code")).alias("site_code"), "id",
                    *[F.col(c).cast("decimal(10,2)").alias(c) for c in ("fee_rmb", "fee_eur", "fee_usd")])


def owner_rows(owners: DataFrame) -> DataFrame:
    """Owner sheet rows that name an owner, keyed by SKU, platform, site and mapping type."""
    return owners.where(F.nullif(utrim("sales_owner"), F.lit("")).isNotNull()).select(
        *[utrim(c).alias(c) for c in ("sku", "platform", "site_code", "mapping_type")], "id",
        utrim("sales_owner").alias("sales_owner"), utrim("sales_manager").alias("sales_manager"))


def load_lookup_tables(sku_sheet: DataFrame, fee_sheet: DataFrame, owner_sheet: DataFrame, as_of: dt.date,
                       state: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The product, price, last-mile fee and owner tables after loading the sheets on ``as_of``.

    Products are upserted by SKU: new SKUs insert whole, and on a known SKU
    only product id, categories, supplier and purchase price change. Prices,
    last-mile fees and owners are dated tables: a changed row closes the
    open one at ``as_of`` and takes effect from ``as_of``.
    """
    state = state or {}
    prods = keep_one_per_key(product_rows(sku_sheet), ["sku"], ["sheet_row"], keep="last").drop("sheet_row")
    products = merge_upsert(state.get("products"), prods, ["sku"])
    out = {"products": products.withColumn("load_outcome", F.lit("loaded"))}
    out["prices"] = load_dated(state.get("prices"), price_rows(sku_sheet), ["sku"], MASTER_AMOUNTS, as_of,
                               ["sheet_row"])
    out["last_mile_fees"] = load_dated(state.get("last_mile_fees"), last_mile_rows(fee_sheet), ["sku", "site_code"],
                                       ["fee_rmb", "fee_eur", "fee_usd"], as_of, ["id"])
    out["owners"] = load_dated(state.get("owners"), owner_rows(owner_sheet),
                               ["sku", "platform", "site_code", "mapping_type"], ["sales_owner", "sales_manager"],
                               as_of, ["id"])
    return out


def lookup_load_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(lookup, load_outcome, rows) over the loaded tables."""
    out = None
    for name, df in tables.items():
        c = df.groupBy("load_outcome").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("lookup"), "load_outcome", "rows")
        out = c if out is None else out.unionByName(c)
    return out


def load_lookup_tables_from_tables(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    sheet = read_table(spark, root, "sku_master")
    fees = read_table(spark, root, "logistics_fees")
    owners = read_table(spark, root, "owner_rules")
    return lookup_load_counts(load_lookup_tables(sheet, fees, owners, as_of))


_SQL_SKU_KEY = "nullif(regexp_replace(nullif(" + sql_trim("product_sku") + ", ''), '(?i)-NW$', ''), '')"

# Rows per lookup of a first load: one per distinct cleaned key of each sheet.
LOAD_LOOKUP_TABLES_SQL = f"""
WITH p AS (SELECT DISTINCT {_SQL_SKU_KEY} AS sku FROM sku_master),
f AS (SELECT DISTINCT {sql_trim('sku')} AS sku, upper({sql_trim('site_code')}) AS site FROM logistics_fees
      WHERE {sql_trim('logistics_type')} = '{LAST_MILE}' AND {sql_trim('logistics_category')} = '{MEDIUM_FREIGHT}'),
o AS (SELECT DISTINCT {sql_trim('sku')} AS sku, {sql_trim('platform')} AS platform,
             {sql_trim('site_code')} AS site, {sql_trim('mapping_type')} AS mapping_type FROM owner_rules
      WHERE nullif({sql_trim('sales_owner')}, '') IS NOT NULL)
SELECT 'products' AS lookup, 'loaded' AS load_outcome, count(*) AS rows FROM p WHERE sku IS NOT NULL HAVING count(*) > 0
UNION ALL SELECT 'prices', 'new', count(*) FROM p WHERE sku IS NOT NULL HAVING count(*) > 0
UNION ALL SELECT 'last_mile_fees', 'new', count(*) FROM f HAVING count(*) > 0
UNION ALL SELECT 'owners', 'new', count(*) FROM o HAVING count(*) > 0
"""


# ---------------------------------------------------------------- price sheets

FIRST_LEG_PREFIX = "first_leg_"
DUTY_PREFIX = "duty_"
PRICE_SHEET_COLUMNS = ["import_batch_id", "source_row_no", "sku", "purchase_price_cny", "first_leg_cny",
                       "duty_cny"]


def _pack(df: DataFrame, prefix: str) -> Column:
    """Every column named ``prefix<market>_cny`` as a map of market to rate; NULL rates are left out."""
    cols = sorted(c for c in df.columns if c.startswith(prefix) and c.endswith("_cny"))
    if not cols:
        return F.create_map().cast("map<string,decimal(18,6)>")
    names = F.array(*[F.lit(c[len(prefix):-len("_cny")]) for c in cols])
    values = F.array(*[F.col(c).cast("decimal(18,6)") for c in cols])
    pairs = F.filter(F.arrays_zip(names.alias("k"), values.alias("v")), lambda p: p["v"].isNotNull())
    return F.map_from_entries(pairs)


def ingest_price_sheets(sheet: DataFrame, batch: str) -> DataFrame:
    """Pricing rows stamped with the batch id and sheet row, with open-ended rate columns packed into maps.

    Any column ``first_leg_<market>_cny`` or ``duty_<market>_cny`` becomes an
    entry of ``first_leg_cny`` or ``duty_cny``, so a sheet that gains a market
    needs no schema change. Rows are unique on (batch, sheet row).
    """
    return sheet.select(F.lit(batch).alias("import_batch_id"), F.col("sheet_row").alias("source_row_no"),
                        clean_text("product_sku", 128).alias("sku"),
                        F.col("purchase_price_cny").cast("decimal(18,6)").alias("purchase_price_cny"),
                        _pack(sheet, FIRST_LEG_PREFIX).alias("first_leg_cny"),
                        _pack(sheet, DUTY_PREFIX).alias("duty_cny"))


def ingest_price_sheets_from_tables(spark: SparkSession, root: str, batch: str = "20260701_000000") -> DataFrame:
    return ingest_price_sheets(read_table(spark, root, "sku_master"), batch)


def _sql_pack(prefix: str, markets: list[str]) -> str:
    entries = ", ".join(f"{{'k': '{m}', 'v': CAST({prefix}{m}_cny AS DECIMAL(18,6))}}" for m in sorted(markets))
    return f"map_from_entries(list_filter([{entries}], lambda e: e.v IS NOT NULL))"


# Pricing rows of the SKU sheet stamped with the default batch, rate columns packed per market.
INGEST_PRICE_SHEETS_SQL = f"""
SELECT '20260701_000000' AS import_batch_id, sheet_row AS source_row_no, {sql_clean('product_sku', 128)} AS sku,
       CAST(purchase_price_cny AS DECIMAL(18,6)) AS purchase_price_cny,
       {_sql_pack('first_leg_', ['eu_au', 'us', 'uk', 'ca', 'jp'])} AS first_leg_cny,
       {_sql_pack('duty_', ['eu', 'us', 'uk', 'ca_au', 'jp'])} AS duty_cny
FROM sku_master
"""


# ---------------------------------------------------------------- Temu order details

DETAIL_HASH_FIELDS = ("ref_no", "sku_key", "sku_quantity", "pay_currency", "unit_price_pay", "sales_receipt",
                      "shipping_receipt", "income_estimate")
DETAIL_FILLS = ("order_no", "warehouse_sku", "product_sku", "shop_name_en", "shop_alias", "platform_site")
DETAIL_COLUMNS = ["line_hash", "ref_no", "sku_key", "sku_quantity", "pay_currency", "unit_price_pay",
                  "sales_receipt", "shipping_receipt", "income_estimate", *DETAIL_FILLS, "fill_outcome"]


def detail_rows(items: DataFrame) -> DataFrame:
    """Temu order detail rows from stored order items, with a content hash; repeats keep the highest id."""
    rows = items.select(
        "id", clean_text("order_no", 128).alias("ref_no"), clean_text("sku_id", 255).alias("sku_key"),
        F.col("quantity").cast("int").alias("sku_quantity"), F.upper(utrim("currency")).alias("pay_currency"),
        F.col("declared_price").cast("decimal(18,6)").alias("unit_price_pay"),
        F.col("sales_revenue").cast("decimal(18,6)").alias("sales_receipt"),
        F.col("shipping_income").cast("decimal(18,6)").alias("shipping_receipt"),
        F.col("expected_income").cast("decimal(18,6)").alias("income_estimate"))
    fields = {c: hash_text(F.col(c).cast("string")) for c in DETAIL_HASH_FIELDS}
    return add_fingerprint(rows, "line_hash", fields)


def ingest_order_details(items: DataFrame, shipments: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Order detail rows upserted by hash, then filled from the Temu shipment with the same reference number.

    The fill takes, per reference number, the earliest Temu shipment line by
    row id: ERP order number, warehouse and product SKU, shop name, alias and
    site. Blank reference numbers never join. ``fill_outcome`` is ``filled``
    or ``no_shipment``.
    """
    from ledgerline.functions.skus import extract_resale_skus
    merged = merge_upsert(target, detail_rows(items), ["line_hash"], order=["id"])
    prod, _ = extract_resale_skus("warehouse_sku", "platform_sku")
    s = shipments.where(F.col("platform") == "semitemu").select(
        F.nullif(utrim("ref_no"), F.lit("")).alias("_ref"), "row_id", "order_no", "warehouse_sku",
        prod.alias("product_sku"), "shop_name_en", "shop_alias", "platform_site").where(F.col("_ref").isNotNull())
    first = keep_one_per_key(s, ["_ref"], ["row_id"], keep="first").drop("row_id")
    first = first.select("_ref", *[F.col(c).alias("_s_" + c) for c in DETAIL_FILLS])
    j = merged.join(first, merged["ref_no"] == first["_ref"], "left")
    return j.select(*[c for c in merged.columns if c not in DETAIL_FILLS],
                    *[F.col("_s_" + c).alias(c) for c in DETAIL_FILLS],
                    F.when(F.col("_ref").isNotNull(), "filled").otherwise("no_shipment").alias("fill_outcome"))


def ingest_order_details_from_tables(spark: SparkSession, root: str) -> DataFrame:
    from ledgerline.plans.shipments import shipment_table
    stored = shipment_table(spark, root, ["row_id", "ref_no", "order_no", "platform", "warehouse_sku",
                                          "platform_sku", "shop_name_en", "shop_alias", "platform_site"])
    items = read_table(spark, root, "marketplace_orders")
    return ingest_order_details(items, stored).select(*DETAIL_COLUMNS)
