"""Shipment export ingestion: cleaning, fingerprints, the shipment table, shops and SKU mappings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.fingerprint import add_fingerprint, fingerprint, hash_text
from ledgerline.functions.numbers import DECIMAL_TEXT, parse_rate
from ledgerline.functions.skus import canonical_listing_sku, RESALE_PREFIX
from ledgerline.functions.sqltext import sql_clean, sql_trim
from ledgerline.functions.text import clean_text, normalize_id_list, not_blank
from ledgerline.functions.times import report_period
from ledgerline.operators.merge import merge_insert_new, merge_upsert
from ledgerline.operators.topone import keep_one_per_key
from ledgerline.sources.tables import read_table

RESEND = "重发订单"          # order type: resend (replacement)
SALE = "销售订单"            # order type: sale
SINGLE_ITEM = "一票一件"     # pick type: one item per parcel
MULTI_ITEM = "一票多件多个"  # pick type: several items per parcel
DISTRIBUTION_MARK = "分销"   # inside a warehouse name: distribution (reseller) stock
TEMU = "semitemu"

# Stored widths of the shipment text columns, in characters.
TEXT_WIDTHS = {
    "platform": 64, "platform_site": 64, "order_type": 64, "order_offline_type": 64,
    "shop_name_en": 128, "shop_alias": 128, "order_no": 128, "warehouse_sku": 128,
    "provider_order_no": 128, "orig_sales_order_no": 128,
    "warehouse_name": 255, "platform_sku": 255, "tracking_no": 255, "shipping_method": 255, "consignee": 255,
    "product_name": 512, "pay_currency": 16, "base_currency": 16, "cs_remark": 2048,
}

# The eight fields whose content identifies a shipment line.
HASH_FIELDS = ("platform", "platform_site", "shop_name_en", "ref_no", "order_no", "warehouse_sku",
               "platform_sku", "item_id")

SOURCE_ORDER = ("import_batch", "file_name", "row_no", "row_id")

STORED_COLUMNS = (
    "line_hash", "row_id", "import_batch", "order_no", "ref_no", "platform", "platform_site", "shop_name_en",
    "warehouse_sku", "platform_sku", "item_id", "order_type", "warehouse_sku_qty", "order_total_base",
    "distribution_lev",
)


def conform_shipments(raw: DataFrame) -> DataFrame:
    """Clean every text column to its stored width; blank text is NULL, blank ref_no is ''.

    item_id is put in canonical order; other columns pass through unchanged.
    """
    out = []
    for c in raw.columns:
        if c in TEXT_WIDTHS:
            out.append(clean_text(c, TEXT_WIDTHS[c]).alias(c))
        elif c == "ref_no":
            out.append(clean_text(c, 128, empty_as="").alias(c))
        elif c == "item_id":
            out.append(normalize_id_list(c).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def with_line_hash(clean: DataFrame) -> DataFrame:
    """Conformed shipment rows with their ``line_hash``; blank ref_no counts as null, and text isn't trimmed again where it was cut."""
    return add_fingerprint(clean, "line_hash", {f: F.nullif(F.col(f), F.lit("")) for f in HASH_FIELDS})


def is_valid_shipment(clean: DataFrame) -> Column:
    return F.col("order_no").isNotNull() & F.col("warehouse_sku").isNotNull()


def distribution_flag(warehouse_name: Column | str) -> Column:
    """1 when the warehouse name contains the distribution marker, else 0."""
    c = F.col(warehouse_name) if isinstance(warehouse_name, str) else warehouse_name
    return F.when(F.coalesce(c.contains(DISTRIBUTION_MARK), F.lit(False)), 1).otherwise(0).cast("int")


def reject_reason_shipment() -> Column:
    return (F.when(F.col("order_no").isNull() & F.col("warehouse_sku").isNull(), "missing order_no and warehouse_sku")
            .when(F.col("order_no").isNull(), "missing order_no")
            .when(F.col("warehouse_sku").isNull(), "missing warehouse_sku"))


def split_shipments(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with line_hash and distribution_lev, rejected rows with a reason)."""
    clean = conform_shipments(raw)
    valid = with_line_hash(clean.where(is_valid_shipment(clean)))
    if "warehouse_name" in clean.columns:
        valid = valid.withColumn("distribution_lev", distribution_flag("warehouse_name"))
    rejects = clean.where(~is_valid_shipment(clean)).withColumn("reject_reason", reject_reason_shipment())
    return valid, rejects


def ingest_shipments(raw: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """New state of the shipment table after merging a batch of export rows.

    One row per line_hash, taken whole from the last row in source order
    (import batch, file, sheet row, row id); later exports replace earlier
    ones, NULLs included. Merging the same rows again changes nothing.
    """
    valid, _ = split_shipments(raw)
    return merge_upsert(target, valid, ["line_hash"], order=list(SOURCE_ORDER), keep_newer=True)


def shipment_table(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The stored shipment table built from all export rows under ``root``.

    Only ``columns`` (plus what the fingerprint and the ordering need) are read.
    """
    need = set(HASH_FIELDS) | set(SOURCE_ORDER) | {"warehouse_name"}
    if columns is not None:
        need |= set(columns) - {"line_hash", "distribution_lev"}
        raw = read_table(spark, root, "shipment_lines", sorted(need), spread=True)
    else:
        raw = read_table(spark, root, "shipment_lines", spread=True)
    stored = ingest_shipments(raw)
    if columns is not None:
        keep = ["line_hash"] + [c for c in columns if c != "line_hash"]
        stored = stored.select(*keep)
    return stored


def ingest_shipments_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return shipment_table(spark, root, list(STORED_COLUMNS))


def clean_shipment_text_from_tables(spark: SparkSession, root: str) -> DataFrame:
    cols = ["platform", "platform_site", "shop_name_en", "order_no", "warehouse_sku", "warehouse_name",
            "platform_sku", "product_name", "cs_remark"]
    raw = read_table(spark, root, "shipment_lines", ["row_id"] + cols)
    return raw.select("row_id", *[clean_text(c, TEXT_WIDTHS[c]).alias(c) for c in cols])


def normalize_item_ids_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "shipment_lines", ["row_id", "item_id"])
    return raw.select("row_id", normalize_id_list("item_id").alias("item_id_norm"))


def fingerprint_shipments_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "shipment_lines", ["row_id", *HASH_FIELDS], spread=True)
    return with_line_hash(conform_shipments(raw)).select("row_id", "line_hash")


def flag_distribution_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "shipment_lines", ["row_id", "warehouse_name"])
    return raw.select("row_id", distribution_flag("warehouse_name").alias("distribution_lev"))


def profit_eligible(order_type: Column, order_total_base: Column) -> Column:
    """Resends always get a profit row; other lines only with a positive EUR total."""
    return (F.coalesce(order_type == RESEND, F.lit(False))
            | (F.coalesce(order_total_base, F.lit(0)) > 0))


def filter_profit_eligible_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "shipment_lines", ["row_id", "order_type", "order_total_base"])
    ot = clean_text("order_type", TEXT_WIDTHS["order_type"])
    return raw.where(profit_eligible(ot, F.col("order_total_base"))).select("row_id", ot.alias("order_type"))


def parse_margin_rates_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "shipment_lines", ["row_id", "gross_margin_rate"])
    return raw.select("row_id", parse_rate("gross_margin_rate").alias("gross_margin_rate"))


def canonical_listing_skus_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "shipment_lines", ["row_id", "platform_sku"])
    return raw.select("row_id", canonical_listing_sku("platform_sku").alias("seller_sku"))


def assign_report_period(lines: DataFrame, run_date: dt.date, kind: str = "daily") -> DataFrame:
    """Lines whose ship date falls in the report period of ``run_date``."""
    start, end = report_period(run_date, kind)
    d = F.to_date("ship_time")
    return (lines.where(d.between(F.lit(start), F.lit(end)))
            .select("row_id", F.lit(start).alias("period_start"), F.lit(end).alias("period_end")))


def assign_report_period_from_tables(spark: SparkSession, root: str, run_date: dt.date = dt.date(2026, 6, 2),
                                     kind: str = "daily") -> DataFrame:
    start, end = report_period(run_date, kind)
    raw = read_table(spark, root, "shipment_lines", ["row_id", "ship_time"],
                     where=(F.col("ship_time") >= F.lit(dt.datetime.combine(start, dt.time())))
                     & (F.col("ship_time") < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time()))))
    return assign_report_period(raw, run_date, kind)


# ---------------------------------------------------------------- duplicates and load counts

def duplicate_report(valid: DataFrame) -> DataFrame:
    """Per file: rows, distinct fingerprints, repeated groups, surplus rows and the repeats' row numbers."""
    groups = valid.groupBy("file_name", "line_hash").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("row_no")).alias("rows"))
    rep = F.when(F.col("n") > 1, F.struct(F.col("rows")[0].alias("first"), F.col("rows").alias("rows")))
    per_file = groups.groupBy("file_name").agg(
        F.sum("n").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_hashes"),
        F.count_if(F.col("n") > 1).alias("duplicate_groups"),
        F.sort_array(F.collect_list(rep)).alias("_reps"))
    return per_file.select(
        "file_name", F.col("total_rows").cast("bigint"), "distinct_hashes", "duplicate_groups",
        (F.col("total_rows") - F.col("distinct_hashes")).cast("bigint").alias("surplus_rows"),
        F.transform("_reps", lambda r: r["rows"]).alias("duplicate_rows"))


def duplicate_report_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "shipment_lines", ["file_name", "row_no", "row_id", *HASH_FIELDS], spread=True)
    valid, _ = split_shipments(raw)
    return duplicate_report(valid)


# ---------------------------------------------------------------- shops

def shop_hash(platform: Column, platform_site: Column, shop_name_en: Column) -> Column:
    """Fingerprint of a shop key (exact, case-sensitive)."""
    return fingerprint({"platform": hash_text(platform, 64), "platform_site": hash_text(platform_site, 64),
                        "shop_name_en": hash_text(shop_name_en, 128)})


def discover_shops(valid: DataFrame, shops: DataFrame) -> DataFrame:
    """Shops seen in valid shipment rows that the shop master does not know yet.

    The key is the cleaned (platform, site, shop name); the first source row of
    each key gives alias, currency and rate. Known shops are matched by the
    same fingerprint over their own columns.
    """
    seen = (valid.where(F.col("platform").isNotNull() & F.col("shop_name_en").isNotNull())
            .withColumn("shop_hash", shop_hash(F.col("platform"), F.col("platform_site"), F.col("shop_name_en"))))
    first = keep_one_per_key(
        seen.select("shop_hash", "platform", "platform_site", "shop_name_en", "shop_alias",
                    F.coalesce("base_currency", "pay_currency").alias("currency"),
                    F.coalesce(F.col("fx_rate_to_base"), F.lit(0)).cast("decimal(18,8)").alias("fx_rate"),
                    *SOURCE_ORDER),
        ["shop_hash"], list(SOURCE_ORDER), keep="first")
    known = shops.select(shop_hash(F.col("platform"), F.col("platform_site"), F.col("shop_name_en")).alias("shop_hash"))
    new = first.join(known, "shop_hash", "left_anti")
    return new.select("shop_hash", "platform", "platform_site", "shop_name_en", "shop_alias", "currency", "fx_rate",
                      F.lit("").alias("market_region"), F.lit("").alias("market_code"))


def add_shops(shops: DataFrame, new: DataFrame) -> DataFrame:
    """The shop master with new shops appended; existing shops never change."""
    stored = shops.withColumn("shop_hash", shop_hash(F.col("platform"), F.col("platform_site"), F.col("shop_name_en")))
    return stored.unionByName(new, allowMissingColumns=True)


def discover_shops_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "shipment_lines",
                     ["platform", "platform_site", "shop_name_en", "shop_alias", "order_no", "warehouse_sku",
                      "base_currency", "pay_currency", "fx_rate_to_base", *SOURCE_ORDER], spread=True)
    clean = conform_shipments(raw)
    valid = clean.where(is_valid_shipment(clean))
    shops = read_table(spark, root, "shops", ["platform", "platform_site", "shop_name_en"])
    return discover_shops(valid, shops)


# ---------------------------------------------------------------- SKU mappings

MAPPING_KEY = ("partner_code", "partner_type", "shop_hash", "seller_sku", "warehouse_sku", "mapping_type")
MAPPING_COLUMNS = ("partner_type", "partner_code", "partner_name", "shop_hash", "seller_sku", "warehouse_sku",
                   "mapping_type", "product_sku", "market_region", "market_code")


def derive_sku_mappings(valid: DataFrame, shop_markets: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Warehouse and platform SKU mappings from single-item lines; the first row per key wins.

    ``shop_markets`` has (shop_hash, market_region, market_code), one row per
    hash. The full unique key includes partner_name, but the smaller key
    without it already decides, so it is the only one applied.
    """
    src = valid.where(
        F.coalesce(F.col("order_offline_type") == SINGLE_ITEM, F.lit(False))
        & (F.col("distribution_lev") == 0)
        & ~F.coalesce(F.lower("warehouse_sku").startswith(RESALE_PREFIX), F.lit(False)))
    seller = canonical_listing_sku("platform_sku")
    base = src.select(*SOURCE_ORDER, "platform", "warehouse_name", "warehouse_sku", "shop_alias",
                      shop_hash(F.col("platform"), F.col("platform_site"), F.col("shop_name_en")).alias("_hash"),
                      seller.alias("_seller"))
    wh = base.select(*SOURCE_ORDER, F.lit("warehouse").alias("partner_type"), F.col("platform").alias("partner_code"),
                     F.coalesce("warehouse_name", F.lit("")).alias("partner_name"), F.lit("").alias("shop_hash"),
                     F.lit("").alias("seller_sku"), "warehouse_sku", F.lit("single").alias("mapping_type"),
                     F.col("warehouse_sku").alias("product_sku"), F.lit(0).alias("_side"))
    pf = (base.where(F.col("platform").isNotNull() & F.col("_seller").isNotNull())
          .select(*SOURCE_ORDER, F.lit("platform").alias("partner_type"), F.col("platform").alias("partner_code"),
                  F.coalesce("shop_alias", F.lit("")).alias("partner_name"), F.col("_hash").alias("shop_hash"),
                  F.col("_seller").alias("seller_sku"), F.lit("").alias("warehouse_sku"),
                  F.lit("single").alias("mapping_type"), F.col("warehouse_sku").alias("product_sku"),
                  F.lit(1).alias("_side")))
    rows = wh.unionByName(pf)
    order = [*SOURCE_ORDER, "_side"]
    picked = merge_insert_new(None, rows, list(MAPPING_KEY), order)
    markets = shop_markets.select("shop_hash", "market_region", "market_code")
    out = (picked.join(markets, "shop_hash", "left")
           .select(*[F.when(F.col("partner_type") == "platform", F.col(c)).alias(c)
                     if c in ("market_region", "market_code") else F.col(c) for c in MAPPING_COLUMNS]))
    if existing is not None:
        out = merge_insert_new(existing, out.withColumn("_o", F.lit(0)), list(MAPPING_KEY), ["_o"]).drop("_o")
    return out


def shop_markets(shops: DataFrame, new_shops: DataFrame | None = None) -> DataFrame:
    """(shop_hash, market_region, market_code): lowest id per hash, then newly added shops."""
    known = keep_one_per_key(
        shops.select(shop_hash(F.col("platform"), F.col("platform_site"), F.col("shop_name_en")).alias("shop_hash"),
                     "market_region", "market_code", "id"),
        ["shop_hash"], ["id"], keep="first").drop("id")
    if new_shops is None:
        return known
    return known.unionByName(new_shops.select("shop_hash", "market_region", "market_code"))


def derive_sku_mappings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "shipment_lines",
                     ["platform", "platform_site", "shop_name_en", "shop_alias", "order_no", "warehouse_sku",
                      "warehouse_name", "platform_sku", "order_offline_type", "base_currency", "pay_currency",
                      "fx_rate_to_base", *SOURCE_ORDER], spread=True)
    clean = conform_shipments(raw)
    valid = clean.where(is_valid_shipment(clean)).withColumn("distribution_lev", distribution_flag("warehouse_name"))
    shops = read_table(spark, root, "shops", ["id", "platform", "platform_site", "shop_name_en",
                                              "market_region", "market_code"])
    return derive_sku_mappings(valid, shop_markets(shops))


# ---------------------------------------------------------------- bundles

def derive_bundles(valid: DataFrame) -> DataFrame:
    """Bundle listings as component SKUs with per-bundle quantities.

    Lines that are not single-item and whose listing has '+' or the
    multi-item pick type, grouped by (shop, order, listing SKU).
    """
    lines = valid.where(
        ~F.coalesce(F.col("order_offline_type") == SINGLE_ITEM, F.lit(False))
        & (F.coalesce(F.col("platform_sku").contains("+"), F.lit(False))
           | F.coalesce(F.col("order_offline_type") == MULTI_ITEM, F.lit(False))))
    key = ["shop_name_en", "order_no", "platform_sku"]
    per_sku = lines.groupBy(*key, "warehouse_sku").agg(
        F.sum(F.coalesce(F.col("warehouse_sku_qty"), F.lit(0))).cast("bigint").alias("shipped"))
    groups = per_sku.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("warehouse_sku").alias("sku"), "shipped"))).alias("comps"))
    segs = F.transform(F.split(F.coalesce("platform_sku", F.lit("")), ","), lambda s: F.trim(s))
    repeat = F.when(F.size(F.array_distinct(segs)) == 1, F.size(segs)).otherwise(F.lit(1)).cast("bigint")
    g = groups.withColumn("repeat", repeat).withColumn(
        "total", F.aggregate("comps", F.lit(0).cast("bigint"), lambda acc, c: acc + c["shipped"]))
    n = F.size("comps").cast("bigint")

    def qty(c: Column) -> Column:
        r, tot, s = F.col("repeat"), F.col("total"), c["shipped"]
        q = (F.when(s % r == 0, s / r)
             .when(tot % (r * n) == 0, tot / (r * n))
             .when(n == 1, F.floor(s / r))
             .otherwise(F.lit(1)))
        return F.greatest(q.cast("bigint"), F.lit(1)).cast("int")

    comps = F.transform("comps", lambda c: F.struct(c["sku"].alias("product_sku"), qty(c).alias("qty")))
    return g.select(*key, F.col("repeat").cast("int").alias("repeat"), comps.alias("components"))


def derive_bundles_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "shipment_lines",
                     ["shop_name_en", "order_no", "platform_sku", "warehouse_sku", "warehouse_sku_qty",
                      "order_offline_type"])
    clean = conform_shipments(raw)
    return derive_bundles(clean.where(is_valid_shipment(clean)))


# ---------------------------------------------------------------- mapping rules

def check_mapping_rules(mappings: DataFrame) -> DataFrame:
    """Mapping rows that break a consistency rule, with the list of rules broken.

    Rules: partner type is 'warehouse' or 'platform'; mapping type is 'single'
    or 'bundle'; only the SKU side matching the partner type is filled; a
    bundle carries components and a single row does not.
    """
    filled_wh = F.coalesce(F.col("warehouse_sku") != "", F.lit(False))
    filled_seller = F.coalesce(F.col("seller_sku") != "", F.lit(False))
    has_comp = (F.col("component_info").isNotNull() if "component_info" in mappings.columns else F.lit(False))
    checks = F.array(
        F.when(~F.coalesce(F.col("partner_type").isin("warehouse", "platform"), F.lit(False)), F.lit("partner_type")),
        F.when(~F.coalesce(F.col("mapping_type").isin("single", "bundle"), F.lit(False)), F.lit("mapping_type")),
        F.when(~(((F.col("partner_type") == "warehouse") & filled_wh & ~filled_seller)
                 | ((F.col("partner_type") == "platform") & filled_seller & ~filled_wh)), F.lit("sku_side")),
        F.when(~(((F.col("mapping_type") == "single") & ~has_comp)
                 | ((F.col("mapping_type") == "bundle") & has_comp)), F.lit("payload")))
    return (mappings.withColumn("violations", F.array_compact(checks))
            .where(F.size("violations") > 0))


def check_mapping_rules_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return check_mapping_rules(derive_sku_mappings_from_tables(spark, root))


def upgrade_legacy_mappings(old: DataFrame) -> DataFrame:
    """Old (platform, platform_sku, product_sku) mapping rows in the partner-based layout.

    They become active platform / single rows: partner_code is the platform,
    seller_sku the platform SKU, shop_hash empty, warehouse_sku cleared so the
    row satisfies the SKU-side rule.
    """
    return old.select(
        F.lit("platform").alias("partner_type"), F.col("platform").alias("partner_code"),
        F.coalesce(F.col("partner_name") if "partner_name" in old.columns else F.lit(None), F.lit("")).alias(
            "partner_name"),
        F.lit("").alias("shop_hash"), F.col("platform_sku").alias("seller_sku"), F.lit("").alias("warehouse_sku"),
        F.lit("single").alias("mapping_type"), F.col("product_sku"), F.lit(1).alias("is_active"))


def _sql_item_ids(expr: str) -> str:
    t = f"nullif(substring({sql_trim(expr)}, 1, 128), '')"
    parts = (f"list_filter(list_transform(string_split_regex({t}, '[,，]'), lambda x: {sql_trim('x')}), "
             f"lambda x: x <> '')")
    return (f"CASE WHEN regexp_matches({t}, '[,，]') "
            f"THEN nullif(substring(array_to_string(list_sort({parts}), ','), 1, 128), '') ELSE {t} END")


_CLEAN = {f: (sql_clean(f, TEXT_WIDTHS[f]) if f in TEXT_WIDTHS else
              (sql_clean(f, 128) if f == "ref_no" else _sql_item_ids(f))) for f in HASH_FIELDS}
_JSON_ARGS = ", ".join(f"'{f}', {_CLEAN[f]}" for f in sorted(HASH_FIELDS))

# The content fingerprint of every shipment row, via DuckDB's own JSON writer and SHA-256.
FINGERPRINT_SHIPMENTS_SQL = f"""
SELECT row_id, sha256(json_object({_JSON_ARGS})::VARCHAR) AS line_hash FROM shipment_lines
"""

# The shipment rows that have an order number and a SKU, with their fingerprint.
VALID_SHIPMENTS_SQL = f"""
SELECT *, sha256(json_object({_JSON_ARGS})::VARCHAR) AS line_hash FROM shipment_lines
WHERE {sql_clean('order_no', 128)} IS NOT NULL AND {sql_clean('warehouse_sku', 128)} IS NOT NULL
"""

# The shipment table: the last valid row per fingerprint in source order.
INGEST_SHIPMENTS_SQL = f"""
WITH v AS ({VALID_SHIPMENTS_SQL})
SELECT line_hash, row_id, import_batch, {sql_clean('order_no', 128)} AS order_no,
       coalesce({sql_clean('ref_no', 128)}, '') AS ref_no, {sql_clean('platform', 64)} AS platform,
       {sql_clean('platform_site', 64)} AS platform_site, {sql_clean('shop_name_en', 128)} AS shop_name_en,
       {sql_clean('warehouse_sku', 128)} AS warehouse_sku, {sql_clean('platform_sku', 255)} AS platform_sku,
       {_sql_item_ids('item_id')} AS item_id, {sql_clean('order_type', 64)} AS order_type,
       warehouse_sku_qty, order_total_base,
       CASE WHEN coalesce(contains(warehouse_name, '分销'), false) THEN 1 ELSE 0 END AS distribution_lev
FROM v
QUALIFY row_number() OVER (PARTITION BY line_hash ORDER BY import_batch DESC, file_name DESC, row_no DESC,
                                                          row_id DESC) = 1
"""

# Item id lists in canonical order.
NORMALIZE_ITEM_IDS_SQL = f"SELECT row_id, {_sql_item_ids('item_id')} AS item_id_norm FROM shipment_lines"

# The distribution flag of every shipment row.
FLAG_DISTRIBUTION_SQL = """
SELECT row_id, CASE WHEN coalesce(contains(warehouse_name, '分销'), false) THEN 1 ELSE 0 END AS distribution_lev
FROM shipment_lines
"""

# Shipment rows that get a profit row.
FILTER_PROFIT_ELIGIBLE_SQL = f"""
SELECT row_id, {sql_clean('order_type', 64)} AS order_type FROM shipment_lines
WHERE coalesce({sql_clean('order_type', 64)} = '重发订单', false) OR coalesce(order_total_base, 0) > 0
"""

# Trimmed and cut shipment text.
CLEAN_SHIPMENT_TEXT_SQL = "SELECT row_id, " + ", ".join(
    f"{sql_clean(c, TEXT_WIDTHS[c])} AS {c}" for c in ("platform", "platform_site", "shop_name_en", "order_no",
                                                       "warehouse_sku", "warehouse_name", "platform_sku",
                                                       "product_name", "cs_remark")) + " FROM shipment_lines"

_RATE = f"nullif(replace({sql_trim('gross_margin_rate')}, ',', ''), '')"
_RATE_DIGITS = sql_trim(f"regexp_replace({_RATE}, '%$', '')")
_RATE_NUM = f"CASE WHEN ends_with({_RATE}, '%') THEN {_RATE_DIGITS} ELSE {_RATE} END"
_RATE_VALUE = f"CASE WHEN regexp_matches({_RATE_NUM}, '{DECIMAL_TEXT}') THEN TRY_CAST({_RATE_NUM} AS DECIMAL(30,12)) END"

# Margin-rate text of every shipment row as a ratio; a percent sign scales by 0.01 (no division, so no doubles).
PARSE_MARGIN_RATES_SQL = f"""
SELECT row_id,
       TRY_CAST(round(CASE WHEN ends_with({_RATE}, '%') THEN {_RATE_VALUE} * 0.01 ELSE {_RATE_VALUE} END, 6)
                AS DECIMAL(10,6)) AS gross_margin_rate
FROM shipment_lines
"""
