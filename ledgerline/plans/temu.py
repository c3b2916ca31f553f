"""Temu order items: matching shipment lines to items, repricing, manual price overrides and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import fixed_rate, normalize_currency, to_eur_fixed
from ledgerline.functions.text import clean_text, not_blank, utrim
from ledgerline.operators.merge import differs, merge_upsert
from ledgerline.operators.topone import keep_one_per_key
from ledgerline.plans.shipments import RESEND, SALE, SOURCE_ORDER, TEMU, shipment_table
from ledgerline.sources.tables import read_table

REPRICE_COLUMNS = ["pay_currency", "fx_rate_to_base", "unit_price_pay", "order_goods_pay", "order_total_pay",
                   "platform_shipping_pay", "unit_price_base", "order_goods_base", "order_total_base",
                   "platform_shipping_base"]
# (shipment pay column, item column) pairs copied by repricing.
PAY_FROM_ITEM = [("unit_price_pay", "declared_price"), ("order_goods_pay", "order_payment"),
                 ("order_total_pay", "sales_revenue"), ("platform_shipping_pay", "shipping_income")]
PAY_TO_BASE = [("unit_price_pay", "unit_price_base"), ("order_goods_pay", "order_goods_base"),
               ("order_total_pay", "order_total_base"), ("platform_shipping_pay", "platform_shipping_base")]

ITEM_COLUMNS = ["id", "order_no", "sku_id", "warehouse_sku", "quantity", "currency", "declared_price",
                "order_payment", "sales_revenue", "shipping_income", "expected_income", "file_name"]


def latest_items(items: DataFrame) -> DataFrame:
    """One item per trimmed (order_no, sku_id): the highest id; adds ``_ik_order``, ``_ik_sku``."""
    keyed = items.withColumn("_ik_order", F.nullif(utrim("order_no"), F.lit(""))) \
                 .withColumn("_ik_sku", F.nullif(utrim("sku_id"), F.lit("")))
    return keep_one_per_key(keyed, ["_ik_order", "_ik_sku"], ["id"], keep="last")


def match_items(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Each line with its item: by line_hash when the item has one, else by (ref_no, platform_sku).

    Adds ``item`` (a struct of the item row, NULL when unmatched) and
    ``match_kind`` ('hash', 'key' or NULL). Both lookups go to sides cut to one
    row per key, so a line never multiplies; the blank keys never join.
    """
    one = latest_items(items)
    item_struct = F.struct(*[F.col(c) for c in items.columns])
    by_key = one.where(F.col("_ik_order").isNotNull() & F.col("_ik_sku").isNotNull()) \
                .select("_ik_order", "_ik_sku", item_struct.alias("_by_key"))
    l_ = lines.withColumn("_lk_order", F.nullif(utrim("ref_no"), F.lit(""))) \
              .withColumn("_lk_sku", F.nullif(utrim("platform_sku"), F.lit("")))
    j = l_.join(by_key, (l_["_lk_order"] == by_key["_ik_order"]) & (l_["_lk_sku"] == by_key["_ik_sku"]), "left")
    if "line_hash" in items.columns:
        by_hash = keep_one_per_key(items.where(not_blank("line_hash")).withColumn("_ih", utrim("line_hash")),
                                   ["_ih"], ["id"], keep="last").select("_ih", item_struct.alias("_by_hash"))
        j = j.join(by_hash, j["line_hash"] == by_hash["_ih"], "left").drop("_ih")
    else:
        j = j.withColumn("_by_hash", F.lit(None).cast(by_key.schema["_by_key"].dataType))
    kind = F.when(F.col("_by_hash").isNotNull(), "hash").when(F.col("_by_key").isNotNull(), "key")
    return (j.withColumn("item", F.coalesce("_by_hash", "_by_key")).withColumn("match_kind", kind)
            .drop("_by_hash", "_by_key", "_lk_order", "_lk_sku", "_ik_order", "_ik_sku"))


def is_temu_sale() -> Column:
    return (F.col("platform") == TEMU) & (F.col("order_type") == SALE)


def temu_sale_lines(stored: DataFrame) -> DataFrame:
    return stored.where(is_temu_sale())


LINE_COLUMNS = ["row_id", "ref_no", "platform_sku", "platform", "order_type", *[c for c in REPRICE_COLUMNS
                if c not in ("unit_price_base", "platform_shipping_base")]]


def _temu_lines(spark: SparkSession, root: str) -> DataFrame:
    return temu_sale_lines(shipment_table(spark, root, LINE_COLUMNS))


def _items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "marketplace_orders", ITEM_COLUMNS)


def match_shipments_to_items_from_tables(spark: SparkSession, root: str) -> DataFrame:
    m = match_items(_temu_lines(spark, root), _items(spark, root))
    return m.select("line_hash", F.col("item.id").alias("item_id"), "match_kind")


def reprice(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Temu sale lines after taking payment amounts from their item and recomputing EUR amounts.

    Lines without an item, or whose item currency has no fixed rate, keep all
    values. Adds ``changed`` (NULL equals 0 for amounts and '' for text),
    ``match_kind``, ``has_rate`` and the previous values as ``_old_*``. Each
    stage is its own projection so shared expressions are computed once.
    """
    for c in ("unit_price_base", "platform_shipping_base"):
        if c not in lines.columns:
            lines = lines.withColumn(c, F.lit(None).cast("decimal(18,6)"))
    m = match_items(lines, items)
    m = m.select("*", utrim(F.col("item.currency")).alias("_cur"))
    m = m.select("*", fixed_rate(normalize_currency("_cur")).alias("_rate"))
    m = m.select("*", (F.col("item").isNotNull() & F.col("_rate").isNotNull()).alias("_apply"),
                 F.col("_rate").isNotNull().alias("has_rate"),
                 *[F.col("item." + item_col).cast("decimal(18,6)").alias("_pay_" + pay)
                   for pay, item_col in PAY_FROM_ITEM])
    new = {"pay_currency": F.col("_cur"), "fx_rate_to_base": F.col("_rate")}
    for pay, _ in PAY_FROM_ITEM:
        new[pay] = F.col("_pay_" + pay)
    for pay, base in PAY_TO_BASE:
        new[base] = to_eur_fixed(F.col("_pay_" + pay), F.col("_rate"))
    staged = m.select(*[c for c in m.columns if c not in REPRICE_COLUMNS],
                      *[F.col(c).alias("_old_" + c) for c in REPRICE_COLUMNS],
                      *[F.when(F.col("_apply"), new[c]).otherwise(F.col(c)).alias(c) for c in REPRICE_COLUMNS])
    changed = F.lit(False)
    for c in REPRICE_COLUMNS:
        kind = "text" if c == "pay_currency" else "amount"
        changed = changed | F.coalesce(differs(F.col("_old_" + c), F.col(c), kind), F.lit(False))
    out = staged.select("*", changed.alias("changed"))
    return out.drop("_cur", "_rate", "_apply", *["_pay_" + p for p, _ in PAY_FROM_ITEM])


def reprice_temu_shipments_from_tables(spark: SparkSession, root: str) -> DataFrame:
    r = reprice(_temu_lines(spark, root), _items(spark, root))
    return r.select("line_hash", *[F.col(c).cast("decimal(18,8)" if c == "fx_rate_to_base" else
                                                  ("string" if c == "pay_currency" else "decimal(18,6)")).alias(c)
                                   for c in REPRICE_COLUMNS], "changed")


def reconciliation_counts(repriced: DataFrame) -> DataFrame:
    """One row of outcome counts over the repriced lines."""
    m = F.col("match_kind")
    return repriced.agg(
        F.count(F.lit(1)).alias("in_scope"),
        F.count_if(m == "hash").alias("matched_hash"),
        F.count_if(m == "key").alias("matched_key"),
        F.count_if(m.isNull()).alias("unmatched"),
        F.count_if(m.isNotNull() & ~F.col("has_rate")).alias("missing_fx"),
        F.count_if(m.isNotNull() & F.col("has_rate") & ~F.col("changed")).alias("already_correct"),
        F.count_if(m.isNotNull() & F.col("has_rate") & F.col("changed")).alias("to_update"))


def reconciliation_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation_counts(reprice(_temu_lines(spark, root), _items(spark, root)))


def audit_unmatched_orders(repriced: DataFrame) -> DataFrame:
    """Distinct (problem, order number) of lines with no item or no rate, sorted."""
    m = F.col("match_kind")
    problem = F.when(m.isNull(), "no_item").when(~F.col("has_rate"), "no_rate")
    return (repriced.select(problem.alias("problem"), F.coalesce(utrim("ref_no"), F.lit("")).alias("order_no"))
            .where(F.col("problem").isNotNull()).distinct().orderBy("problem", "order_no"))


def audit_unmatched_orders_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return audit_unmatched_orders(reprice(_temu_lines(spark, root), _items(spark, root)))


def preview_reprice_changes(repriced: DataFrame) -> DataFrame:
    """Cells the repricing would change, old and new values as text; nothing is written.

    Each repriced row carries both its old and new values, so the cells are
    unpivoted from that one row without joining the step back to its input.
    """
    def text(c: str, prefix: str) -> Column:
        v = F.col(prefix + c)
        if c == "pay_currency":
            return v.cast("string")
        return v.cast("decimal(18,8)" if c == "fx_rate_to_base" else "decimal(18,6)").cast("string")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), text(c, "_old_").alias("old_value"), text(c, "").alias("new_value"))
        for c in REPRICE_COLUMNS])
    return (repriced.select("line_hash", F.inline(cells))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def preview_reprice_changes_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return preview_reprice_changes(reprice(_temu_lines(spark, root), _items(spark, root)))


def apply_reprice(stored: DataFrame, repriced: DataFrame) -> DataFrame:
    """The shipment table with only the changed Temu sale lines updated; all other lines stay out of the join."""
    upd = repriced.where("changed").select("line_hash", *REPRICE_COLUMNS)
    keep = [c for c in REPRICE_COLUMNS if c in stored.columns]
    u = upd.select("line_hash", *[F.col(c).alias("_u_" + c) for c in keep], F.lit(True).alias("_u"))
    j = temu_sale_lines(stored).join(u, "line_hash", "left")
    lines = j.select(*[F.when(F.col("_u"), F.col("_u_" + c)).otherwise(F.col(c)).alias(c) if c in keep
                       else F.col(c) for c in stored.columns])
    return lines.unionByName(stored.where(~F.coalesce(is_temu_sale(), F.lit(False))))


# ---------------------------------------------------------------- price overrides on profit

def override_temu_prices(profit: DataFrame, items: DataFrame) -> DataFrame:
    """Temu non-resend profit lines take manually corrected item prices.

    Only protected items (non-blank file_name) are considered, chosen before
    matching. order_total_pay takes sales_revenue and order_goods_base takes
    order_payment, copied unconverted. Adds ``overridden``.
    """
    protected = items.where(not_blank("file_name"))
    cand = (F.col("platform") == TEMU) & ~F.coalesce(F.col("order_type") == RESEND, F.lit(False))
    m = match_items(profit, protected)
    hit = cand & F.col("item").isNotNull()
    return (m.withColumn("order_total_pay", F.when(hit, F.col("item.sales_revenue").cast("decimal(18,6)"))
                         .otherwise(F.col("order_total_pay")))
            .withColumn("order_goods_base", F.when(hit, F.col("item.order_payment").cast("decimal(18,6)"))
                        .otherwise(F.col("order_goods_base")))
            .withColumn("overridden", hit)
            .drop("item", "match_kind"))


def override_temu_prices_from_tables(spark: SparkSession, root: str) -> DataFrame:
    from ledgerline.plans.profit import profit_rows
    p = profit_rows(spark, root).where((F.col("platform") == TEMU)
                                       & ~F.coalesce(F.col("order_type") == RESEND, F.lit(False)))
    return override_temu_prices(p, _items(spark, root)).select("line_hash", "order_total_pay", "order_goods_base",
                                                               "overridden")


def audit_nonpositive_totals(stored: DataFrame, k: int = 20) -> DataFrame:
    """Temu non-resend lines with a zero, negative or missing EUR total: count and the first ``k`` by row id."""
    bad = stored.where((F.col("platform") == TEMU) & ~F.coalesce(F.col("order_type") == RESEND, F.lit(False))
                       & F.coalesce(F.col("order_total_base") <= 0, F.lit(True)))
    total = bad.agg(F.count(F.lit(1)).alias("total_count")).withColumn("_one", F.lit(1))
    first = bad.orderBy("row_id").limit(k).withColumn("_one", F.lit(1))
    return first.join(F.broadcast(total), "_one").select("line_hash", "row_id", "order_no", "order_total_base",
                                                         "total_count")


def audit_nonpositive_totals_from_tables(spark: SparkSession, root: str) -> DataFrame:
    stored = shipment_table(spark, root, ["row_id", "platform", "order_type", "order_no", "order_total_base"])
    return audit_nonpositive_totals(stored)


# ---------------------------------------------------------------- item records from shipments

ITEM_RECORD_COLUMNS = ["order_no", "sku_id", "line_hash", "quantity", "currency", "declared_price", "order_payment",
                       "sales_revenue", "shipping_income", "expected_income"]
ITEM_BUSINESS_COLUMNS = [c for c in ITEM_RECORD_COLUMNS if c not in ("order_no", "sku_id", "line_hash")]


def item_records(lines: DataFrame) -> DataFrame:
    """Temu order item records built from sale lines (amounts half-even at 2 places)."""
    def amt(c: str) -> Column:
        return F.bround(F.col(c), 2).cast("decimal(10,2)")
    return lines.select(
        F.col("ref_no").alias("order_no"), F.col("platform_sku").alias("sku_id"), "line_hash",
        F.coalesce("warehouse_sku_qty", F.lit(1)).cast("int").alias("quantity"),
        F.coalesce("pay_currency", "base_currency", F.lit("USD")).alias("currency"),
        amt("unit_price_pay").alias("declared_price"), amt("order_goods_pay").alias("order_payment"),
        amt("order_total_pay").alias("sales_revenue"), amt("platform_shipping_pay").alias("shipping_income"),
        amt("order_total_pay").alias("expected_income"), *SOURCE_ORDER)


def project_marketplace_items(lines: DataFrame, items: DataFrame, as_table: bool = False) -> DataFrame:
    """Item records merged into the item table by (order_no, sku_id), NULL sku_id equal to NULL.

    New keys insert; stored rows with a non-blank file_name (manually
    corrected) keep every business column and take only the new line_hash;
    other stored rows take all supplied values. Adds ``protected``. With
    ``as_table`` the result also keeps the stored ``id`` (a hash of the key
    for new items) and ``file_name``, so it can be stored and merged into
    again.
    """
    # The source order columns are renamed so the lines' export file name never lands in file_name,
    # which on an item marks a manual correction.
    src = item_records(lines)
    src = src.select(*[F.col(c).alias("_src_" + c) if c in SOURCE_ORDER else F.col(c) for c in src.columns])
    stored = items.withColumn("order_no", clean_text("order_no")).withColumn("sku_id", clean_text("sku_id"))
    stored = keep_one_per_key(stored, ["order_no", "sku_id"], ["id"], keep="last")
    stored = stored.withColumn("protected", not_blank("file_name"))
    for c, t in (("line_hash", "string"), ("file_name", "string")):
        if c not in stored.columns:
            stored = stored.withColumn(c, F.lit(None).cast(t))
    merged = merge_upsert(stored.select("id", "file_name", "order_no", "sku_id", "line_hash", *ITEM_BUSINESS_COLUMNS,
                                        "protected"),
                          src, ["order_no", "sku_id"], order=["_src_" + c for c in SOURCE_ORDER], null_safe=True,
                          guard=F.coalesce(F.col("t_protected"), F.lit(False)), guarded=ITEM_BUSINESS_COLUMNS)
    protected = F.coalesce("protected", F.lit(False)).alias("protected")
    if not as_table:
        return merged.select(*ITEM_RECORD_COLUMNS, protected)
    new_id = F.coalesce(F.col("id"), F.xxhash64(F.coalesce("order_no", F.lit("")), F.coalesce("sku_id", F.lit(""))))
    return merged.select(new_id.alias("id"), *ITEM_RECORD_COLUMNS, "file_name", protected)


def project_marketplace_items_from_tables(spark: SparkSession, root: str) -> DataFrame:
    lines = temu_sale_lines(shipment_table(spark, root, [
        "row_id", "ref_no", "platform_sku", "platform", "order_type", "warehouse_sku_qty", "pay_currency",
        "base_currency", "unit_price_pay", "order_goods_pay", "order_total_pay", "platform_shipping_pay",
        *SOURCE_ORDER]))
    return project_marketplace_items(lines, _items(spark, root))


def backfill_item_hash(items: DataFrame, stored: DataFrame) -> DataFrame:
    """Items with the fingerprint of the earliest shipment line of their (order_no, sku_id) key."""
    s = stored.withColumn("_k1", F.nullif(utrim("ref_no"), F.lit(""))) \
              .withColumn("_k2", F.nullif(utrim("platform_sku"), F.lit(""))) \
              .where(F.col("_k1").isNotNull() & F.col("_k2").isNotNull())
    first = keep_one_per_key(s.select("_k1", "_k2", "row_id", "line_hash"), ["_k1", "_k2"], ["row_id"],
                             keep="first").select("_k1", "_k2", F.col("line_hash").alias("_found"))
    i = items.withColumn("_k1", F.nullif(utrim("order_no"), F.lit(""))) \
             .withColumn("_k2", F.nullif(utrim("sku_id"), F.lit("")))
    j = i.join(first, ["_k1", "_k2"], "left")
    has = F.col("line_hash") if "line_hash" in items.columns else F.lit(None).cast("string")
    return j.withColumn("line_hash", F.when(not_blank(has), has).otherwise(F.col("_found"))) \
            .drop("_k1", "_k2", "_found")


def backfill_item_hash_from_tables(spark: SparkSession, root: str) -> DataFrame:
    stored = shipment_table(spark, root, ["row_id", "ref_no", "platform_sku"])
    return backfill_item_hash(_items(spark, root), stored).select("id", "line_hash")


def convert_fixed_rates(lines: DataFrame) -> DataFrame:
    """Payment currency, its fixed rate to EUR and the EUR order total, exactly as stored."""
    cur = normalize_currency("pay_currency")
    rate = fixed_rate(cur)
    return lines.select("row_id", cur.alias("currency"), rate.alias("rate"),
                        to_eur_fixed(F.col("order_total_pay"), rate).alias("order_total_eur"))


def convert_fixed_rates_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return convert_fixed_rates(read_table(spark, root, "shipment_lines", ["row_id", "pay_currency", "order_total_pay"]))
