"""Warehouse return (relisting) exports: typed records, matching to shipments, enrichment and repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.fingerprint import add_fingerprint, hash_text
from ledgerline.functions.skus import return_product_sku, tariff_key
from ledgerline.functions.sqltext import sql_clean, sql_trim
from ledgerline.functions.text import clean_text, combine_text, labelled, not_blank, split_warehouse_label, utrim
from ledgerline.functions.times import TS_TEXT, parse_timestamp_text
from ledgerline.operators.broadcast import broadcast_if_small
from ledgerline.operators.merge import merge_upsert
from ledgerline.plans.shipments import conform_shipments, is_valid_shipment
from ledgerline.session import shared_path
from ledgerline.sources.tables import read_table

DEFECT_HEADER = "不良品"  # header of the defect note: defective item
RETURN_SOURCE_ORDER = ("file_name", "row_no", "row_id")
HASH_FIELDS = ("return_doc_no", "warehouse_sku", "return_tracking_no", "orig_order_no", "orig_ref_no")
TEXT_COLUMNS = ("return_doc_no", "sku", "order_no", "ref_no", "order_ref_no", "rma_no", "return_tracking_no",
                "warehouse_label", "return_status", "return_type", "disposition", "shop_label", "creator")
FILL_COLUMNS = ("platform", "shop_name_en", "platform_site", "warehouse_name", "platform_sku", "product_name",
                "orig_tracking_no")


def project_returns(raw: DataFrame) -> DataFrame:
    """Typed return records with chosen order references, product SKU, warehouse and remarks."""
    t = {c: clean_text(c) for c in TEXT_COLUMNS if c in raw.columns}
    order_no, ref_no, order_ref, doc = t["order_no"], t["ref_no"], t["order_ref_no"], t["return_doc_no"]
    pick = (F.when(order_no.isNotNull(), F.struct(order_no.alias("a"), ref_no.alias("b")))
            .when(ref_no.isNotNull(), F.struct(ref_no.alias("a"), order_ref.alias("b")))
            .when(order_ref.isNotNull(), F.struct(order_ref.alias("a"), F.lit("").alias("b")))
            .otherwise(F.struct(doc.alias("a"), F.lit("").alias("b"))))
    name, code = split_warehouse_label("warehouse_label")
    extra = [c for c in raw.columns if c not in TEXT_COLUMNS]
    out = raw.select(
        *[F.col(c) for c in extra if c not in ("return_qty",)],
        *[t[c].alias(c) for c in t],
        pick["a"].alias("orig_order_no"), F.coalesce(pick["b"], F.lit("")).alias("orig_ref_no"),
        order_ref.alias("orig_sales_order_no"),
        t["sku"].alias("warehouse_sku"), return_product_sku("sku").alias("product_sku"),
        name.alias("warehouse_name"), code.alias("warehouse_code"),
        combine_text([F.col("return_reason"), F.col("return_note")], " | ", 2048).alias("cs_remark")
        if "return_reason" in raw.columns else F.lit(None).cast("string").alias("cs_remark"),
        combine_text([labelled(DEFECT_HEADER, "defect_note")], " | ", 2048).alias("warehouse_remark")
        if "defect_note" in raw.columns else F.lit(None).cast("string").alias("warehouse_remark"),
        F.coalesce(F.col("return_qty"), F.lit(0)).cast("decimal(18,6)").alias("return_qty")
        if "return_qty" in raw.columns else F.lit(0).cast("decimal(18,6)").alias("return_qty"),
        F.when(F.col("handling_fee_rmb").isNotNull(), F.lit("CNY")).alias("currency_code")
        if "handling_fee_rmb" in raw.columns else F.lit(None).cast("string").alias("currency_code"))
    return out.withColumn("valid", F.col("warehouse_sku").isNotNull() & F.col("orig_order_no").isNotNull())


PROJECT_COLUMNS = ["row_id", "return_doc_no", "orig_order_no", "orig_ref_no", "orig_sales_order_no", "warehouse_sku",
                   "product_sku", "warehouse_name", "warehouse_code", "return_qty", "handling_fee_rmb",
                   "currency_code", "valid"]


def _returns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "return_lines")


def project_returns_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return project_returns(_returns(spark, root)).select(*PROJECT_COLUMNS)


def parse_return_times_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "return_lines", ["row_id", "created_text", "inspected_text", "completed_text"])
    return raw.select("row_id", parse_timestamp_text("created_text").alias("apply_at"),
                      parse_timestamp_text("inspected_text").alias("inspected_at"),
                      parse_timestamp_text("completed_text").alias("putaway_at"))


def split_warehouse_labels_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "return_lines", ["row_id", "warehouse_label"])
    name, code = split_warehouse_label("warehouse_label")
    return raw.select("row_id", name.alias("warehouse_name"), code.alias("warehouse_code"))


def strip_sku_affixes_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "return_lines", ["row_id", "sku"])
    return raw.select("row_id", return_product_sku("sku").alias("product_sku"), tariff_key("sku").alias("tariff_key"))


def combine_return_remarks_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "return_lines", ["row_id", "return_reason", "return_note", "defect_note"])
    return raw.select("row_id", combine_text([F.col("return_reason"), F.col("return_note")], " | ", 2048)
                      .alias("cs_remark"),
                      combine_text([labelled(DEFECT_HEADER, "defect_note")], " | ", 2048).alias("warehouse_remark"))


# ---------------------------------------------------------------- matching returns to shipments

SHIPMENT_MATCH_COLUMNS = ["row_id", "order_no", "provider_order_no", "warehouse_sku", "ship_time", "platform",
                          "shop_name_en", "platform_site", "shop_alias", "warehouse_name", "platform_sku",
                          "product_name", "tracking_no"]


def match_returns(returns: DataFrame, shipments: DataFrame) -> DataFrame:
    """For each valid return, the shipment line it came from.

    Rules, the first with any candidate wins: (1) orig_sales_order_no =
    order_no, (2) orig_order_no = provider_order_no, (3) orig_order_no =
    order_no. Both sides are exploded to (field, key) with blank keys dropped,
    so the three rules are one equi-join, in which a shipment takes part once
    for each of its two order numbers. Within the winning rule a line with
    the same warehouse SKU wins (lowest row id), else the latest ship time
    (NULL as the epoch), then the highest row id. Columns: row_id, rule,
    shipment_row_id, candidates, sku_match.
    """
    r = returns.select(F.col("row_id").alias("r_id"), F.col("warehouse_sku").alias("r_sku"), F.explode(F.array(
        F.struct(F.lit(1).alias("rule"), F.lit("order").alias("field"), utrim("orig_sales_order_no").alias("key")),
        F.struct(F.lit(2).alias("rule"), F.lit("provider").alias("field"), utrim("orig_order_no").alias("key")),
        F.struct(F.lit(3).alias("rule"), F.lit("order").alias("field"), utrim("orig_order_no").alias("key")))).alias("k")) \
        .select("r_id", "r_sku", "k.rule", "k.field", "k.key").where(F.col("key").isNotNull() & (F.col("key") != ""))
    s = shipments.select(F.col("row_id").alias("s_id"), F.col("warehouse_sku").alias("s_sku"),
                         F.col("ship_time").alias("s_time"), F.explode(F.array(
                             F.struct(F.lit("order").alias("field"), utrim("order_no").alias("key")),
                             F.struct(F.lit("provider").alias("field"), utrim("provider_order_no").alias("key")))).alias("k")) \
        .select("s_id", "s_sku", "s_time", "k.field", "k.key").where(F.col("key").isNotNull() & (F.col("key") != ""))
    cand = r.join(s, ["field", "key"], "inner")
    sku_match = F.coalesce(utrim("s_sku") == F.col("r_sku"), F.lit(False))
    epoch = F.unix_micros(F.coalesce(F.col("s_time").cast("timestamp"), F.lit("1970-01-01 00:00:00").cast("timestamp")))
    rank = F.struct(F.col("rule"), (~sku_match).alias("_ns"),
                    F.when(sku_match, F.col("s_id")).alias("_sid_asc"),
                    F.when(~sku_match, -epoch).alias("_time_desc"),
                    F.when(~sku_match, -F.col("s_id")).alias("_sid_desc"))
    per = cand.groupBy("r_id").agg(
        F.min_by(F.struct(F.col("rule"), F.col("s_id"), sku_match.alias("sku_match")), rank).alias("w"),
        *[F.count_if(F.col("rule") == i).alias(f"_n{i}") for i in (1, 2, 3)])
    n = F.when(F.col("w.rule") == 1, F.col("_n1")).when(F.col("w.rule") == 2, F.col("_n2")).otherwise(F.col("_n3"))
    won = per.select(F.col("r_id").alias("row_id"), F.col("w.rule").alias("rule"),
                     F.col("w.s_id").alias("shipment_row_id"), n.alias("candidates"), F.col("w.sku_match").alias("sku_match"))
    out = returns.select("row_id").join(won, "row_id", "left")
    return out.select("row_id", F.col("rule").cast("int"), "shipment_row_id",
                      F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                      F.coalesce("sku_match", F.lit(False)).alias("sku_match"))


def valid_returns(spark: SparkSession, root: str) -> DataFrame:
    return project_returns(_returns(spark, root)).where("valid")


def valid_shipment_rows(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "shipment_lines", SHIPMENT_MATCH_COLUMNS, spread=True)
    clean = conform_shipments(raw)
    return clean.where(is_valid_shipment(clean))


def match_returns_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return match_returns(valid_returns(spark, root), valid_shipment_rows(spark, root))


def enrich_returns(returns: DataFrame, matches: DataFrame, shipments: DataFrame) -> DataFrame:
    """Returns with blank shop, SKU and tracking fields filled from their matched shipment line.

    A return's own non-blank value stays; blank source values never write;
    shop_alias is the shipment's when non-blank, else the return's shop label.
    Adds ``before_*`` flags of which fill columns were blank before.
    """
    s = shipments.select(F.col("row_id").alias("shipment_row_id"),
                         *[F.col(c).alias("s_" + c) for c in ("platform", "shop_name_en", "platform_site",
                                                              "shop_alias", "warehouse_name", "platform_sku",
                                                              "product_name")],
                         F.col("tracking_no").alias("s_orig_tracking_no"))
    r = returns
    for c in FILL_COLUMNS:
        if c not in r.columns:
            r = r.withColumn(c, F.lit(None).cast("string"))
    j = r.join(matches.select("row_id", "rule", "shipment_row_id", "sku_match"), "row_id", "left") \
         .join(s, "shipment_row_id", "left")
    out = j
    for c in FILL_COLUMNS:
        own = F.nullif(utrim(c), F.lit(""))
        theirs = F.nullif(utrim("s_" + c), F.lit(""))
        out = out.withColumn("_blank_" + c, own.isNull()).withColumn(c, F.coalesce(own, theirs))
    alias = F.coalesce(F.nullif(utrim("s_shop_alias"), F.lit("")), F.col("shop_label"))
    out = out.withColumn("shop_alias", alias)
    return out.drop(*[c for c in out.columns if c.startswith("s_")])


ENRICH_COLUMNS = ["row_id", "platform", "shop_name_en", "platform_site", "shop_alias", "warehouse_name",
                  "platform_sku", "product_name", "orig_tracking_no"]


def enriched_returns(spark: SparkSession, root: str) -> DataFrame:
    returns = valid_returns(spark, root)
    shipments = valid_shipment_rows(spark, root)
    return enrich_returns(returns, match_returns(returns, shipments), shipments)


def enrich_returns_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return enriched_returns(spark, root).select(*ENRICH_COLUMNS)


def enrichment_counts(enriched: DataFrame) -> DataFrame:
    """Returns per winning rule, matched returns per pick, and cells filled per column."""
    rule = F.col("rule")
    matched = rule.isNotNull()
    items = ([("rule_rows", str(i), F.count_if(rule == i)) for i in (1, 2, 3)]
             + [("rule_rows", "none", F.count_if(~matched))]
             + [("pick", "sku_match", F.count_if(matched & F.col("sku_match"))),
                ("pick", "latest", F.count_if(matched & ~F.col("sku_match")))]
             + [("filled", c, F.count_if(F.col("_blank_" + c) & F.col(c).isNotNull())) for c in FILL_COLUMNS])
    agg = enriched.agg(*[e.alias(f"_c{i}") for i, (_, _, e) in enumerate(items)])
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(it).alias("item"),
                              F.col(f"_c{i}").cast("bigint").alias("count"))
                     for i, (m, it, _) in enumerate(items)])
    return agg.select(F.inline(rows))


def enrichment_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return enrichment_counts(enriched_returns(spark, root))


def fill_return_market(enriched: DataFrame, shops: DataFrame, only_blank: bool = True) -> DataFrame:
    """Market region and code from the shop master for returns whose market is blank."""
    from ledgerline.plans.profit import join_shop
    base = enriched
    for c in ("market_region", "market_code"):
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("string"))
    j = join_shop(base, shops, ["market_region", "market_code"])
    blank = ~not_blank("market_region") if only_blank else F.lit(True)
    filled = {c: F.when(blank, F.col("shop_" + c)).otherwise(F.col(c)) for c in ("market_region", "market_code")}
    return j.withColumns(filled).drop("shop_id", "shop_market_region", "shop_market_code")  # both go by the region as it was


def fill_return_market_from_tables(spark: SparkSession, root: str) -> DataFrame:
    shops = read_table(spark, root, "shops")
    return fill_return_market(enriched_returns(spark, root), shops).select("row_id", "market_region", "market_code")


def repair_return_shops(enriched: DataFrame, shops: DataFrame) -> DataFrame:
    """Proposed shop repair for returns with a shop name but no platform (a dry run: nothing is written).

    Candidates share the exact trimmed shop name. The pick prefers an alias
    match, then an enabled shop, then the lowest id; ``reason`` names the
    stage that left one. Blank platform, alias, site and sales owner are
    filled; ``check_lock`` is 1 when anything was filled.
    """
    todo = enriched.where(not_blank("shop_name_en") & ~not_blank("platform"))
    owner = clean_text("creator") if "creator" in todo.columns else F.lit(None).cast("string")
    todo = todo.withColumn("_name", utrim("shop_name_en")).withColumn("sales_owner", owner)
    s = shops.select(utrim("shop_name_en").alias("_name"), F.col("id").alias("c_id"),
                     F.nullif(utrim("shop_alias"), F.lit("")).alias("c_alias"), F.col("shop_status").alias("c_status"),
                     F.nullif(utrim("platform"), F.lit("")).alias("c_platform"),
                     F.nullif(utrim("platform_site"), F.lit("")).alias("c_site"),
                     F.nullif(utrim("ops_owner"), F.lit("")).alias("c_owner"))
    j = todo.select("row_id", "_name", F.nullif(utrim("shop_alias"), F.lit("")).alias("r_alias")) \
            .join(broadcast_if_small(s), "_name", "inner")
    alias_hit = F.coalesce(F.col("c_alias") == F.col("r_alias"), F.lit(False))
    enabled = F.coalesce(F.col("c_status") == 1, F.lit(False))
    order = F.struct((~alias_hit).alias("a"), (~enabled).alias("b"), F.col("c_id"))
    per = j.groupBy("row_id").agg(
        F.min_by(F.struct("c_id", "c_alias", "c_platform", "c_site", "c_owner"), order).alias("pick"),
        F.count(F.lit(1)).alias("n"), F.count_if(alias_hit).alias("na"),
        F.count_if(alias_hit & enabled).alias("nae"), F.count_if(enabled).alias("ne"))
    s1 = F.when(F.col("na") > 0, F.col("na")).otherwise(F.col("n"))
    e1 = F.when(F.col("na") > 0, F.col("nae")).otherwise(F.col("ne"))
    s2 = F.when(e1 > 0, e1).otherwise(s1)
    reason = (F.when(F.col("n") == 1, "unique").when(F.col("na") == 1, "alias").when(s2 == 1, "shop_status")
              .otherwise("first"))
    out = todo.join(per, "row_id", "left")
    fills = {"platform": "pick.c_platform", "shop_alias": "pick.c_alias", "platform_site": "pick.c_site",
             "sales_owner": "pick.c_owner"}
    filled_any = F.lit(False)
    cols = []
    for c, src in fills.items():
        own = F.nullif(utrim(c), F.lit(""))
        new = F.coalesce(own, F.col(src))
        filled_any = filled_any | (own.isNull() & F.col(src).isNotNull())
        cols.append(new.alias(c))
    return out.select("row_id", F.col("pick.c_id").alias("shop_id"),
                      F.when(F.col("n").isNull(), "no_shop").otherwise(reason).alias("reason"), *cols,
                      F.when(filled_any, 1).otherwise(0).alias("check_lock"))


def repair_return_shops_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return repair_return_shops(enriched_returns(spark, root), read_table(spark, root, "shops"))


def audit_missing_shop(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Returns without a shop name: their count and the newest ``k`` by row id."""
    bad = enriched.where(~not_blank("shop_name_en"))
    total = bad.agg(F.count(F.lit(1)).alias("total_count")).withColumn("_one", F.lit(1))
    top = bad.orderBy(F.desc("row_id")).limit(k).withColumn("_one", F.lit(1))
    return top.join(F.broadcast(total), "_one").select("row_id", "return_doc_no", "orig_order_no", "total_count")


def audit_missing_shop_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return audit_missing_shop(enriched_returns(spark, root))


def pending_returns_worklist(enriched: DataFrame, limit: int | None = None) -> DataFrame:
    """Returns awaiting shop repair in order-number order, numbered from 1."""
    todo = enriched.where(not_blank("shop_name_en") & ~not_blank("platform")) \
                   .select("row_id", "orig_order_no", "shop_name_en")
    ordered = todo.orderBy(F.asc_nulls_first("orig_order_no"), "row_id")
    if limit is not None:
        ordered = ordered.limit(limit)
    from pyspark.sql import Window
    w = Window.orderBy(F.asc_nulls_first("orig_order_no"), "row_id")
    return ordered.select(F.row_number().over(w).cast("int").alias("position"), "row_id", "orig_order_no",
                          "shop_name_en")


def pending_returns_worklist_from_tables(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    return pending_returns_worklist(enriched_returns(spark, root), limit)


def with_return_hash(rows: DataFrame) -> DataFrame:
    return add_fingerprint(rows, "line_hash", {f: hash_text(F.col(f)) for f in HASH_FIELDS})


def ingest_returns(enriched: DataFrame, shops: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """New state of the returns table: fingerprinted, last row per line_hash, market filled.

    Stored rows locked by a manual repair (check_lock = 1) keep platform,
    shop name, alias and site on re-import.
    """
    rows = with_return_hash(enriched).withColumn("check_lock", F.lit(0))
    locked = ["platform", "shop_name_en", "shop_alias", "platform_site", "check_lock"]
    merged = merge_upsert(target, rows, ["line_hash"], order=list(RETURN_SOURCE_ORDER),
                          guard=F.coalesce(F.col("t_check_lock") == 1, F.lit(False)) if target is not None else None,
                          guarded=locked)
    return fill_return_market(merged, shops)


REPAIRED_COLUMNS = ("platform", "shop_name_en", "shop_alias", "platform_site", "sales_owner", "check_lock")


def apply_shop_repairs(stored: DataFrame, shops: DataFrame) -> DataFrame:
    """New state of the returns table: the shop cells that ``repair_return_shops`` proposes filled in, and those rows locked.

    The lock keeps their shop through later imports. Repairing again changes
    nothing, as a repaired row has a platform and no longer qualifies.
    """
    proposed = repair_return_shops(stored, shops).where("check_lock = 1")
    fills = {c: F.col("n_" + c) for c in REPAIRED_COLUMNS if c in proposed.columns}
    j = stored.join(proposed.select("row_id", *[F.col(c).alias("n_" + c) for c in fills]), "row_id", "left")
    repaired = F.coalesce(F.col("n_check_lock") == 1, F.lit(False))
    kept = [F.when(repaired, fills[c]).otherwise(F.col(c)).alias(c) if c in fills else F.col(c) for c in stored.columns]
    new = [fills[c].alias(c) for c in fills if c not in stored.columns]
    return j.select(*kept, *new)


def unknown_shops(stored: DataFrame, shops: DataFrame) -> DataFrame:
    """Returns whose shop name is in no shop of the master, so that they can't be repaired, counted by name."""
    missing = repair_return_shops(stored, shops).where("reason = 'no_shop'").select("row_id")
    return stored.join(missing, "row_id").groupBy("shop_name_en").agg(F.count("*").alias("returns"), F.max("row_id").alias("newest_row_id"))


def repair_stored_returns(enriched: DataFrame, shops: DataFrame, folder: str) -> DataFrame:
    """Import returns into an empty table under ``folder``, repair their shops, and import the same rows again.

    Each state is written before the next starts from it, with a report of the
    shop names that no shop has. Locked rows come through the second import
    with their repaired shop, and take their market from it.
    """
    spark = enriched.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    enriched = written(enriched, "enriched")
    imported = written(ingest_returns(enriched, shops), "imported")
    repaired = written(apply_shop_repairs(imported, shops), "repaired")
    written(unknown_shops(imported, shops), "unknown-shops")
    return written(ingest_returns(enriched, shops, repaired), "returns")


def apply_return_repairs_from_tables(spark: SparkSession, root: str) -> DataFrame:
    table = repair_stored_returns(enriched_returns(spark, root), read_table(spark, root, "shops"), shared_path(spark, "returns"))
    return table.select("line_hash", "row_id", "platform", "shop_name_en", "shop_alias", "platform_site", "market_region", "market_code", "check_lock")


INGEST_RETURN_COLUMNS = ["line_hash", "row_id", "return_doc_no", "orig_order_no", "warehouse_sku", "product_sku",
                         "platform", "shop_name_en", "platform_site", "market_region", "market_code"]


def ingest_returns_from_tables(spark: SparkSession, root: str) -> DataFrame:
    shops = read_table(spark, root, "shops")
    return ingest_returns(enriched_returns(spark, root), shops).select(*INGEST_RETURN_COLUMNS)


# Product SKU after the relisting prefix and the tariff key without -NW.
STRIP_SKU_AFFIXES_SQL = f"""
SELECT row_id,
       CASE WHEN starts_with({sql_clean('sku')}, '900008-') THEN substring({sql_clean('sku')}, 8) END AS product_sku,
       nullif(regexp_replace({sql_clean('sku')}, '(?i)-NW\\z', ''), '') AS tariff_key
FROM return_lines
"""

_LABEL = f"nullif({sql_trim('warehouse_label')}, '')"
_BRACKETED = f"(starts_with({_LABEL}, '[') AND strpos({_LABEL}, ']') > 0)"
_LABEL_CODE = sql_trim(f"regexp_extract({_LABEL}, '^\\[([^\\]]*)\\]', 1)")
_LABEL_REST = "nullif(" + sql_trim(f"regexp_extract({_LABEL}, '(?s)^\\[[^\\]]*\\](.*)$', 1)") + ", '')"

# Warehouse name and code of every return row from its '[CODE] name' label.
SPLIT_WAREHOUSE_LABELS_SQL = f"""
SELECT row_id,
       CASE WHEN {_BRACKETED} THEN coalesce({_LABEL_REST}, {_LABEL_CODE}) ELSE {_LABEL} END AS warehouse_name,
       CASE WHEN {_BRACKETED} THEN {_LABEL_CODE} END AS warehouse_code
FROM return_lines
"""

_REASON = f"nullif({sql_trim('return_reason')}, '')"
_NOTE = f"nullif({sql_trim('return_note')}, '')"
_DEFECT = f"nullif({sql_trim('defect_note')}, '')"

# Customer and warehouse remarks of every return row: non-blank parts joined, the defect note under its header.
COMBINE_RETURN_REMARKS_SQL = f"""
SELECT row_id,
       nullif(substring(concat_ws(' | ', {_REASON}, {_NOTE}), 1, 2048), '') AS cs_remark,
       nullif(substring(concat_ws(' | ', CASE WHEN {_DEFECT} IS NOT NULL THEN '{DEFECT_HEADER}:' || {_DEFECT} END),
                        1, 2048), '') AS warehouse_remark
FROM return_lines
"""


def _sql_time(col: str) -> str:
    """The text-time parse of :func:`ledgerline.functions.times.parse_timestamp_text` in SQL."""
    t = f"replace({sql_trim(col)}, '/', '-')"

    def part(i: int) -> str:
        v = f"regexp_extract({t}, '{TS_TEXT}', {i})"
        return f"lpad(CASE WHEN {v} = '' THEN '00' ELSE {v} END, 2, '0')"

    canon = (f"regexp_extract({t}, '{TS_TEXT}', 1) || '-' || {part(2)} || '-' || {part(3)} || ' ' || {part(4)}"
             f" || ':' || {part(5)} || ':' || {part(6)}")
    return f"CASE WHEN regexp_matches({t}, '{TS_TEXT}') THEN TRY_CAST({canon} AS TIMESTAMP) END"


# The three text times of every return row as timestamps, NULL for junk.
PARSE_RETURN_TIMES_SQL = f"""
SELECT row_id, {_sql_time('created_text')} AS apply_at, {_sql_time('inspected_text')} AS inspected_at,
       {_sql_time('completed_text')} AS putaway_at
FROM return_lines
"""
