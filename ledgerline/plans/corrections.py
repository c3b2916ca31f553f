"""What changed in a month's shipments after its books were closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.shipments import HASH_FIELDS, SOURCE_ORDER, VALID_SHIPMENTS_SQL, split_shipments
from ledgerline.sources.tables import read_table


def closed_month_corrections(raw: DataFrame, lag_days: int = 3) -> DataFrame:
    """Lines that arrived in, left or changed within a month once it was closed.

    ``raw`` has the export rows of all import batches. A month closes
    ``lag_days`` after its last day, and its closed state knows the batches
    dated up to then; the current state knows all. In either, the last row per
    line_hash counts, in the month of its ship time. Both states come from one
    aggregation: each row takes part once for every month that any version of
    its line was shipped in, which is mostly one.
    """
    valid, _ = split_shipments(raw)
    month = F.last_day("ship_time")
    versions = valid.select("line_hash", F.struct(*SOURCE_ORDER).alias("order"), F.substring("import_batch", 1, 8).alias("day"),
                            F.struct(month.alias("month"), "order_total_base", "warehouse_sku_qty").alias("line"))
    months = F.collect_set("line.month").over(Window.partitionBy("line_hash"))  # a set of calendar months, however many versions there are
    by_month = versions.withColumn("months", months).select("line_hash", "order", "day", "line", F.explode("months").alias("stat_month"))
    known = F.col("day") <= F.date_format(F.date_add("stat_month", lag_days), "yyyyMMdd")
    states = by_month.groupBy("line_hash", "stat_month").agg(
        F.max_by("line", "order").alias("current"), F.max_by(F.when(known, F.col("line")), F.when(known, F.col("order"))).alias("closed"))
    is_in = {s: F.coalesce(F.col(f"{s}.month") == F.col("stat_month"), F.lit(False)) for s in ("closed", "current")}
    differs = ~(F.col("closed.order_total_base").eqNullSafe(F.col("current.order_total_base"))
                & F.col("closed.warehouse_sku_qty").eqNullSafe(F.col("current.warehouse_sku_qty")))
    change = (F.when(~is_in["closed"] & is_in["current"], "late").when(is_in["closed"] & ~is_in["current"], "left")
              .when(is_in["closed"] & is_in["current"] & differs, "changed"))
    return states.withColumn("change", change).where("change is not null").select(
        "stat_month", "line_hash", "change", *[F.when(is_in[s], F.col(f"{s}.order_total_base")).alias(f"{s}_total") for s in ("closed", "current")])


def closed_month_corrections_from_tables(spark: SparkSession, root: str, lag_days: int = 3) -> DataFrame:
    columns = {*HASH_FIELDS, *SOURCE_ORDER, "ship_time", "order_total_base", "warehouse_sku_qty"}
    return closed_month_corrections(read_table(spark, root, "shipment_lines", sorted(columns)), lag_days)


_LATEST = "row_number() OVER (PARTITION BY month, line_hash ORDER BY import_batch DESC, file_name DESC, row_no DESC, row_id DESC) = 1"
_WAS_IN, _IS_IN = "coalesce(last_day(o.ship_time) = c.month, false)", "coalesce(last_day(c.ship_time) = c.month, false)"

# Corrections of closed months: the two states of each line and month, built apart and compared.
CLOSED_MONTH_CORRECTIONS_SQL = f"""
WITH v AS ({VALID_SHIPMENTS_SQL}),
months AS (SELECT DISTINCT line_hash AS h, last_day(ship_time) AS month FROM v WHERE ship_time IS NOT NULL),
c AS (SELECT month, v.* FROM v JOIN months ON h = line_hash QUALIFY {_LATEST}),
o AS (SELECT month, v.* FROM v JOIN months ON h = line_hash
      WHERE substr(import_batch, 1, 8) <= strftime(month + 3, '%Y%m%d') QUALIFY {_LATEST})
SELECT c.month AS stat_month, c.line_hash,
       CASE WHEN NOT {_WAS_IN} THEN 'late' WHEN NOT {_IS_IN} THEN 'left' ELSE 'changed' END AS change,
       CASE WHEN {_WAS_IN} THEN o.order_total_base END AS closed_total,
       CASE WHEN {_IS_IN} THEN c.order_total_base END AS current_total
FROM c LEFT JOIN o ON o.month = c.month AND o.line_hash = c.line_hash
WHERE ({_WAS_IN} OR {_IS_IN})
  AND NOT ({_WAS_IN} AND {_IS_IN} AND o.order_total_base IS NOT DISTINCT FROM c.order_total_base
           AND o.warehouse_sku_qty IS NOT DISTINCT FROM c.warehouse_sku_qty)
"""
