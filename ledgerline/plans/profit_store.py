"""A stored profit table that each import batch brings up to date, at the cost of that batch's own lines.

The store has one partition per import batch, with the profit rows that the
batch made. The profit table is the last row per line over all partitions. A
later batch in which a line isn't eligible any more makes no row for it, so the
earlier one stays. A batch only ever writes its own partition: all others are
left untouched, and writing one again, new or old, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.sqltext import sql_clean
from ledgerline.operators.topone import keep_one_per_key
from ledgerline.plans.profit import PROFIT_SOURCE_COLUMNS, init_profit
from ledgerline.plans.shipments import HASH_FIELDS, SOURCE_ORDER, VALID_SHIPMENTS_SQL, split_shipments
from ledgerline.session import shared_path
from ledgerline.sources.tables import read_table

PARTITION = "batch"
STORED_COLUMNS = ["line_hash", "import_batch", "product_sku", "shipped_qty", "order_total_base", "gross_profit_base"]


def batch_profit(raw: DataFrame) -> DataFrame:
    """The profit rows that each import batch in ``raw`` makes: one per line of the batch that is eligible in its last version there."""
    valid, _ = split_shipments(raw)
    last = keep_one_per_key(valid, ["import_batch", "line_hash"], list(SOURCE_ORDER), keep="last")
    return init_profit(last).withColumnRenamed("report_hash", "import_batch")


def update_profit(store: str, raw: DataFrame) -> None:
    """Bring the profit table in the folder ``store`` up to date with one or more whole import batches.

    Batches of one call are written side by side, as none depends on another.
    Rows are dealt by batch and line, so that a large batch has many writers
    and a small one few files.
    """
    rows = batch_profit(raw).select(*STORED_COLUMNS, F.col("import_batch").alias(PARTITION))
    (rows.repartitionByRange(PARTITION, "line_hash").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(store))


def read_profit(spark: SparkSession, store: str) -> DataFrame:
    """The profit table: one row per line_hash, made from the last batch in which the line was eligible."""
    return keep_one_per_key(spark.read.parquet(store).drop(PARTITION), ["line_hash"], ["import_batch"], keep="last")


def update_profit_by_batch_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The profit table after all import batches under ``root``."""
    columns = {*HASH_FIELDS, *SOURCE_ORDER, *PROFIT_SOURCE_COLUMNS} - {"line_hash", "distribution_lev"}
    store = shared_path(spark, "profit")
    update_profit(store, read_table(spark, root, "shipment_lines", sorted(columns)))
    return read_profit(spark, store).select(*STORED_COLUMNS)


# The stored profit table but for product_sku: each line's last eligible version among the last ones of its batches.
UPDATE_PROFIT_BY_BATCH_SQL = f"""
WITH v AS ({VALID_SHIPMENTS_SQL}),
b AS (SELECT * FROM v
      QUALIFY row_number() OVER (PARTITION BY line_hash, import_batch ORDER BY file_name DESC, row_no DESC, row_id DESC) = 1)
SELECT line_hash, import_batch, warehouse_sku_qty AS shipped_qty, coalesce(order_total_base, 0) AS order_total_base,
       coalesce(gross_profit_base, 0) AS gross_profit_base
FROM b WHERE coalesce({sql_clean('order_type', 64)} = '重发订单', false) OR coalesce(order_total_base, 0) > 0
QUALIFY row_number() OVER (PARTITION BY line_hash ORDER BY import_batch DESC) = 1
"""
