"""The marketplace's own SKU profit report, loaded as snapshots keyed by file digest, date and seller SKU.

A report file is identified by the SHA-256 of its bytes, so loading the same
file twice (under any name) replaces its rows instead of adding them, while a
corrected re-export is a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.merge import merge_upsert
from ledgerline.sources.workbooks import project_feed, read_grid, read_sheets

# Report columns and their types; cells that do not parse become NULL.
PROFIT_REPORT_COLUMNS = {
    "report_date": "date", "shop_name": "string", "marketplace": "string", "currency": "string",
    "seller_sku": "string", "units": "decimal(18,4)", "product_sales": "decimal(18,6)",
    "selling_fees": "decimal(18,6)", "fba_fees": "decimal(18,6)", "other_fees": "decimal(18,6)",
    "total_amount": "decimal(18,6)",
}
SNAPSHOT_KEY = ["file_sha256", "report_date", "seller_sku"]


def ingest_profit_snapshot(spark: SparkSession, paths: list[str], target: DataFrame | None = None,
                           header_row: int = 1) -> DataFrame:
    """Snapshot rows of the report workbooks in ``paths`` merged into ``target``.

    Rows need a date and a seller SKU; within one key the last sheet row wins.
    """
    grid = read_grid(spark, paths, digest=True)
    digests = grid.select("_file", "_sha256").distinct()
    rows = project_feed(read_sheets(grid, header_row), PROFIT_REPORT_COLUMNS)
    rows = rows.withColumn("seller_sku", F.trim("seller_sku"))
    rows = rows.join(digests, "_file").withColumnRenamed("_sha256", "file_sha256")
    rows = rows.where(F.col("report_date").isNotNull() & (F.col("seller_sku") != ""))
    rows = rows.select(*SNAPSHOT_KEY, *[c for c in PROFIT_REPORT_COLUMNS if c not in SNAPSHOT_KEY],
                       F.col("_file").alias("file_name"), F.col("_row").alias("row_no"))
    return merge_upsert(target, rows, SNAPSHOT_KEY, order=["file_name", "row_no"])
