"""Reading the stored tables (Parquet), with projection and filters pushed to the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

TABLES = (
    "shipment_lines", "refund_lines", "return_lines", "settlement_rows", "marketplace_orders",
    "shops", "sku_master", "rate_history", "logistics_fees", "fee_rules", "owner_rules", "rent_detail",
    "parcel_measures", "parcel_fee_bands", "ad_spend",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None,
               where: Column | str | None = None, spread: bool = False) -> DataFrame:
    """Projected, filtered scan of one stored table under ``root``.

    Column pruning and the filter reach the Parquet reader (``ReadSchema`` and
    ``PushedFilters`` in the plan), so only the needed columns are read. With
    ``spread`` the rows are spread over the cluster's cores before CPU-heavy
    cleaning, but only when the scan yields fewer splits than there are cores.
    """
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return spread_partitions(df) if spread else df


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores when a scan has fewer splits than cores.

    Large inputs already have many splits and are left alone, so this adds a
    shuffle only where one or two splits would leave most cores idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
