"""What inbound freight and duty cost under two sources of tariffs, to see what a change of source would move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import cost_market
from ledgerline.functions.skus import tariff_key
from ledgerline.plans.profit import TARIFF_RATE_COLUMNS, profit_rows, tariff_rates_from_tables, unit_cost_eur

#: The column of each market's rate; markets not named use that of the EU.
SHEET = {"freight": {"EU": "first_leg_eu_au_cny", "US": "first_leg_us_cny", "UK": "first_leg_uk_cny"},
         "duty": {"EU": "duty_eu_cny", "US": "duty_us_cny", "UK": "duty_uk_cny"}}
TABLE = {"freight": SHEET["freight"] | {"CA": "first_leg_ca_cny", "JP": "first_leg_jp_cny", "AU": "first_leg_eu_au_cny"},
         "duty": SHEET["duty"] | {"CA": "duty_ca_au_cny", "AU": "duty_ca_au_cny", "JP": "duty_jp_cny"}}


def market_rate(columns: dict[str, str]) -> Column:
    rate = F.col(columns["EU"])
    for market, column in columns.items():
        rate = F.when(F.col("market") == market, F.col(column)).otherwise(rate)
    return rate


def compare_tariff_sources(profit: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Lines, freight and duty in EUR per market and tariff SKU, by the SKU sheet and by the price table.

    The sheet knows the US, the UK and the EU, whose rates it uses for all other
    markets; the table has every market's own. Distribution lines, those without
    a quantity and those without a tariff row are left out. A missing rate gives
    no amount, and sums without any are NULL.
    """
    lines = profit.where((F.col("distribution_lev") == 0) & (F.col("shipped_qty") > 0)).select(
        cost_market("platform_site", "shop_alias", "warehouse_name").alias("market"), tariff_key("warehouse_sku").alias("tariff_sku"), "shipped_qty")
    priced = lines.join(tariffs.select(F.col("product_sku").alias("tariff_sku"), *TARIFF_RATE_COLUMNS), "tariff_sku")
    sums = {f"{kind}_{source}": F.sum(unit_cost_eur(market_rate(columns[kind]), F.col("shipped_qty"))).cast("decimal(28,6)")
            for kind in ("freight", "duty") for source, columns in (("sheet", SHEET), ("table", TABLE))}
    return priced.groupBy("market", "tariff_sku").agg(F.count("*").alias("lines"), *[v.alias(k) for k, v in sums.items()])


def compare_tariff_sources_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return compare_tariff_sources(profit_rows(spark, root), tariff_rates_from_tables(spark, root))
