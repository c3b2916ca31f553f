"""Net profit per order and product, from shipment lines, settlements and refunds, which have three different grains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import fixed_rate, normalize_currency, to_eur_fixed
from ledgerline.plans.profit import apply_delivery_fees, apply_first_leg_costs, apply_vat, profit_rows, tariff_rates_from_tables
from ledgerline.plans.refunds import refund_table
from ledgerline.plans.settlements import settlement_table
from ledgerline.sources.tables import read_table

PAIR = ["order_no", "product_sku"]


def costed_lines(profit: DataFrame, tariffs: DataFrame, shops: DataFrame, settlements: DataFrame) -> DataFrame:
    """Profit rows with ``line_profit``: the imported gross profit with inbound, delivery and VAT costs replaced by recomputed ones.

    Where settlements have the delivery cost, it takes the place of the
    imported fulfilment fee, which is the same cost.
    """
    imported = profit.withColumn("_imported_leg", F.col("first_leg_shipping_base") + F.col("first_leg_tax_base"))
    lines = apply_delivery_fees(apply_vat(apply_first_leg_costs(imported, tariffs), shops), settlements)
    delivery = F.when(F.col("matched_settlements") > 0, F.coalesce("fba_fee_base", F.lit(0)) - F.col("delivery_shipping_base")).otherwise(F.lit(0))
    return lines.withColumn("line_profit", F.col("gross_profit_base") + F.col("_imported_leg") - F.col("first_leg_shipping_base") - F.col("first_leg_tax_base")
                            - F.coalesce("vat_fee_base", F.lit(0)) + delivery).drop("_imported_leg")


def order_net_profit(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """sales, costed_profit, refund and net_profit per (order_no, product_sku) of the costed lines.

    Lines and refunds are both summed to one row per pair before they meet, so
    that each refund counts once, however many lines its pair has. Refunds in a
    currency without a fixed rate count 0; those of no such pair are left out.
    """
    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,6)")

    sold = lines.groupBy(*PAIR).agg(total(F.col("order_total_base")).alias("sales"), total(F.col("line_profit")).alias("costed_profit"))
    paid = to_eur_fixed(F.col("refund_amount"), fixed_rate(normalize_currency("currency_code")))
    back = refunds.groupBy(F.col("refund_orig_order_no").alias("order_no"), F.col("rma_product_sku").alias("product_sku")).agg(total(paid).alias("refund"))
    joined = sold.join(back, PAIR, "left").withColumn("refund", F.coalesce("refund", F.lit(0)).cast("decimal(28,6)"))
    return joined.withColumn("net_profit", (F.col("costed_profit") - F.col("refund")).cast("decimal(28,6)"))


def order_net_profit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    lines = costed_lines(profit_rows(spark, root), tariff_rates_from_tables(spark, root), read_table(spark, root, "shops"), settlement_table(spark, root))
    return order_net_profit(lines, refund_table(spark, root)).select(*PAIR, "sales", "costed_profit", "refund", "net_profit")
