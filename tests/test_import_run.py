"""An import run over the smallest tables, applied once and then replayed on top of its own result."""

from __future__ import annotations

from ledgerline.plans.batch import Drop, FactTables, run_import
from ledgerline.sources.tables import read_table

TABLES = ("shipments", "refunds", "returns", "settlements", "items")


def test_replaying_a_drop_changes_nothing(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    drop = Drop(shipments=read_table(spark, root, "shipment_lines"), refunds=read_table(spark, root, "refund_lines"),
                returns=read_table(spark, root, "return_lines"),
                settlements=read_table(spark, root, "settlement_rows"))
    shops, items = read_table(spark, root, "shops"), read_table(spark, root, "marketplace_orders")
    first = run_import(spark, drop, FactTables(), shops, items, str(tmp_path / "first"))
    state = FactTables(**{t: spark.read.parquet(first[t]) for t in TABLES})
    second = run_import(spark, drop, state, shops, items, str(tmp_path / "second"))
    for t in TABLES:
        a, b = spark.read.parquet(first[t]), spark.read.parquet(second[t])
        b = b.select(*a.columns)
        assert a.count() == b.count(), t
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t
    raw = spark.read.parquet(first["shipments"])
    assert raw.select("line_hash").distinct().count() == raw.count()
