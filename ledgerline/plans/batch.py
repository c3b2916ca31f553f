"""One import run: a drop of shipment, refund, return and settlement exports applied to every fact table.

The steps run in the order the import needs: shipments first (they carry
the Temu order items), then refunds, returns (matched against the new
shipment table, all batches included), Temu repricing of the new shipment
table, and settlements. Each step is a merge into the previous state, so
replaying a drop leaves the tables as they were.

``import_daily_batch`` returns every table as one lazy plan;
``write_fact_tables`` writes them side by side into a folder. ``run_import``
does the same steps but writes the merged shipment table first and builds
the later steps on the written copy, so the merge runs once. Reading written
tables back starts the next run from Parquet instead of from the whole
history of plans.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.refunds import ingest_refunds
from ledgerline.plans.returns import enrich_returns, ingest_returns, match_returns, project_returns
from ledgerline.plans.settlements import ingest_settlements
from ledgerline.plans.shipments import ingest_shipments
from ledgerline.plans.temu import apply_reprice, project_marketplace_items, reprice, temu_sale_lines
from ledgerline.session import shared_folder
from ledgerline.sources.tables import read_table


@dataclass
class Drop:
    """Raw export rows of one drop, one DataFrame per feed."""
    shipments: DataFrame
    refunds: DataFrame
    returns: DataFrame
    settlements: DataFrame


@dataclass
class FactTables:
    """The stored fact tables; None for a table that does not exist yet."""
    shipments: DataFrame | None = None
    refunds: DataFrame | None = None
    returns: DataFrame | None = None
    settlements: DataFrame | None = None
    items: DataFrame | None = None


def import_daily_batch(drop: Drop, state: FactTables, shops: DataFrame, items: DataFrame) -> FactTables:
    """The fact tables after applying ``drop`` to ``state``.

    ``items`` are the stored Temu order items when ``state.items`` is None.
    Temu sale lines are projected into the items (manually corrected items
    keep their values), then repriced from them; only lines whose amounts
    change are rewritten in the shipment table.
    """
    shipments = ingest_shipments(drop.shipments, state.shipments)
    stored_items = state.items if state.items is not None else items
    new_items = project_marketplace_items(temu_sale_lines(shipments), stored_items, as_table=True)
    refunds = ingest_refunds(drop.refunds, state.refunds)
    projected = project_returns(drop.returns).where("valid")
    returns = ingest_returns(enrich_returns(projected, match_returns(projected, shipments), shipments), shops,
                             state.returns)
    repriced = reprice(temu_sale_lines(shipments), new_items)
    shipments = apply_reprice(shipments, repriced)
    settlements = ingest_settlements(drop.settlements, state.settlements)
    return FactTables(shipments=shipments, refunds=refunds, returns=returns, settlements=settlements,
                      items=new_items)


def write_fact_tables(tables: FactTables, folder: str) -> dict[str, str]:
    """Write every table as Parquet under ``folder``; returns the path of each."""
    paths = {}
    for f in fields(tables):
        df = getattr(tables, f.name)
        if df is not None:
            path = f"{folder.rstrip('/')}/{f.name}"
            df.write.mode("overwrite").parquet(path)
            paths[f.name] = path
    return paths


def read_fact_tables(spark: SparkSession, paths: dict[str, str]) -> FactTables:
    return FactTables(**{name: spark.read.parquet(p) for name, p in paths.items()})


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table, rows) of each written table."""
    out = None
    for name, p in paths.items():
        c = spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def run_import(spark: SparkSession, drop: Drop, state: FactTables, shops: DataFrame, items: DataFrame,
               folder: str) -> dict[str, str]:
    """Apply ``drop`` to ``state`` and write every table under ``folder``; returns the path of each.

    The same steps as :func:`import_daily_batch`, but the merged shipment
    table is written once (``shipments_merged``) and read back, so the item
    projection, the return matching and the repricing start from Parquet
    instead of each recomputing the shipment merge. The written copy also cuts
    the lineage, so a lost executor recomputes from it rather than from the
    raw drop.
    """
    root = folder.rstrip("/")
    paths: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/{name}")
        paths[name] = f"{root}/{name}"
        return spark.read.parquet(paths[name])

    merged = write("shipments_merged", ingest_shipments(drop.shipments, state.shipments))
    stored_items = state.items if state.items is not None else items
    new_items = write("items", project_marketplace_items(temu_sale_lines(merged), stored_items, as_table=True))
    write("refunds", ingest_refunds(drop.refunds, state.refunds))
    projected = project_returns(drop.returns).where("valid")
    write("returns", ingest_returns(enrich_returns(projected, match_returns(projected, merged), merged), shops,
                                    state.returns))
    repriced = reprice(temu_sale_lines(merged), new_items)
    write("shipments", apply_reprice(merged, repriced))
    write("settlements", ingest_settlements(drop.settlements, state.settlements))
    return paths


def import_daily_batch_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Apply every export row under ``root`` as one drop to empty fact tables; rows per written table."""
    drop = Drop(shipments=read_table(spark, root, "shipment_lines", spread=True),
                refunds=read_table(spark, root, "refund_lines"),
                returns=read_table(spark, root, "return_lines"),
                settlements=read_table(spark, root, "settlement_rows", spread=True))
    paths = run_import(spark, drop, FactTables(), read_table(spark, root, "shops"),
                       read_table(spark, root, "marketplace_orders"), shared_folder(spark, "import-batch"))
    return table_counts(spark, {k: v for k, v in paths.items() if k != "shipments_merged"})
