"""ledgerline: marketplace order ingestion, reconciliation and order-line profit on Spark.

Every job is a function from DataFrames to DataFrames, so jobs compose with
``DataFrame.transform`` and leave physical planning to Catalyst and AQE.

Packages:

* ``functions`` -- column expressions (text cleaning, SKU rules, money, fingerprints).
* ``operators`` -- reusable relational building blocks (top-1 per key, guarded
  merges, as-of lookups, prioritised matching, size-checked broadcasts).
* ``sources``   -- reading stored tables, drop folders and workbooks.
* ``plans``     -- the business jobs: ingestion, repricing, profit, returns,
  audits and reports.
* ``streaming`` -- incremental ingestion of newly arriving export files.
"""

__version__ = "0.1.0"
