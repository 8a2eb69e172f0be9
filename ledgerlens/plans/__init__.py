"""The analytics queries, each a DataFrame plan over the ledger tables.

Every query has a pure function taking DataFrames and a ``run_<name>``
function taking ``(spark, root)`` that reads the tables under ``root``.
"""
