"""Readers for the landed ledger tables.

A dataset root holds one Parquet table per export: ``transactions``,
``blocks``, ``contracts``, ``scams`` and ``export_lines``. Columns keep their
raw types (amounts stay text); queries parse what they use, so Catalyst prunes
every other column at the scan and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transactions")


def blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "blocks")


def contracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contracts")


def scams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scams")


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_lines")
