"""Readers for raw comma-separated ledger exports on any Hadoop file system.

The exports carry no quoting rules a reader can rely on, so lines are read as
text and split at every comma; a line is kept only with exactly the table's
field count, and a numeric field that does not parse becomes NULL. A header
line therefore survives as a row whose amounts are invalid, so every query
skips it; in the dimension lists it is one more entry that matches nothing. Paths may be local, HDFS or
object-store URIs; object-store credentials come from the cluster's Hadoop
configuration (``spark.hadoop.fs.s3a.*``), never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import SCAM_COLUMNS
from ledgerlens.sources.lines import clean_line, first_field, parse_lines, split_fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of every file under ``path`` as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Transaction rows from raw 15-field export lines."""
    return parse_lines(read_lines(spark, path), "transactions", [], strict=False)


def read_blocks_csv(spark: SparkSession, path: str) -> DataFrame:
    """Block rows from raw 19-field export lines."""
    return parse_lines(read_lines(spark, path), "blocks", [], strict=False)


def read_contracts_csv(spark: SparkSession, path: str) -> DataFrame:
    """The contract address list: the first field of every line, unvalidated."""
    return read_lines(spark, path).select(first_field("line").alias("address"))


def read_scams_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scam list rows (id, ..., address, status) from lines with at least the
    seven fields that carry id, category and address."""
    fields = split_fields(clean_line("line"))
    cols = [F.get(fields, i).alias(name) for i, (name, _) in enumerate(SCAM_COLUMNS)]
    return read_lines(spark, path).where(F.size(fields) >= 7).select(*cols)
