"""Delivered export lines: parsing, quarantine, upserts and resumable loads."""

import pytest
from pyspark.sql import functions as F

TX_HEADER = (
    "hash,nonce,block_hash,block_number,transaction_index,from_address,to_address,value,gas,gas_price,"
    "input,block_timestamp,max_fee_per_gas,max_priority_fee_per_gas,transaction_type"
)


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "file_name string, line_no long, line string, delivered_at timestamp"
    )


def test_merge_cut_short_leaves_the_previous_version(spark, tmp_path):
    from ledgerlens.sources.maintained import VersionedTable

    table = VersionedTable(spark, str(tmp_path / "t"))
    table.publish(rows=spark.range(3), applied=spark.range(1))
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        table.publish(rows=spark.range(9), applied=broken)
    assert table.read().count() == 3
    table.publish(rows=spark.range(4), applied=spark.range(1))
    assert table.read().count() == 4
