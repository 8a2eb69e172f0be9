"""Streaming jobs: final results, multi-batch input and restarts."""

import os

import pytest
from pyspark.sql import functions as F
from ledgerlens.streaming.sinks import BatchLog


def _split(spark, df, folder, n):
    """Write ``df`` as ``n`` files named in arrival order."""
    parts = df.withColumn("_p", F.abs(F.xxhash64("hash")) % n)
    for i in range(n):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
        src = [f for f in os.listdir(os.path.join(folder, f"part{i:03d}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"part{i:03d}", src), os.path.join(folder, f"transactions_{i:03d}.parquet"))


def test_log_survives_an_attempt_that_broke_off(spark, tmp_path):
    log = BatchLog(str(tmp_path))
    rows = spark.range(3)
    rows.write.parquet(f"{tmp_path}/batch_id={0:012d}/attempt=lost")
    assert log.read(spark, "id long").count() == 0
    log.write(rows, 0)
    log.write(rows, 0)
    log.write(spark.range(5), 1)
    assert log.read(spark, "id long").count() == 8
