"""Streaming sources and sinks that store each batch once.

``stream_table`` reads a folder of Parquet files as a stream; new files
dropped into the folder are picked up by the next micro-batch.

Streams whose rows are final are appended to a table by Spark's own file sink
(``append_to_table``). ``BatchLog`` serves streams that update earlier results. It
is a ``foreachBatch`` sink that logs every micro-batch once. Each
attempt writes to a new folder and is entered in the log by a marker file when it
is complete. If a batch is replayed after a failure (Structured Streaming re-runs
the last uncommitted batch with the same id and the same data), a batch that has
its marker is kept and the replay writes nothing; what a crashed attempt left
behind has no marker and is never read. Nothing is ever deleted. Keyed results
are read as the latest row per key across batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.session import create_marker, list_names, path_exists


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet tables under ``folder`` (matching ``pattern``) as a stream.

    A match may be one file or, as Spark writes tables, a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{pattern}" if pattern else folder)


def append_to_table(rows: DataFrame, state_path: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows to a Parquet table under ``state_path``, each batch once."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{state_path}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(f"{state_path}/table")
    if available_now:
        query.awaitTermination()
    return query


def appended_table(spark: SparkSession, state_path: str, schema: StructType | str) -> DataFrame:
    """The rows appended so far; none before the first batch."""
    path = f"{state_path}/table"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


class BatchLog:
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.markers = f"{self.path}/_complete"

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if any(name.startswith(f"{batch_id:012d}.") for name in list_names(spark, self.markers)):
            return
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{self.path}/batch_id={batch_id:012d}/attempt={attempt}")
        create_marker(spark, f"{self.markers}/{batch_id:012d}.{attempt}")

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Every logged row with its ``batch_id``; empty before the first batch."""
        complete = [(name.partition(".")[2],) for name in list_names(spark, self.markers)]
        if not complete:
            return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("bigint"))
        attempts = F.broadcast(spark.createDataFrame(complete, "attempt string"))
        return spark.read.parquet(self.path).join(attempts, "attempt", "left_semi").drop("attempt")

    def latest(self, spark: SparkSession, schema: StructType | str, keys: list[str]) -> DataFrame:
        """The row of each key from the latest batch that updated it."""
        rows = self.read(spark, schema)
        cols = [c for c in rows.columns if c != "batch_id"]
        best = F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r")
        return rows.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(best).select("_r.*")
