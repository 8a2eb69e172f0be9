"""A maintained table, stored as whole versions that are switched by a marker.

Each merge writes its result to a new folder, together with the delivered files
it applied and the lines it rejected. The version counts only once its marker
exists, which is a single file-system operation, so readers see the previous
version or the new one and a merge cut short leaves no trace in either. Folders
of older versions stay for readers that still use them; a retention job may
remove them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import create_marker, list_names


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[str]:
        """Folder names of all finished versions, oldest first."""
        return [name.split("-", 1)[1] for name in list_names(self.spark, f"{self.path}/_versions")]

    def publish(self, **parts: DataFrame) -> None:
        """Store the named parts as the next version and switch to it."""
        number, version = len(self.versions()), uuid.uuid4().hex
        for name, part in parts.items():
            part.write.mode("errorifexists").parquet(f"{self.path}/{version}/{name}")
        create_marker(self.spark, f"{self.path}/_versions/{number:08d}-{version}")

    def read(self, part: str = "rows") -> DataFrame:
        """One part of the newest finished version."""
        return self.spark.read.parquet(f"{self.path}/{self.versions()[-1]}/{part}")
