"""Session settings and the shared working folder.

Jobs that cut lineage (iterative graph algorithms) or store results need a
folder every executor can reach. That is the folder the cluster names in
``spark.checkpoint.dir``; on a cluster it must be a shared file system or
object store, never a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a ledger job wants on any cluster: adaptive execution re-plans joins
# and coalesces or splits shuffle partitions from runtime sizes, which also
# splits the hot recipient addresses of skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    # Checkpoint files of iterations that are no longer referenced are
    # removed by Spark's cleaner instead of accumulating in the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def object_store_conf(endpoint: str, path_style: bool = True, ssl: bool = True) -> dict[str, str]:
    """Session settings for reading exports from an S3-compatible store.

    Credentials are not taken here: Hadoop's credential provider chain finds
    them (environment, instance profile or a credentials file). TLS stays on
    unless the caller turns it off.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
    }


def build_session(master: str | None = None, app_name: str = "ledgerlens", conf=None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, also set as the RDD checkpoint dir.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode session
    without that setting gets a fresh folder of its own (as in tests); a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        path = tempfile.mkdtemp(prefix="ledgerlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


class WorkFolder:
    """Intermediate tables of one long loop, in the shared folder.

    ``keep`` stores a DataFrame and reads it back. That cuts the lineage as a
    checkpoint does, and the planner learns the table's true size: estimates of
    checkpointed joins multiply from round to round. ``clear`` removes the tables;
    anything still needed must be stored elsewhere by then.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{shared_dir(spark)}/work-{uuid.uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        fs, p = _fs_path(self.spark, self.path)
        fs.delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file; False when it already exists.

    Markers record that a step completed: a step counts as done only once its
    marker exists, and creating one is a single file-system operation.
    """
    fs, p = _fs_path(spark, path)
    return bool(fs.createNewFile(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Store ``text`` as one new UTF-8 file; an existing file is an error."""
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when missing)."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def results_root(spark: SparkSession) -> str:
    """Where jobs store their result folders.

    ``ledgerlens.results.dir`` when set, else ``results`` under the shared
    checkpoint folder.
    """
    root = spark.conf.get("ledgerlens.results.dir", None)
    return (root or shared_dir(spark) + "/results").rstrip("/")

