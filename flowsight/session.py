"""Session helpers: a local session for development and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "flowsight") -> SparkSession:
    """A local session with AQE on, the UI off and UTC as session time zone."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the setting is absent, a local session gets a fresh temporary folder; on a cluster
    the call fails, because executors would each write to their own disk.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        d = tempfile.mkdtemp(prefix="flowsight-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new sub-folder name under the checkpoint folder for an intermediate table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/flowsight/{name}-{uuid.uuid4().hex}"


def table_path_of_run(spark: SparkSession, name: str) -> str:
    """Place of a published table; writing it again in the same application replaces it."""
    return f"{checkpoint_dir(spark).rstrip('/')}/flowsight/tables-{spark.sparkContext.applicationId}/{name}"


_SAVED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    Later steps start from these files: a lost executor recomputes nothing upstream, and
    two uses of the table see the same rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _SAVED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables made by ``saved`` that no later step reads.

    Spark deletes shuffle files once the driver has collected the plans that wrote them as
    garbage, so it is asked to do that now.
    """
    for table in tables:
        path = _SAVED.pop(table, None)
        if path:
            spark = table.sparkSession
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    if tables:
        tables[0].sparkSession.sparkContext._jvm.System.gc()
