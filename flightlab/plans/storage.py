"""Where jobs write their tables and how they cut long lineages.

Output goes under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
when the session names one, else under the SQL warehouse folder.  Every run gets
a fresh sub-folder, so a job never overwrites or removes another run's output.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_output(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run's output table ``name``."""
    return f"{shared_root(spark)}/flightlab/{name}/{uuid.uuid4().hex}"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def materialize(df: DataFrame, name: str = "materialized", reliable: bool = False) -> DataFrame:
    """Compute ``df`` once for several consumers.

    With a shared checkpoint folder the rows are written there once as Parquet
    and read back: the lineage is cut, a lost executor loses nothing, and later
    readers get column pruning.  Without one they are persisted in memory and
    disk (recomputed from lineage if an executor is lost), unless ``reliable``
    asks for a written table anyway, which then goes under the warehouse folder.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if root or reliable:
        path = f"{root.rstrip('/')}/flightlab/{name}/{uuid.uuid4().hex}" if root else new_output(spark, name)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def table_version(spark: SparkSession, path: str) -> tuple:
    """A value that changes when files of the table at ``path`` are added, removed or rewritten.

    It comes from the file listing alone; no file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("path"), F.sum(mark)).first())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
