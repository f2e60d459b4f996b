"""Stage outputs written to the shared folder.

A stage whose output has several consumers is written once as Parquet under
the cluster's checkpoint folder and read back.  This cuts the lineage (a
lost executor re-reads files instead of recomputing the whole chain) and
lets later stages prune columns and push filters into the scan.
"""

from __future__ import annotations

import time
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiercast.session import run_dir, shared_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and return a scan of it."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _published(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a published table; each source folder has a table of its own."""
    return f"{shared_dir(spark)}/published/{name}-{zlib.crc32(source.encode()):08x}"


def publish(df: DataFrame, name: str, source: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the new version of a table in the shared folder.

    Versions lie side by side, so a reader of the one before isn't disturbed and
    a failed write changes nothing.  ``source`` tells apart runs over different inputs.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{_published(spark, name, source)}/version={time.time_ns()}")


def current_version(spark: SparkSession, name: str, source: str) -> DataFrame:
    """The table's newest version."""
    versions = spark.read.parquet(_published(spark, name, source)).withColumn("version", F.col("version").cast("long"))
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0]).drop("version")
