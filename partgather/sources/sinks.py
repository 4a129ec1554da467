"""Table writers with rerun-safe semantics, on plain parquet folders.

* :func:`append_new` appends only rows whose identity is not stored yet, so
  rerunning a load adds no duplicates.
* :func:`append_versions` keeps a per-key version log: a row is appended only
  when its version is newer than the key's stored one, and readers take the
  latest version of each key (:func:`read_latest`). Appends never rewrite
  earlier files, so a failed job leaves the previous state readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgather.sources.runs import partition_values


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path`` (on any file system). A damaged table exists: reading it fails."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def append_new(df: DataFrame, path: str, identity: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``identity`` columns are not yet in the
    table at ``path`` (created on first write)."""
    spark = df.sparkSession
    if table_exists(spark, path):
        stored = spark.read.parquet(path).select(*identity)
        df = df.join(stored, identity, "left_anti")
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_versions(df: DataFrame, path: str, key: str = "key", version: str = "version") -> None:
    """Append the rows of ``df`` that are newer than the stored version of their key."""
    spark = df.sparkSession
    if table_exists(spark, path):
        stored = spark.read.parquet(path).groupBy(key).agg(F.max(version).alias("_stored"))
        df = (
            df.join(stored, key, "left")
            .where(F.col("_stored").isNull() | (F.col(version) > F.col("_stored")))
            .drop("_stored")
        )
    df.write.mode("append").parquet(path)


def read_latest(spark: SparkSession, path: str, key: str = "key", version: str = "version") -> DataFrame:
    """The latest version of every key in a version log."""
    log = spark.read.parquet(path)
    cols = log.columns
    latest = log.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version)).alias("_row"))
    return latest.select("_row.*")


def latest_by(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Row with the largest ``order`` per ``keys`` (ties keep any one)."""
    cols = df.columns
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_row"))
    return agg.select("_row.*")



def _generations(spark: SparkSession, path: str) -> list[int]:
    """Generations of the log at ``path`` that were written to their end, in order."""
    done = [g for g in partition_values(spark, path, "generation") if table_exists(spark, f"{path}/generation={g}/_SUCCESS")]
    return sorted(map(int, done))


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest generation of the log at ``path``; files of older ones are not scanned."""
    return spark.read.parquet(f"{path}/generation={_generations(spark, path)[-1]}")


def compact_log(spark: SparkSession, path: str, key: str, version: str) -> None:
    """Replace the log at ``path`` by one row per key, its latest version.

    The log is kept in folders ``generation=<n>``. Compaction writes the next one, which counts
    only once Spark has marked it as finished; a run that fails leaves the log as it was. Versions
    appended later go into the newest generation (``append_to_log``). Older ones stay on disk."""
    latest = latest_by(read_compacted(spark, path), [key], version)
    taken = max(map(int, partition_values(spark, path, "generation")))
    latest.write.parquet(f"{path}/generation={taken + 1}")


def append_to_log(df: DataFrame, path: str) -> None:
    """Append versions to the newest generation of the log at ``path`` (created on first write)."""
    newest = (_generations(df.sparkSession, path) or [0])[-1]
    df.write.mode("append").parquet(f"{path}/generation={newest}")
