"""Writing tables: plain Parquet with copy-on-write replacement.

Parquet has no in-place merge, so every replacement writes a new location and
never overwrites a path that is being read.  Writing and reading back also
cuts the lineage of long plans, which keeps recomputation after a lost
executor short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store an intermediate result and continue from the stored copy."""
    return write_table(df, path)


def append_partition(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write the partitions present in ``df``, replacing them if they exist.

    With dynamic partition overwrite only the partitions in ``df`` are
    replaced, so re-running a batch or a run id never duplicates its rows.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    return df.sparkSession.read.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    try:
        return spark.read.parquet(path)
    except Exception as err:  # an empty folder has no schema to infer
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def append_new(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose ``keys`` the table at ``path`` lacks and return the whole table.

    Loading the same input again therefore adds nothing.
    """
    stored = read_store(df.sparkSession, path)
    fresh = df if stored is None else df.join(stored.select(*keys), keys, "left_anti").select(*df.columns)
    return write_table(fresh, path, mode="append")


def replace_snapshot(fresh: DataFrame, current: DataFrame, path: str) -> DataFrame:
    """Store ``fresh`` as the new snapshot unless it is empty.

    The new rows are written completely before they become the result; an
    empty run keeps ``current``.
    """
    if fresh.isEmpty():
        return current
    return write_table(fresh, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's checkpoint folder.

    Used where one intermediate feeds several branches of a plan: it is
    computed once, and a lost executor re-reads it instead of recomputing
    its lineage.
    """
    from storelens.session import storage_root

    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
