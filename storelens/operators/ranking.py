"""Row numbers within a group without sorting a whole group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` puts every row of
a group into one task.  Here the rows are range-partitioned by (group, order),
numbered inside each partition, and shifted by the number of rows of the
same group in earlier partitions.  The shift table has one row per (group,
partition) pair that holds data, so it stays small when the groups are a
dimension (segments, categories).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.sources.sinks import checkpoint

ROWS_PER_PART = 1_000_000


def row_number_within(df: DataFrame, group: str, order: list[Column], name: str = "rank",
                      rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``df`` plus ``name``: 1, 2, ... within each ``group`` value in ``order`` (which must be total)."""
    parts = max(1, math.ceil(df.count() / rows_per_part))
    placed = checkpoint(df.repartitionByRange(parts, F.col(group), *order)
                        .withColumn("_part", F.spark_partition_id()))
    local = placed.withColumn("_local", F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)))
    sizes = placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return local.join(offsets, [group, "_part"], "inner") \
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")) \
        .drop("_part", "_local", "_offset")
