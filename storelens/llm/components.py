"""Connected components of links between ids, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import new_location
from storelens.sources.sinks import write_table


def _stored(df: DataFrame) -> DataFrame:
    return write_table(df, new_location(df.sparkSession, "components"))


def _followed(pointers: DataFrame) -> DataFrame:
    """Each ``id`` with the end of the pointers from its ``component`` on, in steps that double."""
    while True:
        moved = _stored(pointers.join(pointers.toDF("component", "beyond"), "component"))
        pointers = moved.select("id", F.col("beyond").alias("component"))
        if moved.where("beyond != component").isEmpty():
            return pointers


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with over any number of links.

    ``links`` has columns ``a`` and ``b``.  Every round points each id at its
    smallest neighbour and follows the pointers to their ends.  Only links
    between different ends go on to the next round, so a large group is read
    once and the ids that are left halve at least.  Ids without a link are left out.
    """
    components = None
    while True:
        both = links.select("a", "b").unionAll(links.select("b", "a")).toDF("id", "other")
        ends = _followed(_stored(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component"))))
        if components is None:
            components = ends
        else:
            components = _stored(components.join(ends.toDF("component", "end"), "component", "left")
                                 .select("id", F.coalesce("end", "component").alias("component")))
        links = _stored(links.join(ends.toDF("a", "low"), "a").join(ends.toDF("b", "high"), "b").where("low != high")
                        .select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b")).distinct())
        if links.isEmpty():
            return components
