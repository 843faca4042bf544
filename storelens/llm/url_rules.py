"""Allow and block rules for web addresses, matched by one sorted sweep.

Hosts are written backwards (``org.example.www.``), so a rule for a host and
its subdomains covers an interval of sorted keys, and intervals either nest or
lie apart.  Interval bounds and hosts are sorted together; sweeping over them,
a stack holds the rules that cover the present key.  The stack is a row of
window functions, one slot per nesting depth.  The sort is split into ranges,
each of which starts with the stack that the ranges before it left.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import new_location
from storelens.sources.sinks import write_table

KEYS_PER_RANGE = 1_000_000


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _backwards(host: Column) -> Column:
    """``www.example.org`` as ``org.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def covering_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``rules``: for each distinct host, the rules for it and the domains above it.

    Hosts that no rule covers are left out.
    """
    spark = hosts.sparkSession
    by_host = rules.groupBy(_backwards(F.col("host")).alias("key")) \
        .agg(F.collect_set(F.struct("host", "path", "verdict")).alias("rules"))
    # "/" follows "." in code point order and never occurs in a host: it ends the interval.
    opened = by_host.select("key", F.lit(0).alias("kind"), F.lit(1).alias("step"), "rules", F.lit(None).cast("string").alias("host"))
    closed = by_host.select(F.expr("concat(left(key, length(key) - 1), '/')").alias("key"), F.lit(-1).alias("kind"),
                            F.lit(-1).alias("step"), F.lit(None).cast(by_host.schema["rules"].dataType).alias("rules"),
                            F.lit(None).cast("string").alias("host"))
    asked = hosts.select("host").distinct().select(
        _backwards(F.col("host")).alias("key"), F.lit(1).alias("kind"), F.lit(0).alias("step"),
        F.lit(None).cast(by_host.schema["rules"].dataType).alias("rules"), "host")
    swept = write_table(opened.unionByName(closed).unionByName(asked), new_location(spark, "url_keys"))
    ranges = max(1, math.ceil(swept.count() / KEYS_PER_RANGE))
    swept = write_table(swept.repartitionByRange(ranges, "key", "kind").withColumn("range", F.spark_partition_id()),
                        new_location(spark, "url_ranges"))
    order = Window.partitionBy("range").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range

    left_open = swept.groupBy("range").agg(F.sum("step").alias("opened")) \
        .select("range", F.coalesce(F.sum("opened").over(before), F.lit(0)).alias("depth_before"))
    deep = swept.join(F.broadcast(left_open), "range") \
        .withColumn("depth", F.col("depth_before") + F.sum("step").over(order))
    slots = deep.where("step = 1").agg(F.max("depth")).first()[0] or 0
    if not slots:
        return hosts.select("host", F.lit(None).cast(by_host.schema["rules"].dataType).alias("rules")).limit(0)
    names = [f"slot_{depth}" for depth in range(1, slots + 1)]
    latest = [F.when((F.col("step") == 1) & (F.col("depth") == depth), F.col("rules")) for depth in range(1, slots + 1)]
    ends = deep.groupBy("range").agg(*[
        F.max_by(slot, F.when(slot.isNotNull(), F.col("key"))).alias(name) for name, slot in zip(names, latest)])
    carried = ends.select("range", *[F.last(name, ignorenulls=True).over(before).alias(f"{name}_before") for name in names])
    empty = F.array().cast(by_host.schema["rules"].dataType)
    stack = [F.when(F.col("depth") >= depth, F.coalesce(F.last(slot, ignorenulls=True).over(order), F.col(f"{name}_before")))
             .otherwise(empty) for depth, (name, slot) in enumerate(zip(names, latest), start=1)]
    return deep.join(F.broadcast(carried), "range").select("host", "step", F.flatten(F.array(*stack)).alias("rules")) \
        .where((F.col("step") == 0) & (F.size("rules") > 0)).select("host", "rules")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    A rule (``host``, ``path``, ``verdict``) fits its host and all subdomains
    where the address's path starts with the rule's.  The longest fitting rule
    decides, counting host and path; of two equally long ones the one later by
    code point.  Without one, ``rule`` is null and ``verdict`` is ``default``.
    Addresses that are null or lack ``://`` have an empty host and path.

    Pages are matched by distinct host, so a host with many pages is swept once.
    """
    asked = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    covered = write_table(covering_rules(asked, rules), new_location(pages.sparkSession, "covered_hosts"))
    fitting = F.transform(
        F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])),
        lambda r: F.struct(F.length(F.concat(r["host"], r["path"])).alias("length"),
                           F.concat(r["host"], r["path"]).alias("rule"), r["verdict"].alias("verdict")))
    return asked.join(covered, "host", "left").withColumn("best", F.array_max(fitting)) \
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
