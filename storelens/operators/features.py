"""Numeric product features for models: mean-filled, standardised, plus category flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.segmentation import one_row

NUMERIC = ("price", "popularity", "stock")
PARTS = 64


def product_features(products: DataFrame) -> DataFrame:
    """z-scores of price, popularity and stock with nulls filled by the column mean, and category flags.

    The population deviation of a mean-filled column equals
    ``sqrt(var_pop(values) * n_values / n_rows)``, so one global aggregate
    (a single row of statistics, used as literals) gives every figure.  A
    constant column gives 0.  ``category_flags`` maps every distinct stored
    category to 1 for the product's own and 0 otherwise.
    """
    stats = one_row(products.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in NUMERIC],
        *[F.var_pop(c).alias(f"var_{c}") for c in NUMERIC],
        *[F.count(c).alias(f"n_{c}") for c in NUMERIC],
        F.count(F.lit(1)).alias("rows"),
    ))
    # The names come as one list, which products find by a key that spreads them over tasks.
    names = products.select("category").distinct().agg(F.sort_array(F.collect_list("category")).alias("names")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))

    def z(c: str) -> F.Column:
        mean, n = stats[f"mean_{c}"], stats[f"n_{c}"]
        if mean is None:
            return F.lit(None).cast("double")
        std = (stats[f"var_{c}"] * n / stats["rows"]) ** 0.5
        filled = F.coalesce(F.col(c).cast("double"), F.lit(mean))
        return F.lit(0.0) if std == 0 else (filled - F.lit(mean)) / F.lit(std)

    flags = F.map_from_arrays("names", F.transform("names", lambda name: F.when(name == F.col("category"), 1).otherwise(0)))
    return products.withColumn("part", F.pmod(F.xxhash64("product_id"), F.lit(PARTS)).cast("int")).join(names, "part") \
        .select("product_id", *[z(c).alias(f"{c}_z") for c in NUMERIC], flags.alias("category_flags"))
