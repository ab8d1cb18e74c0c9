"""Approximate overviews computed with mergeable sketches in one pass.

Each aggregate keeps a bounded sketch per group, merged after partial
aggregation, so memory does not grow with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.codes import CITY_RULES
from roadtally.operators.accidents import accident_commune_codes

# log2 of the HLL sketch's register count: about 0.8% relative standard
# error, so estimates stay well inside a 5% error bound. Groups with few
# distinct values stay in the sketch's compact list form (a few bytes per
# value), so many small commune-month groups cost little memory.
HLL_LG_K = 14
# Entries tracked by the frequent-items sketch behind the top communes; its
# count error is at most a few rows per thousand of a month's accidents.
TOP_ITEMS_TRACKED = 10000
TOP_COUNT = 20


def communes_per_month(caract: DataFrame, rules=CITY_RULES) -> DataFrame:
    """Estimated number of distinct normalised communes per month."""
    return (accident_commune_codes(caract, rules).groupBy("mois")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("com_insee", HLL_LG_K))
                 .cast("double").alias("communes")))


def distinct_accidents_per_commune(caract: DataFrame, rules=CITY_RULES) -> DataFrame:
    """Exact row count and estimated distinct accident numbers per commune-month."""
    key = F.concat(F.lit("n"), F.col("num_acc"))  # the sketch skips empty texts
    return (accident_commune_codes(caract, rules).groupBy("mois", "com_insee")
            .agg(F.count("num_acc").alias("row_count"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(key, HLL_LG_K)), F.lit(0))
                 .cast("double").alias("distinct_accidents")))


def top_communes_per_month(caract: DataFrame, k: int = TOP_COUNT,
                           tracked: int = TOP_ITEMS_TRACKED, rules=CITY_RULES) -> DataFrame:
    """Approximate ``k`` busiest communes per month from a frequent-items sketch."""
    acc = accident_commune_codes(caract, rules).where(F.col("num_acc").isNotNull())
    tops = acc.groupBy("mois").agg(
        F.expr(f"approx_top_k(com_insee, {int(k)}, {int(tracked)})").alias("top"))
    return tops.select("mois", F.posexplode("top").alias("pos", "entry")).select(
        "mois", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("entry.item").alias("com_insee"),
        F.col("entry.count").cast("double").alias("est_accidents"))
