"""Commune-level summaries of enriched accidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.codes import CITY_RULES
from roadtally.functions.numeric import decimal_number, round_half_even
from roadtally.operators.accidents import accident_commune_codes, by_number, enriched_accidents, spread_key
from roadtally.schemas import SUMMARY_MEASURES

MONTH_LABELS = tuple(f"{m:02d}" for m in range(1, 13))


def severity_value(grav_max):
    """The text-maximum severity read as a number after trimming, else NULL."""
    return decimal_number(grav_max)


def _summary_measures():
    return [
        F.count("num_acc").alias("nbr_accidents"),
        F.sum("veh_count").alias("nbr_vehicules"),
        F.sum("nb_1").alias("nb_hommes"),
        F.sum("nb_2").alias("nb_femmes"),
        round_half_even(F.avg(severity_value(F.col("grav_max")))).alias("grav_moyenne"),
    ]


def summarise_by_commune(enriched: DataFrame, by_month: bool = True) -> DataFrame:
    """Group enriched accident rows by (month,) commune.

    Repeated accident rows count again; ``nbr_accidents`` counts non-NULL
    keys; the mean severity skips accidents without a numeric maximum.
    """
    keys = ["mois", "com_insee"] if by_month else ["com_insee"]
    return enriched.groupBy(*keys).agg(*_summary_measures())


def commune_totals(enriched: DataFrame, extra_keys=()) -> DataFrame:
    """Sums and counts per month and commune that can be added up later."""
    severity = severity_value(F.col("grav_max"))
    return enriched.groupBy("mois", "com_insee", *extra_keys).agg(
        F.count("num_acc").alias("nbr_accidents"), F.sum("veh_count").alias("nbr_vehicules"),
        F.sum("nb_1").alias("nb_hommes"), F.sum("nb_2").alias("nb_femmes"),
        F.sum(severity).alias("severity_sum"), F.count(severity).alias("severity_count"))


def summary_of_totals(totals: DataFrame) -> DataFrame:
    """The commune-month summary from totals of separate accidents."""
    mean = F.try_divide(F.sum("severity_sum"), F.sum("severity_count"))
    return totals.groupBy("mois", "com_insee").agg(
        *[F.sum(c).alias(c) for c in SUMMARY_MEASURES], round_half_even(mean).alias("grav_moyenne"))


def commune_month_summary(caract: DataFrame, vehicules: DataFrame, usagers: DataFrame,
                          rules=CITY_RULES) -> DataFrame:
    """One row per (two-digit month, commune): the batch job's summary."""
    return summarise_by_commune(enriched_accidents(caract, vehicules, usagers, rules))


def commune_year_summary(caract: DataFrame, vehicules: DataFrame, usagers: DataFrame,
                         rules=CITY_RULES) -> DataFrame:
    """One row per commune over all valid months (not a mean of monthly means)."""
    return summarise_by_commune(enriched_accidents(caract, vehicules, usagers, rules),
                                by_month=False)


def commune_month_matrix(caract: DataFrame, rules=CITY_RULES) -> DataFrame:
    """Accidents per commune as twelve month columns m01..m12 plus total.

    Accident counts depend only on accident rows, so the children are not
    read; one conditional aggregate builds every month column, present
    even for a month without data.
    """
    acc = accident_commune_codes(caract, rules)
    counted = F.col("num_acc").isNotNull()
    months = [F.count_if(counted & (F.col("mois") == F.lit(m))).alias(f"m{m}")
              for m in MONTH_LABELS]
    out = acc.groupBy("com_insee").agg(*months)
    return out.withColumn("total", sum((F.col(f"m{m}") for m in MONTH_LABELS), F.lit(0).cast("long")))


def accident_overview(caract: DataFrame, vehicules: DataFrame, usagers: DataFrame,
                      lieux: DataFrame) -> DataFrame:
    """Accidents, vehicles and severity by month, department and road category,
    with every subtotal and the grand total.

    ``all_mois``, ``all_dep`` and ``all_catr`` tell a subtotal from a real NULL.
    An accident with several road categories counts under the least. The rows are
    reduced to one for each combination before the subtotals are formed.
    """
    split = ("mois", "dep", "catr")
    category = (by_number(lieux.where("num_acc IS NOT NULL").select("num_acc", "catr"))
                .groupBy(F.col("num_acc").alias("_key")).agg(F.min("catr").alias("catr")))
    rows = (enriched_accidents(caract, vehicules, usagers, keep=("dep",)).withColumn("_key", spread_key())
            .join(category, "_key", "left")
            .withColumn("catr", F.when(F.col("num_acc").isNotNull(), F.col("catr"))))
    severity = severity_value(F.col("grav_max"))
    counted = rows.groupBy(*split).agg(
        F.count("num_acc").alias("n"), F.sum("veh_count").alias("vehicles"),
        F.sum(severity).alias("severity_sum"), F.count(severity).alias("severity_count"))
    levels = counted.cube(*split).agg(
        *[(F.grouping(c) == 1).alias(f"all_{c}") for c in split],
        F.sum("n").alias("nbr_accidents"), F.sum("vehicles").alias("nbr_vehicules"),
        round_half_even(F.try_divide(F.sum("severity_sum"), F.sum("severity_count"))).alias("grav_moyenne"))
    return levels.select(*[f"all_{c}" for c in split], *split, "nbr_accidents", "nbr_vehicules", "grav_moyenne")
