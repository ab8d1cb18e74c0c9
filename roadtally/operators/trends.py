"""Accident figures by month, user category and road, for spotting changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.codes import CITY_RULES, month_label, month_number
from roadtally.functions.numeric import decimal_number, round_half_even
from roadtally.functions.textorder import long_text_maximum, resolve_maximum, text_order_key
from roadtally.operators.accidents import accident_commune_codes, by_number
from roadtally.operators.summary import MONTH_LABELS, commune_month_matrix

MIN_RISE, MIN_RATIO = 5, 2
CATEGORIES = {"1": "driver", "2": "passenger", "3": "pedestrian"}


def commune_trend(caract: DataFrame, min_rise: int = MIN_RISE, min_ratio: float = MIN_RATIO,
                  rules=CITY_RULES) -> DataFrame:
    """Accidents of each commune in February to December against the month before.

    A month without accidents counts 0. A rise is sharp if it reaches
    ``min_rise`` and the count is ``min_ratio`` times the one before.
    """
    matrix = commune_month_matrix(caract, rules)
    months = F.array(*[
        F.struct(F.lit(m).alias("mois"), F.col(f"m{m}").alias("nbr_accidents"),
                 F.col(f"m{before}").alias("previous_accidents"))
        for before, m in zip(MONTH_LABELS, MONTH_LABELS[1:], strict=False)])
    change = F.col("nbr_accidents") - F.col("previous_accidents")
    return (matrix.select("com_insee", F.inline(months))
            .withColumn("change", change)
            .withColumn("sharp_rise", (change >= min_rise)
                        & (F.col("nbr_accidents") >= min_ratio * F.col("previous_accidents"))))


def severity_by_user_category(caract: DataFrame, usagers: DataFrame, rules=CITY_RULES) -> DataFrame:
    """Mean severity per month, commune and road-user category.

    Users are reduced to one row per accident and category before the join, so
    repeated accident rows count them again without multiplying user rows.
    """
    category = F.coalesce(*[F.when(F.col("catu") == code, name)
                            for code, name in CATEGORIES.items()], F.lit("other"))
    users = (usagers.where(F.col("num_acc").isNotNull())
             .withColumn("key", F.struct("num_acc", category.alias("category"))))
    groups = users.groupBy("key").agg(F.count("*").alias("users"),
                                      F.max(text_order_key(F.col("grav"))).alias("_max"))
    longest = long_text_maximum(users, "key", "grav", "_long")
    severity = decimal_number(resolve_maximum(F.col("_max"), F.col("_long")))
    groups = (groups.join(longest, "key", "left")
              .select("key.num_acc", "key.category", "users", severity.alias("severity")))
    accidents = accident_commune_codes(caract, rules).where(F.col("num_acc").isNotNull())
    return (accidents.join(groups, "num_acc").groupBy("mois", "com_insee", "category")
            .agg(F.count("*").alias("nbr_accidents"), F.sum("users").alias("nbr_usagers"),
                 round_half_even(F.avg("severity")).alias("grav_moyenne")))


def accidents_by_road_category(caract: DataFrame, lieux: DataFrame) -> DataFrame:
    """Accidents per month, road category and speed limit.

    An accident with several road rows takes the lowest category in text order
    and, within it, the highest limit. Accidents without one keep NULLs.
    """
    text = F.trim("vma")
    limit = F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("long"))
    by_place = Window.partitionBy("num_acc").orderBy(F.asc_nulls_last("catr"), F.desc_nulls_last("limit"))
    # Different rows first: an accident has a handful, and copies are dropped before the sort.
    roads = (by_number(lieux.where(F.col("num_acc").isNotNull()).select("num_acc", "catr", limit.alias("limit")))
             .distinct().withColumn("nth", F.row_number().over(by_place)).where("nth = 1")
             .select("num_acc", "catr", F.col("limit").alias("vma")))
    month = month_number(F.col("mois"))
    accidents = (by_number(caract.where(F.col("num_acc").isNotNull() & month.between(1, 12))
                           .select("num_acc", month_label(month).alias("mois")))
                 .groupBy("num_acc", "mois").agg(F.count("*").alias("n")))
    return (accidents.hint("merge").join(roads, "num_acc", "left").groupBy("mois", "catr", "vma")
            .agg(F.sum("n").alias("nbr_accidents")))
