"""Changes by month, user category, road and conditions over the raw accident tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import factors, trends
from roadtally.sources.tables import raw_tables


def commune_trend(spark: SparkSession, tables_dir: str, min_rise: int = trends.MIN_RISE,
                  min_ratio: float = trends.MIN_RATIO) -> DataFrame:
    """Month-over-month change in accidents per commune, sharp rises flagged."""
    caract = raw_tables(spark, tables_dir, ("caract",))["caract"]
    return trends.commune_trend(caract, min_rise, min_ratio)


def severity_by_user_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean severity per commune and month for drivers, passengers and pedestrians."""
    t = raw_tables(spark, tables_dir, ("caract", "usagers"))
    return trends.severity_by_user_category(t["caract"], t["usagers"])


def accidents_by_road_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per month, road category and speed limit."""
    t = raw_tables(spark, tables_dir, ("caract", "lieux"))
    return trends.accidents_by_road_category(t["caract"], t["lieux"])


def serious_accident_factors(spark: SparkSession, tables_dir: str,
                             penalty: float = factors.PENALTY) -> DataFrame:
    """Which conditions go with serious accidents, each with the others held equal."""
    t = raw_tables(spark, tables_dir, ("caract", "usagers"))
    return factors.serious_accident_factors(spark, t["caract"], t["usagers"], penalty)
