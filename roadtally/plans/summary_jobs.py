"""Batch-job results over the raw accident tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import accidents as acc
from roadtally.operators import summary as summ
from roadtally.sources.tables import raw_tables


def _raw(spark, tables_dir, *names):
    t = raw_tables(spark, tables_dir, names)
    return [t[n] for n in names]


def accident_commune_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable accident rows with month and normalised commune code."""
    (caract,) = _raw(spark, tables_dir, "caract")
    return acc.accident_commune_codes(caract)


def month_accident_ids(spark: SparkSession, tables_dir: str, month: int = 1) -> DataFrame:
    """Distinct accident numbers of one month."""
    (caract,) = _raw(spark, tables_dir, "caract")
    return acc.month_accident_ids(caract, month)


def month_vehicle_rows(spark: SparkSession, tables_dir: str, month: int = 1) -> DataFrame:
    """Vehicle rows of one month's accidents, all columns unchanged."""
    caract, vehicules = _raw(spark, tables_dir, "caract", "vehicules")
    return acc.restrict_to_accidents(vehicules, acc.month_accident_ids(caract, month))


def month_user_rows(spark: SparkSession, tables_dir: str, month: int = 1) -> DataFrame:
    """Road-user rows of one month's accidents, all columns unchanged."""
    caract, usagers = _raw(spark, tables_dir, "caract", "usagers")
    return acc.restrict_to_accidents(usagers, acc.month_accident_ids(caract, month))


def vehicles_per_accident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle rows per accident number."""
    (vehicules,) = _raw(spark, tables_dir, "vehicules")
    return acc.vehicles_per_accident(vehicules)


def users_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road-user rows per accident and sex code."""
    (usagers,) = _raw(spark, tables_dir, "usagers")
    return acc.users_by_sex(usagers)


def sex_counts_per_accident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Men and women per accident."""
    (usagers,) = _raw(spark, tables_dir, "usagers")
    return acc.sex_counts_per_accident(usagers)


def max_severity_per_accident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest severity code per accident, by text order."""
    (usagers,) = _raw(spark, tables_dir, "usagers")
    return acc.max_severity_per_accident(usagers)


def enriched_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable accident rows with their vehicle, sex and severity figures."""
    return acc.enriched_accidents(*_raw(spark, tables_dir, "caract", "vehicules", "usagers"))


def commune_month_summary_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commune-month summary as a DataFrame, without writing it."""
    return summ.commune_month_summary(*_raw(spark, tables_dir, "caract", "vehicules", "usagers"))


def commune_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary pooled over all valid months, per commune."""
    return summ.commune_year_summary(*_raw(spark, tables_dir, "caract", "vehicules", "usagers"))


def commune_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per commune as twelve month columns plus total."""
    (caract,) = _raw(spark, tables_dir, "caract")
    return summ.commune_month_matrix(caract)


def accident_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents by month, department and road category with every subtotal."""
    return summ.accident_overview(*_raw(spark, tables_dir, "caract", "vehicules", "usagers", "lieux"))
