"""Quality and approximate-overview results over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import approx, quality
from roadtally.operators.summary import commune_month_summary
from roadtally.schemas import RAW_TABLES
from roadtally.sources.boundaries import boundary_features
from roadtally.sources.landing import null_report
from roadtally.sources.tables import raw_tables, read_table


def orphan_child_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle and user rows whose accident does not exist."""
    t = raw_tables(spark, tables_dir, ("caract", "vehicules", "usagers"))
    return quality.orphan_child_rows(t["caract"], t["vehicules"], t["usagers"])


def repeated_accident_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident numbers on several rows, with their number of versions."""
    return quality.repeated_accident_keys(raw_tables(spark, tables_dir, ("caract",))["caract"])


def boundary_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary rows with missing or flat geometry, short or repeated codes."""
    return quality.boundary_defects(boundary_features(read_table(spark, tables_dir, "communes")))


def summary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published commune-months whose counts differ from a recomputation."""
    t = raw_tables(spark, tables_dir, ("caract", "vehicules", "usagers"))
    recomputed = commune_month_summary(t["caract"], t["vehicules"], t["usagers"])
    return quality.summary_drift(read_table(spark, tables_dir, "summary_files"), recomputed)


def landing_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table and column: rows, NULL cells after landing, token cells."""
    parts = [null_report(read_table(spark, tables_dir, name), name, cols)
             for name, cols in RAW_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def approx_communes_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct communes with accidents per month."""
    return approx.communes_per_month(raw_tables(spark, tables_dir, ("caract",))["caract"])


def approx_distinct_accidents_per_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and estimated distinct accident numbers per commune-month."""
    return approx.distinct_accidents_per_commune(raw_tables(spark, tables_dir, ("caract",))["caract"])


def approx_top_communes_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate twenty busiest communes per month."""
    return approx.top_communes_per_month(raw_tables(spark, tables_dir, ("caract",))["caract"])
