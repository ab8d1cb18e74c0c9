"""Landing the raw tables into the Spark catalog (the loader)."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.schemas import RAW_TABLES
from roadtally.session import new_work_dir
from roadtally.sources.landing import land_tables
from roadtally.sources.tables import read_delimited, read_table

LANDING_ORDER = ("vehicules", "usagers", "lieux", "caract")


def _land(spark: SparkSession, tables_dir: str, names, database: str | None) -> tuple[str, DataFrame]:
    """Land tables into ``database``, or into a new one of its own folder."""
    root = None
    if not database:
        database, root = f"landing_{uuid.uuid4().hex[:12]}", new_work_dir(spark, "landing")
    sources = {name: read_table(spark, tables_dir, name) for name in names}
    return database, land_tables(spark, sources, database, root)


def land_raw_tables(spark: SparkSession, tables_dir: str, database: str = "") -> DataFrame:
    """Land the four raw tables; rows appended per table.

    A named database keeps what earlier runs landed there; without a name each
    run gets a new one.
    """
    return _land(spark, tables_dir, LANDING_ORDER, database)[1]


def land_into_database(spark: SparkSession, tables_dir: str, database: str = "") -> DataFrame:
    """Land the delivery twice into one database and count what lies there repeatedly.

    Per table: the rows of the second landing, all rows, and the different ones.
    """
    database, _ = _land(spark, tables_dir, LANDING_ORDER, database)
    _, landed = _land(spark, tables_dir, LANDING_ORDER, database)
    counts = [
        spark.table(f"{database}.{name}").groupBy(*RAW_TABLES[name]).agg(F.count("*").alias("n"))
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_total"), F.count("*").alias("rows_distinct"))
        .select(F.lit(name).alias("table_name"), "rows_total", "rows_distinct")
        for name in LANDING_ORDER]
    return landed.join(reduce(DataFrame.unionByName, counts), "table_name")


def _land_one(spark: SparkSession, tables_dir: str, name: str, database: str) -> DataFrame:
    database, _ = _land(spark, tables_dir, [name], database)
    return spark.table(f"{database}.{name}")


def land_caract(spark: SparkSession, tables_dir: str, database: str = "") -> DataFrame:
    """Land the accident table and return all rows now in it."""
    return _land_one(spark, tables_dir, "caract", database)


def land_vehicules(spark: SparkSession, tables_dir: str, database: str = "") -> DataFrame:
    """Land the vehicle table and return all rows now in it."""
    return _land_one(spark, tables_dir, "vehicules", database)


def land_usagers(spark: SparkSession, tables_dir: str, database: str = "") -> DataFrame:
    """Land the road-user table and return all rows now in it."""
    return _land_one(spark, tables_dir, "usagers", database)


def land_lieux(spark: SparkSession, tables_dir: str, database: str = "") -> DataFrame:
    """Land the road-location table and return all rows now in it."""
    return _land_one(spark, tables_dir, "lieux", database)


def land_files(spark: SparkSession, files: dict[str, str], database: str,
               location_root: str | None = None) -> DataFrame:
    """Land delivered ``;``-separated files, e.g. ``{"caract": ".../caract-2023.csv"}``.

    Each file is read by its header with every column as text and appended
    to the table of the same name in ``database`` (created when absent).
    Returns one row per table with the rows appended.
    """
    sources = {name: read_delimited(spark, path) for name, path in files.items()}
    return land_tables(spark, sources, database, location_root)
