"""Reading the raw tables, from Parquet or from the national CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.schemas import RAW_TABLES
from roadtally.sources import files
from roadtally.sources.boundaries import read_geojson


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of a folder: ``<name>.parquet``, or else the file as delivered.

    Delivered files are ``<name>.csv``, ';'-separated with a header, and
    ``<name>.geojson`` for boundaries.
    """
    path = f"{tables_dir.rstrip('/')}/{name}"
    if files.exists(spark, f"{path}.csv"):
        return read_delimited(spark, f"{path}.csv")
    if files.exists(spark, f"{path}.geojson"):
        return read_geojson(spark, f"{path}.geojson")
    return spark.read.parquet(f"{path}.parquet")


def header_name(name: str) -> str:
    """A column name as matched: no byte-order mark, no outer spaces, lower case."""
    return name.lstrip("\ufeff").strip().lower()


def normalise_headers(df: DataFrame) -> DataFrame:
    """Strip spaces (and a leading byte-order mark) from column names and fold
    them to lower case.

    Only names change, never values; files name the key 'Num_Acc' or
    ' Num_Acc' and the library calls it 'num_acc'.
    """
    return df.toDF(*[header_name(c) for c in df.columns])


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A headed delimited file with every column read as text.

    Columns are bound by header name, not by position, and no type is
    inferred, so codes keep their leading zeros.
    """
    df = (spark.read.option("header", True).option("sep", sep)
          .option("inferSchema", False)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("escape", '"')
          .csv(path))
    return normalise_headers(df)


def raw_tables(spark: SparkSession, tables_dir: str,
               names=("caract", "vehicules", "usagers")) -> dict[str, DataFrame]:
    """The named raw tables with lower-case, trimmed column names."""
    out = {}
    for name in names:
        df = normalise_headers(read_table(spark, tables_dir, name))
        out[name] = df.select([F.col(c).cast("string").alias(c)
                               for c in RAW_TABLES.get(name, df.columns)])
    return out
