"""The commune-month summary store: one headed CSV file set per month.

Two folder layouts are read alike:

* partitioned: ``<root>/mois=MM/part-*.csv`` (what Spark writes);
* per-month files: ``<root>/MM/accidents_MM.csv`` (the published layout).

Writing replaces only the months it is given, in the layout the store has, so
refreshing one month leaves the others untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.codes import zero_pad
from roadtally.functions.numeric import decimal_number
from roadtally.schemas import SUMMARY_MEASURES, text_schema
from roadtally.sources import files

SUMMARY_FOLDER = "mois"  # where the store lies among a folder's tables
FILE_COLUMNS = ("com_insee",) + SUMMARY_MEASURES + ("grav_moyenne",)
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _month_file_frame(summary: DataFrame) -> DataFrame:
    return summary.select("mois", *FILE_COLUMNS)


def write_partitioned(summary: DataFrame, root: str) -> None:
    """Write each month as ``mois=MM`` under ``root``, replacing only those months.

    A month's summary has at most one row per commune, so each month goes
    to one task and one file.
    """
    (_month_file_frame(summary).repartition("mois")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .options(**_CSV_OPTIONS)
     .partitionBy("mois")
     .csv(root))


def _replace_partition(rows: DataFrame, root: str, label: str) -> None:
    """Replace the folder ``mois=<label>`` of the partitioned layout."""
    (rows.select(*FILE_COLUMNS).coalesce(1).write.mode("overwrite").options(**_CSV_OPTIONS)
     .csv(f"{root}/mois={label}"))


def write_months(spark: SparkSession, summary: DataFrame, root: str,
                 labels: Iterable[str] = ()) -> None:
    """Bring months into the store under ``root``, each replacing what it held.

    Months go to ``MM/accidents_MM.csv``, or to ``mois=MM`` where the store
    already has that folder. ``labels`` names months that are replaced even if
    the summary has no rows for them; they then hold a header alone. Every other
    folder stays as it is. The rows are written once, to a folder of this call,
    and each finished file then takes the place of the old one in one step.
    """
    root = root.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    (_month_file_frame(summary).repartition("mois")
     .write.options(**_CSV_OPTIONS).partitionBy("mois").csv(staging))
    staged = {unquote(d.removeprefix("mois=")): f"{staging}/{d}"
              for d in files.list_dirs(spark, staging) if d.startswith("mois=")}
    partitioned = {unquote(d.removeprefix("mois=")) for d in files.list_dirs(spark, root)
                   if d.startswith("mois=")}
    # A summary has a dozen months, each one file.
    for label in sorted({*staged, *labels}):
        if label in partitioned:
            schema = text_schema(FILE_COLUMNS)
            rows = (spark.read.schema(schema).options(**_CSV_OPTIONS).csv(staged[label])
                    if label in staged else spark.createDataFrame([], schema))
            _replace_partition(rows, root, label)
            continue
        if label in staged:
            (part,) = files.list_files(spark, staged[label], ".csv")
        else:
            part = f"{staging}/empty-{label}.csv"
            files.write_text(spark, part, ",".join(FILE_COLUMNS) + "\n")
        files.replace(spark, part, f"{root}/{label}/accidents_{label}.csv")
    files.delete_own(spark, staging)


def _decoded(path: Column) -> Column:
    """Text with its %XX escapes resolved; a plus sign stays one."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_text(spark: SparkSession, root: str) -> DataFrame:
    """Every month file under ``root``, in either layout, as text columns.

    The month label comes from the folder: ``mois=MM`` or ``MM`` holding
    ``accidents_*.csv``. Header names are checked against the expected
    columns instead of being trusted by position.
    """
    root = root.rstrip("/")
    df = (spark.read.schema(text_schema(FILE_COLUMNS))
          .options(**_CSV_OPTIONS)
          .option("enforceSchema", "false")
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "*.csv")
          .csv(root))
    # The path is written as a URI, and Spark escapes partition values once more.
    path = _decoded(F.col("_metadata.file_path"))
    part = _decoded(F.regexp_extract(path, r"/mois=([^/]+)/[^/]+$", 1))
    legacy = F.regexp_extract(path, r"/([^/]+)/accidents_[^/]*\.csv$", 1)
    mois = F.when(part != "", part).when(legacy != "", legacy)
    return (df.withColumn("mois", mois).where(F.col("mois").isNotNull())
            .where(~path.contains("/_staging-"))
            .select("mois", *FILE_COLUMNS))


def parse_count(c) -> F.Column:
    """A count written as '12' or '12.0' as a whole number."""
    return F.trim(c).try_cast("decimal(38,10)").cast("long")


def with_default_measures(rows: DataFrame) -> DataFrame:
    """Add measure columns a summary file lacks: counts as 0, severity unknown.

    Older summary revisions may omit some measures; reports then show zero
    counts and an unknown mean instead of failing.
    """
    missing = {m: F.lit("0") for m in SUMMARY_MEASURES if m not in rows.columns}
    if "grav_moyenne" not in rows.columns:
        missing["grav_moyenne"] = F.lit(None).cast("string")
    return rows.withColumns(missing) if missing else rows


def typed_summary(text_rows: DataFrame) -> DataFrame:
    """Type summary rows as written: codes zero-padded, counts whole, mean double."""
    text_rows = with_default_measures(text_rows)
    return text_rows.select(
        "mois",
        zero_pad(F.col("com_insee")).alias("com_insee"),
        *[parse_count(F.col(m)).alias(m) for m in SUMMARY_MEASURES],
        decimal_number(F.col("grav_moyenne")).alias("grav_moyenne"))


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary under ``root`` as typed rows, in either layout."""
    return typed_summary(read_text(spark, root))
