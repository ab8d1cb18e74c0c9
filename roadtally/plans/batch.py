"""The batch job: raw tables → commune-month summary files (+ quarantine).

Unlike a month-by-month loop, one plan covers every month: month is a
grouping column, the raw tables are scanned once, and the month files are
written by a partitioned writer that replaces only the months it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.codes import month_number
from roadtally.operators.accidents import month_accident_ids, restrict_to_accidents
from roadtally.operators.quality import quarantined_accidents
from roadtally.operators.report import export_rows, matched_communes
from roadtally.operators.summary import MONTH_LABELS, commune_month_summary
from roadtally.session import new_work_dir
from roadtally.sources import summary_store
from roadtally.sources.boundaries import boundary_rows
from roadtally.sources.exports import read_exports, write_exports
from roadtally.sources.summary_store import SUMMARY_FOLDER
from roadtally.sources.tables import raw_tables, read_table

QUARANTINE_FOLDER = "quarantined_accidents"


def run_summary_job(caract: DataFrame, vehicules: DataFrame, usagers: DataFrame,
                    output_root: str) -> None:
    """Write every month's summary under ``<output_root>/mois`` and, next to
    it, the accident rows it leaves out as a Parquet table
    ``<output_root>/quarantined_accidents``, so nothing is dropped silently.

    Both replace what an earlier run left: all twelve months, also those that
    no longer have accidents, and the whole quarantine table.
    """
    root = output_root.rstrip("/")
    summary = commune_month_summary(caract, vehicules, usagers)
    summary_store.write_months(caract.sparkSession, summary, f"{root}/{SUMMARY_FOLDER}",
                               MONTH_LABELS)
    write_quarantine(caract, root)


def write_quarantine(caract: DataFrame, output_root: str) -> None:
    """Write the accident rows that the summary leaves out, replacing earlier ones."""
    (quarantined_accidents(caract).write.mode("overwrite")
     .parquet(f"{output_root.rstrip('/')}/{QUARANTINE_FOLDER}"))


def month_summary(caract: DataFrame, vehicules: DataFrame, usagers: DataFrame,
                  month: int) -> DataFrame:
    """The summary rows of one month only.

    The month filter reaches the accident scan, and the children are
    semi-joined to that month's accident numbers before they are reduced,
    so only about a twelfth of them is aggregated.
    """
    acc = caract.where(month_number(F.col("mois")) == F.lit(month))
    ids = month_accident_ids(caract, month)
    return commune_month_summary(acc, restrict_to_accidents(vehicules, ids),
                                 restrict_to_accidents(usagers, ids))


def refresh_month(caract: DataFrame, vehicules: DataFrame, usagers: DataFrame,
                  store_root: str, month: int) -> None:
    """Recompute one month from the raw tables and replace only its folder.

    The store keeps its layout and all its other folders. A month without rows
    is left with a header alone. Running it twice gives the same store as once.
    """
    rows = month_summary(caract, vehicules, usagers, month)
    summary_store.write_months(caract.sparkSession, rows, store_root, [f"{month:02d}"])


def _run_job(spark: SparkSession, tables_dir: str) -> str:
    t = raw_tables(spark, tables_dir, ("caract", "vehicules", "usagers"))
    work = new_work_dir(spark, "summary")
    run_summary_job(t["caract"], t["vehicules"], t["usagers"], work)
    return work


def commune_month_summary_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job into a fresh folder and read the month files back."""
    return summary_store.read_summary(spark, f"{_run_job(spark, tables_dir)}/{SUMMARY_FOLDER}")


def quarantined_accident_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of the batch job and read it back."""
    work = new_work_dir(spark, "summary")
    write_quarantine(raw_tables(spark, tables_dir, ("caract",))["caract"], work)
    return spark.read.parquet(f"{work}/{QUARANTINE_FOLDER}")


def month_summary_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the summary in both folder layouts and read the published one back.

    The partitioned copy and the ``MM/accidents_MM.csv`` copy read back to
    the same rows; the latter is returned.
    """
    t = raw_tables(spark, tables_dir, ("caract", "vehicules", "usagers"))
    work = new_work_dir(spark, "round-trip")
    summary = commune_month_summary(t["caract"], t["vehicules"], t["usagers"])
    summary_store.write_partitioned(summary, f"{work}/partitioned")
    written = summary_store.read_summary(spark, f"{work}/partitioned")
    summary_store.write_months(spark, written, f"{work}/published")
    return summary_store.read_summary(spark, f"{work}/published")



def monthly_reporting_run(spark: SparkSession, tables_dir: str, store_dir: str,
                          out_dir: str = "") -> DataFrame:
    """Publish every month in the store ``store_dir``, then export the reports from it.

    Months 01 to 12 come to hold what the accident files in ``tables_dir`` give;
    other folders of the store stay. ``tables_dir`` is only read. The export has
    one file per reported month, under ``out_dir`` or a new work folder, and is
    returned.
    """
    t = raw_tables(spark, tables_dir, ("caract", "vehicules", "usagers"))
    summary = commune_month_summary(t["caract"], t["vehicules"], t["usagers"])
    summary_store.write_months(spark, summary, store_dir, MONTH_LABELS)
    matched = matched_communes(summary_store.read_text(spark, store_dir),
                               boundary_rows(read_table(spark, tables_dir, "communes")))
    root = out_dir or f"{new_work_dir(spark, 'export')}/export"
    write_exports(export_rows(matched), root)
    return read_exports(spark, root)
