"""Monthly report results over the published summary files and boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import report as rep
from roadtally.plans.summary_jobs import commune_month_summary_frame
from roadtally.session import new_work_dir
from roadtally.sources.boundaries import boundary_features, boundary_rows
from roadtally.sources.boundaries import commune_boundaries as _boundaries
from roadtally.sources.boundaries import commune_centroids as _centroids
from roadtally.sources import files
from roadtally.sources.exports import read_exports, write_exports
from roadtally.sources.summary_store import SUMMARY_FOLDER, read_text
from roadtally.sources.tables import read_table


def published_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published summary lines as text, ``mois`` holding the folder label.

    They come from the table ``summary_files`` if the folder has one, else from
    the month files in ``<tables_dir>/mois``.
    """
    root = tables_dir.rstrip("/")
    if files.exists(spark, f"{root}/summary_files.parquet"):
        return read_table(spark, tables_dir, "summary_files")
    return read_text(spark, f"{root}/{SUMMARY_FOLDER}")


def boundaries(spark: SparkSession, tables_dir: str, with_centroids: bool = False) -> DataFrame:
    """Boundary rows with padded code, name and geometry (and centroid when asked)."""
    communes = read_table(spark, tables_dir, "communes")
    return boundary_features(communes) if with_centroids else boundary_rows(communes)


def _matched(spark, tables_dir, extra=()):
    return rep.matched_communes(published_summary(spark, tables_dir),
                                boundaries(spark, tables_dir, "centroid" in extra), extra)


def list_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month folders a report can be drawn for, in text order."""
    return rep.month_folders(published_summary(spark, tables_dir))


def scan_month_summary(spark: SparkSession, tables_dir: str, label: str = "01") -> DataFrame:
    """One published month as typed rows."""
    return rep.scan_month(published_summary(spark, tables_dir), label)


def commune_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary features as padded code, name, type and polygons."""
    return _boundaries(read_table(spark, tables_dir, "communes"))


def commune_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planar centroid of each boundary with non-zero area."""
    return _centroids(read_table(spark, tables_dir, "communes"))


def month_matched_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows with a boundary and at least one accident, every month."""
    return _matched(spark, tables_dir)


def month_headline_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals and mean commune severity per month."""
    return rep.headline_totals(_matched(spark, tables_dir))


def month_top_communes(spark: SparkSession, tables_dir: str, min_acc: int = 1) -> DataFrame:
    """Twenty communes with most accidents per month."""
    return rep.top_communes(_matched(spark, tables_dir), min_acc)


def month_commune_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matched commune ranked by accidents within its month."""
    return rep.commune_ranking(_matched(spark, tables_dir))


def month_class_breaks(spark: SparkSession, tables_dir: str, min_acc: int = 1) -> DataFrame:
    """Class edges of each month's map."""
    return rep.month_breaks(_matched(spark, tables_dir), min_acc)


def month_commune_classes(spark: SparkSession, tables_dir: str, min_acc: int = 1) -> DataFrame:
    """Map class of each commune and month."""
    return rep.commune_classes(_matched(spark, tables_dir), min_acc)


def commune_labels(spark: SparkSession, tables_dir: str, min_acc: int = 1) -> DataFrame:
    """Hover label of each commune and month."""
    return rep.commune_labels(_matched(spark, tables_dir), min_acc)


def month_commune_markers(spark: SparkSession, tables_dir: str, min_acc: int = 1) -> DataFrame:
    """Map markers: centroid position, radius and label."""
    return rep.commune_markers(_matched(spark, tables_dir, ("centroid",)), min_acc)


def month_geojson_layer(spark: SparkSession, tables_dir: str, min_acc: int = 1) -> DataFrame:
    """Each month's map layer as GeoJSON Feature texts."""
    return rep.geojson_features(_matched(spark, tables_dir, ("geometry",)), min_acc)


def commune_sex_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of men and women per matched commune and month."""
    return rep.sex_shares(_matched(spark, tables_dir))


def unmatched_summary_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows whose commune has no boundary."""
    return rep.unmatched_rows(published_summary(spark, tables_dir), boundaries(spark, tables_dir))


def _raw_matched(spark, tables_dir):
    return rep.match_boundaries(commune_month_summary_frame(spark, tables_dir),
                                boundaries(spark, tables_dir))


def raw_month_top_communes(spark: SparkSession, tables_dir: str, min_acc: int = 1) -> DataFrame:
    """Top twenty communes per month computed from the raw accident tables."""
    return rep.top_communes(_raw_matched(spark, tables_dir), min_acc)


def raw_month_headline_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly headline figures computed from the raw accident tables."""
    return rep.headline_totals(_raw_matched(spark, tables_dir))


def month_report(spark: SparkSession, tables_dir: str, month: str = "01",
                 min_acc: int = 1) -> DataFrame:
    """The whole report of one month: totals, classes, markers, ranking, features."""
    full = _matched(spark, tables_dir, ("centroid", "geometry"))
    return rep.month_report(full, _matched(spark, tables_dir), month, min_acc)


def month_export_rows(spark: SparkSession, tables_dir: str, min_acc: int = 1) -> DataFrame:
    """Write each month's downloadable table as one CSV file and read them back."""
    root = f"{new_work_dir(spark, 'export')}/export"
    write_exports(rep.export_rows(_matched(spark, tables_dir), min_acc), root)
    return read_exports(spark, root)
