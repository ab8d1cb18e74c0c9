"""The monthly accident report over published commune-month summaries.

Inputs are summary rows as text with their folder label in ``mois`` (the
published files, or a store read by :mod:`roadtally.sources.summary_store`)
and boundary rows from :mod:`roadtally.sources.boundaries` (``boundary_rows``,
or ``boundary_features`` where centroids are needed). All months are handled
at once: month is a column, never a driver loop. Windows partition by month
over commune-month rows, so a window group holds at most one month's
communes, however many accidents there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.classes import class_breaks, class_index
from roadtally.functions.formatting import (NOT_AVAILABLE, commune_label, fixed,
                                            marker_radius, share, thousands)
from roadtally.functions.geometry import geometry_json
from roadtally.functions.numeric import hundredths, mean_hundredths_half_even
from roadtally.functions.codes import is_month_folder
from roadtally.schemas import SUMMARY_MEASURES
from roadtally.sources.summary_store import typed_summary

TOP_COUNT = 20
MEASURES = SUMMARY_MEASURES + ("grav_moyenne",)
EXPORT_COLUMNS = ("mois", "com_insee", "nom_commune") + MEASURES


class NoDataError(ValueError):
    """Raised when a report has nothing to be drawn from."""


def month_folders(summary_text: DataFrame) -> DataFrame:
    """Month folder labels made only of digits, with their place in text order.

    Labels stay as written ('7' and '07' are two months). The ranking runs
    over the distinct labels only, a handful of rows.
    """
    labels = (summary_text.select("mois").where(is_month_folder(F.col("mois")))
              .distinct())
    if labels.isEmpty():
        raise NoDataError("no month folder found")
    return labels.withColumn("position", F.row_number().over(Window.orderBy("mois")))


def scan_month(summary_text: DataFrame, label: str) -> DataFrame:
    """Typed rows of one month folder; a label without rows is an error."""
    rows = typed_summary(summary_text.where(F.col("mois") == F.lit(label)))
    if rows.isEmpty():
        raise NoDataError(f"no summary rows for month {label!r}")
    return rows


def month_rows(summary_text: DataFrame) -> DataFrame:
    """Typed rows of every digit-only month folder."""
    return typed_summary(summary_text.where(is_month_folder(F.col("mois"))))


def match_boundaries(summary: DataFrame, boundaries: DataFrame,
                     extra=(), min_accidents: int = 1) -> DataFrame:
    """Summary rows paired with every boundary row of equal padded code.

    Unmatched rows drop; a code with two boundaries yields two rows; rows
    below ``min_accidents`` (at least one accident) drop. ``extra`` names
    boundary columns to carry (centroid, geometry). Boundaries are a fixed
    dimension of a few thousand rows; Spark sizes the join at run time.
    """
    b = boundaries.select("com_insee", "nom_commune", *extra)
    return (summary.where(F.col("nbr_accidents") >= F.lit(max(min_accidents, 1)))
            .join(b, "com_insee", "inner")
            .select("mois", "com_insee", "nom_commune", *MEASURES, *extra))


def matched_communes(summary_text: DataFrame, boundaries: DataFrame, extra=()) -> DataFrame:
    """Digit-month published rows with a boundary and at least one accident."""
    return match_boundaries(month_rows(summary_text), boundaries, extra)


def at_least(matched: DataFrame, min_acc: int) -> DataFrame:
    """Rows at or above the report's accident threshold."""
    return matched.where(F.col("nbr_accidents") >= F.lit(min_acc))


def headline_totals(matched: DataFrame) -> DataFrame:
    """Per month: sums of the four counts and the mean commune severity.

    The mean is unweighted over the communes' already rounded means; it is
    taken on whole hundredths and rounded half to even exactly.
    """
    h = hundredths(F.col("grav_moyenne"))
    out = matched.groupBy("mois").agg(
        F.sum("nbr_accidents").alias("total_accidents"),
        F.sum("nbr_vehicules").alias("total_vehicules"),
        F.sum("nb_hommes").alias("total_hommes"),
        F.sum("nb_femmes").alias("total_femmes"),
        F.sum(h).alias("_h"), F.count(h).alias("_n"))
    return (out.withColumn("grav_moyenne", mean_hundredths_half_even(F.col("_h"), F.col("_n")))
            .drop("_h", "_n"))


def _by_accidents_desc(extra_order=()):
    return Window.partitionBy("mois").orderBy(F.col("nbr_accidents").desc(), *extra_order)


def top_communes(matched: DataFrame, min_acc: int = 1, k: int = TOP_COUNT) -> DataFrame:
    """The ``k`` communes with most accidents per month, numbered 1..k.

    Ties are broken by code then name so reruns agree. Spark limits each
    month's window group before the shuffle (a per-task top-k).
    """
    w = _by_accidents_desc((F.col("com_insee").asc(), F.col("nom_commune").asc()))
    return (at_least(matched, min_acc)
            .withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("mois", "position", "com_insee", "nom_commune", *MEASURES))


def commune_ranking(matched: DataFrame) -> DataFrame:
    """Every matched row ranked by accidents within its month; ties share a rank."""
    return matched.select("mois", "com_insee", "nom_commune", "nbr_accidents",
                          F.rank().over(_by_accidents_desc()).cast("int").alias("acc_rank"))


def project_available(df: DataFrame, wanted=EXPORT_COLUMNS) -> DataFrame:
    """The wanted columns that ``df`` has, in the wanted order."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def export_rows(matched: DataFrame, min_acc: int = 1) -> DataFrame:
    """The downloadable table: every row above the threshold, no geometry."""
    return project_available(at_least(matched, min_acc), EXPORT_COLUMNS)


def headline_text(totals: DataFrame) -> DataFrame:
    """The headline figures as displayed: thousands separators, two decimals."""
    return totals.select(
        "mois",
        *[thousands(F.col(c)).alias(f"{c}_text") for c in
          ("total_accidents", "total_vehicules", "total_hommes", "total_femmes")],
        F.coalesce(fixed(F.col("grav_moyenne"), 2), F.lit(NOT_AVAILABLE)).alias("grav_moyenne_text"))


def month_breaks(matched: DataFrame, min_acc: int = 1) -> DataFrame:
    """Per month: the largest accident count and the map's class edges."""
    return (at_least(matched, min_acc).groupBy("mois")
            .agg(F.max("nbr_accidents").alias("max_accidents"))
            .withColumn("breaks", class_breaks(F.col("max_accidents"))))


def commune_classes(matched: DataFrame, min_acc: int = 1) -> DataFrame:
    """Map class of every row above the threshold, from its month's edges.

    The edges table has one row per month, so it is broadcast.
    """
    breaks = F.broadcast(month_breaks(matched, min_acc).select("mois", "breaks"))
    return (at_least(matched, min_acc).join(breaks, "mois")
            .select("mois", "com_insee", "nbr_accidents",
                    class_index(F.col("nbr_accidents"), F.col("breaks")).alias("class_index")))


def _label(df: DataFrame):
    return commune_label(F.col("nom_commune"), F.col("nbr_accidents"), F.col("nbr_vehicules"),
                         F.col("grav_moyenne"), F.col("nb_hommes"), F.col("nb_femmes"))


def commune_labels(matched: DataFrame, min_acc: int = 1) -> DataFrame:
    """Hover label of every row above the threshold."""
    return at_least(matched, min_acc).select("mois", "com_insee", _label(matched).alias("label"))


def commune_markers(matched_with_centroid: DataFrame, min_acc: int = 1) -> DataFrame:
    """Marker position, size and label; rows without a centroid get none."""
    return (at_least(matched_with_centroid, min_acc)
            .where(F.col("centroid").isNotNull())
            .select("mois", "com_insee",
                    F.col("centroid.lat").alias("lat"), F.col("centroid.lon").alias("lon"),
                    marker_radius(F.col("nbr_accidents")).alias("radius"),
                    _label(matched_with_centroid).alias("label")))


def geojson_features(matched_with_geometry: DataFrame, min_acc: int = 1) -> DataFrame:
    """Each row above the threshold as a GeoJSON Feature text with its attributes."""
    props = F.to_json(F.struct("com_insee", "nom_commune", *MEASURES),
                      {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type":"Feature","geometry":'),
                       geometry_json(F.col("geometry")),
                       F.lit(',"properties":'), props, F.lit("}"))
    return (at_least(matched_with_geometry, min_acc)
            .select("mois", "com_insee", feature.alias("feature")))


def sex_shares(matched: DataFrame) -> DataFrame:
    """Share of men and of women among counted users, unrounded."""
    h, f = F.col("nb_hommes"), F.col("nb_femmes")
    return matched.select("mois", "com_insee", "nb_hommes", "nb_femmes",
                          share(h, f).alias("share_men"), share(f, h).alias("share_women"))


def unmatched_rows(summary_text: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Digit-month published rows whose padded code has no boundary."""
    return (month_rows(summary_text)
            .join(boundaries.select("com_insee"), "com_insee", "left_anti")
            .select("mois", "com_insee", "nbr_accidents"))


def month_report(matched_full: DataFrame, matched: DataFrame, month: str | None = None,
                 min_acc: int = 1, k: int = TOP_COUNT) -> DataFrame:
    """Everything the monthly report shows, one row per commune above the threshold.

    ``matched_full`` carries ``centroid`` and ``geometry``; ``matched`` is the same
    selection without them, from which the month's totals and class edges come,
    so that geometry is worked out once. Each row holds the
    commune's measures, its place in the ranking (``in_top`` for the first
    ``k``), map class, marker, label and GeoJSON feature, plus the month's
    headline totals, which ignore the threshold. ``month`` picks one folder
    label; without it every month is reported at once.
    """
    m = matched_full if month is None else matched_full.where(F.col("mois") == F.lit(month))
    plain = matched if month is None else matched.where(F.col("mois") == F.lit(month))
    totals = headline_totals(plain).withColumnRenamed("grav_moyenne", "month_grav_moyenne")
    breaks = month_breaks(plain, min_acc).select("mois", "breaks")
    order = _by_accidents_desc((F.col("com_insee").asc(), F.col("nom_commune").asc()))
    props = F.to_json(F.struct("com_insee", "nom_commune", *MEASURES), {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), geometry_json(F.col("geometry")),
                       F.lit(',"properties":'), props, F.lit("}"))
    rows = (at_least(m, min_acc)
            .join(F.broadcast(breaks), "mois")
            .join(F.broadcast(totals), "mois")
            .withColumn("position", F.row_number().over(order)))
    return rows.select(
        "mois", "com_insee", "nom_commune", *MEASURES, "position",
        (F.col("position") <= k).alias("in_top"),
        class_index(F.col("nbr_accidents"), F.col("breaks")).alias("class_index"),
        F.col("centroid.lat").alias("lat"), F.col("centroid.lon").alias("lon"),
        F.when(F.col("centroid").isNotNull(), marker_radius(F.col("nbr_accidents"))).alias("radius"),
        _label(m).alias("label"), feature.alias("feature"),
        "total_accidents", "total_vehicules", "total_hommes", "total_femmes",
        "month_grav_moyenne",
        thousands(F.col("total_accidents")).alias("total_accidents_text"),
        F.coalesce(fixed(F.col("month_grav_moyenne"), 2), F.lit(NOT_AVAILABLE))
        .alias("month_grav_moyenne_text"))
