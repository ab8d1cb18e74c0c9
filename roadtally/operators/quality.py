"""Data-quality reports: rows the summary drops, orphans, repeats, defects, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.codes import is_month_folder, month_label, month_number
from roadtally.schemas import CARACT_COLUMNS, SUMMARY_MEASURES
from roadtally.sources.summary_store import typed_summary

MISSING_COMMUNE = "missing_commune"
BAD_MONTH = "bad_month"


def quarantined_accidents(caract: DataFrame) -> DataFrame:
    """Accident rows the summary leaves out, unchanged, with the reason.

    A missing commune is tested before the month. Together with the kept
    rows this holds every accident row exactly as often as the input.
    """
    m = month_number(F.col("mois"))
    reason = (F.when(F.col("com").isNull(), F.lit(MISSING_COMMUNE))
              .when(m.isNull() | ~m.between(1, 12), F.lit(BAD_MONTH)))
    return (caract.select(*CARACT_COLUMNS, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def orphan_child_rows(caract: DataFrame, vehicules: DataFrame, usagers: DataFrame) -> DataFrame:
    """Child rows whose ``num_acc`` is NULL or matches no accident row.

    Children are first reduced to one row per (source, key) and accident
    keys to distinct keys (both partially aggregated on the join key), so
    the anti-join compares keys rather than raw rows; a NULL key never
    matches and so always counts as orphan.
    """
    kids = (vehicules.select(F.lit("vehicules").alias("source"), "num_acc")
            .unionByName(usagers.select(F.lit("usagers").alias("source"), "num_acc"))
            .groupBy("source", "num_acc").agg(F.count(F.lit(1)).alias("orphan_rows")))
    keys = caract.select("num_acc").where(F.col("num_acc").isNotNull()).distinct()
    return kids.join(keys, "num_acc", "left_anti").select("source", "num_acc", "orphan_rows")


def repeated_accident_keys(caract: DataFrame) -> DataFrame:
    """Accident numbers on two or more rows, with how many distinct versions.

    Keys are counted first (narrow, partially aggregated); only rows of
    repeated keys are then compared on all columns, NULL equal to NULL.
    """
    counts = (caract.where(F.col("num_acc").isNotNull())
              .groupBy("num_acc").agg(F.count(F.lit(1)).alias("row_count"))
              .where(F.col("row_count") >= 2))
    versions = (caract.join(counts.select("num_acc"), "num_acc", "left_semi")
                .select(*CARACT_COLUMNS).distinct()
                .groupBy("num_acc").agg(F.count(F.lit(1)).alias("versions")))
    return counts.join(versions, "num_acc").select("num_acc", "row_count", "versions")


NULL_GEOMETRY = "null_geometry"
ZERO_AREA = "zero_area"
UNPADDED_CODE = "unpadded_code"
REPEATED_CODE = "repeated_code"


def boundary_defects(boundaries: DataFrame) -> DataFrame:
    """One row per (boundary row, defect) for missing or flat geometry,
    codes that lost a leading zero and padded codes on two or more rows.

    ``boundaries`` comes from ``boundary_features`` (code, nom, com_insee,
    geometry, area).
    """
    code_rows = (boundaries.groupBy("com_insee").agg(F.count(F.lit(1)).alias("_rows"))
                 .where(F.col("_rows") >= 2))
    b = boundaries.join(code_rows, "com_insee", "left")
    flags = F.array(
        F.when(F.col("geometry").isNull(), F.lit(NULL_GEOMETRY)),
        F.when(F.col("geometry").isNotNull() & (F.col("area") == 0), F.lit(ZERO_AREA)),
        F.when(F.length("code") < 5, F.lit(UNPADDED_CODE)),
        F.when(F.col("_rows").isNotNull(), F.lit(REPEATED_CODE)))
    return b.select("code", "nom", "com_insee",
                    F.explode(F.filter(flags, lambda d: d.isNotNull())).alias("defect"))


def published_month_totals(summary_text: DataFrame) -> DataFrame:
    """Published counts per (two-digit month, padded code), '7' and '07' pooled."""
    m = month_number(F.col("mois"))
    rows = (summary_text.where(is_month_folder(F.col("mois")) & m.between(1, 12))
            .withColumn("mois", month_label(m)))
    typed = typed_summary(rows)
    return typed.groupBy("mois", "com_insee").agg(*[F.sum(c).alias(c) for c in SUMMARY_MEASURES])


def summary_drift(summary_text: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Commune-months whose published and recomputed counts differ.

    A full outer join on (mois, com_insee); keys missing on one side are
    listed with NULL counts for that side.
    """
    short = {"nbr_accidents": "accidents", "nbr_vehicules": "vehicules",
             "nb_hommes": "hommes", "nb_femmes": "femmes"}
    pub = published_month_totals(summary_text).select(
        "mois", "com_insee", *[F.col(c).alias(f"pub_{s}") for c, s in short.items()],
        F.lit(True).alias("_pub"))
    new = recomputed.select(
        "mois", "com_insee", *[F.col(c).alias(f"new_{s}") for c, s in short.items()],
        F.lit(True).alias("_new"))
    j = pub.join(new, ["mois", "com_insee"], "full_outer")
    differs = F.col("_pub").isNull() | F.col("_new").isNull()
    for s in short.values():
        differs = differs | ~F.col(f"pub_{s}").eqNullSafe(F.col(f"new_{s}"))
    cols = ["mois", "com_insee"]
    for s in short.values():
        cols += [f"pub_{s}", f"new_{s}"]
    return j.where(differs).select(*cols)

