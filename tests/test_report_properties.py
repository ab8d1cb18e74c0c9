"""Report outputs checked by their defining properties."""

import json
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from roadtally.operators import report as rep
from roadtally.plans import report_jobs as jobs
from roadtally.schemas import SUMMARY_MEASURES
from roadtally.sources.tables import read_table


def _boundaries(spark, tables_dir):
    """Geometries by padded code, as plain Python values."""
    found = {}
    for r in read_table(spark, tables_dir, "communes").collect():
        g = r["geometry"]
        found.setdefault(r["code"].zfill(5), []).append((r["nom"], None if g is None else {
            "type": g["type"], "coordinates": json.loads(g["coordinates"])}))
    return found


def _published(spark, tables_dir):
    """Published rows with a boundary and an accident, worked out in plain Python."""
    names, bounds = SUMMARY_MEASURES + ("grav_moyenne",), _boundaries(spark, tables_dir)
    for r in read_table(spark, tables_dir, "summary_files").collect():
        code = r["com_insee"].zfill(5)
        if re.fullmatch("[0-9]+", r["mois"] or "") and int(float(r["nbr_accidents"])) >= 1:
            values = {n: int(float(r[n])) for n in SUMMARY_MEASURES}
            mean = (r["grav_moyenne"] or "").strip()
            values["grav_moyenne"] = float(mean) if mean else None
            for name, geometry in bounds.get(code, []):
                yield r["mois"], code, name, {n: values[n] for n in names}, geometry


def _moments(geometry):
    """Exact area and first moments over all rings, holes counting negative."""
    polygons = geometry["coordinates"] if geometry["type"] == "MultiPolygon" else [geometry["coordinates"]]
    total = [Fraction(0)] * 3
    for polygon in polygons:
        for k, ring in enumerate(polygon):
            points = [tuple(Fraction(v) for v in p[:2]) for p in ring]
            sums = [Fraction(0)] * 3
            for (x0, y0), (x1, y1) in zip(points, points[1:] + points[:1], strict=True):
                cross = x0 * y1 - x1 * y0
                sums = [a + b for a, b in zip(sums, (cross / 2, cross * (x0 + x1) / 6,
                                                     cross * (y0 + y1) / 6), strict=True)]
            sign = (1 if sums[0] >= 0 else -1) * (1 if k == 0 else -1)
            total = [a + sign * b for a, b in zip(total, sums, strict=True)]
    return total


def test_geojson_features_carry_geometry_and_attributes(spark, odd):
    got = Counter()
    for r in jobs.month_geojson_layer(spark, odd).collect():
        feature = json.loads(r["feature"])
        assert feature["type"] == "Feature" and feature["properties"]["com_insee"] == r["com_insee"]
        got[r["mois"], json.dumps(feature["geometry"]), json.dumps(feature["properties"])] += 1
    want = Counter((mois, json.dumps(geometry), json.dumps({"com_insee": code, "nom_commune": name, **values}))
                   for mois, code, name, values, geometry in _published(spark, odd))
    assert got == want


def test_top_communes_dominate_the_rest(spark, odd):
    matched = jobs.month_matched_communes(spark, odd)
    top = rep.top_communes(matched, 1)
    sizes = {r["mois"]: r["n"] for r in matched.groupBy("mois").agg(F.count("*").alias("n")).collect()}
    for r in top.groupBy("mois").agg(F.count("*").alias("k"), F.min("nbr_accidents").alias("low"),
                                     F.max("position").alias("last")).collect():
        assert r["k"] == min(20, sizes[r["mois"]]) == r["last"]
        rest_max = matched.where((F.col("mois") == r["mois"])).agg(F.max("nbr_accidents")).first()[0]
        assert rest_max >= r["low"]
    excluded = matched.join(top.select("mois", "com_insee", "nom_commune", "nbr_accidents"),
                            ["mois", "com_insee", "nom_commune", "nbr_accidents"], "left_anti")
    lowest = top.groupBy("mois").agg(F.min("nbr_accidents").alias("low"))
    assert excluded.join(lowest, "mois").where(F.col("nbr_accidents") > F.col("low")).count() == 0


def test_threshold_never_changes_totals(spark, sf001):
    matched = (jobs.month_matched_communes(spark, sf001)
               .withColumn("centroid", F.lit(None).cast("struct<lon:double,lat:double>"))
               .withColumn("geometry", F.lit(None).cast("struct<type:string,coordinates:string>")))
    a = rep.month_report(matched, matched, None, 1).select("mois", "total_accidents").distinct()
    b = rep.month_report(matched, matched, None, 5).select("mois", "total_accidents").distinct()
    assert a.exceptAll(b).count() == 0


def test_month_report_is_consistent_with_its_parts(spark, sf001):
    report = jobs.month_report(spark, sf001, "03", 2)
    top = jobs.month_top_communes(spark, sf001, 2).where(F.col("mois") == "03")
    in_top = report.where("in_top").select("position", "com_insee")
    assert in_top.exceptAll(top.select("position", "com_insee")).count() == 0
    markers = jobs.month_commune_markers(spark, sf001, 2).where(F.col("mois") == "03")
    assert report.where(F.col("lat").isNotNull()).count() == markers.count()
    totals = jobs.month_headline_totals(spark, sf001).where(F.col("mois") == "03").first()
    assert report.select("total_accidents").distinct().first()[0] == totals["total_accidents"]


def test_every_commune_with_an_area_has_its_marker(spark, odd):
    got = Counter((r["mois"], r["com_insee"], round(r["lon"], 6), round(r["lat"], 6))
                  for r in jobs.month_commune_markers(spark, odd).collect())
    want, known = Counter(), {}
    for mois, code, _, _, geometry in _published(spark, odd):
        key = json.dumps(geometry)
        if geometry is not None and key not in known:
            known[key] = _moments(geometry)
        if geometry is not None and known[key][0]:
            area, x, y = known[key]
            want[mois, code, round(float(x / area), 6), round(float(y / area), 6)] += 1
    assert got == want


def test_month_scan_and_folders_fail_without_data(spark, sf001):
    import pytest
    summary = read_table(spark, sf001, "summary_files")
    with pytest.raises(rep.NoDataError):
        rep.scan_month(summary, "99")
    with pytest.raises(rep.NoDataError):
        rep.month_folders(summary.where(F.col("mois") == "old"))
