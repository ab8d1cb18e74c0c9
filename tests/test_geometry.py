"""Centroids and areas against a plain Python shoelace implementation."""

import json
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from roadtally.sources.boundaries import (boundary_features, commune_boundaries,
                                          commune_centroids)
from roadtally.sources.tables import read_table

GEOM = "code string, nom string, geometry struct<type:string,coordinates:string>"


def ring_moments(ring):
    """Exact shoelace sums in rational arithmetic."""
    n = len(ring)
    if n < 3:
        return 0, 0, 0
    a2 = sx = sy = Fraction(0)
    pts = [(Fraction(p[0]), Fraction(p[1])) for p in ring]
    for i in range(n):
        (x1, y1), (x2, y2) = pts[i], pts[(i + 1) % n]
        c = x1 * y2 - x2 * y1
        a2 += c
        sx += (x1 + x2) * c
        sy += (y1 + y2) * c
    if a2 == 0:
        return 0, 0, 0
    area = abs(a2) / 2
    return area, sx / (3 * a2) * area, sy / (3 * a2) * area


def brute_centroid(gtype, coords_text):
    coords = json.loads(coords_text)
    polygons = [coords] if gtype == "Polygon" else coords
    area = mx = my = Fraction(0)
    for poly in polygons:
        for i, ring in enumerate(poly):
            a, x, y = ring_moments(ring)
            w = 1 if i == 0 else -1
            area += w * a
            mx += w * x
            my += w * y
    return None if area == 0 else (float(mx / area), float(my / area))


def test_worked_examples(spark):
    square = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    hole = [[1, 1], [1, 2], [2, 2], [2, 1], [1, 1]]
    part = [[10, 0], [12, 0], [12, 2], [10, 2], [10, 0]]
    rows = [("a", "A", ("Polygon", json.dumps([square]))),
            ("b", "B", ("Polygon", json.dumps([square, hole]))),
            ("c", "C", ("MultiPolygon", json.dumps([[square], [part]]))),
            ("d", "D", ("Polygon", json.dumps([square[::-1]]))),
            ("e", "E", None),
            ("f", "F", ("Polygon", json.dumps([[[0, 0], [1, 1], [2, 2], [0, 0]]])))]
    got = {r["com_insee"]: (r["lon"], r["lat"])
           for r in commune_centroids(spark.createDataFrame(rows, GEOM)).collect()}
    assert set(got) == {"0000a", "0000b", "0000c", "0000d"}
    assert got["0000a"] == pytest.approx((2, 2))
    assert got["0000b"] == pytest.approx((61 / 30, 61 / 30))
    assert got["0000c"] == pytest.approx((3.8, 1.8))
    assert got["0000d"] == pytest.approx((2, 2))


def test_centroids_match_brute_force(spark, sf001):
    communes = read_table(spark, sf001, "communes")
    got = {}
    for r in commune_centroids(communes).collect():
        got.setdefault(r["com_insee"], []).append((r["lon"], r["lat"]))
    want = {}
    for r in communes.collect():
        if r["geometry"] is None:
            continue
        c = brute_centroid(r["geometry"]["type"], r["geometry"]["coordinates"])
        if c is not None:
            want.setdefault(r["code"].zfill(5), []).append(c)
    assert set(got) == set(want)
    for code, points in want.items():
        flat_got = [v for pt in sorted(got[code]) for v in pt]
        flat_want = [v for pt in sorted(points) for v in pt]
        assert flat_got == pytest.approx(flat_want, rel=1e-12)


def test_ring_direction_does_not_matter(spark, sf001):
    communes = read_table(spark, sf001, "communes").where(F.col("geometry.type") == "Polygon").limit(200)
    rows = communes.collect()
    flipped = []
    for r in rows:
        coords = json.loads(r["geometry"]["coordinates"])
        flipped.append((r["code"], r["nom"], ("Polygon", json.dumps([ring[::-1] for ring in coords]))))
    a = commune_centroids(spark.createDataFrame(flipped, GEOM)).orderBy("com_insee", "lon").collect()
    b = commune_centroids(communes).orderBy("com_insee", "lon").collect()
    assert [(r[0],) for r in a] == [(r[0],) for r in b]
    for x, y in zip(a, b):
        assert (x["lon"], x["lat"]) == pytest.approx((y["lon"], y["lat"]), abs=1e-9)


def test_boundaries_parse_coordinates(spark, odd):
    communes = read_table(spark, odd, "communes")
    b = commune_boundaries(communes)
    assert b.count() == communes.count()
    for r, src in zip(b.limit(300).collect(), communes.limit(300).collect()):
        if src["geometry"] is None:
            assert r["polygons"] is None and r["geom_type"] is None
            continue
        coords = json.loads(src["geometry"]["coordinates"])
        want = [coords] if src["geometry"]["type"] == "Polygon" else coords
        assert r["polygons"] == want


def test_zero_area_is_flagged(spark):
    rows = [("12345", "Flat", ("Polygon", "[[[0,0],[1,1],[2,2],[0,0]]]"))]
    b = boundary_features(spark.createDataFrame(rows, GEOM)).first()
    assert b["area"] == 0.0 and b["centroid"] is None


def test_geojson_file_reader(spark, tmp_path):
    from roadtally.sources.boundaries import read_geojson
    # Two made-up features, one with a NULL geometry.
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"code": "1014", "nom": "Ambérieu"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]]}},
        {"type": "Feature", "properties": {"code": "2A004", "nom": "Ajaccio"}, "geometry": None}]}
    (tmp_path / "communes.geojson").write_text(json.dumps(doc), encoding="utf-8")
    lines = "\n".join(json.dumps(f) for f in doc["features"])
    (tmp_path / "lines.json").write_text(lines, encoding="utf-8")
    for df in (read_geojson(spark, str(tmp_path / "communes.geojson")),
               read_geojson(spark, str(tmp_path / "lines.json"), one_feature_per_line=True)):
        got = {r["com_insee"]: (r["lon"], r["lat"]) for r in commune_centroids(df).collect()}
        assert got == {"01014": (2.0, 2.0)}
        rows = {r["code"]: r for r in df.collect()}
        assert rows["2A004"]["geometry"] is None and rows["1014"]["nom"] == "Ambérieu"
        assert json.loads(rows["1014"]["geometry"]["coordinates"]) == doc["features"][0]["geometry"]["coordinates"]


def test_boundary_defects_match_brute_force(spark, odd):
    from collections import Counter

    from roadtally.operators.quality import boundary_defects
    communes = read_table(spark, odd, "communes")
    rows = communes.collect()
    codes = Counter(r["code"].zfill(5) for r in rows)
    want = Counter()
    for r in rows:
        padded = r["code"].zfill(5)
        g = r["geometry"]
        if g is None:
            want[(r["code"], r["nom"], padded, "null_geometry")] += 1
        else:
            coords = json.loads(g["coordinates"])
            polygons = [coords] if g["type"] == "Polygon" else coords
            area = sum((ring_moments(ring)[0] * (1 if i == 0 else -1)
                        for poly in polygons for i, ring in enumerate(poly)), Fraction(0))
            if area == 0:
                want[(r["code"], r["nom"], padded, "zero_area")] += 1
        if len(r["code"]) < 5:
            want[(r["code"], r["nom"], padded, "unpadded_code")] += 1
        if codes[padded] >= 2:
            want[(r["code"], r["nom"], padded, "repeated_code")] += 1
    got = Counter(tuple(r) for r in boundary_defects(boundary_features(communes)).collect())
    assert got == want
    assert {d for (_, _, _, d) in got} == {"null_geometry", "zero_area", "unpadded_code", "repeated_code"}
