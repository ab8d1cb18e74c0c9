"""Planar polygon geometry as native array expressions.

Coordinates are GeoJSON [lon, lat] pairs used as plain x, y. A geometry is
handled as a list of polygons, each a list of rings (outer ring first, then
holes), each a list of points. Everything runs as higher-order functions
inside the JVM; no geometry library and no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON_JSON = "array<array<array<double>>>"
MULTIPOLYGON_JSON = "array<array<array<array<double>>>>"


def parse_polygons(geometry: Column) -> Column:
    """GeoJSON geometry (type, coordinates as JSON text) as a list of polygons.

    A Polygon becomes a one-polygon list and a MultiPolygon is taken as
    given; other types and NULL geometry give NULL.
    """
    gtype = geometry.getField("type")
    coords = geometry.getField("coordinates")
    return (F.when(gtype == "Polygon", F.array(F.from_json(coords, POLYGON_JSON)))
            .when(gtype == "MultiPolygon", F.from_json(coords, MULTIPOLYGON_JSON)))


def _ring_sums(ring: Column) -> Column:
    """One pass of shoelace sums over a ring: struct(n, x0, y0, s{a2, sx, sy}).

    Sums are taken relative to the ring's first point (x0, y0) for
    precision; each point pairs with the next and the last with the first,
    so open and closed rings give the same sums. ``a2`` is twice the signed
    area and (sx, sy) the first moments times six, both about (x0, y0).
    The shifted ring is built once and bound to a lambda variable, so each
    segment reads only its two points.
    """
    n = F.size(ring)
    first = F.try_element_at(ring, F.lit(1))
    x0 = F.try_element_at(first, F.lit(1))
    y0 = F.try_element_at(first, F.lit(2))
    shifted = F.transform(ring, lambda p: F.array(p.getItem(0) - x0, p.getItem(1) - y0))

    def term(p, q):
        px, py, qx, qy = p.getItem(0), p.getItem(1), q.getItem(0), q.getItem(1)
        cross = px * qy - qx * py
        return F.struct(cross.alias("c"), ((px + qx) * cross).alias("tx"),
                        ((py + qy) * cross).alias("ty"))

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))

    def sums(pts):
        following = F.concat(F.slice(pts, 2, F.greatest(F.size(pts) - 1, F.lit(1))),
                             F.slice(pts, 1, 1))
        return F.aggregate(F.zip_with(pts, following, term), zero, lambda acc, t: F.struct(
            (acc["a2"] + t["c"]).alias("a2"), (acc["sx"] + t["tx"]).alias("sx"),
            (acc["sy"] + t["ty"]).alias("sy")))

    bound = F.try_element_at(F.transform(F.array(shifted), sums), F.lit(1))
    return F.struct(n.alias("n"), x0.alias("x0"), y0.alias("y0"), bound.alias("s"))


def _moments_of_ring(r: Column) -> tuple[Column, Column, Column]:
    """Unsigned area and area-weighted centroid (mx, my) from ring sums.

    Direction does not matter: the sign of the area cancels out. Rings of
    fewer than three points have no area.
    """
    a2, sx, sy = r["s"]["a2"], r["s"]["sx"], r["s"]["sy"]
    usable = r["n"] >= 3
    zero = F.lit(0.0)
    area = F.when(usable, F.abs(a2) / 2).otherwise(zero)
    mx = F.when(usable, F.signum(a2) * (r["x0"] * a2 + sx / 3) / 2).otherwise(zero)
    my = F.when(usable, F.signum(a2) * (r["y0"] * a2 + sy / 3) / 2).otherwise(zero)
    return area, mx, my


def _zero_moments() -> Column:
    return F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))


def _polygon_moments(polygon: Column) -> Column:
    """Area and moments of a polygon: the outer ring minus its holes."""
    rings = F.transform(polygon, lambda r, i: F.struct(
        F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("w"), _ring_sums(r).alias("r")))

    def add(acc, ring):
        area, mx, my = _moments_of_ring(ring["r"])
        w = ring["w"]
        return F.struct((acc["area"] + w * area).alias("area"), (acc["mx"] + w * mx).alias("mx"),
                        (acc["my"] + w * my).alias("my"))

    return F.aggregate(rings, _zero_moments(), add)


def ring_edges(ring: Column) -> Column:
    """The edges of a ring as structs (x1, y1, x2, y2), the last one closing it."""
    following = F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(1))), F.slice(ring, 1, 1))
    return F.zip_with(ring, following, lambda p, q: F.struct(
        p.getItem(0).alias("x1"), p.getItem(1).alias("y1"),
        q.getItem(0).alias("x2"), q.getItem(1).alias("y2")))


def inside_rings(rings: Column, x: Column, y: Column) -> Column:
    """True for a point inside the first ring and in none of the others.

    Each ring is given by its edges, of which those that don't reach the height
    ``y`` may be missing. A line from the point to the right crosses a ring's
    edges an odd number of times if the point is inside.
    """

    def crossed(e):
        at = e["x1"] + F.try_divide((e["x2"] - e["x1"]) * (y - e["y1"]), e["y2"] - e["y1"])
        return ((e["y1"] > y) != (e["y2"] > y)) & (x < at)

    return F.forall(
        F.transform(rings, lambda ring, i: (F.size(F.filter(ring, crossed)) % 2 == 1) == (i == 0)),
        lambda as_wanted: as_wanted)


def area_moments(polygons: Column) -> Column:
    """struct(area, mx, my) summed over the parts of a multipolygon.

    Compute it once into a column and read its fields, rather than calling
    it for each field.
    """
    return F.aggregate(F.transform(polygons, _polygon_moments), _zero_moments(),
                       lambda acc, p: F.struct((acc["area"] + p["area"]).alias("area"),
                                               (acc["mx"] + p["mx"]).alias("mx"),
                                               (acc["my"] + p["my"]).alias("my")))


def centroid_of_moments(moments: Column) -> Column:
    """struct(lon, lat) from ``area_moments``; NULL for zero or unknown area."""
    return F.when(moments["area"] != 0, F.struct(
        (moments["mx"] / moments["area"]).alias("lon"),
        (moments["my"] / moments["area"]).alias("lat")))


def geometry_json(geometry: Column) -> Column:
    """A GeoJSON geometry object as JSON text, coordinates kept verbatim.

    The type is escaped by ``to_json``; the coordinates are already JSON text
    and are spliced in unchanged. NULL geometry gives the JSON literal null.
    """
    marker = "\u0001"
    head = F.to_json(F.struct(geometry.getField("type").alias("type"),
                              F.lit(marker).alias("coordinates")))
    coords = F.coalesce(geometry.getField("coordinates"), F.lit("null"))
    body = F.replace(head, F.lit('"\\u0001"'), coords)
    return F.when(geometry.isNull(), F.lit("null")).otherwise(body)
