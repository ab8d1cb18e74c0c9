"""Accidents lie in the communes that a test against every boundary tells."""

import json
import random

import pytest

from roadtally.operators.location import located_accidents
from roadtally.sources.tables import read_table
from tests.helpers import data_dir


def number(text):
    text = (text or "").strip(" ")
    body = text.lstrip("+-").replace(",", "", 1)
    return float(text.replace(",", ".")) if body.isascii() and body.isdigit() else None


def in_ring(ring, x, y):
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1], strict=True):
        if (ay > y) != (by > y) and x < ax + (bx - ax) * (y - ay) / (by - ay):
            inside = not inside
    return inside


def city(code):
    code = code[:5]
    for start, keep, whole in (("75", None, "75056"), ("69", "69000", "69123"), ("13", "13000", "13055")):
        if code.startswith(start) and code != keep:
            return whole
    return code.zfill(5)


def by_hand(row, areas):
    x, y = number(row["long"]), number(row["lat"])
    own = None if row["com"] is None else city(row["com"])
    if x is None or y is None or x == y == 0:
        return row["num_acc"], row["com"], own, (), "no_position"
    found = {code for code, box, polygons in areas
             if box[0] <= x <= box[2] and box[1] <= y <= box[3]
             and any(in_ring(p[0], x, y) and not any(in_ring(h, x, y) for h in p[1:]) for p in polygons)}
    status = ("outside" if not found else "recovered" if own is None
              else "agrees" if own in found else "differs")
    return row["num_acc"], row["com"], own, tuple(sorted(found)), status


def areas_of(communes):
    found = []
    for r in communes:
        if r["geometry"] and r["geometry"]["type"] in ("Polygon", "MultiPolygon"):
            shape = json.loads(r["geometry"]["coordinates"])
            polygons = [shape] if r["geometry"]["type"] == "Polygon" else shape
            points = [q for p in polygons for q in p[0]]
            if points:
                box = [side(q[i] for q in points) for side in (min, max) for i in (0, 1)]
                found.append((city(r["code"].zfill(5)), box, polygons))
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tables(spark, scale):
    caract, communes = (read_table(spark, data_dir(scale), t) for t in ("caract", "communes"))
    got = sorted(((*r[:3], tuple(r[3]), r[4]) for r in located_accidents(caract, communes).collect()), key=str)
    areas = areas_of(communes.collect())
    assert got == sorted((by_hand(r, areas) for r in caract.collect()), key=str)
    assert {r[4] for r in got} > {"no_position", "agrees"}


def test_holes_islands_and_every_size(spark):
    # Made-up boundaries: a country-sized one with a hole, a town in the hole, islands, overlaps.
    def square(x, y, size):
        return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]

    rng = random.Random(4)
    star = [[3 + rng.random(), 3 + rng.random()] for _ in range(40)]
    shapes = [("1014", "Polygon", [square(-20, -20, 40.5), square(1, 1, 1)]),
              ("01015", "Polygon", [square(1.25, 1.25, 0.5)]),
              ("75101", "MultiPolygon", [[square(5, 5, 0.001)], [square(5.5, 5, 0.3), square(5.6, 5.1, 0.1)]]),
              ("75102", "Polygon", [star]), ("2A004", "Polygon", [[]]), ("2A005", "Point", [1, 2])]
    rows = [(c, c, (t, json.dumps(s))) for c, t, s in shapes] + [("2A006", "none", None)]
    communes = spark.createDataFrame(rows, "code string, nom string, geometry struct<type: string, coordinates: string>")
    spots = [(rng.uniform(0, 6.5), rng.uniform(0, 6.5)) for _ in range(1500)]
    spots += [(rng.uniform(5, 5.002), rng.uniform(5, 5.002)) for _ in range(100)]
    rows = [(str(i), rng.choice([None, "1014", "75115", "01015"]), f" {y:.7f}".replace(".", ","),
             f"{x:.7f}".replace(".", ",")) for i, (x, y) in enumerate(spots)]
    rows += [(None, "75", "NaN", "1"), ("r", None, "0,0", "-0"), ("s", "", "1.5", "1,5"), ("t", None, ",5", "+2,")] * 2
    caract = spark.createDataFrame(rows, "num_acc string, com string, lat string, long string")
    found = located_accidents(caract, communes)
    got = sorted(((*r[:3], tuple(r[3]), r[4]) for r in found.collect()), key=str)
    areas = areas_of(communes.collect())
    assert got == sorted((by_hand(r, areas) for r in caract.collect()), key=str)
    assert {len(r[3]) for r in got} == {0, 1, 2}
    plan = found._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert located_accidents(caract, communes.limit(0)).where("status = 'outside'").count() == 1602
