"""Neighbours and the light map layer, checked against plain Python."""

import json
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from roadtally.operators.map_layer import light_map_layer
from roadtally.operators.neighbours import neighbouring_communes
from roadtally.sources.boundaries import commune_boundaries
from roadtally.sources.tables import read_table
from tests.helpers import data_dir
from tests.test_location import city, in_ring

SCHEMA = "code string, nom string, geometry struct<type: string, coordinates: string>"


def feature(code, polygons):
    return code, code, ("MultiPolygon", json.dumps(polygons))


def mesh(size=5, steps=12):
    """Made-up square communes whose crooked borders are shared point by point."""
    rng = random.Random(5)
    lines = {}

    def line(a, b):
        if (b, a) in lines:
            return lines[b, a][::-1]
        if (a, b) not in lines:
            inner = [(a[0] + (b[0] - a[0]) * i / steps + rng.uniform(-0.004, 0.004),
                      a[1] + (b[1] - a[1]) * i / steps + rng.uniform(-0.004, 0.004))
                     for i in range(1, steps)]
            lines[a, b] = [a, *inner, b]
        return lines[a, b]

    rows = []
    for i in range(size):
        for j in range(size):
            at = [((i + a) / 10, (j + b) / 10) for a, b in ((0, 0), (1, 0), (1, 1), (0, 1))]
            ring = [p for a, b in zip(at, at[1:] + at[:1], strict=True) for p in line(a, b)[:-1]]
            k = rng.randrange(len(ring))
            ring = ring[k:] + ring[:k + 1]
            rows.append((f"2{i}{j}00", ring if rng.random() < 0.5 else ring[::-1]))
    return rows


def made_up():
    rows = [feature(code, [[ring]]) for code, ring in mesh()]
    tiny = [(3 + math.cos(t) / 1000, math.sin(t) / 1000) for t in range(6)]
    hole = [(5.2, 5.2), (5.4, 5.2), (5.4, 5.4), (5.2, 5.4), (5.2, 5.2)]
    around = [(5, 5), (5.3, 4.999), (6, 5), (6, 6), (5, 6), (5, 5)]
    # Two small communes that fill one lens, seen from a commune around them.
    left = [(8, 8), (8.0005, 8.001), (8, 8.002), (8.0001, 8.001), (8, 8)]
    right = [(8, 8), (8.0005, 8.001), (8, 8.002), (8.0009, 8.001), (8, 8)]
    rows += [feature("30001", [[[*tiny, tiny[0]]]]), feature("30002", [[around, hole]]),
             feature("30003", [[hole[::-1]]]),
             feature("30004", [[[(5.25, 5.25), (5.3, 5.25), (5.3, 5.3), (5.25, 5.25)]]]),
             feature("30005", [[left]]), feature("30006", [[right]]),
             feature("30007", [[[(5.6, 5.6), (5.7, 5.6), (5.8, 5.6), (5.6, 5.6)]]]),
             feature("30008", [[[(7, 7), (7.1, 7), (7.2, 7), (7.1, 7), (7, 7)]]]),
             feature("30009", []), feature("30010", [[[(6, 6), (6.5, 6.5), (6, 6.5), (6, 6)]]]),
             ("30011", None, None), ("30012", "x", ("Point", "[1, 2]")), rows[0], rows[0]]
    return rows


def tables(spark, name):
    return (spark.createDataFrame(made_up(), SCHEMA) if name == "made up"
            else read_table(spark, data_dir(name), "communes"))


def meet(a, b):
    """Whether any piece of one set touches any of the other."""
    a, b = a[:, None, :], b[None, :, :]

    def turn(line, x, y):
        return np.sign((line[..., 2] - line[..., 0]) * (y - line[..., 1])
                       - (line[..., 3] - line[..., 1]) * (x - line[..., 0]))

    crossed = ((turn(a, b[..., 0], b[..., 1]) * turn(a, b[..., 2], b[..., 3]) <= 0)
               & (turn(b, a[..., 0], a[..., 1]) * turn(b, a[..., 2], a[..., 3]) <= 0))
    for i in (0, 1):
        crossed &= np.minimum(a[..., i], a[..., i + 2]) <= np.maximum(b[..., i], b[..., i + 2])
        crossed &= np.minimum(b[..., i], b[..., i + 2]) <= np.maximum(a[..., i], a[..., i + 2])
    return crossed.any()


def neighbours_by_hand(rows):
    shapes = defaultdict(list)
    for r in rows:
        shapes[city(r["com_insee"])] += [[[tuple(p) for p in ring] for ring in polygon]
                                         for polygon in r["polygons"] or []]
    shapes = {c: p for c, p in shapes.items() if any(ring for polygon in p for ring in polygon)}
    codes = sorted(shapes)
    pieces = {c: {tuple(sorted(e)) for polygon in shapes[c] for ring in polygon
                  for e in zip(ring, ring[1:] + ring[:1], strict=True)} for c in codes}
    flat = {c: np.array([a + b for a, b in pieces[c]]) for c in codes}
    low = np.array([[flat[c][:, i::2].min() for i in (0, 1)] for c in codes])
    high = np.array([[flat[c][:, i::2].max() for i in (0, 1)] for c in codes])

    def holds(outer, inner):
        return any(in_ring(p[0], *ring[0]) and not any(in_ring(h, *ring[0]) for h in p[1:])
                   for p in shapes[outer] for polygon in shapes[inner] for ring in polygon)

    found = {}
    for i, a in enumerate(codes):
        near = (low[i] <= high[i + 1:]).all(axis=1) & (low[i + 1:] <= high[i]).all(axis=1)
        for b in (codes[i + 1 + k] for k in np.flatnonzero(near)):
            if meet(flat[a], flat[b]) or holds(a, b) or holds(b, a):
                length = sum(math.dist(*e) for e in pieces[a] & pieces[b])
                found[a, b] = found[b, a] = round(length, 9)
    return found


@pytest.mark.parametrize("name", ["made up", "odd"])
def test_neighbours_equal_brute_force(spark, name):
    communes = tables(spark, name)
    rows = neighbouring_communes(communes).collect()
    found = {(r["com_insee"], r["neighbour"]): round(r["shared_border"], 9) for r in rows}
    assert len(found) == len(rows)
    assert found == neighbours_by_hand(commune_boundaries(communes).collect())
    if name == "made up":
        assert ("30002", "30003") in found and ("30003", "30004") in found
        assert ("30002", "30004") not in found and found["30002", "30010"] == 0
        assert found["20000", "20100"] > 0.1


def corners(ring):
    own = [tuple(p) for p in ring]
    own = [p for i, p in enumerate(own) if i == 0 or p != own[i - 1]]
    return own[:-1] if len(own) > 1 and own[0] == own[-1] else own


def off_line(p, a, b):
    (px, py), (ax, ay), (bx, by) = p, a, b
    d = (bx - ax) ** 2 + (by - ay) ** 2
    t = min(1, max(0, ((px - ax) * (bx - ax) + (py - ay) * (by - ay)) / d)) if d else 0
    return math.hypot(px - ax - t * (bx - ax), py - ay - t * (by - ay))


def shifts_too_far(ring, gone, point=None, limit=0.005 + 1e-9):
    """Whether a dropped point near ``point``, or any, lies too far from the new line."""
    stay = [i for i, p in enumerate(ring) if p not in gone]
    for a, b in zip(stay, [*stay[1:], stay[0] + len(ring)], strict=True):
        between = [ring[k % len(ring)] for k in range(a + 1, b)]
        if point is None or point in between:
            if any(off_line(p, ring[a], ring[b % len(ring)]) > limit for p in between):
                return True
    return False


@pytest.mark.parametrize("name", ["made up", "odd"])
def test_light_layer_keeps_its_rules(spark, name):
    communes = tables(spark, name)
    before = commune_boundaries(communes).collect()
    after = light_map_layer(communes).collect()

    def described(r):
        sizes = None if r["polygons"] is None else [len(p) for p in r["polygons"]]
        return str((r["com_insee"], r["nom_commune"], r["geom_type"], sizes))

    assert sorted(map(described, before)) == sorted(map(described, after))
    left = {tuple(p) for r in after for s in r["polygons"] or [] for ring in s for p in ring}
    rings = [corners(ring) for r in before for s in r["polygons"] or [] for ring in s]
    everything = {p for ring in rings for p in ring}
    gone = everything - left
    # The result is the old rings without the dropped points, and nothing else.
    want = sorted(sorted(p for p in ring if p not in gone) for ring in rings)
    assert want == sorted(sorted(corners(ring)) for r in after for s in r["polygons"] or [] for ring in s)
    assert all(ring[0] == ring[-1] for r in after for s in r["polygons"] or [] for ring in s)

    beside, holders = defaultdict(set), defaultdict(list)
    for ring in {tuple(r) for r in rings}:
        for i, p in enumerate(ring):
            beside[p] |= {ring[i - 1], ring[(i + 1) % len(ring)]} - {p}
            holders[p].append(ring)
    assert not any(len(beside[p]) > 2 for p in gone)
    for ring in {tuple(r) for r in rings}:
        assert len(set(ring) - gone) >= min(3, len(set(ring)))
        assert not shifts_too_far(ring, gone)
    for p in left:
        if len(beside[p]) <= 2 and all(len(set(ring) - gone) > 4 for ring in holders[p]):
            assert any(shifts_too_far(ring, gone.intersection(ring) | {p}, p, 0.005 - 1e-9)
                       for ring in holders[p])
    assert len(gone) > len(everything) / 5
