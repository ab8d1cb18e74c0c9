"""Commune boundaries with fewer points, without gaps between neighbours.

Corners where more than two lines meet stay. They cut the rings into arcs, and
both communes beside an arc have the same one. An arc is thinned out alone, in a
direction that does not depend on the ring, so both sides drop the same points.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.geometry import MULTIPOLYGON_JSON
from roadtally.session import new_work_dir
from roadtally.sources.boundaries import commune_boundaries

# Largest distance, in degrees, of a dropped point from the new line.
MAX_SHIFT = 0.005

Point = tuple[float, float]


def ring_corners(ring: list) -> list[Point]:
    """The ring's points in order, without repeats in succession and without the closing one."""
    points = [(float(p[0]), float(p[1])) for p in ring]
    corners = [p for i, p in enumerate(points) if i == 0 or p != points[i - 1]]
    return corners[:-1] if len(corners) > 1 and corners[0] == corners[-1] else corners


def _distance(p: Point, a: Point, b: Point) -> float:
    """From a point to the straight piece between two others."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    length = dx * dx + dy * dy
    along = ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length if length else 0.0
    along = min(1.0, max(0.0, along))
    return math.hypot(p[0] - a[0] - along * dx, p[1] - a[1] - along * dy)


def ring_arcs(corners: list[Point], fixed: set[Point]) -> list[tuple[Point, ...]]:
    """The different arcs between a ring's fixed corners, both ends included.

    A ring without fixed corners is one arc. Rings that share an arc give it in
    the same direction, and one without ends from the same start.
    """
    cuts = [i for i, p in enumerate(corners) if p in fixed]
    if not cuts:
        least = min(corners)
        return [min(tuple(way[i:] + way[:i]) for way in (corners, corners[::-1])
                    for i, p in enumerate(way) if p == least)]
    turned = corners[cuts[0]:] + corners[:cuts[0] + 1]
    places = [i - cuts[0] for i in cuts] + [len(corners)]
    arcs = [tuple(turned[a:b + 1]) for a, b in pairwise(places)]
    return sorted({min(arc, arc[::-1]) for arc in arcs})


def dropped_points(arc: tuple[Point, ...], closed: bool, max_shift: float) -> list[Point]:
    """Points that an arc can do without, in the order in which they go.

    After each of them, every point dropped so far lies near the new line. The
    ends of an arc stay, and so do three points of a closed one.
    """
    places = defaultdict(list)
    for i, p in enumerate(arc):
        places[p].append(i)
    inner = [p for p in places if closed or p not in (arc[0], arc[-1])]
    kept, size, dropped = [True] * len(arc), len(arc), []

    def near(i: int) -> bool:
        a, b = i - 1, i + 1
        while not kept[a % size]:
            a -= 1
        while not kept[b % size]:
            b += 1
        return all(_distance(arc[k % size], arc[a % size], arc[b % size]) <= max_shift
                   for k in range(a + 1, b))

    changed = True
    while changed:
        changed, left = False, []
        for p in inner:
            few = closed and len(places) - len(dropped) <= 3
            for i in places[p]:
                kept[i] = few
            if few or not all(near(i) for i in places[p]):
                for i in places[p]:
                    kept[i] = True
                left.append(p)
            else:
                dropped.append(p)
                changed = True
        inner = left
    return dropped


def _fixed_points(shapes: DataFrame) -> DataFrame:
    """Rows (shape, fixed): the corners of each shape that have to stay.

    These are corners next to more than two others, all corners of rings with no
    more than three, and places where one ring turns back and another goes on.
    """
    def corners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for shape, polygons in zip(batch["shape"], batch["polygons"], strict=True):
                for own in (ring_corners(ring) for polygon in polygons for ring in polygon):
                    few = len(set(own)) <= 3
                    for i, p in enumerate(own):
                        before, after = own[i - 1], own[(i + 1) % len(own)]
                        rows += [(shape, *p, *q, few, before == after) for q in (before, after)]
            yield pd.DataFrame(rows, columns=["shape", "x", "y", "to_x", "to_y", "few", "turns"])

    rows = shapes.mapInPandas(corners, "shape long, x double, y double, to_x double, to_y double, "
                                       "few boolean, turns boolean")
    ways = F.size(F.collect_set(F.struct("to_x", "to_y")))
    fixed = (rows.groupBy("x", "y").agg(ways.alias("ways"), F.max("few").alias("few"),
                                        F.max("turns").alias("turns"))
             .where("few OR ways > 2 OR (turns AND ways = 2)").select("x", "y"))
    return (rows.select("shape", "x", "y").distinct().join(fixed, ["x", "y"])
            .groupBy("shape").agg(F.collect_list(F.array("x", "y")).alias("fixed")))


def light_map_layer(communes: DataFrame, max_shift: float = MAX_SHIFT) -> DataFrame:
    """Commune boundaries, one row per feature, with only the points a map needs.

    A point goes from all rings that have it or from none, and lies at most
    ``max_shift`` degrees from the line that replaces it. Rings stay closed and
    keep at least three different points, or all if they have fewer. Features
    without polygons stay as they are.
    """
    spark = communes.sparkSession
    tasks = spark.sparkContext.defaultParallelism
    boundaries = (commune_boundaries(communes.repartition(tasks, "code"))
                  .withColumn("shape", F.xxhash64("polygons")))
    shapes = (boundaries.where(F.col("polygons").isNotNull()).select("shape", "polygons")
              .dropDuplicates(["shape"]))

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for shape, polygons, own in zip(batch["shape"], batch["polygons"], batch["fixed"],
                                            strict=True):
                fixed = set() if own is None else {tuple(p) for p in own}
                for corners in (ring_corners(ring) for polygon in polygons for ring in polygon):
                    if not corners:
                        continue
                    arcs = ring_arcs(corners, fixed)
                    gone = [dropped_points(arc, fixed.isdisjoint(corners), max_shift) for arc in arcs]
                    missing = 3 - len(set(corners)) + sum(map(len, gone))
                    for arc, points in sorted(zip(arcs, gone, strict=True), key=lambda r: -len(r[1])):
                        # The points that went last come back where the ring has too few.
                        back = min(max(missing, 0), len(points))
                        missing -= back
                        if points:
                            rows.append((shape, [c for p in arc for c in p], points, back))
            yield pd.DataFrame(rows, columns=["shape", "arc", "points", "back"])

    path = new_work_dir(spark, "boundary-arcs")
    (shapes.join(_fixed_points(shapes), "shape", "left")
     .mapInPandas(thin, "shape long, arc array<double>, points array<array<double>>, back int")
     .withColumn("arc", F.xxhash64("arc")).write.parquet(path))
    arcs = spark.read.parquet(path)
    back = arcs.groupBy("arc").agg(F.max("back").alias("most_back"))
    dropped = (arcs.join(back, "arc")
               .select("shape", F.slice("points", F.lit(1), F.size("points") - F.col("most_back"))
                       .alias("points"))
               .groupBy("shape").agg(F.flatten(F.collect_list("points")).alias("dropped")))

    @F.pandas_udf(MULTIPOLYGON_JSON)
    def without(polygons: pd.Series, dropped: pd.Series) -> pd.Series:
        def ring_without(ring: list, gone: set[Point]) -> list:
            left = [list(p) for p in ring if (p[0], p[1]) not in gone]
            return left if not left or left[0] == left[-1] else [*left, left[0]]

        out = []
        for shape, points in zip(polygons, dropped, strict=True):
            gone = {tuple(p) for p in points}
            out.append([[ring_without(ring, gone) for ring in polygon] for polygon in shape])
        return pd.Series(out, dtype=object)

    # Shapes that lose nothing are passed on without Python.
    columns = ["com_insee", "nom_commune", "geom_type"]
    found = boundaries.join(dropped, "shape", "left")
    changed = found.where(F.col("dropped").isNotNull()).select(
        *columns, without("polygons", "dropped").alias("polygons"))
    return changed.unionByName(found.where(F.col("dropped").isNull()).select(*columns, "polygons"))
