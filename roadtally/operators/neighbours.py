"""Neighbouring communes and the border they share.

Areas meet either where their boundary lines meet or, if one lies wholly inside
the other, at every point of the inner one. Lines are compared within small map
cells; one corner of each ring tells whether it lies inside another commune.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.codes import commune_insee
from roadtally.functions.geometry import ring_edges
from roadtally.operators.location import communes_at
from roadtally.session import new_work_dir
from roadtally.sources.boundaries import commune_boundaries

ENDS = ["x1", "y1", "x2", "y2"]


def border_pieces(areas: DataFrame) -> DataFrame:
    """The different straight pieces of each commune's boundary, left end first."""
    edges = areas.select("com_insee", F.inline(F.flatten(
        F.transform(F.flatten("polygons"), ring_edges))))
    ends = F.array_sort(F.array(F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")),
                                F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))))
    return (edges.withColumn("ends", ends)
            .select("com_insee", *[F.col("ends")[i][c].alias(f"{c}{i + 1}")
                                   for i in (0, 1) for c in ("x", "y")]).distinct())


def _in_cells(pieces: DataFrame, side: float) -> DataFrame:
    """A row for each square cell that a piece passes: one stretch of each column."""
    def cell(value: Column) -> Column:
        return F.floor(value / side).cast("long")

    columns = pieces.withColumn("cell_x", F.explode(F.sequence(cell(F.col("x1")), cell(F.col("x2")))))
    slope = F.coalesce(F.try_divide(F.col("y2") - F.col("y1"), F.col("x2") - F.col("x1")), F.lit(0.0))
    enters = F.when(F.col("x1") >= F.col("cell_x") * side, F.col("y1")).otherwise(
        F.col("y1") + (F.col("cell_x") * side - F.col("x1")) * slope)
    leaves = F.when(F.col("x2") <= (F.col("cell_x") + 1) * side, F.col("y2")).otherwise(
        F.col("y1") + ((F.col("cell_x") + 1) * side - F.col("x1")) * slope)
    spare = side * 1e-6  # more than the rounding error of a height
    return columns.withColumn("cell_y", F.explode(F.sequence(
        cell(F.least(enters, leaves) - spare), cell(F.greatest(enters, leaves) + spare))))


def _meet() -> Column:
    """True if the pieces ``a`` and ``b`` have a point in common."""
    def side_of(line: str, end: int, other: str) -> Column:
        x1, y1, x2, y2 = (F.col(f"{line}.{c}") for c in ENDS)
        x, y = F.col(f"{other}.x{end}"), F.col(f"{other}.y{end}")
        return F.signum((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1))

    def spans(c: str) -> Column:
        low, high = ((lambda t, f=f: f(f"{t}.{c}1", f"{t}.{c}2")) for f in (F.least, F.greatest))
        return (low("a") <= high("b")) & (low("b") <= high("a"))

    return (spans("x") & spans("y") & (side_of("a", 1, "b") * side_of("a", 2, "b") <= 0)
            & (side_of("b", 1, "a") * side_of("b", 2, "a") <= 0))


def neighbouring_communes(communes: DataFrame) -> DataFrame:
    """com_insee, neighbour and shared_border, each pair in both directions.

    Two communes are neighbours if their areas have a point in common: a border,
    a corner or an overlap. ``shared_border`` is the length in degrees of the
    straight pieces that both boundaries have. City districts count as their
    city; communes without a geometry have no neighbours.
    """
    spark = communes.sparkSession
    tasks = spark.sparkContext.defaultParallelism
    areas = (commune_boundaries(communes.repartition(tasks, "code"))
             .select(commune_insee(F.col("com_insee")).alias("com_insee"), "polygons"))
    path = new_work_dir(spark, "border-pieces")
    border_pieces(areas).write.parquet(path)
    pieces = spark.read.parquet(path)

    # Cells twice as wide as the usual piece hold few pieces each.
    usual = pieces.agg(F.avg(F.greatest(F.col("x2") - F.col("x1"),
                                        F.abs(F.col("y2") - F.col("y1"))))).first()[0]
    cells = _in_cells(pieces, 2 * usual if usual else 1.0)
    both = [F.col("a.com_insee").alias("low"), F.col("b.com_insee").alias("high")]
    apart = F.col("a.com_insee") < F.col("b.com_insee")
    touching = (cells.alias("a").join(cells.alias("b"), ["cell_x", "cell_y"])
                .where(apart & _meet()).select(*both))

    rings = areas.select("com_insee", F.explode(F.flatten("polygons")).alias("ring"))
    corners = rings.select("com_insee", F.try_element_at("ring", F.lit(1)).alias("p")).select(
        "com_insee", F.col("p")[0].alias("x"), F.col("p")[1].alias("y")).where("x IS NOT NULL")
    inside = (corners.join(communes_at(corners, areas), ["x", "y"])
              .select("com_insee", F.explode("located").alias("other")).where("com_insee != other")
              .select(F.least("com_insee", "other").alias("low"),
                      F.greatest("com_insee", "other").alias("high")))

    length = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    shared = (pieces.alias("a").join(pieces.alias("b"), ENDS).where(apart)
              .select(*both, length.alias("length"))
              .groupBy("low", "high").agg(F.sum("length").alias("shared_border")))
    pairs = (touching.unionByName(inside).distinct().join(shared, ["low", "high"], "left")
             .withColumn("shared_border", F.coalesce("shared_border", F.lit(0.0))))
    ways = [F.struct(F.col(a).alias("com_insee"), F.col(b).alias("neighbour"))
            for a, b in (("low", "high"), ("high", "low"))]
    return pairs.select(F.explode(F.array(*ways)).alias("way"), "shared_border").select(
        "way.com_insee", "way.neighbour", "shared_border")
