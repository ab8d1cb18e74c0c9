"""The commune that each accident's coordinates lie in.

Boundaries are cut into square map cells. A cell that lies wholly inside a
polygon settles all its points; only in cells that an edge may cross is a point
tested, against the edges at its height. Accidents and cells then meet in an
ordinary equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.codes import commune_insee
from roadtally.functions.geometry import inside_rings, ring_edges
from roadtally.functions.numeric import decimal_comma
from roadtally.operators.accidents import SPREAD_KEYS
from roadtally.session import new_work_dir
from roadtally.sources.boundaries import commune_boundaries

# Cells measure 2 ** e degrees for an even e, at least 2 ** SMALLEST_CELL.
SMALLEST_CELL = -6
NO_POSITION, OUTSIDE, RECOVERED, AGREES, DIFFERS = (
    "no_position", "outside", "recovered", "agrees", "differs")


def accident_position(caract: DataFrame) -> DataFrame:
    """``caract`` with x (longitude) and y (latitude), both NULL unless both
    are numbers and one differs from 0."""
    x, y = decimal_comma(F.col("long")), decimal_comma(F.col("lat"))
    placed = x.isNotNull() & y.isNotNull() & ~((x == 0) & (y == 0))
    return caract.withColumn("x", F.when(placed, x.cast("double"))).withColumn(
        "y", F.when(placed, y.cast("double")))


def _cell(value: Column, exponent: Column) -> Column:
    return F.floor(value / F.pow(F.lit(2.0), exponent)).cast("long")


def boundary_cells(boundaries: DataFrame) -> DataFrame:
    """Cells of every polygon: com_insee, exponent, cell_x, cell_y, rings.

    ``rings`` is NULL in cells wholly inside; elsewhere it holds each ring's
    edges at the cell's height. A polygon measures at most sixteen cells a side,
    whatever its size.
    """
    parts = boundaries.select("com_insee", F.explode("polygons").alias("polygon"))
    edges = parts.select("com_insee", F.transform("polygon", ring_edges).alias("rings"))
    outer = F.try_element_at("rings", F.lit(1))

    def bound(side, of, *ends: str) -> Column:
        return side(F.transform(outer, lambda e: of(*[e[c] for c in ends])))

    boxes = edges.select(
        "*", bound(F.array_min, F.least, "x1", "x2").alias("left"),
        bound(F.array_max, F.greatest, "x1", "x2").alias("right"),
        bound(F.array_min, F.least, "y1", "y2").alias("low"),
        bound(F.array_max, F.greatest, "y1", "y2").alias("high")).where("left IS NOT NULL")
    extent = F.greatest(F.col("right") - F.col("left"), F.col("high") - F.col("low"))
    exponent = F.when(extent > 0, F.greatest(
        F.lit(SMALLEST_CELL), 2 * F.ceil((F.log2(extent) - 4) / 2))).otherwise(SMALLEST_CELL)
    sized = boxes.withColumn("exponent", exponent.cast("int"))
    side = F.pow(F.lit(2.0), F.col("exponent"))
    rows = sized.withColumn("cell_y", F.explode(F.sequence(
        _cell(F.col("low"), F.col("exponent")), _cell(F.col("high"), F.col("exponent")))))
    at_height = F.transform("rings", lambda ring: F.filter(ring, lambda e: (
        F.least(e["y1"], e["y2"]) <= (F.col("cell_y") + 1) * side)
        & (F.greatest(e["y1"], e["y2"]) >= F.col("cell_y") * side)))
    cells = rows.withColumn("rings", at_height).withColumn("cell_x", F.explode(F.sequence(
        _cell(F.col("left"), F.col("exponent")), _cell(F.col("right"), F.col("exponent")))))
    crossed = F.exists(F.flatten("rings"), lambda e: (
        F.least(e["x1"], e["x2"]) <= (F.col("cell_x") + 1) * side)
        & (F.greatest(e["x1"], e["x2"]) >= F.col("cell_x") * side))
    middle = inside_rings(F.col("rings"), (F.col("cell_x") + 0.5) * side, (F.col("cell_y") + 0.5) * side)
    return (cells.withColumn("crossed", crossed).where(F.col("crossed") | middle)
            .select("com_insee", "exponent", "cell_x", "cell_y",
                    F.when(F.col("crossed"), F.col("rings")).alias("rings")))


def communes_at(points: DataFrame, boundaries: DataFrame) -> DataFrame:
    """For each different point (x, y) inside a boundary, its communes' codes in text order.

    The cells are written to the work folder once, as they are read twice.
    """
    spark = boundaries.sparkSession
    path = new_work_dir(spark, "boundary-cells")
    boundary_cells(boundaries).write.parquet(path)
    cells = spark.read.parquet(path)
    # A few cell sizes are in use; a point is looked up in each.
    sizes = sorted(r[0] for r in cells.select("exponent").distinct().collect())
    exponents = F.array(*[F.lit(e) for e in sizes]).cast("array<int>")
    looked_up = (points.select("x", "y").distinct().withColumn("exponent", F.explode(exponents))
                 .withColumn("cell_x", _cell(F.col("x"), F.col("exponent")))
                 .withColumn("cell_y", _cell(F.col("y"), F.col("exponent"))))
    hits = (looked_up.join(cells, ["exponent", "cell_x", "cell_y"])
            .where(F.col("rings").isNull() | inside_rings(F.col("rings"), F.col("x"), F.col("y"))))
    return hits.groupBy("x", "y").agg(F.sort_array(F.collect_set("com_insee")).alias("located"))


def located_accidents(caract: DataFrame, communes: DataFrame) -> DataFrame:
    """Every accident row with the communes its position lies in.

    ``status`` compares them with the row's own commune: ``agrees``,
    ``differs``, ``recovered`` where the row has none, ``outside`` of all
    boundaries, or ``no_position``. City districts count as their city.
    """
    # A small boundary file is read in one task; its polygons are cut up in all of them.
    tasks = communes.sparkSession.sparkContext.defaultParallelism
    areas = commune_boundaries(communes.repartition(tasks, "code")).select(
        commune_insee(F.col("com_insee")).alias("com_insee"), "polygons")
    rows = accident_position(caract.select("num_acc", "com", "lat", "long"))
    found = communes_at(rows.where(F.col("x").isNotNull()), areas)
    # Rows without a position match nothing; the second key spreads them over all tasks.
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD_KEYS)).cast("double")
    joined = rows.withColumn("y", F.coalesce("y", spread)).join(found, ["x", "y"], "left")
    located = F.coalesce("located", F.array().cast("array<string>"))
    own = commune_insee(F.col("com"))
    status = (F.when(F.col("x").isNull(), NO_POSITION).when(F.size(located) == 0, OUTSIDE)
              .when(F.col("com").isNull(), RECOVERED)
              .when(F.array_contains(located, own), AGREES).otherwise(DIFFERS))
    return joined.select("num_acc", "com", own.alias("com_insee"), located.alias("located"),
                         status.alias("status"))
