"""Accidents that follow each other: on one road, or at one place and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.moments import accident_minute, minute_text
from roadtally.functions.numeric import decimal_comma

MAX_GAP_HOURS, MIN_ACCIDENTS = 24, 2
MAX_METRES, MAX_MINUTES = 500, 60
EARTH_RADIUS = 6_371_000.0


def accident_series(caract: DataFrame, lieux: DataFrame, max_gap_hours: float = MAX_GAP_HOURS,
                    min_accidents: int = MIN_ACCIDENTS) -> DataFrame:
    """Series of accidents on one road, each at most the gap after the last.

    A road is a department with a road name, whose spaces and case don't count.
    An accident lies on every road that its rows give. Accidents of one minute
    are counted together first, so a busy road's group grows with time only.
    """
    known = F.col("num_acc").isNotNull()
    times = caract.where(known).groupBy("num_acc").agg(F.min(accident_minute()).alias("minute"))
    name = F.regexp_replace(F.upper("voie"), r"(?U)\s", "")
    roads = (lieux.where(known).select("num_acc", name.alias("road")).where("road != ''").distinct()
             .join(caract.select("num_acc", "dep").distinct(), "num_acc"))
    per_minute = (roads.distinct().join(times.where("minute IS NOT NULL"), "num_acc")
                  .groupBy("dep", "road", "minute").agg(F.count("*").alias("n")))
    road = Window.partitionBy("dep", "road").orderBy("minute")
    begins = F.col("minute") - F.lag("minute").over(road) > max_gap_hours * 60
    series = (per_minute.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
              .withColumn("series", F.sum("begins").over(road)))
    found = series.groupBy("dep", "road", "series").agg(
        F.min("minute").alias("first"), F.max("minute").alias("last"), F.sum("n").alias("nbr_accidents"))
    return found.where(F.col("nbr_accidents") >= min_accidents).select(
        "dep", "road", minute_text(F.col("first")).alias("started_at"),
        minute_text(F.col("last")).alias("ended_at"), "nbr_accidents")


def _metres(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two positions in radians."""
    half = (F.pow(F.sin((lat - other_lat) / 2), 2)
            + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((lon - other_lon) / 2), 2))
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def accidents_recorded_twice(caract: DataFrame, max_metres: float = MAX_METRES,
                             max_minutes: int = MAX_MINUTES) -> DataFrame:
    """Pairs of accident numbers that lie close together in both place and time.

    Space, as points on a globe, and time are divided into boxes four times as
    wide as the limits. A row is looked up in every box within its reach, mostly
    two or three, among the rows at home there.
    """
    lat, lon = (decimal_comma(F.col(c)).cast("double") for c in ("lat", "long"))
    rows = caract.where(F.col("num_acc").isNotNull()).select(
        "num_acc", lat.alias("lat"), lon.alias("lon"), accident_minute().alias("t"))
    rows = rows.where("abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0) "
                      "AND t IS NOT NULL").distinct()
    rows = rows.withColumns({"lat": F.radians("lat"), "lon": F.radians("lon")})
    at = {"x": F.cos("lat") * F.cos("lon") * EARTH_RADIUS, "y": F.cos("lat") * F.sin("lon") * EARTH_RADIUS,
          "z": F.sin("lat") * EARTH_RADIUS, "t": F.col("t").cast("double")}
    # A little more than the limits, for rounding.
    reach = {**dict.fromkeys("xyz", max_metres + 0.01), "t": max_minutes + 0.01}

    def box(axis: str, shift: float) -> Column:
        return F.floor((at[axis] + shift) / (4 * reach[axis])).cast("long")

    home = rows.select(*[box(a, 0).alias(f"box_{a}") for a in at],
                       *[F.col(c).alias(f"other_{c}") for c in rows.columns])
    guests = rows
    for axis in at:
        near = F.sequence(box(axis, -reach[axis]), box(axis, reach[axis]))
        guests = guests.withColumn(f"box_{axis}", F.explode(near))
    metres = _metres(*[F.col(c) for c in ("lat", "lon", "other_lat", "other_lon")])
    pairs = (guests.join(home, [f"box_{a}" for a in at]).where("num_acc < other_num_acc")
             .select("num_acc", "other_num_acc", metres.alias("metres"),
                     F.abs(F.col("t") - F.col("other_t")).alias("minutes"))
             .where((F.col("metres") <= max_metres) & (F.col("minutes") <= max_minutes)))
    return pairs.groupBy("num_acc", "other_num_acc").agg(
        F.min("metres").alias("metres"), F.min("minutes").alias("minutes"))
