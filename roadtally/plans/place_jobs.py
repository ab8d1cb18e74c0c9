"""Jobs that compare accidents with the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import location, map_layer, neighbours, series, spellings
from roadtally.sources.tables import raw_tables, read_table


def located_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accident row with the communes its coordinates lie in."""
    caract = raw_tables(spark, tables_dir, ("caract",))["caract"]
    return location.located_accidents(caract, read_table(spark, tables_dir, "communes"))


def accidents_recorded_twice(spark: SparkSession, tables_dir: str, max_metres: float = series.MAX_METRES,
                             max_minutes: int = series.MAX_MINUTES) -> DataFrame:
    """Accidents under different numbers that lie close together in place and time."""
    caract = raw_tables(spark, tables_dir, ("caract",))["caract"]
    return series.accidents_recorded_twice(caract, max_metres, max_minutes)


def accident_series(spark: SparkSession, tables_dir: str, max_gap_hours: int = series.MAX_GAP_HOURS,
                    min_accidents: int = series.MIN_ACCIDENTS) -> DataFrame:
    """Accidents on one road that each follow the last within a day."""
    t = raw_tables(spark, tables_dir, ("caract", "lieux"))
    return series.accident_series(t["caract"], t["lieux"], max_gap_hours, min_accidents)


def road_name_spellings(spark: SparkSession, tables_dir: str,
                        min_similarity: float = spellings.MIN_SIMILARITY) -> DataFrame:
    """Road names of a commune that are probably one road spelled differently."""
    t = raw_tables(spark, tables_dir, ("caract", "lieux"))
    return spellings.road_name_spellings(t["caract"], t["lieux"], min_similarity)


def neighbouring_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each commune's neighbours and the length of the border they share."""
    return neighbours.neighbouring_communes(read_table(spark, tables_dir, "communes"))


def light_map_layer(spark: SparkSession, tables_dir: str,
                    max_shift: float = map_layer.MAX_SHIFT) -> DataFrame:
    """Commune boundaries with fewer points, without gaps between neighbours."""
    return map_layer.light_map_layer(read_table(spark, tables_dir, "communes"), max_shift)
