"""Road names of one commune that are probably one road spelled differently.

Names are compared by their runs of three characters. Two similar names always
share one of their rarest runs, so only these are joined on; the exact
similarity of each candidate follows. A name occurs in many communes but is
compared once; the similar pairs are then looked up in each commune.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.codes import commune_insee
from roadtally.operators.accidents import by_number
from roadtally.session import new_work_dir

MIN_SIMILARITY = 0.6


def named_roads(caract: DataFrame, lieux: DataFrame) -> DataFrame:
    """com_insee, name, nbr_accidents: the road names of each commune's accidents."""
    name = F.trim(F.regexp_replace(F.upper("voie"), r"(?U)\s+", " "))
    names = lieux.select("num_acc", name.alias("name")).where("name != '' AND num_acc IS NOT NULL")
    places = (caract.where("com IS NOT NULL AND num_acc IS NOT NULL")
              .select("num_acc", commune_insee(F.col("com")).alias("com_insee")))
    # Both sides have a row per accident, too many to send whole to every task.
    return (by_number(names).distinct().hint("merge").join(by_number(places).distinct(), "num_acc")
            .groupBy("com_insee", "name")
            .agg(F.count("*").alias("nbr_accidents")))


def _with_rare_runs(names: DataFrame, least: float) -> DataFrame:
    """name, digits, runs and ``rare``: the runs of which similar names share one."""
    padded = F.concat(F.lit(" "), F.replace("name", F.lit(" "), F.lit("")), F.lit(" "))
    runs = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2),
                                        lambda i: F.substr(padded, i, F.lit(3))))
    rows = names.select("name", F.regexp_replace("name", "[^0-9]", "").alias("digits"), runs.alias("runs"))
    each = rows.select("name", F.explode("runs").alias("run"))
    counts = each.groupBy("run").agg(F.count("*").alias("n"))
    ordered = (each.join(counts, "run").groupBy("name")
               .agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("ordered")))
    size = F.size("runs")
    first = size - F.ceil(size * least - 1e-9).cast("int") + 1
    return rows.join(ordered, "name").select(
        "name", "digits", "runs", F.slice(F.col("ordered.run"), 1, F.least(first, size)).alias("rare"))


def similar_names(names: DataFrame, least: float) -> DataFrame:
    """name, other_name, similarity: the pairs of different names that are alike."""
    rows = _with_rare_runs(names, least)
    keyed = rows.select("digits", F.explode("rare").alias("run"), "name", F.size("runs").alias("size"))
    other = keyed.select("digits", "run", F.col("name").alias("other_name"), F.col("size").alias("other_size"))
    # The shorter list of runs can't be too short for the share that both must have.
    fits = F.least("size", "other_size") >= F.greatest("size", "other_size") * least - 1e-9
    candidates = (keyed.hint("merge").join(other, ["digits", "run"]).where(F.col("name") < F.col("other_name"))
                  .where(fits).select("name", "other_name").distinct())
    mine = rows.select("name", "runs")
    theirs = rows.select(F.col("name").alias("other_name"), F.col("runs").alias("other_runs"))
    both = F.size(F.array_intersect("runs", "other_runs"))
    similarity = both / (F.size("runs") + F.size("other_runs") - both)
    return (candidates.join(mine, "name").join(theirs, "other_name")
            .select("name", "other_name", similarity.alias("similarity"))
            .where(F.col("similarity") >= least))


def road_name_spellings(caract: DataFrame, lieux: DataFrame,
                        min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of similar road names in a commune, with the accidents of each.

    Similarity is the share of runs that both have. Names with other digits are
    other roads: 'D 12' may be 'D12' but not 'D 13'.
    """
    # Kept, since the names and both sides of the pairs are read from it.
    path = new_work_dir(caract.sparkSession, "road-names")
    named_roads(caract, lieux).write.parquet(path)
    roads = caract.sparkSession.read.parquet(path)
    pairs = similar_names(roads.select("name").distinct(), min_similarity)
    others = roads.select("com_insee", F.col("name").alias("other_name"),
                          F.col("nbr_accidents").alias("other_nbr_accidents"))
    return (roads.join(pairs, "name").hint("merge").join(others, ["com_insee", "other_name"])
            .select("com_insee", "name", "other_name", "similarity", "nbr_accidents", "other_nbr_accidents"))
