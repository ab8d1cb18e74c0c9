"""A training mixture that takes a given number of words from each source.

Every document has a fixed hash. A source's budget becomes a threshold: its
documents below the threshold are taken once more than the others. Histograms
of words by source and range of hashes tell the range in which the budget runs
out; only that range is divided again, until a single hash is left. Nothing is
sorted, and a larger budget always keeps what a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.llm.ordering import with_position
from roadtally.session import new_work_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
SEED = 20_240_602
# Ranges into which a source's hashes are divided at a time.
RANGES = 1024


def source_targets(spark: SparkSession, sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   share: float = SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``sizes`` (of, source_size) with each source's target.

    Sources weigh ``weights`` in turn, by code point, null last. Together they
    get ``share`` times all sizes in proportion to their weights, but none gets
    more than ``most_repeats`` times its size; the others share what is over.
    """
    placed = with_position(spark, sizes.withColumn("none", F.col("of").isNull()), ["none", "of"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("position") % len(weights) + 1).cast("int"))
    rows = placed.select("of", "source_size", weight.alias("weight"),
                         (F.col("source_size") * float(most_repeats)).alias("most"))
    budget = (rows.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:  # a source that is full stays so, as the level only rises
        at_most = F.col("weight") * level >= F.col("most")
        n, used, free = rows.agg(F.count_if(at_most), F.sum(F.when(at_most, F.col("most"))),
                                 F.sum(F.when(~at_most, F.col("weight")))).first()
        if n == full or not free:
            break
        full, level = n, (budget - (used or 0.0)) / free
    target = F.when(at_most, F.col("most")).otherwise(F.col("weight") * level)
    return rows.select("of", "source_size", target.alias("target"))


def _thresholds(spark: SparkSession, rows: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: ``full``, how often all its documents are taken, and
    ``cut``, the hash below which they are taken once more."""
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ends = rows.groupBy("source").agg(F.min("mark").alias("first"), F.max("mark").alias("last"))
    state = (targets.withColumn("full", full)
             .join(ends, F.col("of").eqNullSafe(F.col("source")))
             .select("of", "source_size", "target", "full", "first", "last",
                     F.col("source_size").alias("held"),
                     (F.col("target") - F.col("full") * F.col("source_size")).alias("budget")))
    undecided = (F.col("first") < F.col("last")) & (F.col("budget") > 0)
    fixed = ["of", "source_size", "target", "full"]
    place = F.expr(f"(mark - first) div ((last - first) div {RANGES} + 1)")
    while True:
        path = new_work_dir(spark, "mixture-ranges")
        state.write.parquet(path)
        state = spark.read.parquet(path)
        if state.where(undecided).isEmpty():
            break
        inside = (rows.join(state.where(undecided), F.col("source").eqNullSafe(F.col("of"))
                            & F.col("mark").between(F.col("first"), F.col("last")))
                  .withColumn("range", place))
        held = inside.groupBy(*fixed, "budget", "range").agg(
            F.min("mark").alias("first"), F.max("mark").alias("last"), F.sum("size").alias("held"))
        # At most RANGES rows for each source.
        upto = F.sum("held").over(Window.partitionBy("of").orderBy("range"))
        narrowed = (held.withColumn("before", upto - F.col("held"))
                    .where((F.col("before") <= F.col("budget"))
                           & (F.col("budget") < F.col("before") + F.col("held")))
                    .withColumn("budget", F.col("budget") - F.col("before")))
        state = state.where(~undecided).unionByName(narrowed.select(*state.columns))
    # The last document is taken if that brings the source nearer to its target.
    last = F.when((F.col("budget") > 0) & (F.col("budget") * 2 >= F.col("held")), 1).otherwise(0)
    return state.select(*fixed, (F.col("first") + last).alias("cut"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                share: float = SHARE, most_repeats: float = MOST_REPEATS, seed: int = SEED,
                size_column: str = "size", source_column: str = "source",
                id_column: str = "doc_id") -> DataFrame:
    """``docs`` with source_size, target (its source's) and taken.

    ``taken`` is what the mixture takes of a document, repeats counted: its
    size times a whole number. Each source comes within half a document of its
    target. Null sizes count as 0 and null sources as one source. Rows equal in
    id, source and size share a hash and are taken equally often. ``docs`` is
    written to the shared work folder once, so pass narrow rows; own columns
    named like the new ones are replaced.
    """
    own = {c: f"in_{i}" for i, c in enumerate(docs.columns)}
    size = F.coalesce(F.col(f"`{size_column}`"), F.lit(0)).cast("long")
    source = F.col(f"`{source_column}`")
    path = new_work_dir(spark, "mixture")
    (docs.select(*[F.col(f"`{c}`").alias(t) for c, t in own.items()], source.alias("source"),
                 size.alias("size"), F.shiftrightunsigned(
                     F.xxhash64(F.lit(seed), F.col(f"`{id_column}`"), source, size), 2).alias("mark"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    sizes = rows.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(spark, sizes, weights, share, most_repeats)
    cuts = _thresholds(spark, rows.select("source", "size", "mark"), targets)
    times = F.col("full") + F.when(F.col("mark") < F.col("cut"), 1).otherwise(0)
    new = ("source_size", "target", "taken")
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("of")))
            .select(*[F.col(t).alias(c) for c, t in own.items() if c not in new],
                    "source_size", "target", (F.col("size") * times).cast("long").alias("taken")))
