"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash within each source. A row's place there, as
a fraction of its source, orders the whole table, so every stretch of that
order holds each source in proportion. Equal stretches become the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.ordering import with_position

SHARDS = 16
SEED = 20_240_601


def mixed_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS, seed: int = SEED,
                 source_column: str = "source", id_column: str = "doc_id") -> DataFrame:
    """``docs`` with shard (0 to ``shards`` - 1) and slot (from 0 in each shard).

    Shard sizes differ by at most one row, and so do the numbers of rows that a
    source has in two shards, up to rounding. Null sources count as one source.
    Repeated rows each take a slot of their own; with fewer rows than shards
    some shards stay empty.
    """
    taken = {c: f"_in_{c}" for c in docs.columns}
    rows = docs.select(*[F.col(f"`{c}`").alias(t) for c, t in taken.items()])
    source, key = taken[source_column], taken[id_column]
    rows = rows.withColumn("_dealt", F.xxhash64(F.lit(seed), F.col(key)))
    placed = with_position(spark, rows, ["_dealt", key], group=source, name="_rank")
    sizes = (placed.groupBy(source).agg(F.count("*").alias("_size"))
             .withColumnRenamed(source, "_of"))
    share = (F.col("_rank") + 0.5) / F.col("_size")
    mixed = (placed.join(sizes, F.col(source).eqNullSafe(F.col("_of")))
             .withColumn("_share", share).drop("_rank", "_size", "_of"))
    total = docs.count()
    at = with_position(spark, mixed, ["_share", "_dealt", key], name="_place")
    # Whole-number arithmetic: shard s starts at the least place p with p * shards >= s * total.
    shard = F.expr(f"_place * {shards} div {max(total, 1)}")
    first = F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")
    return (at.withColumn("_shard", shard)
            .select(*[F.col(t).alias(c) for c, t in taken.items() if c not in ("shard", "slot")],
                    F.col("_shard").cast("int").alias("shard"),
                    (F.col("_place") - first).alias("slot")))
