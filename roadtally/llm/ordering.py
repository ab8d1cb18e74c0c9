"""Exact positions in a sorted table, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.session import new_work_dir

# Spark's monotonic ids hold the partition number above this bit.
_PARTITION_BIT = 33


def with_position(spark: SparkSession, df: DataFrame, order: list[str],
                  group: str | None = None, name: str = "position") -> DataFrame:
    """``df`` with each row's place, from 0, when sorted by ``order``.

    With ``group``, places count within each of its values; a value with many
    rows is still spread over many tasks. The sorted rows are written to the
    shared work folder once, so the places stay the same in every later use.
    Rows equal in every column of ``order`` get successive places in any order.
    """
    path = new_work_dir(spark, "sorted")
    keys = [group, *order] if group else order
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
       .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", _PARTITION_BIT))
    by = ["_part", *([group] if group else [])]
    parts = rows.groupBy(*by).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = (Window.partitionBy(*([group] if group else [])).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    # One row per task and group value: the running total over them is small.
    starts = parts.select(*[F.col(c).alias(f"{c}_key") for c in by],
                          (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first"))
                          .alias("_shift"))
    same = F.col("_part") == F.col("_part_key")
    if group:
        same &= F.col(group).eqNullSafe(F.col(f"{group}_key"))
    return (rows.join(starts, same).withColumn(name, F.col("_at") + F.col("_shift"))
            .select(*df.columns, name))
