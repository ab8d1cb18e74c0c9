"""Bringing a stored table into line with a corrected delivery of the same file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally.operators.accidents import spread_by
from roadtally.schemas import CARACT_COLUMNS, text_schema
from roadtally.session import new_work_dir
from roadtally.sources.versions import read_parts, switch, write_parts

KEY = "num_acc"
# Accident numbers have 13 digits, so a part holds at most 100,000 accidents.
PART_CHARACTERS = 8


def _part(key: Column) -> Column:
    return F.concat(F.lit("n"), F.coalesce(F.substring(key, 1, PART_CHARACTERS), F.lit("")))


def changed_keys(stored: DataFrame, delivery: DataFrame, key: str = KEY) -> DataFrame:
    """Keys whose rows differ: key, action, rows_before, rows_after.

    A key's rows are compared as a whole, whatever their order; repeats count
    and NULL equals NULL. Rows without a key form one group. Rows are dealt out
    by all their columns and equal ones counted there, so no group is ever gathered.
    """
    columns = [f"`{c}`" for c in stored.columns]
    sides = (stored.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after"))
             .unionByName(delivery.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after"))))
    counted = spread_by(sides, *columns).groupBy(*columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    before, after = F.col("rows_before"), F.col("rows_after")
    return (counted.groupBy(f"`{key}`")
            .agg(F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"),
                 F.bool_or(F.col("_before") != F.col("_after")).alias("_differs"))
            .where("_differs")
            .select(key, F.when(before == 0, "insert").when(after == 0, "delete").otherwise("update")
                    .alias("action"), before, after))


def apply_delivery(spark: SparkSession, delivery: DataFrame, root: str,
                   schema: StructType | None = None, key: str = KEY) -> DataFrame:
    """Make the table under ``root`` hold exactly the delivery's rows, and list the changes.

    Only the parts that a change falls into are written anew, and all of them
    appear in one step. Applying the same delivery again finds no changes and
    writes nothing. A table that isn't there yet counts as empty.
    """
    schema = schema or text_schema(CARACT_COLUMNS)
    path = new_work_dir(spark, "changes")
    changed_keys(read_parts(spark, root, schema), delivery, key).write.parquet(path)
    changes = spark.read.parquet(path)
    touched = changes.select(_part(F.col(key)).alias("part")).distinct()
    # One name for every 100,000 accident numbers at most.
    names = [r["part"] for r in touched.collect()]
    if names:
        rows = delivery.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])
        rows = rows.withColumn("_part", _part(F.col(key))).join(
            touched.withColumnRenamed("part", "_part"), "_part", "left_semi").drop("_part")
        switch(spark, root, {**dict.fromkeys(names), **write_parts(spark, rows, root, _part(F.col(key)))})
    return changes


def read_corrected(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The stored table as it is now."""
    return read_parts(spark, root, schema or text_schema(CARACT_COLUMNS))
