"""Connected groups of items that share keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.session import new_work_dir


def connected(spark: SparkSession, members: DataFrame) -> DataFrame:
    """The group of each item, as rows (item, group), from rows (key, item).

    Items that share a key belong together, through any number of keys. A group
    is named by its least item. Labels spread key by key until none changes; a
    round moves a few numbers per row and its result is kept in the work folder.
    Rows are merged in the tasks: small files can hold many rows, too many to
    pass through the driver.
    """
    path = new_work_dir(spark, "members")
    members.select("key", "item").write.parquet(path)
    members = spark.read.parquet(path).hint("merge")
    labels = members.select("item").distinct().withColumn("group", F.col("item"))
    while True:
        least = members.join(labels, "item").groupBy("key").agg(F.min("group").alias("low"))
        near = members.join(least, "key").groupBy("item").agg(F.min("low").alias("low"))
        # A label's own label is at least as low, which halves the rounds left.
        far = near.select(F.col("item").alias("low"), F.col("low").alias("lower"))
        path = new_work_dir(spark, "groups")
        (near.hint("merge").join(far, "low", "left").join(labels.hint("merge"), "item")
         .select("item", F.coalesce("lower", "low").alias("new"), F.col("group").alias("old"))
         .write.parquet(path))
        found = spark.read.parquet(path)
        labels = found.select("item", F.col("new").alias("group"))
        if found.where("new < old").isEmpty():
            return labels
