"""Keep the commune-month summary current while its files arrive in any order.

A child may come before or long after its accident. One streaming query reads
accidents, vehicles and users as a single narrow stream. Rows are filed by a
slice of the accident number, its first characters, so an accident and its
children always share a slice, and a slice never outgrows the numbers it can
hold. Per micro-batch the query

1. lands the batch under ``slice=<start of num_acc>/batch_id=<id>``, replacing
   only those folders, so a repeated batch lands the same rows;
2. recomputes the totals of the slices that the batch touched, from all rows
   landed in them, and replaces only those slices' totals.

A batch therefore costs what it touches, whatever the history. Totals are sums
and counts, which reading adds up over the slices. Spark's checkpoint records
finished batches; one that was cut short runs again and writes the same folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtally.operators.accidents import enriched_accidents, spread_by
from roadtally.operators.summary import commune_totals, summary_of_totals
from roadtally.schemas import CARACT_COLUMNS, USAGERS_COLUMNS, VEHICULES_COLUMNS
from roadtally.streaming.landing import raw_file_stream

ACCIDENT, VEHICLE, USER = "caract", "vehicules", "usagers"
LANDED_SCHEMA = ("source string, num_acc string, mois string, com string, sexe string, "
                 "grav string, slice string, batch_id long")
TOTALS_SCHEMA = ("mois string, com_insee string, nbr_accidents long, nbr_vehicules long, "
                 "nb_hommes long, nb_femmes long, severity_sum double, severity_count long, "
                 "slice string")
# Numbers have 13 digits, so at most 100,000 accidents share their first eight.
SLICE_CHARACTERS = 8


def _null():
    return F.lit(None).cast("string")


def accident_event_stream(spark: SparkSession, caract_dir: str, vehicules_dir: str,
                          usagers_dir: str, fmt: str = "parquet") -> DataFrame:
    """The three raw file streams as one stream of the columns the summary uses."""
    acc = raw_file_stream(spark, caract_dir, CARACT_COLUMNS, fmt).select(
        F.lit(ACCIDENT).alias("source"), "num_acc", "mois", "com",
        _null().alias("sexe"), _null().alias("grav"))
    veh = raw_file_stream(spark, vehicules_dir, VEHICULES_COLUMNS, fmt).select(
        F.lit(VEHICLE).alias("source"), "num_acc", _null().alias("mois"), _null().alias("com"),
        _null().alias("sexe"), _null().alias("grav"))
    usr = raw_file_stream(spark, usagers_dir, USAGERS_COLUMNS, fmt).select(
        F.lit(USER).alias("source"), "num_acc", _null().alias("mois"), _null().alias("com"),
        "sexe", "grav")
    return acc.unionByName(veh).unionByName(usr)


def _slice(num_acc: Column) -> Column:
    """The folder of a number: never null or empty, so that joins on it can prune."""
    return F.concat(F.lit("n"), F.coalesce(F.substring(num_acc, 1, SLICE_CHARACTERS), F.lit("")))


class SummaryMaintainer:
    """The per-batch step of the maintained summary (see the module notes)."""

    def __init__(self, landed_root: str, totals_root: str):
        self.landed_root = landed_root.rstrip("/")
        self.totals_root = totals_root.rstrip("/")

    def touched_rows(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All landed rows of the slices that a batch has rows in.

        The slices are few and small, and their folders alone are read.
        """
        landed = spark.read.schema(LANDED_SCHEMA).parquet(self.landed_root)
        touched = (landed.where(F.col("batch_id") == batch_id)
                   .select("slice").distinct())
        return landed.join(touched, "slice", "left_semi")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Writing sorts a task's rows, so tasks are not joined into a few large ones.
        landing = batch.withColumn("slice", _slice(F.col("num_acc"))).withColumn("batch_id", F.lit(batch_id))
        (spread_by(landing, "slice")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slice", "batch_id").parquet(self.landed_root))
        rows = self.touched_rows(spark, batch_id)
        accidents, vehicles, users = (rows.where(F.col("source") == s)
                                      for s in (ACCIDENT, VEHICLE, USER))
        enriched = enriched_accidents(accidents, vehicles, users)
        (commune_totals(enriched.withColumn("slice", _slice(F.col("num_acc"))), ["slice"])
         .repartition("slice")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slice").parquet(self.totals_root))


def start_summary_stream(spark: SparkSession, caract_dir: str, vehicules_dir: str,
                         usagers_dir: str, work_root: str, fmt: str = "parquet",
                         available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``<work_root>/totals`` from the three arriving folders.

    ``<work_root>/checkpoint`` keeps the stream's progress and
    ``<work_root>/landed`` the landed narrow rows.
    """
    root = work_root.rstrip("/")
    events = accident_event_stream(spark, caract_dir, vehicules_dir, usagers_dir, fmt)
    writer = (events.writeStream
              .foreachBatch(SummaryMaintainer(f"{root}/landed", f"{root}/totals"))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_maintained_summary(spark: SparkSession, work_root: str) -> DataFrame:
    """The summary as maintained so far."""
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{work_root.rstrip('/')}/totals")
    return summary_of_totals(totals)
