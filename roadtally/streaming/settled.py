"""A commune-month summary whose accidents settle after a fixed delay.

Accident, vehicle and user records arrive as one stream in order of arrival.
Records belong together if they have one accident number and arrived at most the
delay apart. A stream-stream join with that time range pairs them up; Spark keeps
a record only until the delay has passed, and its checkpoint and the sink's log
make every stop and restart exact. Pairs come out as soon as both records are
there, so the summary also covers accidents that haven't settled. Vehicles and
users whose time ran out without an accident go to a part of their own.

Only the newest arrival time moves the clock. A record of any other kind, with any
number, does so too: one that arrives a delay after the last settles everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtally.functions.codes import commune_insee, month_label, month_number
from roadtally.functions.numeric import round_half_even
from roadtally.operators.accidents import MEN, WOMEN, usable_accidents
from roadtally.operators.summary import severity_value
from roadtally.streaming.summary import ACCIDENT, USER, VEHICLE

ARRIVALS_SCHEMA = ("arrived_at timestamp, record string, num_acc string, mois string, com string, "
                   "sexe string, grav string")
MAX_DELAY = "30 days"
UNLIMITED = "365000 days"
# Parts of the written table.
COUNTED, UNMATCHED = "counted", "unmatched"
_COLUMNS = ("part", "record", "num_acc", "accident_at", "arrived_at", "mois", "com", "sexe", "grav")
PAIRS_SCHEMA = ("record string, num_acc string, accident_at timestamp, arrived_at timestamp, "
                "mois string, com string, sexe string, grav string, part string")


def paired_records(arrivals: DataFrame, max_delay: str = MAX_DELAY) -> DataFrame:
    """Accident records, each pair of accident and child, and children left alone.

    Every row of a pair carries the accident's month, commune and arrival time.
    An accident record without children has its own row only.
    """
    # Rows at the newest time are not late, so files of one day may come in several batches.
    rows = arrivals.withWatermark("arrived_at", "1 millisecond")
    # Conditions on the time are checked after the clock has seen a row, others before.
    record = F.when(F.col("arrived_at").isNotNull(), F.col("record"))
    accidents = rows.where(record == ACCIDENT)
    children = rows.where(record.isin(VEHICLE, USER))
    numbered = F.col("num_acc").isNotNull()
    own = accidents.select(F.lit(COUNTED).alias("part"), "record", "num_acc",
                           F.col("arrived_at").alias("accident_at"), "arrived_at", "mois", "com",
                           "sexe", "grav")
    known = accidents.where(numbered).select(F.col("num_acc").alias("of"), "mois", "com",
                                             F.col("arrived_at").alias("accident_at"))
    near = F.expr(f"of = num_acc AND accident_at >= arrived_at - INTERVAL {max_delay} "
                  f"AND accident_at <= arrived_at + INTERVAL {max_delay}")
    pairs = (known.join(children.where(numbered).select("record", "num_acc", "arrived_at", "sexe", "grav"),
                        near, "right")
             .withColumn("part", F.when(F.col("of").isNull(), UNMATCHED).otherwise(COUNTED)))
    # Children without a number match nothing and need not wait.
    alone = children.where(~numbered).select(
        F.lit(UNMATCHED).alias("part"), "record", "num_acc",
        F.lit(None).cast("timestamp").alias("accident_at"), "arrived_at", "mois", "com", "sexe", "grav")
    return own.unionByName(pairs.select(*_COLUMNS)).unionByName(alone)


def start_settled_summary(spark: SparkSession, arrivals_dir: str, work_root: str,
                          max_delay: str = MAX_DELAY, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start pairing the Parquet files that arrive in ``arrivals_dir``.

    ``<work_root>/pairs`` gets the pairs and ``<work_root>/checkpoint`` the
    stream's progress and its open records. Keep ``max_delay`` over restarts.
    """
    reader = spark.readStream.schema(ARRIVALS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    root = work_root.rstrip("/")
    writer = (paired_records(reader.parquet(arrivals_dir), max_delay).writeStream
              .format("parquet").outputMode("append").partitionBy("part")
              .option("path", f"{root}/pairs").option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _pairs(spark: SparkSession, work_root: str, part: str) -> DataFrame:
    rows = spark.read.schema(PAIRS_SCHEMA).parquet(f"{work_root.rstrip('/')}/pairs")
    return rows.where(F.col("part") == part)


def read_settled_summary(spark: SparkSession, work_root: str) -> DataFrame:
    """The commune-month summary of everything that has arrived.

    Accident records that are equal in number, arrival, month and commune have
    the same children, each paired with every one of them, so their sums are
    right without telling them apart.
    """
    rows = usable_accidents(_pairs(spark, work_root, COUNTED))
    accident = F.col("record") == ACCIDENT
    user = F.col("record") == USER
    # Accidents without a number have no children; their arrival keeps them spread.
    groups = rows.groupBy("num_acc", "accident_at", "mois", "com").agg(
        F.count_if(accident).alias("n"), F.count_if(F.col("record") == VEHICLE).alias("vehicles"),
        F.count_if(user & (F.col("sexe") == MEN)).alias("men"),
        F.count_if(user & (F.col("sexe") == WOMEN)).alias("women"),
        F.max(F.when(user, F.col("grav"))).alias("grav_max"))
    severity = severity_value(F.col("grav_max"))
    mean = F.try_divide(F.sum(severity * F.col("n")),
                        F.sum(F.when(severity.isNotNull(), F.col("n"))))
    return (groups.groupBy(month_label(month_number(F.col("mois"))).alias("mois"),
                           commune_insee(F.col("com")).alias("com_insee"))
            .agg(F.sum(F.when(F.col("num_acc").isNotNull(), F.col("n")).otherwise(0)).alias("nbr_accidents"),
                 F.sum("vehicles").alias("nbr_vehicules"), F.sum("men").alias("nb_hommes"),
                 F.sum("women").alias("nb_femmes"), round_half_even(mean).alias("grav_moyenne")))


def read_unmatched_children(spark: SparkSession, work_root: str) -> DataFrame:
    """Vehicle and user records that belong to no accident record, once that is certain."""
    return _pairs(spark, work_root, UNMATCHED).select("record", "num_acc", "arrived_at", "sexe", "grav")
