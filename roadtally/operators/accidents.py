"""Per-accident operators: usable accident rows and their child aggregates.

An accident (``caract`` row) has vehicle rows and road-user rows sharing its
``num_acc``. Children are always reduced to one row per accident before any
join, so vehicles are never multiplied against users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.codes import (CITY_RULES, commune_insee, month_label,
                                       month_number)
from roadtally.functions.textorder import (long_text_maximum, resolve_maximum,
                                           text_order_key)

MEN, WOMEN = "1", "2"  # sex codes counted as men and as women
# Join keys that accident rows without a number are spread over.
SPREAD_KEYS = 65_536


def spread_by(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows dealt out by ``columns``, for aggregates and joins that follow.

    A task may read a whole large file, and an aggregate in that task would hold
    all of its groups. Naming the number of partitions keeps Spark from joining
    them into a few large ones again.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def by_number(rows: DataFrame) -> DataFrame:
    """The rows with those of an accident brought together."""
    return spread_by(rows, "num_acc")


def usable_accidents(caract: DataFrame) -> DataFrame:
    """Accident rows with a commune and a month reading as 1-12."""
    m = month_number(F.col("mois"))
    return caract.where(F.col("com").isNotNull() & m.between(1, 12))


def accident_commune_codes(caract: DataFrame, rules=CITY_RULES, keep=()) -> DataFrame:
    """Usable accident rows with two-digit month and normalised commune.

    The columns ``keep`` come along as they are.
    Repeated rows stay repeated and a NULL ``num_acc`` stays; the year is
    ignored, so several years pool into the same month.
    """
    m = month_number(F.col("mois"))
    return (caract.where(F.col("com").isNotNull() & m.between(1, 12))
            .select("num_acc", month_label(m).alias("mois"), "com",
                    commune_insee(F.col("com"), rules).alias("com_insee"), *keep))


def month_accident_ids(caract: DataFrame, month: int = 1) -> DataFrame:
    """Distinct non-NULL accident numbers of one month (any year)."""
    return (caract.where(F.col("com").isNotNull()
                         & (month_number(F.col("mois")) == F.lit(month))
                         & F.col("num_acc").isNotNull())
            .select("num_acc").distinct())


def restrict_to_accidents(children: DataFrame, accident_ids: DataFrame) -> DataFrame:
    """Child rows whose accident is in ``accident_ids``, each row as often as given.

    A semi-join: a repeated accident id never duplicates a child row.
    """
    return children.join(accident_ids.select("num_acc"), "num_acc", "left_semi")


def vehicles_per_accident(vehicules: DataFrame) -> DataFrame:
    """Vehicle rows per accident number (rows, not distinct vehicle ids)."""
    return vehicules.groupBy("num_acc").agg(F.count(F.lit(1)).alias("veh_count"))


def users_by_sex(usagers: DataFrame) -> DataFrame:
    """Road-user rows per accident and exact sex code text."""
    return usagers.groupBy("num_acc", "sexe").agg(F.count(F.lit(1)).alias("n_users"))


def sex_counts_per_accident(usagers: DataFrame) -> DataFrame:
    """Men (code '1') and women (code '2') per accident, 0 when none.

    One conditional aggregate instead of a pivot: the columns exist even
    when a code never occurs, and no job is spent discovering pivot values.
    """
    return usagers.groupBy("num_acc").agg(
        F.count_if(F.col("sexe") == MEN).alias("nb_1"),
        F.count_if(F.col("sexe") == WOMEN).alias("nb_2"))


def _with_text_maximum(keyed: DataFrame, usagers: DataFrame, max_key: str) -> DataFrame:
    """Replace the key maximum ``max_key`` by the severity text it stands for."""
    long_max = long_text_maximum(usagers, "num_acc", "grav", "_long_grav")
    return (keyed.join(long_max, "num_acc", "left")
            .withColumn("grav_max", resolve_maximum(F.col(max_key), F.col("_long_grav")))
            .drop(max_key, "_long_grav"))


def max_severity_per_accident(usagers: DataFrame) -> DataFrame:
    """Largest severity code per accident by text order, as written.

    The maximum is taken over order-preserving integer keys, so the
    aggregate is hash-based; see :mod:`roadtally.functions.textorder`.
    """
    keyed = usagers.groupBy("num_acc").agg(F.max(text_order_key(F.col("grav"))).alias("_grav_key"))
    return _with_text_maximum(keyed, usagers, "_grav_key").select("num_acc", "grav_max")


def child_aggregates(vehicules: DataFrame, usagers: DataFrame) -> DataFrame:
    """Vehicle count, men, women and text-maximum severity per accident.

    Both child tables are unioned and reduced by one hash aggregate, so they
    take one shuffle on ``num_acc`` and the accidents need a single join.
    Rows move before they are aggregated, so a task holds only its share of
    the accidents, however large the file it reads.
    The text maximum of severity goes through order-preserving integer keys
    so that nothing in the aggregate forces a sort.
    """
    veh = vehicules.select("num_acc", F.lit(True).alias("is_vehicle"),
                           F.lit(None).cast("string").alias("sexe"),
                           F.lit(None).cast("long").alias("grav_key"))
    usr = usagers.select("num_acc", F.lit(False).alias("is_vehicle"), "sexe",
                         text_order_key(F.col("grav")).alias("grav_key"))
    keyed = (by_number(veh.unionByName(usr).where(F.col("num_acc").isNotNull()))
             .groupBy("num_acc")
             .agg(F.count_if(F.col("is_vehicle")).alias("veh_count"),
                  F.count_if(~F.col("is_vehicle") & (F.col("sexe") == MEN)).alias("nb_1"),
                  F.count_if(~F.col("is_vehicle") & (F.col("sexe") == WOMEN)).alias("nb_2"),
                  F.max("grav_key").alias("_grav_key")))
    return _with_text_maximum(keyed, usagers.where(F.col("num_acc").isNotNull()), "_grav_key")


def spread_key():
    """``num_acc`` as a join key. Rows without one would all meet in one task;
    they get a spread-out key, and whatever it may match is to be left out again."""
    spread = F.concat(F.lit("none "), F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD_KEYS)))
    return F.coalesce(F.col("num_acc"), spread)


def enriched_accidents(caract: DataFrame, vehicules: DataFrame, usagers: DataFrame,
                       rules=CITY_RULES, keep=()) -> DataFrame:
    """Each usable accident row with its children's counts and severity.

    Accidents without children keep a row with zero counts; a NULL key
    matches nothing; orphan children vanish in the left join. The columns
    ``keep`` of the accidents come along.
    """
    acc = accident_commune_codes(caract, rules, keep).withColumn("_key", spread_key())
    kids = child_aggregates(vehicules, usagers).withColumnRenamed("num_acc", "_key")
    known = F.col("num_acc").isNotNull()
    return (acc.join(kids, "_key", "left")
            .select("num_acc", "mois", "com_insee", *keep,
                    *[F.when(known & F.col(c).isNotNull(), F.col(c)).otherwise(0).alias(c)
                      for c in ("veh_count", "nb_1", "nb_2")],
                    F.when(known, F.col("grav_max")).alias("grav_max")))
