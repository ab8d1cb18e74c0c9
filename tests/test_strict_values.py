"""Odd values that must not slip into the figures; all rows are made up for the test."""

import csv
import glob

from pyspark.sql import functions as F

from roadtally.functions.numeric import decimal_number
from roadtally.operators.accidents import enriched_accidents
from roadtally.operators.approx import distinct_accidents_per_commune
from roadtally.operators.report import headline_totals
from roadtally.operators.summary import commune_month_summary


def _tables(spark, accidents, severities):
    caract = spark.createDataFrame(accidents, "num_acc string, mois string, com string")
    vehicules = spark.createDataFrame([("a",), ("none 0",)], "num_acc string")
    usagers = spark.createDataFrame(severities, "num_acc string, sexe string, grav string")
    return caract, vehicules, usagers


def test_only_decimal_numbers_are_read(spark):
    texts = ["3", " 4.50 ", "-1", "+.5", "1e2", "NaN", "inf", "Infinity", "4d", "N/A", "", " ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decimal_number(F.col("t"))).collect()]
    assert got == [3.0, 4.5, -1.0, 0.5, 100.0] + [None] * 8


def test_severities_that_are_no_numbers_leave_the_totals_sound(spark):
    tables = _tables(spark, [(k, "1", "01001") for k in "abcd"],
                     [("a", "1", "NaN"), ("b", "1", "4d"), ("c", "2", "3"), ("d", "2", "inf")])
    row = commune_month_summary(*tables).first()
    assert row["grav_moyenne"] == 3.0 and row["nbr_accidents"] == 4
    totals = headline_totals(commune_month_summary(*tables)).first()
    assert totals["grav_moyenne"] == 3.0


def test_accidents_without_a_number_are_spread_and_match_nothing(spark):
    rows = [(None, "1", "01001")] * 4000 + [("a", "1", "01001"), ("none 0", "1", "01001")]
    tables = _tables(spark, rows, [("a", "1", "3")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = enriched_accidents(*tables).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    none = [r for r in out if r["num_acc"] is None]
    assert len(none) == 4000 and len({r["part"] for r in none}) >= 4
    assert all((r["veh_count"], r["nb_1"], r["nb_2"], r["grav_max"]) == (0, 0, 0, None) for r in none)
    assert {r["num_acc"]: r["veh_count"] for r in out if r["num_acc"]} == {"a": 1, "none 0": 1}


def test_an_empty_accident_number_counts_as_one(spark):
    caract = spark.createDataFrame([("", "1", "01001"), ("x", "1", "01001"), (None, "1", "01001")],
                                   "num_acc string, mois string, com string")
    row = distinct_accidents_per_commune(caract).first()
    assert (row["row_count"], row["distinct_accidents"]) == (2, 2.0)
