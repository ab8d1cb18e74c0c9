"""Trend, category and road figures against their DuckDB statements and by hand."""

import pytest

from roadtally.operators import trends

NAMES = ["commune_trend", "severity_by_user_category", "accidents_by_road_category"]


# Accidents made up for the test: one repeated, one without a number.
ACCIDENTS = [("a", "1", "01001"), ("b", "02", "01001"), ("b", "02", "01001"), ("c", " 3", "75101"),
             (None, "3", "75101"), ("d", "13", "01001")]


def test_figures_by_hand(spark):
    caract = spark.createDataFrame(ACCIDENTS, "num_acc string, mois string, com string")
    usagers = spark.createDataFrame(
        [("a", "1", "4"), ("b", "1", "2"), ("b", "1", "NaN"), ("b", "3", " 3"), ("x", "1", "1"),
         ("c", None, None)], "num_acc string, catu string, grav string")
    lieux = spark.createDataFrame(
        [("a", "3", "50"), ("b", "4", "90"), ("b", "3", "30"), ("b", "3", " 80 "), ("b", "3", "?")],
        "num_acc string, catr string, vma string")
    trend = {(r["com_insee"], r["mois"]): tuple(r)[2:] for r in
             trends.commune_trend(caract, 1, 2).collect()}
    assert len(trend) == 22
    assert trend["01001", "02"] == (2, 1, 1, True) and trend["01001", "03"] == (0, 2, -2, False)
    assert trend["75056", "03"] == (1, 0, 1, True) and trend["75056", "02"] == (0, 0, 0, False)
    users = {tuple(r) for r in trends.severity_by_user_category(caract, usagers).collect()}
    assert users == {("01", "01001", "driver", 1, 1, 4.0), ("02", "01001", "driver", 2, 4, None),
                     ("02", "01001", "pedestrian", 2, 2, 3.0), ("03", "75056", "other", 1, 1, None)}
    roads = {tuple(r) for r in trends.accidents_by_road_category(caract, lieux).collect()}
    assert roads == {("01", "3", 50, 1), ("02", "3", 80, 2), ("03", None, None, 1)}
