"""Plans that stay small in each task and in the driver, whatever the size of the tables."""

import re

import pytest

from roadtally.operators import spellings, summary, trends
from roadtally.schemas import CARACT_COLUMNS, LIEUX_COLUMNS, USAGERS_COLUMNS, VEHICULES_COLUMNS, text_schema
from roadtally.sources.corrections import changed_keys


@pytest.fixture
def tables(spark, tmp_path):
    """The four accident tables as files, without rows."""
    layouts = {"caract": CARACT_COLUMNS, "vehicules": VEHICULES_COLUMNS, "usagers": USAGERS_COLUMNS,
               "lieux": LIEUX_COLUMNS}
    for name, columns in layouts.items():
        spark.createDataFrame([], text_schema(columns)).write.parquet(f"{tmp_path}/{name}")
    return {n: spark.read.parquet(f"{tmp_path}/{n}") for n in layouts}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def held_while_reading(df):
    """Aggregates by accident number in the tasks that read files, long severity texts aside."""
    found, above = [], []
    for line in physical_plan(df):
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, x) for d, x in above if d < depth] + [(depth, line.strip(" :+-"))]
        if "FileScan" in line:
            for _, step in reversed(above):
                if step.startswith("Exchange"):
                    break
                keys = "".join(re.findall(r"Aggregate\(keys?=\[([^]]*)", step))
                if ("num_acc" in keys or "_key" in keys) and "max(grav#" not in step:
                    found.append(step)
    return found


def test_roads_move_before_they_are_aggregated(tables):
    assert not held_while_reading(trends.accidents_by_road_category(tables["caract"], tables["lieux"]))


def test_named_roads_send_no_accidents_through_the_driver(tables):
    assert not [s for s in physical_plan(spellings.named_roads(tables["caract"], tables["lieux"])) if "Broadcast" in s]


def test_children_and_roads_of_the_overview_move_before_they_are_aggregated(tables):
    assert not held_while_reading(summary.accident_overview(*tables.values()))


def test_children_of_the_summary_move_before_they_are_aggregated(tables):
    frames = (tables[n] for n in ("caract", "vehicules", "usagers"))
    assert not held_while_reading(summary.commune_month_summary(*frames))


def test_rows_of_a_delivery_move_before_they_are_compared(tables):
    assert not held_while_reading(changed_keys(tables["caract"], tables["caract"].where("com IS NOT NULL")))
