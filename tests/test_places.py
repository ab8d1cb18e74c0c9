"""Series, near pairs, spellings and the overview against plain statements of them."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadtally.operators.series import accident_series, accidents_recorded_twice
from roadtally.operators.spellings import road_name_spellings
from roadtally.plans import place_jobs, summary_jobs
from tests.helpers import assert_same_rows, data_dir, duck, sql_text

JOBS = [place_jobs.accident_series, place_jobs.accidents_recorded_twice, place_jobs.road_name_spellings,
        summary_jobs.accident_overview]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, job):
    tables = data_dir(scale)
    found = job(spark, tables)
    assert found.count() > 0
    assert_same_rows(found, duck(tables), sql_text(job.__name__))


def accidents(spark, rows):
    """Made-up accidents given as (number, department, time, latitude, longitude)."""
    cells = [(n, dep, *(t.strftime("%Y|%m|%d|%H:%M").split("|") if t else [None] * 4),
              f"{lat:.9f}".replace(".", ","), f"{lon:.9f}".replace(".", ",")) for n, dep, t, lat, lon in rows]
    return spark.createDataFrame(cells, "num_acc string, dep string, an string, mois string, jour string, "
                                        "hrmn string, lat string, long string")


def test_series_end_after_the_gap(spark):
    start = datetime(2023, 12, 30, 23, 50)
    hours = [0, 24, 48, 72 + 1 / 60, 73, 200]
    rows = [(str(i), "75", start + timedelta(hours=h), 0, 0) for i, h in enumerate(hours)]
    rows += [("1", "75", start + timedelta(hours=90), 0, 0), ("x", "75", None, 0, 0), (None, "75", start, 0, 0)]
    roads = spark.createDataFrame([(r[0], v) for r in rows for v in ("a 6", "A6\\t")] + [("1", " "), ("2", None)],
                                  "num_acc string, voie string").withColumn("voie", F.replace("voie", F.lit("\\t"), F.lit("\t")))
    found = sorted(tuple(r) for r in accident_series(accidents(spark, rows), roads).collect())
    assert found == [("75", "A6", "2023-12-30 23:50", "2024-01-01 23:50", 3),
                     ("75", "A6", "2024-01-02 23:51", "2024-01-03 00:50", 2)]


def test_near_pairs_around_the_globe(spark):
    # Made-up accidents in tight groups, also at the date line, the pole and over midnight.
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lat, lon = rng.choice([(48.8, 2.3), (-16.5, 180.0), (89.9995, 10.0), (0.0, 0.0)])
        lat, lon = lat + rng.uniform(-0.005, 0.005), lon + rng.uniform(-0.005, 0.005)
        lon -= 360 if lon > 180 else 0
        rows.append((f"{i % 300:03d}", "75", datetime(2023, 1, 31, 22) + timedelta(minutes=rng.randint(0, 240)),
                     min(lat, 90), lon))
    want = {}
    for a, _, ta, *pa in rows:
        for b, _, tb, *pb in rows:
            minutes = abs((ta - tb).total_seconds()) // 60
            (la, oa), (lb, ob) = (map(math.radians, p) for p in (pa, pb))
            half = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
            metres = 2 * 6371000 * math.asin(math.sqrt(min(half, 1)))
            if a < b and minutes <= 30 and metres <= 300:
                old = want.get((a, b), (math.inf, math.inf))
                want[a, b] = (min(old[0], metres), min(old[1], minutes))
    found = accidents_recorded_twice(accidents(spark, rows), 300, 30)
    got = {(r[0], r[1]): (r[2], r[3]) for r in found.collect()}
    assert got.keys() == want.keys() and len(got) > 50
    assert all(got[k] == (pytest.approx(want[k][0], abs=0.001), want[k][1]) for k in want)


def test_every_similar_pair_of_names_is_found(spark):
    rng = random.Random(6)
    rows = [(str(i), "".join(rng.choices("AAAB É1", k=rng.randint(1, 9)))) for i in range(300)]
    roads = spark.createDataFrame(rows + [("1", "  "), ("2", None)], "num_acc string, voie string")
    caract = spark.createDataFrame([(str(i), "1014" if i % 3 else "75101") for i in range(300)] + [("3", None)],
                                   "num_acc string, com string")

    def runs(name):
        text = f" {name.replace(' ', '')} "
        return {text[i:i + 3] for i in range(len(text) - 2)}

    for least in (0.3, 0.75):
        want = {}
        for first in (0, 1):
            names = sorted({" ".join(v.split()) for n, v in rows if (int(n) % 3 > 0) == first} - {""})
            for i, a in enumerate(names):
                for b in names[i + 1:]:
                    alike = len(runs(a) & runs(b)) / len(runs(a) | runs(b))
                    if alike >= least and a.count("1") == b.count("1"):
                        want["01014" if first else "75056", a, b] = alike
        found = {tuple(r[:3]): r[3] for r in road_name_spellings(caract, roads, least).collect()}
        assert found == pytest.approx(want) and len(want) > 20
