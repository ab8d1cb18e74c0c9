"""The settled summary is the same however the records are batched."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from roadtally.operators.summary import commune_month_summary
from roadtally.streaming.settled import (ARRIVALS_SCHEMA, UNLIMITED, read_settled_summary,
                                         read_unmatched_children, start_settled_summary)
from tests.helpers import rows_of_spark

START = datetime(2023, 1, 1, 5, tzinfo=timezone.utc)


def made_up_arrivals(n=260):
    """Made-up records with repeats, missing numbers, orphans and exact-delay distances."""
    rng = random.Random(21)
    rows = []
    for _ in range(n):
        day, record = rng.randint(0, 60), rng.choice(["caract", "vehicules", "usagers", "usagers", "lieux"])
        accident, user = record == "caract", record == "usagers"
        rows.append((START + timedelta(days=day), record, rng.choice([None, *"abcdefghijk"]),
                     rng.choice(["01", " 2", "13", None]) if accident else None,
                     rng.choice(["75101", "1014", None]) if accident else None,
                     rng.choice(["1", "2", " -1", None]) if user else None,
                     rng.choice(["1", "4", "3", "x", " -1", None]) if user else None))
    return sorted(rows + rows[:25], key=lambda r: r[0])


def paired(rows, days):
    """Counts of each accident row's children, and the children without any."""
    limit, used, enriched = timedelta(days=days), set(), []
    for a in (r for r in rows if r[1] == "caract"):
        mine = [i for i, r in enumerate(rows) if r[1] in ("vehicules", "usagers") and r[2] is not None
                and r[2] == a[2] and abs(r[0] - a[0]) <= limit]
        used.update(mine)
        enriched.append((a, [rows[i] for i in mine]))
    alone = [r for i, r in enumerate(rows) if r[1] in ("vehicules", "usagers") and i not in used]
    return enriched, alone


def by_hand(enriched):
    groups = defaultdict(list)
    for a, mine in enriched:
        if a[4] is not None and a[3] in ("01", " 2"):
            groups["01" if a[3] == "01" else "02", "75056" if a[4] == "75101" else "01014"].append((a, mine))
    found = {}
    for key, members in groups.items():
        children = [c for _, mine in members for c in mine]
        top = [max((c[6] for c in mine if c[1] == "usagers" and c[6] is not None), default="x")
               for _, mine in members]
        numbers = [float(t) for t in top if t != "x"]
        found[key] = (sum(a[2] is not None for a, _ in members), sum(c[1] == "vehicules" for c in children),
                      sum(c[5] == "1" for c in children), sum(c[5] == "2" for c in children),
                      sum(numbers) / len(numbers) if numbers else None)
    return found


@pytest.mark.parametrize("cuts", [[], [90, 91, 200]])
def test_any_batching_and_restarts(spark, tmp_path, cuts):
    rows = made_up_arrivals()
    inbox, work = tmp_path / "in", str(tmp_path / "work")
    for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        spark.createDataFrame(rows[a:b], ARRIVALS_SCHEMA).coalesce(1).write.mode("append").parquet(str(inbox))
        start_settled_summary(spark, str(inbox), work, "10 days").awaitTermination()
    enriched, alone = paired(rows, 10)
    want = by_hand(enriched)
    got = {(r[0], r[1]): tuple(r[2:]) for r in read_settled_summary(spark, work).collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert row[:4] == want[key][:4] and row[4] == pytest.approx(want[key][4], abs=0.0051)
    # A record of another kind, long after the last one, lets everything settle.
    end = [(START + timedelta(days=200), "end", "end", None, None, None, None)]
    spark.createDataFrame(end, ARRIVALS_SCHEMA).write.mode("append").parquet(str(inbox))
    query = start_settled_summary(spark, str(inbox), work, "10 days")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 0
    left = [(r["record"], r["num_acc"], r["sexe"], r["grav"]) for r in read_unmatched_children(spark, work).collect()]
    assert sorted(left, key=str) == sorted(((r[1], r[2], r[5], r[6]) for r in alone), key=str)
    assert {(r[0], r[1]): tuple(r[2:]) for r in read_settled_summary(spark, work).collect()} == got


def test_without_a_limit_it_is_the_batch_summary(spark, tmp_path):
    table = spark.createDataFrame(made_up_arrivals(), ARRIVALS_SCHEMA)
    table.write.parquet(str(tmp_path / "in"))
    start_settled_summary(spark, str(tmp_path / "in"), str(tmp_path / "work"), UNLIMITED).awaitTermination()
    batch = commune_month_summary(*(table.where(f"record = '{r}'") for r in ("caract", "vehicules", "usagers")))
    assert rows_of_spark(read_settled_summary(spark, str(tmp_path / "work"))) == rows_of_spark(batch)
