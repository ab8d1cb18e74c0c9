"""Odds of serious accidents against the conditions that only the best weights meet."""

import math

import pytest

from roadtally.operators import factors
from roadtally.plans import trend_jobs
from tests.helpers import duck

EXAMPLES = """
SELECT trim(lum), trim(agg), trim("int"), trim(atm), trim(col), u.serious
FROM caract JOIN (SELECT num_acc, bool_or(coalesce(trim(grav) IN ('2', '3'), false)) AS serious
                  FROM usagers GROUP BY num_acc) u USING (num_acc)"""


def assert_best(examples, rows, penalty):
    """At the minimum, the chances given to a value's accidents exceed its serious
    ones by -penalty * weight, and those of all accidents add up to the serious ones."""
    weights = {(r["factor"], r["value"]): math.log(r["odds_ratio"]) for r in rows}
    keys = [[*zip(factors.FACTORS, e[:5], strict=True)] for e in examples]
    sums = [sum(weights[k] for k in own) for own in keys]
    serious = [e[5] for e in examples]
    low, high = -30.0, 30.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        over = sum(1 / (1 + math.exp(-middle - s)) for s in sums) > sum(serious)
        low, high = (low, middle) if over else (middle, high)
    excess, counts = dict.fromkeys(weights, 0.0), {k: [0, 0] for k in weights}
    for own, s, hit in zip(keys, sums, serious, strict=True):
        for k in own:
            excess[k] += 1 / (1 + math.exp(-low - s)) - hit
            counts[k][0] += 1
            counts[k][1] += hit
    for r in rows:
        k = r["factor"], r["value"]
        assert [r["nbr_accidents"], r["nbr_serious"]] == counts[k]
        assert excess[k] == pytest.approx(-penalty * weights[k], abs=1e-3)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_weights_are_the_best_ones(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    examples = duck(tables_dir).execute(EXAMPLES).fetchall()
    assert_best(examples, trend_jobs.serious_accident_factors(spark, tables_dir).collect(), 1)


# Accidents made up for the test: missing conditions, a repeated row, one without users.
ACCIDENTS = [("a", "1", "1", "1", "1", None), ("b", " 2", "1", "1", "1", "3"), ("b", "2", "1", "1", "1", "3"),
             ("c", "2", "2", "", "1", "3"), ("d", "1", "2", "1", "1", "3"), (None, "1", "1", "1", "1", "1"),
             ("x", "7", "7", "7", "7", "7")]
USERS = [("a", "1"), ("a", None), ("b", " 2"), ("b", "1"), ("c", "3"), ("d", "4"), (None, "2")]


def test_odd_rows_and_errors(spark):
    caract = spark.createDataFrame(ACCIDENTS, "num_acc string, lum string, agg string, `int` string, "
                                              "atm string, col string")
    usagers = spark.createDataFrame(USERS, "num_acc string, grav string")
    hurt = {"a": False, "b": True, "c": True, "d": False}
    examples = [(*[None if v is None else v.strip() for v in a[1:]], hurt[a[0]])
                for a in ACCIDENTS if a[0] in hurt]
    for penalty in (0.01, 1, 50):
        rows = factors.serious_accident_factors(spark, caract, usagers, penalty).collect()
        assert_best(examples, rows, penalty)
        assert ("col", None) in {(r["factor"], r["value"]) for r in rows}
    for only in (usagers.where("grav = '4'"), usagers.limit(0)):
        with pytest.raises(ValueError, match="both occur"):
            factors.serious_accident_factors(spark, caract, only)
