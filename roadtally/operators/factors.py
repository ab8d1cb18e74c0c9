"""Conditions that go with serious accidents, each with the others held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.session import new_work_dir

# Light, built-up area, junction, weather, kind of collision.
FACTORS = ("lum", "agg", "int", "atm", "col")
# Killed and taken to hospital.
SERIOUS = ("2", "3")
PENALTY = 1.0
# The search ends when no weight changes by more than this.
PRECISION = 1e-6


def accident_patterns(caract: DataFrame, usagers: DataFrame) -> DataFrame:
    """Accidents with road users, counted by combination of the five conditions:
    n in all and n_serious of them. There are as many rows as combinations."""
    serious = F.coalesce(F.trim("grav").isin(*SERIOUS), F.lit(False))
    users = (usagers.where(F.col("num_acc").isNotNull())
             .groupBy("num_acc").agg(F.max(serious).alias("serious")))
    # Repeated accident rows are counted before the join, so none makes a hot key.
    accidents = (caract.where(F.col("num_acc").isNotNull())
                 .groupBy("num_acc", *[F.trim(c).alias(c) for c in FACTORS])
                 .agg(F.count("*").alias("n")))
    return (accidents.join(users, "num_acc").groupBy(*FACTORS)
            .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("serious"), F.col("n")).otherwise(0))
                 .alias("n_serious")))


def _name(factor: Column, value: Column) -> Column:
    return F.concat(factor, F.coalesce(F.concat(F.lit("="), value), F.lit("")))


def _sums(patterns: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The loss over all accidents, its slope by weight, and its curvature."""
    known = F.lit(weights.tolist())
    score = F.aggregate("at", F.lit(0.0), lambda total, i: total + F.element_at(known, i))
    # ln(1 + e^score) without overflow.
    soft = F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score)))
    chance = 1 / (1 + F.exp(-score))
    rows = (patterns.select("at", (F.col("n") * soft - F.col("n_serious") * score).alias("loss"),
                            (F.col("n") * chance - F.col("n_serious")).alias("slope"),
                            (F.col("n") * chance * (1 - chance)).alias("curve"))
            .select("*", F.explode("at").alias("i")).select("*", F.explode("at").alias("j"))
            .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("loss", "slope", "curve")]).collect())
    slope, curve, loss = np.zeros(len(weights)), np.zeros((len(weights),) * 2), 0.0
    for r in rows:
        curve[r["i"] - 1, r["j"] - 1] = r["curve"]
        if r["i"] == r["j"]:
            slope[r["i"] - 1] = r["slope"]
            loss = r["loss"] if r["i"] == 1 else loss
    return loss, slope, curve


def _fitted(patterns: DataFrame, size: int, start: float, penalty: float) -> np.ndarray:
    """The intercept and the weights with the least penalised loss, by Newton's method."""
    held = np.full(size, penalty)
    held[0] = 0
    weights, step, before = np.zeros(size), np.zeros(size), np.inf
    weights[0] = start
    while True:
        loss, slope, curve = _sums(patterns, weights)
        loss += held @ weights**2 / 2
        if loss > before + 1e-9 * abs(before):
            step = step / 2
            weights = weights - step
            continue
        step = -np.linalg.solve(curve + np.diag(held), slope + held * weights)
        if np.abs(step).max() < PRECISION:
            return weights + step
        before, weights = loss, weights + step


def serious_accident_factors(spark: SparkSession, caract: DataFrame, usagers: DataFrame,
                             penalty: float = PENALTY) -> DataFrame:
    """Odds of a serious accident by condition: factor, value, nbr_accidents,
    nbr_serious, odds_ratio.

    Accidents without road users don't count; repeated accident rows count
    again. A logistic regression gives each value of each factor a weight, and
    ``penalty`` draws weights towards 0, so rare values stay near an odds ratio
    of 1. A missing value is a value of its own. Both serious and other accidents must
    occur, or ValueError is raised.

    The accidents are read once, to count them by combination of conditions. The
    driver only solves one equation for each value, of which the codes have a few dozen.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    path = new_work_dir(spark, "accident-patterns")
    accident_patterns(caract, usagers).write.parquet(path)
    patterns = spark.read.parquet(path)
    n, serious = patterns.agg(F.sum("n"), F.sum("n_serious")).first()
    if not serious or serious == n:
        raise ValueError("serious and other accidents must both occur")
    values = patterns.select("n", "n_serious", F.inline(F.array(*[
        F.struct(F.lit(c).alias("factor"), F.col(c).alias("value")) for c in FACTORS])))
    counts = values.groupBy("factor", "value").agg(F.sum("n").alias("nbr_accidents"),
                                                   F.sum("n_serious").alias("nbr_serious"))
    name = _name(F.col("factor"), F.col("value"))
    names = ["", *sorted(r[0] for r in counts.select(name).collect())]
    place = [F.array_position(F.lit(names), _name(F.lit(c), F.col(c))).cast("int") for c in FACTORS]
    coded = patterns.select("n", "n_serious", F.array(F.lit(1), *place).alias("at"))
    weights = _fitted(coded, len(names), float(np.log(serious / (n - serious))), penalty)
    ratio = F.element_at(F.lit(np.exp(weights).tolist()),
                         F.array_position(F.lit(names), name).cast("int"))
    return counts.select("factor", "value", "nbr_accidents", "nbr_serious", ratio.alias("odds_ratio"))
