"""Approximate overviews stay within their stated error bounds."""

from pyspark.sql import functions as F

from roadtally.operators import approx
from roadtally.operators.accidents import accident_commune_codes
from roadtally.sources.tables import raw_tables


def test_distinct_communes_within_five_percent(spark, odd):
    caract = raw_tables(spark, odd, ("caract",))["caract"]
    exact = accident_commune_codes(caract).groupBy("mois").agg(F.countDistinct("com_insee").alias("e"))
    got = approx.communes_per_month(caract).join(exact, "mois")
    assert got.count() == exact.count()
    assert got.where(F.abs(F.col("communes") - F.col("e")) > 0.05 * F.col("e")).count() == 0


def test_distinct_accidents_within_five_percent(spark, odd):
    caract = raw_tables(spark, odd, ("caract",))["caract"]
    exact = accident_commune_codes(caract).groupBy("mois", "com_insee").agg(
        F.count("num_acc").alias("rows"), F.countDistinct("num_acc").alias("e"))
    got = approx.distinct_accidents_per_commune(caract).join(exact, ["mois", "com_insee"])
    assert got.count() == exact.count()
    assert got.where(F.col("row_count") != F.col("rows")).count() == 0
    assert got.where(F.abs(F.col("distinct_accidents") - F.col("e")) > 0.05 * F.col("e")).count() == 0


def test_top_communes_within_bounds(spark, odd):
    caract = raw_tables(spark, odd, ("caract",))["caract"]
    acc = accident_commune_codes(caract).where(F.col("num_acc").isNotNull())
    counts = {(r["mois"], r["com_insee"]): r["c"] for r in
              acc.groupBy("mois", "com_insee").agg(F.count("*").alias("c")).collect()}
    n = {r["mois"]: r["n"] for r in acc.groupBy("mois").agg(F.count("*").alias("n")).collect()}
    per_month = {}
    for (m, _), c in counts.items():
        per_month.setdefault(m, []).append(c)
    got = approx.top_communes_per_month(caract).collect()
    by_month = {}
    for r in got:
        by_month.setdefault(r["mois"], []).append(r)
    for m, rows in by_month.items():
        assert len(rows) == min(20, len(per_month[m]))
        assert sorted(r["position"] for r in rows) == list(range(1, len(rows) + 1))
        c20 = sorted(per_month[m], reverse=True)[min(20, len(per_month[m])) - 1]
        for r in rows:
            c = counts[(m, r["com_insee"])]
            assert abs(r["est_accidents"] - c) <= 0.01 * n[m]
            assert c >= c20 - 0.02 * n[m]
        ests = [r["est_accidents"] for r in sorted(rows, key=lambda r: r["position"])]
        assert ests == sorted(ests, reverse=True)
