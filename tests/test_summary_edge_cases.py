"""The batch summary on a small hand-built set of awkward accidents."""

from pyspark.sql import functions as F

from roadtally.operators.accidents import accident_commune_codes, enriched_accidents
from roadtally.operators.summary import commune_month_summary, commune_year_summary
from roadtally.plans.batch import month_summary
from roadtally.schemas import CARACT_COLUMNS, USAGERS_COLUMNS, VEHICULES_COLUMNS


def _rows(columns, values):
    return [tuple(v.get(c) for c in columns) for v in values]


def edge_tables(spark):
    # Accidents, vehicles and users made up for the test, each row covering
    # one awkward case (repeats, NULL key, orphans, unpadded codes, odd months).
    acc = [
        ("a1", "01", "75101"), ("a2", "1", "75116"), ("a3", "01", "13001"),
        ("a4", "01", "13000"), ("a5", "01", "1305"), ("a6", "01", "1014"),
        ("a7", "01", None), ("a8", "02", "2A0041"), ("a8", "02", "2A0041"),
        (None, "02", "69000"), ("a9", "13", "69381"), ("a10", "02", "69381"),
    ]
    caract = spark.createDataFrame(
        _rows(CARACT_COLUMNS, [{"num_acc": k, "mois": m, "com": c} for k, m, c in acc]),
        ", ".join(f"`{c}` string" for c in CARACT_COLUMNS))
    veh = {"a1": 2, "a2": 1, "a3": 1, "a5": 1, "a6": 1, "a7": 1, "a8": 2, "a10": 1, "orphan": 1}
    vehicules = spark.createDataFrame(
        _rows(VEHICULES_COLUMNS, [{"num_acc": k} for k, n in veh.items() for _ in range(n)]),
        ", ".join(f"`{c}` string" for c in VEHICULES_COLUMNS))
    users = [("a1", "1", "1"), ("a1", "2", "4"), ("a2", "1", "3"), ("a2", " -1", " -1"),
             ("a3", "2", "2"), ("a5", "1", "10"), ("a5", "1", "3"), ("a6", " -1", " -1"),
             ("a7", "1", "4"), ("a8", "1", "4"), ("a8", "2", "1"), ("orphan", "1", "4")]
    usagers = spark.createDataFrame(
        _rows(USAGERS_COLUMNS, [{"num_acc": k, "sexe": s, "grav": g} for k, s, g in users]),
        ", ".join(f"`{c}` string" for c in USAGERS_COLUMNS))
    return caract, vehicules, usagers


EXPECTED = {
    ("01", "01014", 1, 1, 0, 0, -1.0),
    ("01", "13000", 1, 0, 0, 0, None),
    ("01", "13055", 2, 2, 2, 1, 2.5),
    ("01", "75056", 2, 3, 2, 1, 3.5),
    ("02", "2A004", 2, 4, 2, 2, 4.0),
    ("02", "69000", 0, 0, 0, 0, None),
    ("02", "69123", 1, 1, 0, 0, None),
}


def test_edge_summary(spark):
    got = {tuple(r) for r in commune_month_summary(*edge_tables(spark)).collect()}
    assert got == EXPECTED


def test_empty_month_and_missing_sex_codes_give_rows_not_errors(spark):
    caract, vehicules, usagers = edge_tables(spark)
    only_men = usagers.where(F.col("sexe") == "1")
    out = commune_month_summary(caract, vehicules.limit(0), only_men)
    assert out.where(F.col("nb_femmes") != 0).count() == 0
    assert commune_month_summary(caract.limit(0), vehicules, usagers).count() == 0


def test_year_summary_pools_months(spark):
    got = {r["com_insee"]: r for r in commune_year_summary(*edge_tables(spark)).collect()}
    assert got["75056"]["nbr_accidents"] == 2 and got["2A004"]["nbr_vehicules"] == 4


def test_enriched_rows_keep_repeats_and_null_keys(spark):
    e = enriched_accidents(*edge_tables(spark))
    assert e.count() == accident_commune_codes(edge_tables(spark)[0]).count() == 10
    a8 = e.where(F.col("num_acc") == "a8").collect()
    assert len(a8) == 2 and all(r["veh_count"] == 2 for r in a8)


def test_all_months_at_once_equals_month_by_month(spark, sf001):
    from roadtally.sources.tables import raw_tables
    t = raw_tables(spark, sf001)
    full = commune_month_summary(t["caract"], t["vehicules"], t["usagers"])
    parts = None
    for m in range(1, 13):
        one = month_summary(t["caract"], t["vehicules"], t["usagers"], m)
        parts = one if parts is None else parts.unionByName(one)
    assert full.exceptAll(parts).count() == 0 and parts.exceptAll(full).count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from roadtally.sources.tables import raw_tables
    t = raw_tables(spark, sf001)
    a = commune_month_summary(t["caract"], t["vehicules"], t["usagers"])
    b = commune_month_summary(t["caract"].repartition(13), t["vehicules"].repartition(3),
                              t["usagers"].repartition(29))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_accident_total_is_conserved(spark, odd):
    from roadtally.sources.tables import raw_tables
    t = raw_tables(spark, odd)
    summary = commune_month_summary(t["caract"], t["vehicules"], t["usagers"])
    kept = accident_commune_codes(t["caract"]).where(F.col("num_acc").isNotNull()).count()
    assert summary.agg(F.sum("nbr_accidents")).first()[0] == kept


def test_text_maximum_with_long_codes(spark):
    # Made-up severity texts, some longer than the encoded prefix.
    from roadtally.operators.accidents import max_severity_per_accident
    rows = [("k1", "abcdefgh"), ("k1", "abcdefg"), ("k1", "abcdef"), ("k1", "b"),
            ("k2", "abcdefgh"), ("k2", "abcdefz"), ("k2", "abc"),
            ("k3", "é"), ("k3", "z"), ("k4", None), ("k5", ""), ("k5", None),
            ("k6", "2"), ("k6", "10"), ("k6", " -1")]
    df = spark.createDataFrame(rows, "num_acc string, grav string")
    got = {r["num_acc"]: r["grav_max"] for r in max_severity_per_accident(df).collect()}
    want = {}
    for k, g in rows:
        if g is not None:
            want[k] = max(want.get(k, g), g, key=lambda s: s.encode())
        else:
            want.setdefault(k, None)
    assert got == want
