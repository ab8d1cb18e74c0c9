"""Month files: both folder layouts, typed read-back and one-month refresh."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from roadtally.plans.batch import month_summary, refresh_month, run_summary_job
from roadtally.schemas import SUMMARY_SCHEMA
from roadtally.sources import summary_store
from roadtally.sources.tables import raw_tables, read_table

# Summary rows made up for the test: a leading-zero code, a Corsican code,
# an unknown mean and a negative mean.
ROWS = [("01", "01014", 3, 5, 5, 4, 3.62), ("01", "2A004", 1, 1, 0, 1, None),
        ("02", "75056", 400, 700, 600, 280, 3.25), ("12", "97411", 2, 2, 1, 1, -1.0)]


def test_both_layouts_read_back_the_same(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SUMMARY_SCHEMA)
    summary_store.write_partitioned(df, str(tmp_path / "partitioned"))
    summary_store.write_months(spark, df, str(tmp_path / "published"))
    assert (tmp_path / "published" / "01" / "accidents_01.csv").exists()
    a = summary_store.read_summary(spark, str(tmp_path / "partitioned"))
    b = summary_store.read_summary(spark, str(tmp_path / "published"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect())) == sorted(ROWS, key=str)
    header = (tmp_path / "published" / "01" / "accidents_01.csv").read_text().splitlines()[0]
    assert header == "com_insee,nbr_accidents,nbr_vehicules,nb_hommes,nb_femmes,grav_moyenne"


# Layouts a store may have: the function that writes it, and the folder of month 03.
LAYOUTS = {
    "published": (summary_store.write_months, "03/"),
    "partitioned": (lambda spark, df, root: summary_store.write_partitioned(df, root), "mois=03/"),
}


def _digests(root):
    out = {}
    for folder, _, names in os.walk(root):
        for n in names:
            if n.endswith(".csv"):
                p = os.path.join(folder, n)
                out[os.path.relpath(p, root)] = hashlib.sha256(open(p, "rb").read()).hexdigest()
    return out


@pytest.mark.parametrize("layout", LAYOUTS)
def test_refresh_replaces_only_its_month(spark, tmp_path, sf001, layout):
    store = str(tmp_path / "store")
    write, folder = LAYOUTS[layout]
    write(spark, read_table(spark, sf001, "summary_files"), store)
    before = _digests(store)
    t = raw_tables(spark, sf001)
    refresh_month(t["caract"], t["vehicules"], t["usagers"], store, 3)
    after = _digests(store)
    untouched = {k: v for k, v in before.items() if not k.startswith(folder)}
    assert {k: v for k, v in after.items() if not k.startswith(folder)} == untouched
    got = summary_store.read_summary(spark, store)
    new = month_summary(t["caract"], t["vehicules"], t["usagers"], 3)
    m3 = got.where(F.col("mois") == "03")
    assert m3.exceptAll(new).count() == 0 and new.exceptAll(m3).count() == 0
    assert got.where(F.col("mois") == "7").count() > 0 and got.where(F.col("mois") == "old").count() > 0
    once = sorted(map(tuple, got.collect()), key=str)
    refresh_month(t["caract"], t["vehicules"], t["usagers"], store, 3)
    twice = sorted(map(tuple, summary_store.read_summary(spark, store).collect()), key=str)
    assert once == twice


@pytest.mark.parametrize("layout", LAYOUTS)
def test_refresh_of_a_month_without_rows_empties_it(spark, tmp_path, sf001, layout):
    store = str(tmp_path / "store")
    LAYOUTS[layout][0](spark, read_table(spark, sf001, "summary_files"), store)
    t = raw_tables(spark, sf001)
    no_june = t["caract"].where(~F.trim("mois").isin("6", "06"))
    refresh_month(no_june, t["vehicules"], t["usagers"], store, 6)
    got = summary_store.read_summary(spark, store)
    assert got.where(F.col("mois") == "06").count() == 0
    assert got.where(F.col("mois") == "05").count() > 0


@pytest.mark.parametrize("layout", LAYOUTS)
def test_month_labels_keep_their_characters(spark, tmp_path, layout):
    labels = ["vieux mois", "a+b", "50%25", "été"]
    rows = [(label, "01014", 3, 5, 5, 4, 3.5) for label in labels]
    LAYOUTS[layout][0](spark, spark.createDataFrame(rows, SUMMARY_SCHEMA), str(tmp_path / "s"))
    assert sorted(map(tuple, summary_store.read_summary(spark, str(tmp_path / "s")).collect())) == sorted(rows)


def test_a_second_run_leaves_what_a_fresh_one_would(spark, tmp_path, odd):
    t = raw_tables(spark, odd)
    no_june = t["caract"].where(F.col("mois").isNull() | ~F.trim("mois").isin("6", "06"))
    again, fresh = str(tmp_path / "again"), str(tmp_path / "fresh")
    run_summary_job(t["caract"], t["vehicules"], t["usagers"], again)
    for root in (again, fresh):
        run_summary_job(no_june, t["vehicules"], t["usagers"], root)
    assert _digests(again) == _digests(fresh) and len(_digests(again)) == 12
    a, b = (spark.read.parquet(f"{r}/quarantined_accidents") for r in (again, fresh))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_counts_written_as_decimals_read_as_integers(spark, tmp_path):
    text = spark.createDataFrame([("05", "1014", "12.0", "20.0", "3", "4", ""),
                                  ("05", "xx999", "0", "0", "0", "0", None)],
                                 "mois string, com_insee string, nbr_accidents string, "
                                 "nbr_vehicules string, nb_hommes string, nb_femmes string, "
                                 "grav_moyenne string")
    typed = summary_store.typed_summary(text).collect()
    assert tuple(typed[0]) == ("05", "01014", 12, 20, 3, 4, None)
    assert tuple(typed[1]) == ("05", "xx999", 0, 0, 0, 0, None)


def test_summary_without_some_measures(spark):
    from roadtally.operators.report import headline_text, headline_totals, project_available
    text = spark.createDataFrame([("01", "1014", "3"), ("01", "75056", "1234567")],
                                 "mois string, com_insee string, nbr_accidents string")
    typed = summary_store.typed_summary(text)
    rows = sorted(map(tuple, typed.collect()))
    assert rows == [("01", "01014", 3, 0, 0, 0, None), ("01", "75056", 1234567, 0, 0, 0, None)]
    matched = typed.withColumn("nom_commune", F.lit("x"))
    heads = headline_text(headline_totals(matched)).first()
    assert heads["total_accidents_text"] == "1,234,570" and heads["grav_moyenne_text"] == "N/A"
    assert project_available(text.withColumn("extra", F.lit(1))).columns == ["mois", "com_insee", "nbr_accidents"]
