"""Landing: table creation, appends, header matching and missing-value tokens."""

import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roadtally.schemas import CARACT_COLUMNS, VEHICULES_COLUMNS
from roadtally.sources.landing import (MISSING_TOKENS, UnknownColumnError, UnsupportedTableError,
                                       land, land_tables, null_report)
from roadtally.sources.tables import read_delimited, read_table


def _db(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}.db'")
    return name


def test_csv_file_lands_by_trimmed_header(spark, tmp_path):
    # A small delivered file made up for the test: spaced, mixed-case headers,
    # columns out of order, one absent column (occutc).
    lines = [" Num_Acc ;num_veh;id_vehicule;senc;catv;obs;obsm;choc;manv;motor",
             "2023000000001;A01;100 000 001;1;07;0;2;1;1;1",
             "2023000000002;N/A; -1;NA;null;;n/A;#N/A;NaN;nan",
             "2023000000002;N/A; -1;NA;null;;n/A;#N/A;NaN;nan"]
    path = tmp_path / "vehicules.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    source = read_delimited(spark, str(path))
    db = _db(spark, tmp_path)
    assert land(spark, source, f"{db}.vehicules", VEHICULES_COLUMNS) == 3
    rows = spark.table(f"{db}.vehicules").orderBy("num_acc").collect()
    assert rows[0]["id_vehicule"] == "100 000 001" and rows[0]["occutc"] is None
    odd = rows[1].asDict()
    assert odd["num_veh"] is None and odd["id_vehicule"] == " -1" and odd["senc"] is None
    assert odd["catv"] is None and odd["obs"] is None and odd["obsm"] == "n/A"
    assert odd["choc"] is None and odd["manv"] is None and odd["motor"] is None


def test_second_landing_doubles_and_keeps_the_table(spark, tmp_path, sf001):
    db = _db(spark, tmp_path)
    caract = read_table(spark, sf001, "caract")
    first = land_tables(spark, {"caract": caract}, db).first()["rows_landed"]
    second = land_tables(spark, {"caract": caract}, db).first()["rows_landed"]
    assert first == second == caract.count()
    assert spark.table(f"{db}.caract").count() == 2 * first


def test_unknown_header_is_an_error(spark, tmp_path):
    db = _db(spark, tmp_path)
    df = spark.createDataFrame([("1", "x")], "num_acc string, surprise string")
    with pytest.raises(UnknownColumnError):
        land(spark, df, f"{db}.caract", CARACT_COLUMNS)


def test_tokens_are_exact(spark, tmp_path):
    # Commune cells made up for the test: every token plus near-misses.
    db = _db(spark, tmp_path)
    values = list(MISSING_TOKENS) + [" ", " -1", "n/A", "Null", "nan ", "-1", "0,0000000"]
    df = spark.createDataFrame([(v,) for v in values], "com string")
    land(spark, df, f"{db}.caract", CARACT_COLUMNS)
    got = sorted(r["com"] for r in spark.table(f"{db}.caract").where(F.col("com").isNotNull()).collect())
    assert got == sorted([" ", " -1", "n/A", "Null", "nan ", "-1", "0,0000000"])


def test_null_report_laws(spark, odd):
    for name, cols in (("caract", CARACT_COLUMNS), ("vehicules", VEHICULES_COLUMNS)):
        rep = null_report(read_table(spark, odd, name), name, cols).collect()
        assert len(rep) == len(cols)
        for r in rep:
            assert 0 <= r["token_cells"] <= r["null_cells"] <= r["total_rows"]


def test_land_files_from_delivered_csv(spark, tmp_path, odd):
    from roadtally.plans.landing_jobs import land_files
    # The odd tables written out as ';'-separated files with a header.
    paths = {}
    for name in ("caract", "lieux"):
        folder = tmp_path / f"{name}-csv"
        (read_table(spark, odd, name).write.option("header", True).option("sep", ";")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("quoteAll", True).csv(str(folder)))
        paths[name] = str(folder)
    db = _db(spark, tmp_path)
    landed = {r["table_name"]: r["rows_landed"] for r in land_files(spark, paths, db).collect()}
    for name in paths:
        source = read_table(spark, odd, name)
        assert landed[name] == source.count()
        from roadtally.schemas import RAW_TABLES
        from roadtally.sources.landing import align_to_layout
        want = align_to_layout(source, RAW_TABLES[name])
        got = spark.table(f"{db}.{name}")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_byte_order_mark_in_first_header(spark, tmp_path):
    # A made-up two-row file saved with a UTF-8 byte-order mark.
    path = tmp_path / "lieux.csv"
    path.write_text("\ufeffNum_Acc;catr;vma\n2023000000001;3;50\n2023000000002;1;#ERREUR\n",
                    encoding="utf-8")
    from roadtally.schemas import LIEUX_COLUMNS
    db = _db(spark, tmp_path)
    assert land(spark, read_delimited(spark, str(path)), f"{db}.lieux", LIEUX_COLUMNS) == 2
    got = sorted(tuple(r) for r in spark.table(f"{db}.lieux").select("num_acc", "vma").collect())
    assert got == [("2023000000001", "50"), ("2023000000002", "#ERREUR")]


def test_named_database_gets_every_delivery(spark, odd):
    from roadtally.plans.landing_jobs import land_into_database, land_raw_tables
    name = f"t_{uuid.uuid4().hex[:10]}"
    first = {r["table_name"]: r["rows_landed"] for r in land_raw_tables(spark, odd, name).collect()}
    for r in land_into_database(spark, odd, name).collect():
        table = spark.table(f"{name}.{r['table_name']}")
        assert r["rows_landed"] == first[r["table_name"]] == read_table(spark, odd, r["table_name"]).count()
        assert r["rows_total"] == 3 * r["rows_landed"] == table.count()
        assert r["rows_distinct"] == table.distinct().count()


def test_a_failed_landing_shows_no_rows(spark, tmp_path, monkeypatch):
    from roadtally.sources import landing
    db = _db(spark, tmp_path)
    df = spark.createDataFrame([("1",), ("2",)], "num_acc string")
    land(spark, df, f"{db}.caract", CARACT_COLUMNS)

    def broken(*_):
        raise OSError("lost connection")

    with monkeypatch.context() as m:
        m.setattr(landing.files, "rename", broken)
        with pytest.raises(OSError):
            land(spark, df, f"{db}.caract", CARACT_COLUMNS)
    spark.catalog.refreshTable(f"{db}.caract")
    assert spark.table(f"{db}.caract").count() == 2


def test_csv_stream_binds_columns_by_name(spark, tmp_path):
    from roadtally.streaming.landing import read_landed, start_landing_stream
    # A made-up file with month and day swapped in the header, and most columns absent.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("Num_Acc;mois;jour\n1;12;31\n")
    folders = [str(tmp_path / n) for n in ("in", "out", "progress")]
    start_landing_stream(spark, *folders, fmt="csv").awaitTermination()
    row = read_landed(spark, folders[1]).first()
    assert (row["num_acc"], row["mois"], row["jour"], row["com"]) == ("1", "12", "31", None)
    (tmp_path / "in" / "b.csv").write_text("Num_Acc;jour;mois\n2;30;11\n")
    with pytest.raises(StreamingQueryException):
        query = start_landing_stream(spark, *folders, fmt="csv")
        query.awaitTermination()
    assert read_landed(spark, folders[1]).count() == 1


def test_rows_land_in_a_table_that_another_tool_made(spark, tmp_path):
    # A made-up table with its own column order and types, and one more column.
    db = _db(spark, tmp_path)
    table = f"{db}.vehicules"
    own = "SELECT 'A01' AS num_veh, 7 AS catv, '1' AS Num_Acc, 'mine' AS remark"
    spark.sql(f"CREATE TABLE {table} USING parquet AS {own}")
    delivery = spark.createDataFrame([(" 2", "10", "NA"), ("3", None, "B01")],
                                     "num_acc string, catv string, num_veh string")
    for _ in range(2):
        assert land(spark, delivery, table, VEHICULES_COLUMNS) == 2
    found = sorted((tuple(r) for r in spark.table(table).collect()), key=str)
    assert found == sorted([("A01", 7, "1", "mine")] + [(None, 10, " 2", None), ("B01", None, "3", None)] * 2,
                           key=str)
    with pytest.raises(UnknownColumnError):
        land(spark, spark.createDataFrame([("1",)], "senc string"), table, VEHICULES_COLUMNS)


@pytest.mark.parametrize("kind", ["USING parquet PARTITIONED BY (dep)", "USING csv"])
def test_tables_that_cannot_take_a_landing_stay_untouched(spark, tmp_path, kind):
    db = _db(spark, tmp_path)
    spark.sql(f"CREATE TABLE {db}.caract {kind} AS SELECT '1' AS num_acc, '75' AS dep")
    with pytest.raises(UnsupportedTableError):
        land(spark, spark.createDataFrame([("2",)], "num_acc string"), f"{db}.caract", CARACT_COLUMNS)
    assert spark.table(f"{db}.caract").count() == 1
