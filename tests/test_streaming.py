"""Streaming jobs: files arriving in waves, with stops and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roadtally.operators.summary import commune_month_summary, summary_of_totals
from roadtally.schemas import CARACT_COLUMNS
from roadtally.sources.landing import align_to_layout
from roadtally.sources.tables import raw_tables, read_table
from roadtally.streaming import summary
from roadtally.streaming.landing import read_landed, start_landing_stream
from roadtally.streaming.summary import read_maintained_summary, start_summary_stream


def _split_into_files(spark, df, folder, parts):
    df.repartition(parts).write.parquet(str(folder))
    return sorted(str(folder / n) for n in os.listdir(folder) if n.endswith(".parquet"))


def _deliver(paths, inbox):
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        os.rename(p, os.path.join(inbox, os.path.basename(p)))


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_stream_survives_restarts(spark, tmp_path, odd):
    caract = read_table(spark, odd, "caract")
    files = _split_into_files(spark, caract, tmp_path / "arrivals", 5)
    inbox, target, ck = str(tmp_path / "inbox"), str(tmp_path / "landed"), str(tmp_path / "ck")
    for wave in (files[:1], files[1:3], [], files[3:]):
        _deliver(wave, inbox)
        start_landing_stream(spark, inbox, target, ck, max_files_per_trigger=1).awaitTermination()
    assert _same_rows(read_landed(spark, target), align_to_layout(caract, CARACT_COLUMNS))


def test_landing_stream_stopped_mid_run_resumes(spark, tmp_path, odd):
    caract = read_table(spark, odd, "caract")
    files = _split_into_files(spark, caract, tmp_path / "arrivals", 6)
    inbox, target, ck = str(tmp_path / "inbox"), str(tmp_path / "landed"), str(tmp_path / "ck")
    _deliver(files, inbox)
    q = start_landing_stream(spark, inbox, target, ck, available_now=False, max_files_per_trigger=1)
    while q.lastProgress is None:
        q.awaitTermination(0.2)
    q.stop()
    start_landing_stream(spark, inbox, target, ck, max_files_per_trigger=2).awaitTermination()
    assert _same_rows(read_landed(spark, target), align_to_layout(caract, CARACT_COLUMNS))


def test_summary_stream_with_children_before_accidents(spark, tmp_path, odd):
    t = raw_tables(spark, odd)
    staged = {n: _split_into_files(spark, read_table(spark, odd, n), tmp_path / "arrivals" / n, 3)
              for n in ("caract", "vehicules", "usagers")}
    inbox = {n: str(tmp_path / "inbox" / n) for n in staged}
    state = str(tmp_path / "state")
    waves = [
        {"vehicules": staged["vehicules"][:2], "usagers": staged["usagers"], "caract": []},
        {"vehicules": [], "usagers": [], "caract": staged["caract"][:2]},
        {"vehicules": staged["vehicules"][2:], "usagers": [], "caract": staged["caract"][2:]},
    ]
    for n in inbox:
        os.makedirs(inbox[n], exist_ok=True)
    for wave in waves:
        for n, paths in wave.items():
            _deliver(paths, inbox[n])
        start_summary_stream(spark, inbox["caract"], inbox["vehicules"], inbox["usagers"],
                             state).awaitTermination()
    want = commune_month_summary(t["caract"], t["vehicules"], t["usagers"])
    got = read_maintained_summary(spark, state)
    assert _same_rows(got, want)
    assert got.where(F.col("nbr_vehicules") > 0).count() > 0


def test_a_batch_cut_short_is_repeated_without_double_counting(spark, tmp_path, odd, monkeypatch):
    t = raw_tables(spark, odd)
    inbox = {n: str(tmp_path / "inbox" / n) for n in ("caract", "vehicules", "usagers")}
    for n, folder in inbox.items():
        _deliver(_split_into_files(spark, read_table(spark, odd, n), tmp_path / "arrivals" / n, 2), folder)
    state = str(tmp_path / "state")
    folders = [*inbox.values(), state]

    def broken(*_):
        raise OSError("executor lost after landing")

    with monkeypatch.context() as m:
        m.setattr(summary, "commune_totals", broken)
        with pytest.raises(StreamingQueryException):
            start_summary_stream(spark, *folders).awaitTermination()
    start_summary_stream(spark, *folders).awaitTermination()
    want = commune_month_summary(t["caract"], t["vehicules"], t["usagers"])
    assert _same_rows(read_maintained_summary(spark, state), want)


def test_a_batch_reads_only_the_slices_it_touches(spark, tmp_path):
    rows = [("caract", f"20230000{i:05d}", "1", "01001", None, None) for i in range(3)]
    rows += [("caract", "2022000900001", "1", "01001", None, None)]
    schema = "source string, num_acc string, mois string, com string, sexe string, grav string"
    keep = summary.SummaryMaintainer(str(tmp_path / "landed"), str(tmp_path / "totals"))
    keep(spark.createDataFrame(rows, schema), 0)
    keep(spark.createDataFrame([("usagers", "2022000900001", None, None, "1", "3")], schema), 1)
    touched = keep.touched_rows(spark, 1)
    assert {r["num_acc"] for r in touched.collect()} == {"2022000900001"}
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan or "PartitionFilters: [isnotnull(slice" in plan, plan
    got = summary_of_totals(spark.read.schema(summary.TOTALS_SCHEMA).parquet(str(tmp_path / "totals")))
    assert tuple(got.first()) == ("01", "01001", 4, 0, 1, 0, 3.0)
