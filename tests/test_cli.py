"""The command-line entry lists the jobs and runs one into a folder."""

from roadtally.__main__ import jobs, main


def test_registry_holds_table_jobs():
    names = set(jobs())
    assert {"month_top_communes", "commune_month_summary_files", "land_raw_tables",
            "summary_drift", "commune_centroids"} <= names
    assert "land_files" not in names and "refresh_month" not in names


def test_run_one_job_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    main(["month_top_communes", "--tables", sf001, "--out", out, "--param", "min_acc=3"])
    got = spark.read.parquet(out)
    assert got.count() == 240 and got.agg({"nbr_accidents": "min"}).first()[0] >= 3
