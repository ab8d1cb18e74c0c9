"""Run one job from the command line and save or show its result.

    spark-submit -m roadtally JOB --tables DIR [--out PATH] [--format parquet|csv]
                 [--param name=value ...]
    python -m roadtally --list

``--tables`` is the folder holding the tables as ``<name>.parquet``, or as the
delivered ``<name>.csv`` and ``communes.geojson``. Without
``--out`` the first rows are printed. Jobs that write files of their own put
them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from roadtally.plans import (
    batch,
    landing_jobs,
    place_jobs,
    quality_jobs,
    record_jobs,
    report_jobs,
    summary_jobs,
    trend_jobs,
)
from roadtally.session import build_session

_MODULES = (summary_jobs, report_jobs, quality_jobs, landing_jobs, batch, trend_jobs, record_jobs,
            place_jobs)
_NOT_JOBS = {"published_summary", "boundaries", "run_summary_job", "month_summary",
             "refresh_month"}


def jobs() -> dict:
    """Every job taking (spark, tables folder, optional parameters), by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and name not in _NOT_JOBS and params[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def _parse_params(pairs, fn) -> dict:
    sig = inspect.signature(fn)
    out = {}
    for pair in pairs or []:
        name, _, value = pair.partition("=")
        default = sig.parameters[name].default
        out[name] = type(default)(value) if default is not inspect.Parameter.empty else value
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="roadtally", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--param", action="append", help="job parameter as name=value")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:40s} {doc}")
        return
    fn = registry[args.job]
    spark = build_session(app_name=f"roadtally-{args.job}")
    result = fn(spark, args.tables, **_parse_params(args.param, fn))
    if args.out:
        writer = result.write
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
