"""Tables made of parts, whose current files a manifest names.

New files never replace old ones. A writer puts them into a folder of its own and
then exchanges the manifest, one small file, in a single step. Readers therefore
see all of a change or nothing, and a writer that stops halfway leaves only files
that nobody reads. One writer may work on a table at a time. Folders that the
manifest no longer names stay for readers that began earlier.

    <root>/current.json                     {"<part>": "version-<id>/part=<part>", ...}
    <root>/version-<id>/part=<part>/*.parquet
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally.sources import files

MANIFEST = "current.json"
# Files that a part with many rows is spread over.
FILES_PER_PART = 8


def current_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each part, relative to ``root``; none before the first change."""
    path = f"{root.rstrip('/')}/{MANIFEST}"
    if not files.exists(spark, path):
        return {}
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def write_parts(spark: SparkSession, rows: DataFrame, root: str, part: Column) -> dict[str, str]:
    """Write rows to a new version and return the folder of each part in it.

    ``part`` gives a row's part and is never NULL. Nobody reads the new files
    until :func:`switch` names them.
    """
    version = f"version-{uuid.uuid4().hex}"
    folder = f"{root.rstrip('/')}/{version}"
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(FILES_PER_PART))
    (rows.select("*", part.alias("part")).repartition("part", spread)
     .write.partitionBy("part").parquet(folder))
    return {unquote(d.removeprefix("part=")): f"{version}/{d}"
            for d in files.list_dirs(spark, folder) if d.startswith("part=")}


def switch(spark: SparkSession, root: str, changed: Mapping[str, str | None]) -> None:
    """Make readers see the given parts in one step.

    A part without a folder is gone afterwards; parts not mentioned stay.
    """
    parts = {p: f for p, f in {**current_parts(spark, root), **changed}.items() if f}
    new = f"{root.rstrip('/')}/next-{uuid.uuid4().hex}.json"
    files.write_text(spark, new, json.dumps(parts, sort_keys=True))
    files.replace(spark, new, f"{root.rstrip('/')}/{MANIFEST}")


def read_parts(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The table as it is now; later changes don't affect the rows returned."""
    folders = [f"{root.rstrip('/')}/{f}" for f in current_parts(spark, root).values()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
