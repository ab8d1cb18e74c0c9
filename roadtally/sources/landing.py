"""Landing raw files as all-text tables in the Spark catalog.

A landing creates each table when absent (never dropping one), appends the
file's rows matched to the table's columns by trimmed header name, and turns
the missing-value tokens into NULL. Appends are not idempotent: landing the
same file twice doubles its rows, as a plain loader would.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadtally.schemas import RAW_TABLES
from roadtally.sources import files
from roadtally.sources.tables import header_name

# Cell texts that mean "missing" in the delivered files: the empty field and
# the eighteen spellings pandas' CSV reader treats as NaN by default. Matching
# is exact, so ' -1' or 'n/A' stay as they are.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
                  "n/a", "nan", "null")


class UnknownColumnError(ValueError):
    """A file header names a column the target table does not have."""


class UnsupportedTableError(ValueError):
    """Rows can't be landed in an existing table so that all appear at once."""


def is_token(c: Column) -> Column:
    """True when the whole cell text is one of the missing-value tokens."""
    return c.isin(*MISSING_TOKENS)


def blank_tokens(c: Column) -> Column:
    """The cell, or NULL when it is a missing-value token."""
    return F.when(is_token(c), F.lit(None).cast("string")).otherwise(c)


def align_to_layout(source: DataFrame, columns) -> DataFrame:
    """Source rows in the table's column order, tokens turned into NULL.

    Headers are matched after trimming spaces and a byte-order mark, without
    regard to case; an unknown header is an error and an absent column lands
    as NULL.
    """
    by_name = {header_name(c): c for c in source.columns}
    unknown = sorted(set(by_name) - set(columns))
    if unknown:
        raise UnknownColumnError(f"unknown columns {unknown}")
    out = []
    for c in columns:
        if c in by_name:
            out.append(blank_tokens(F.col(f"`{by_name[c]}`").cast("string")).alias(c))
        else:
            out.append(F.lit(None).cast("string").alias(c))
    return source.select(*out)


def create_table(spark: SparkSession, table: str, columns, location: str | None = None) -> None:
    """Create an all-text Parquet table when absent; an existing one is kept.

    The table also reads the folders inside its own, one for each landing.
    """
    cols = ", ".join(f"`{c}` STRING" for c in columns)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
              f"OPTIONS (recursiveFileLookup 'true'){where}")


def _landing_folder(spark: SparkSession, table: str) -> str:
    """The folder of a Parquet table that also reads the folders inside it.

    A table made by other tools may read its own files only. It is told to read
    the landings' folders as well, which keeps its rows as they are.
    """
    about = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])
    if (about.get("provider") or "").lower() != "parquet" or about.get("partition_columns"):
        raise UnsupportedTableError(f"{table} is not an unpartitioned Parquet table")
    options = {k.lower(): v for k, v in about.get("storage_properties", {}).items()}
    if options.get("recursivefilelookup", "false").lower() != "true":
        spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')")
    return about["location"]


def land(spark: SparkSession, source: DataFrame, table: str, columns,
         location: str | None = None) -> int:
    """Append ``source`` to ``table`` and return the number of rows appended.

    The rows are counted while they are written (an observed metric), so the
    source is read once. They are written to a hidden folder, which one rename
    then makes part of the table: readers see all of a landing or nothing, and a
    failed one leaves no rows behind.

    An existing table keeps its columns, their types and order; the source's
    are matched to them by name. It must be an unpartitioned Parquet table.
    """
    create_table(spark, table, columns, location)
    return _append(source, table)


def _append(source: DataFrame, table: str) -> int:
    spark, batch = source.sparkSession, uuid.uuid4().hex
    fields = spark.table(table).schema.fields
    aligned = align_to_layout(source, [header_name(f.name) for f in fields])
    folder = _landing_folder(spark, table)
    seen = Observation(f"landed_{table.replace('.', '_')}_{uuid.uuid4().hex[:8]}")
    rows = (aligned.select(*[F.col(f"`{header_name(f.name)}`").cast(f.dataType).alias(f.name)
                             for f in fields])
            .observe(seen, F.count(F.lit(1)).alias("rows")))
    rows.write.parquet(f"{folder}/_landing-{batch}")
    files.rename(spark, f"{folder}/_landing-{batch}", f"{folder}/landed-{batch}")
    spark.catalog.refreshTable(table)
    return int(seen.get["rows"])


def land_tables(spark: SparkSession, sources: dict[str, DataFrame], database: str,
                location_root: str | None = None, layouts=None) -> DataFrame:
    """Land several raw tables into ``database``; one row per table landed.

    The database is created when absent, under ``location_root`` when given;
    its tables live in its folder. Output columns: ``table_name``,
    ``rows_landed``.
    """
    layouts = layouts or RAW_TABLES
    where = f" LOCATION '{location_root}/{database}.db'" if location_root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for name in sources:
        create_table(spark, f"{database}.{name}", layouts[name])
    # The tables are independent, so their appends run as concurrent Spark
    # jobs; a small table then does not leave the cluster idle.
    with ThreadPoolExecutor(max_workers=max(len(sources), 1)) as pool:
        counts = {name: pool.submit(_append, df, f"{database}.{name}")
                  for name, df in sources.items()}
        landed = [(name, counts[name].result()) for name in sources]
    return spark.createDataFrame(landed, "table_name string, rows_landed bigint")


def null_report(source: DataFrame, table_name: str, columns) -> DataFrame:
    """Per column: rows, cells NULL after landing, and cells that were tokens.

    One aggregation pass over the source computes every column's counts, each
    cell being looked up in the tokens once; the wide row is then unpivoted.
    """
    aligned = {header_name(c): c for c in source.columns}
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for i, c in enumerate(columns):
        if c in aligned:
            v = F.col(f"`{aligned[c]}`").cast("string")
            aggs.append(F.count(v).alias(f"n{i}"))
            aggs.append(F.count_if(is_token(v)).alias(f"t{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"n{i}"))
            aggs.append(F.lit(0).cast("long").alias(f"t{i}"))
    wide = source.agg(*aggs)
    pairs = ", ".join(f"'{c}', total_rows - n{i} + t{i}, t{i}" for i, c in enumerate(columns))
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(columns)}, {pairs}) AS (column_name, null_cells, token_cells)",
        "total_rows").select("table_name", "column_name", "total_rows", "null_cells", "token_cells")
