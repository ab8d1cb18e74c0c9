"""Land raw files continuously as they arrive in a folder.

The schema is declared up front (no inference on a stream). Progress is
kept in the checkpoint folder and the Parquet sink records every committed
file in its own log, so a stop and restart, between or during batches,
neither loses nor repeats rows: readers of the target see each source row
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtally.schemas import CARACT_COLUMNS, text_schema
from roadtally.sources import files
from roadtally.sources.landing import align_to_layout
from roadtally.sources.tables import normalise_headers


def raw_file_stream(spark: SparkSession, source_dir: str, columns, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw rows from files arriving in ``source_dir``.

    ``fmt`` is 'parquet' or 'csv' (';'-separated with a header). CSV columns are
    bound by name: the first file there gives their order, and a later file with
    another header stops the stream instead of landing in the wrong columns.
    """
    names = list(columns)
    reader = spark.readStream.format(fmt)
    if fmt == "csv":
        reader = (reader.option("header", True).option("sep", ";").option("enforceSchema", False))
        delivered = sorted(files.list_files(spark, source_dir, ".csv"))
        if delivered:
            names = spark.read.option("header", True).option("sep", ";").csv(delivered[0]).columns
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = normalise_headers(reader.schema(text_schema(names)).load(source_dir))
    return rows.withColumns({c: F.lit(None).cast("string") for c in columns if c not in rows.columns})


def start_landing_stream(spark: SparkSession, source_dir: str, target_dir: str,
                         checkpoint_dir: str, columns=CARACT_COLUMNS, fmt: str = "parquet",
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start landing ``source_dir`` into ``target_dir`` (Parquet, tokens → NULL).

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running on a processing-time trigger.
    """
    rows = align_to_layout(
        raw_file_stream(spark, source_dir, columns, fmt, max_files_per_trigger), columns)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start(target_dir)


def read_landed(spark: SparkSession, target_dir: str, columns=CARACT_COLUMNS) -> DataFrame:
    """The rows a landing stream has committed so far.

    Reading the sink folder goes through the sink's log, so files of a batch
    that never committed are ignored.
    """
    return spark.read.schema(text_schema(columns)).parquet(target_dir)
