"""How many rows Spark hands to Python at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame

TEXT_ROWS = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_text_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session whose Arrow batches hold at most ``TEXT_ROWS`` rows.

    Spark's default of 10,000 suits narrow rows. With whole texts it lets a
    single batch fill a Python worker's memory. A lower setting stays as it is.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(_SETTING)) <= TEXT_ROWS:
        conf.set(_SETTING, TEXT_ROWS)
    return docs
