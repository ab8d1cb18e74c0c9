"""The commune-month summary as a store whose months change together.

The month files of :mod:`roadtally.sources.summary_store` are replaced one after
another. Here a publication writes the months of a whole run first and then
switches readers to all of them in one step.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators.summary import MONTH_LABELS
from roadtally.schemas import SUMMARY_SCHEMA
from roadtally.sources.versions import read_parts, switch, write_parts


def prepare_months(spark: SparkSession, summary: DataFrame, root: str) -> dict[str, str]:
    """Write a summary's months without showing them yet; the folder of each."""
    rows = summary.select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY_SCHEMA])
    return write_parts(spark, rows, root, F.col("mois"))


def publish_months(spark: SparkSession, summary: DataFrame, root: str,
                   labels: Iterable[str] = MONTH_LABELS) -> None:
    """Replace the months ``labels``, and all others in ``summary``, in one step.

    A month of ``labels`` without rows is gone afterwards; other labels stay.
    """
    switch(spark, root, {**dict.fromkeys(labels), **prepare_months(spark, summary, root)})


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The published summary as it is now."""
    return read_parts(spark, root, SUMMARY_SCHEMA)
