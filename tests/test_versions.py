"""Stored tables change as a whole or not at all."""

from collections import Counter

import pytest

from roadtally.schemas import CARACT_COLUMNS, SUMMARY_SCHEMA, text_schema
from roadtally.sources import files, versions
from roadtally.sources.corrections import apply_delivery, read_corrected
from roadtally.sources.published import prepare_months, publish_months, read_published
from roadtally.sources.tables import read_table
from tests.helpers import rows_of_spark


def accidents(spark, rows):
    """Made-up accidents given as (number, commune)."""
    table = spark.createDataFrame(rows, "num_acc string, com string")
    return spark.createDataFrame([], text_schema(CARACT_COLUMNS)).unionByName(table, allowMissingColumns=True)


def changes(found):
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_corrections_are_found_by_accident(spark, tmp_path):
    root = str(tmp_path / "caract")
    first = [("2023000000001", "a"), ("2023000000001", "b"), ("2023000000002", "a"), ("2023000000002", "a"),
             ("2024000000001", None), (None, "a"), (None, None), ("", "x"), ("odd/ name", "x")]
    assert len(changes(apply_delivery(spark, accidents(spark, first), root))) == 6
    before = versions.current_parts(spark, root)
    second = [("2023000000001", "b"), ("2023000000001", "a"), ("2023000000002", "a"), ("2025000000009", "n"),
              (None, "a"), (None, "a"), ("", "x"), ("odd/ name", "x")]
    delivery = accidents(spark, second)
    assert changes(apply_delivery(spark, delivery, root)) == sorted(
        [("2023000000002", "update", 2, 1), ("2024000000001", "delete", 1, 0),
         ("2025000000009", "insert", 0, 1), (None, "update", 2, 2)], key=str)
    assert rows_of_spark(read_corrected(spark, root)) == rows_of_spark(delivery)
    after = versions.current_parts(spark, root)
    assert after["nodd/ nam"] == before["nodd/ nam"] and "n20240000" not in after
    assert apply_delivery(spark, delivery, root).count() == 0
    assert versions.current_parts(spark, root) == after


def test_whole_table_and_its_repeated_rows(spark, tmp_path, odd):
    caract = read_table(spark, odd, "caract")
    root = str(tmp_path / "caract")
    assert apply_delivery(spark, caract, root).count() == caract.select("num_acc").distinct().count()
    assert rows_of_spark(read_corrected(spark, root)) == rows_of_spark(caract)
    assert apply_delivery(spark, caract.limit(0), root).where("action != 'delete'").count() == 0
    assert read_corrected(spark, root).count() == 0


def summary(spark, *rows):
    """Made-up summary rows given as (label, accidents)."""
    return spark.createDataFrame([(m, "01014", n, 0, 0, 0, None) for m, n in rows], SUMMARY_SCHEMA)


def test_months_change_together(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "mois")

    def stored():
        return Counter((r["mois"], r["nbr_accidents"]) for r in read_published(spark, root).collect())

    publish_months(spark, summary(spark, ("01", 1), ("02", 2), ("2023-bak", 3), ("7", 4), ("7", 4)), root, ())
    old, reader = stored(), read_published(spark, root)
    new = summary(spark, ("01", 10), ("03", 30))
    prepare_months(spark, new, root)
    assert stored() == old

    def broken(*_):
        raise OSError("lost connection")

    with monkeypatch.context() as m:
        m.setattr(files, "replace", broken)
        with pytest.raises(OSError):
            publish_months(spark, new, root)
    assert stored() == old
    publish_months(spark, new, root)
    assert stored() == Counter({("01", 10): 1, ("03", 30): 1, ("2023-bak", 3): 1, ("7", 4): 2})
    # A reader that began earlier still finds its files.
    assert Counter((r["mois"], r["nbr_accidents"]) for r in reader.collect()) == old
