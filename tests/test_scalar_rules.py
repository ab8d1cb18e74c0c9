"""Scalar rules: code padding and folding, months, rounding, classes, formats."""

import pytest
from pyspark.sql import functions as F
from roadtally.functions.codes import commune_insee, month_number, zero_pad
from roadtally.functions.numeric import mean_hundredths_half_even, round_half_even


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_zero_pad_is_zfill(spark):
    values = ["1", "2A4", "-1", "+7", "123456", "", "12345", None]
    got = [r[0] for r in one_column(spark, values, "string").select(zero_pad(F.col("v"))).collect()]
    assert got == [None if v is None else v.zfill(5) for v in values]


@pytest.mark.parametrize("com,code", [
    ("75116", "75056"), ("75", "75056"), ("69381", "69123"), ("69000", "69000"),
    ("13001", "13055"), ("13000", "13000"), ("1305", "13055"), ("1014", "01014"),
    ("2A0041", "2A004"), ("N/A", "00N/A"), (" ", "0000 "), ("", "00000"),
    ("690001", "69000"), ("-12", "-0012"), ("97411", "97411"),
])
def test_commune_code_rules(spark, com, code):
    got = one_column(spark, [com], "string").select(commune_insee(F.col("v"))).first()[0]
    assert got == code


def test_month_number(spark):
    values = ["1", "01", " 1", "1 ", "12", "13", "00", "0", "janv", "N/A", "", "1.0", None, " 7"]
    got = [r[0] for r in one_column(spark, values, "string").select(month_number(F.col("v"))).collect()]
    assert got == [1, 1, 1, 1, 12, 13, 0, 0, None, None, None, None, None, 7]


def test_round_half_even_matches_scaled_rint(spark):
    values = [3.625, 3.375, 1.225, 1.275, 29 / 8, 27 / 8, -1.0, 2.005]
    got = [r[0] for r in one_column(spark, values, "double").select(round_half_even(F.col("v"))).collect()]
    assert got[:6] == [3.62, 3.38, 1.23, 1.27, 3.62, 3.38]
    assert got[6] == -1.0


@pytest.mark.parametrize("total,count,expected", [
    (725, 2, 3.62), (675, 2, 3.38), (1, 2, 0.0), (3, 2, 0.02), (-3, 2, -0.02),
    (1000, 3, 3.33), (2000, 3, 6.67), (351, 1, 3.51), (0, 0, None),
])
def test_exact_mean_of_hundredths(spark, total, count, expected):
    df = spark.createDataFrame([(total, count)], "t long, n long")
    assert df.select(mean_hundredths_half_even(F.col("t"), F.col("n"))).first()[0] == expected


def _python_code_rule(com):
    c = com[:5]
    if c.startswith("75"):
        return "75056"
    if c.startswith("69") and c != "69000":
        return "69123"
    if c.startswith("13") and c != "13000":
        return "13055"
    return c.zfill(5)


def test_code_rule_matches_plain_python_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789AB -+é€") + ["𝄞"])
    codes = st.lists(st.text(alphabet, max_size=8), min_size=1, max_size=300)

    @settings(max_examples=15, deadline=None)
    @given(codes)
    def check(values):
        got = [r[0] for r in one_column(spark, values, "string")
               .select(commune_insee(F.col("v"))).collect()]
        assert got == [_python_code_rule(v) for v in values]

    check()


def test_month_validity_matches_plain_python_on_random_text(spark):
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from roadtally.functions.codes import valid_month

    def python_rule(s):
        t = s.strip(" ")
        return bool(re.fullmatch(r"[+-]?[0-9]+", t)) and 1 <= int(t) <= 12

    alphabet = st.sampled_from(list("0123456789 +-.aN/\t"))
    months = st.lists(st.text(alphabet, max_size=6), min_size=1, max_size=300)

    @settings(max_examples=15, deadline=None)
    @given(months)
    def check(values):
        got = [r[0] for r in one_column(spark, values, "string")
               .select(valid_month(F.col("v"))).collect()]
        assert got == [python_rule(v) for v in values]

    check()


def test_text_order_key_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from roadtally.functions.textorder import PREFIX_BYTES, text_of_key, text_order_key

    alphabet = st.sampled_from(list("\x00 -0129Aaz~é€") + ["𝄞"])
    values = st.lists(st.text(alphabet, max_size=4).filter(
        lambda s: len(s.encode()) <= PREFIX_BYTES), min_size=2, max_size=200)

    @settings(max_examples=15, deadline=None)
    @given(values)
    def check(texts):
        rows = (one_column(spark, texts, "string")
                .select("v", text_order_key(F.col("v")).alias("k"))
                .select("v", "k", text_of_key(F.col("k")).alias("back")).collect())
        assert all(r["back"] == r["v"] for r in rows)
        by_key = [r["v"] for r in sorted(rows, key=lambda r: r["k"])]
        assert [v.encode() for v in by_key] == sorted(v.encode() for v in texts)

    check()
