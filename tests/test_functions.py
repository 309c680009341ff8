import pytest
from pyspark.sql import functions as F

from fraudlens.functions import normalize_zip, parse_money, read_label
from fraudlens.functions.labels import read_key
from fraudlens.operators import cleaning


def values(spark, items, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in items], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_money(spark):
    got = values(spark, ["$1,234.50", "-$5", "nan", None, "$-77.00", " $21.05", "$0", "(5)", "12d"],
                 parse_money)
    assert got == [1234.5, -5.0, None, None, -77.0, 21.05, 0.0, None, None]


def test_dollar_only_keeps_separator_malformed(spark):
    df = spark.createDataFrame([("$-77.00",), ("$1,234.50",), (None,)], "amount string")
    rows = cleaning.strip_money_symbol(df, "amount").collect()
    assert [(r.amount, r.malformed) for r in rows] == [(-77.0, False), (None, True), (None, False)]


def test_clean_money_strict_and_lenient(spark):
    df = spark.createDataFrame([("$1,234.50",), ("nan",), ("(5)",)], "a string")
    assert [r.a for r in cleaning.clean_money(df, ["a", "absent"], strict=False).collect()] == [1234.5, None, None]
    with pytest.raises(Exception):
        cleaning.clean_money(df, ["a"], strict=True).collect()


def test_auto_detect_money_columns(spark):
    df = spark.createDataFrame([("$1", "1,000"), ("2,000", "x")], "a string, b string")
    out, money = cleaning.auto_clean_money(df)
    assert money == ["a"]
    assert [(r.a, r.b) for r in out.collect()] == [(1.0, "1,000"), (2000.0, "x")]
    bad = spark.createDataFrame([("$1",), ("A$AP",)], "a string")
    with pytest.raises(Exception):
        cleaning.auto_clean_money(bad, strict=True)[0].collect()


def test_labels_and_keys(spark):
    assert values(spark, ["Yes", " no", "TRUE", "0", "maybe", None], read_label) == [1, 0, 1, 0, None, None]
    assert values(spark, [" 7000002", "007", "12a", "0"], read_key) == [7000002, None, None, 0]


def test_zip_normalize(spark):
    assert values(spark, ["2044.0", " 74002", "ABCDE", "123456"], normalize_zip) == \
        ["02044", "74002", None, "123456"]


def test_fill_zero_types(spark):
    df = spark.createDataFrame([(None, float("nan"), None, None, None)],
                               "a double, b double, s string, t boolean, i int")
    r = cleaning.fill_zero(df).first()
    assert (r.a, r.b, r.s, r.t, r.i) == (0.0, 0.0, "0", False, 0)


def test_drop_missing_and_select(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    assert [r.x for r in cleaning.drop_missing(df, "x").collect()] == [1.0]
    with pytest.raises(ValueError):
        cleaning.select_columns(df, ["x", "y"])
    assert cleaning.drop_columns(df, ["y"]).columns == ["x"]
