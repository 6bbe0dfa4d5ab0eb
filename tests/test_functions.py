"""Column functions on small hand-made rows, including odd ones."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regiostat.functions import (
    cell_text,
    code_prefix,
    extract_code,
    fold_name,
    is_blank,
    looks_numeric,
    parse_decimal_comma,
    parse_integer,
    scaled_ratio,
    trim_spaces,
)


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def evaluate(spark, values, expr, type_name="string"):
    rows = one_column(spark, values, type_name).select(expr(F.col("v")).alias("r")).collect()
    return [r.r for r in rows]


def test_fold_then_upper_keeps_unlisted_letters(spark):
    got = evaluate(spark, ["Güemes", "GÜEMES", "Peñón", "  Río ", None, "Äpfel"], fold_name)
    assert got == ["GUEMES", "GÜEMES", "PEÑON", "  RIO ", None, "ÄPFEL"]


def test_code_prefix_with_and_without_padding(spark):
    assert evaluate(spark, [11111, 451190, None], lambda c: code_prefix(c, 3), "bigint") == ["111", "451", None]
    assert evaluate(spark, [11111, 451190, 7], lambda c: code_prefix(c, 3, pad_to=6), "bigint") == ["011", "451", "000"]


def test_extract_code(spark):
    got = evaluate(spark, ["AREA # 02007", "a #\u00a012\u00a0 # 9", "AREA # 00000", "AREA # x1", "AREA #", "no marker", None], extract_code)
    assert got == [2007, 12, 0, None, None, None, None]


def test_looks_numeric(spark):
    got = evaluate(spark, ["12", "1,5", "1.2.3", "-1", "1e-05", ".", " 1", "", None, "1\n"], looks_numeric)
    assert got == [True, True, True, False, False, False, False, False, None, False]


def test_parse_integer_and_decimal(spark):
    assert evaluate(spark, ["12", "007", "1.234", "-1", "", None, "99999999999999999999"], parse_integer) == [
        12, 7, None, None, None, None, None,
    ]
    assert evaluate(spark, ["2,35", "2.35", "100", "1.2.3", "1,2,3", ",5", "5,", None], parse_decimal_comma) == [
        2.35, 2.35, 100.0, None, None, 0.5, 5.0, None,
    ]


def test_cell_text_treats_export_placeholders_as_missing(spark):
    assert evaluate(spark, ["", "nan", "NaN", "NAN", "x", None], cell_text) == [None, None, None, "NAN", "x", None]


def test_blank_means_space_separators_only(spark):
    values = ["", " ", " ", "  ", "\t", "0", "X", None]
    assert evaluate(spark, values, is_blank) == [True, True, True, True, False, False, False, True]
    assert evaluate(spark, [" a ", " b\t"], trim_spaces) == ["a", "b\t"]


def test_scaled_ratio_is_null_for_zero_or_missing(spark):
    df = spark.createDataFrame([(1, 4), (3, 0), (None, 2), (2, None)], "n bigint, d bigint")
    got = [r.r for r in df.select(scaled_ratio("n", "d", 1000).alias("r")).collect()]
    assert got == [250.0, None, None, None]


NUMERIC = re.compile(r"\A[0-9.,]*[0-9][0-9.,]*\Z")


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.,-e + a", max_size=6), min_size=1, max_size=20))
def test_looks_numeric_agrees_with_its_definition(spark, texts):
    got = evaluate(spark, texts, looks_numeric)
    assert got == [bool(NUMERIC.match(t)) for t in texts]
