"""Column functions on made-up values, odd ones included."""

from decimal import Decimal

from pyspark.sql import functions as F

from shopgraph import functions as sf


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_amount(spark):
    values = ["123.45", "120", "-5", "-0.5", "1.2e3", "NA", "", None, " 12", "12.345", "45k", "007.10", "1.", ".5"]
    got = _one(spark, values, sf.parse_amount)
    assert got == [Decimal("123.45"), Decimal("120.00"), Decimal("-5.00"), Decimal("-0.50"), None, None, None, None,
                   None, None, None, Decimal("7.10"), None, None]


def test_digits_and_blanks(spark):
    assert _one(spark, ["123", " 1", "", None, "-1", "१२"], sf.is_digits) == [True, False, False, False, False, False]
    assert _one(spark, ["a", " ", "", None], sf.non_blank) == [True, True, False, False]


def test_contains_ci_is_ascii_case_only(spark):
    values = ["Female", "FEMALE", "female-led", "Male", "FÉMALE", None]
    assert _one(spark, values, lambda c: sf.contains_ci(c, "female")) == [True, True, True, False, False, False]


def test_text_clean_up(spark):
    assert _one(spark, ['"Home\t0', 'say ""hi""'], sf.strip_quotes) == ["Home\t0", "say hi"]
    assert _one(spark, ['1,"a,b",2'], sf.convert_delimiter) == ['1\t"a\tb"\t2']
    got = _one(spark, ['"Home\t0', "\t77", "  a  b  c ", "", "solo"], sf.reorder_fields)
    assert got == ['0\t"Home', "\t77", "b\ta", "\t", "\tsolo"]


def test_bin_center_boundaries(spark):
    values = [0.0, 4999.99, 5000.0, -0.01, -5000.0, 12345.0]
    got = _one(spark, values, lambda c: sf.bin_center(c, 5000), "double")
    assert got == [2500.0, 2500.0, 7500.0, -2500.0, -2500.0, 12500.0]


def test_a_trailing_line_break_is_neither_amount_nor_id(spark):
    from shopgraph.functions.columns import is_digits, parse_amount

    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "v string").select(parse_amount("v"), is_digits("v")).collect()
    assert [(r[0] is not None, r[1]) for r in rows] == [(True, True), (False, False), (False, False)]
