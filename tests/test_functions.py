import datetime as dt
import re

from pyspark.sql import functions as F

from vialtrust.functions import id_number, na_to_null, norm_lower, parse_date, pct, title_words, whole_number


def _eval(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_na_tokens_become_null(spark):
    values = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", " NA", "na", "x", None]
    got = _eval(spark, values, na_to_null)
    assert got[:11] == [None] * 11
    assert got[11:] == [" NA", "na", "x", None]


def test_id_rule(spark):
    values = [" 7 ", "007", "\t7", "-7", "7.0", "x7", "12345678901234567890", "9223372036854775807",
              "9223372036854775808", "", None, "7 7", " 7　"]
    assert _eval(spark, values, id_number) == [
        7, 7, 7, None, None, None, None, 9223372036854775807, None, None, None, None, 7,
    ]


def test_date_rule(spark):
    values = ["2025-02-30", "2025-1-5", "01/02/2025", "2025/3/4", "2025-13-01", "31/12/2025", "sin fecha",
              "2025-01-10 08:30:00", "2025-01-10T08:30:00", "2025-01-10 25:00:00", " 2024-02-29 ", "2023-02-29", None]
    assert _eval(spark, values, parse_date) == [
        None, dt.date(2025, 1, 5), dt.date(2025, 1, 2), dt.date(2025, 3, 4), None, None, None,
        dt.date(2025, 1, 10), dt.date(2025, 1, 10), None, dt.date(2024, 2, 29), None, None,
    ]


def test_hours_rule(spark):
    values = ["3", " 4", "3.0", "12", "2.5", "abc", "n/a", "3.", "99999999999999999999", None]
    assert _eval(spark, values, whole_number) == [3, 4, 3, 12, None, None, None, 3, None, None]


def test_title_case_and_lower(spark):
    values = ["\tdiaz-ruiz ", "o'neil", "ÁLVARO pérez", "ana  LOPEZ", "", None]
    assert _eval(spark, values, title_words) == ["Diaz-Ruiz", "O'Neil", "Álvaro Pérez", "Ana  Lopez", "", None]
    assert _eval(spark, [" Práctica\t", "MÉDICO", None], norm_lower) == ["práctica", "médico", None]


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 3), (1, 8), (2, 3), (0, 0), (1, 800), (3, 8)], "n bigint, d bigint")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    # 12.5 and 0.125 are exact ties and round up; 37.5 too.
    assert got == [33.33, 12.5, 66.67, None, 0.13, 37.5]


def test_line_ends_after_plain_values_are_trimmed(spark):
    ends = ["", "\n", "\x85", "\u2028"]
    assert _eval(spark, [f"0042{end}" for end in ends], id_number) == [42] * 4
    assert _eval(spark, [f"12{end}" for end in ends], whole_number) == [12] * 4
    assert _eval(spark, [f"2025-01-05{end}" for end in ends], parse_date) == [dt.date(2025, 1, 5)] * 4
    assert _eval(spark, ["2025-00-10", "2025-02-29"], parse_date) == [None] * 2


def test_usual_layouts_are_cast_directly(spark):
    df = spark.createDataFrame([("7", "2025-01-05")], "n string, d string")
    for parsed in (id_number("n"), whole_number("n"), parse_date("d")):
        assert re.search(r"THEN try_cast\([nd]#", df.select(parsed)._jdf.queryExecution().optimizedPlan().toString())
