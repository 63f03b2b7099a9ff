"""Column helpers: dirty text, dates, amounts, payloads and exact rounding."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions.dates import parse_date_multi, parse_timestamp_micros, seconds_to_clock
from marketlens.functions.numbers import clean_amount, percent, ratio_round
from marketlens.functions.payload import payload_map
from marketlens.functions.text import clean_text, fix_one_letter_typos


def test_clean_amount(spark):
    df = spark.createDataFrame([("12,50 ",), ("1,234.5",), ("1d",), ("-3",), ("NaN",), (None,),
                                ("12 500",), ("\t7.25 ",)], "a string")
    got = [r[0] for r in df.select(clean_amount(F.col("a"))).collect()]
    assert got == [12.5, None, None, -3.0, None, None, None, 7.25]


def test_parse_date_month_first_then_day_first(spark):
    df = spark.createDataFrame([("03/04/2024",), ("25/04/2024",), ("31/02/2024",), ("2024/05/06",),
                                ("2024-02-29",), ("junk",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_date_multi(F.col("d"))).collect()]
    assert got == [dt.datetime(2024, 3, 4), dt.datetime(2024, 4, 25), None, dt.datetime(2024, 5, 6),
                   dt.datetime(2024, 2, 29), None, None]


def test_parse_timestamp_fraction(spark):
    df = spark.createDataFrame([("2024-03-04 10:11:12.123456",), ("2024-03-04 10:11:12",),
                                ("2024-03-04T10:11:12",), ("2024-03-04 10:11:12.1234567",),
                                ("2024-01-01 00:00:00\n",)], "s string")
    got = [r[0] for r in df.select(parse_timestamp_micros(F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 3, 4, 10, 11, 12, 123456), dt.datetime(2024, 3, 4, 10, 11, 12),
                   None, None, None]


def test_clock_does_not_wrap(spark):
    df = spark.createDataFrame([(90062,), (59,)], "s long")
    got = [r[0] for r in df.select(seconds_to_clock(F.col("s"))).collect()]
    assert got == ["25:01:02", "00:00:59"]


def test_text_cleanup(spark):
    df = spark.createDataFrame([("  Ann\t",), (None,), ("",)], "n string")
    assert [r[0] for r in df.select(clean_text(F.col("n"))).collect()] == ["Ann", "Unknown", ""]
    prof = spark.createDataFrame([("DOCTBR",), ("DOCTOR",), ("PILOT",), ("MANAGPR",)], "p string")
    got = [r[0] for r in prof.select(fix_one_letter_typos(F.col("p"))).collect()]
    assert got == ["DOCTOR", "DOCTOR", "PILOT", "MANAGER"]


def test_rounding_is_exact_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), Decimal("0.00"), None]
    money = spark.createDataFrame([(Decimal("10.05"), 2)], "r decimal(18,2), n long")
    assert money.select(ratio_round(F.col("r"), F.col("n"), 2, 18, num_scale=2)).first()[0] == Decimal("5.03")


def test_payload_literal(spark):
    # Made-up payloads for the test, in the shapes the grader API produces.
    rows = [("{'oauth_consumer_key': None, 'lis_result_sourcedid': 'c1:u1', 'is_graded': True}",),
            ("{bad",), ("5",), ("",), (None,), ('{"lis_result_sourcedid": "x", "n": 3}',),
            ("{'a': 'x, None, y', 'b': None}",), ("{'a': 'b'} trailing",)]
    got = [r[0] for r in spark.createDataFrame(rows, "p string").select(payload_map(F.col("p"))).collect()]
    assert got[0] == {"oauth_consumer_key": None, "lis_result_sourcedid": "c1:u1", "is_graded": "true"}
    assert got[1:5] == [None, None, None, None]
    assert got[5] == {"lis_result_sourcedid": "x", "n": "3"}
    assert got[6] == {"a": "x, None, y", "b": None} and got[7] is None


def test_payload_is_read_like_a_python_literal(spark):
    # Made-up payloads for the test.
    cases = {"{'attempt_type': 'run', 'attempt_type': 'submit'}": {"attempt_type": "submit"},
             "{'a': 'x'} {'b': 'y'}": None, "{'a': {'b': {'c': '}'}}} ": {"a": '{"b":{"c":"}"}}'},
             "{'a': 1, }": {"a": "1"}, "{'a': 'x, }', 'b': (1, 'y(,)'),}": {"a": "x, }", "b": '[1,"y(,)"]'},
             r"{'a': 'x\xa0y', 'b': 'c\\xa0', 'c': 'it\'s'}": {"a": "x\u00a0y", "b": "c\\xa0", "c": "it's"},
             "{'a': 'line\nbreak'}": None}
    frame = spark.createDataFrame([(i, text) for i, text in enumerate(cases)], "i int, p string")
    assert [row[1] for row in frame.select("i", payload_map(F.col("p"))).orderBy("i").collect()] == list(cases.values())
