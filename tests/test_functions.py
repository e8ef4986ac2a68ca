from datetime import date


from tillstar.functions import (digits_or_zero, half_of_year, is_weekend, parse_int, parse_long,
                                parse_order_date, pct_change, season)
from tillstar.functions.dates import season_rank


def test_integer_parsing(spark):
    texts = [" 007", "+5", "-3", "7.0", "", "N/A", "SKU-12", "9223372036854775807",
             "9223372036854775808", "2147483648", "1 2", "\t4", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.l, r.i) for r in df.select("t", parse_long("t").alias("l"), parse_int("t").alias("i")).collect()}
    assert got[" 007"] == (7, 7)
    assert got["+5"] == (5, 5)
    assert got["-3"] == (-3, -3)
    assert got["7.0"] == (None, None)
    assert got[""] == (None, None)
    assert got["N/A"] == (None, None)
    assert got["SKU-12"] == (None, None)
    assert got["9223372036854775807"] == (9223372036854775807, None)
    assert got["9223372036854775808"] == (None, None)
    assert got["2147483648"] == (2147483648, None)
    assert got["1 2"] == (None, None)
    assert got["\t4"] == (None, None)
    assert got[None] == (None, None)


def test_date_parsing(spark):
    cases = {
        "2019-01-05": date(2019, 1, 5),
        "2019-1-5": date(2019, 1, 5),
        "  2019-06-30 18:45:00": date(2019, 6, 30),
        "2019-06-30T18:45:00": date(2019, 6, 30),
        "2019-02-30": None,
        "2019-13-01": None,
        "30/06/2019": None,
        "not-a-date": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", parse_order_date("t").alias("d")).collect()}
    assert got == cases


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(date(2019, 1, 5),), (date(2019, 1, 7),), (date(2019, 6, 30),),
                                (date(2019, 9, 1),), (None,)], "d date")
    rows = df.select("d", is_weekend("d").alias("w"), season("d").alias("s"),
                     half_of_year("d").alias("h"), season_rank(season("d")).alias("r")).collect()
    got = {r.d: (r.w, r.s, r.h, r.r) for r in rows}
    assert got[date(2019, 1, 5)] == (True, "Winter", 1, 4)
    assert got[date(2019, 1, 7)] == (False, "Winter", 1, 4)
    assert got[date(2019, 6, 30)] == (True, "Summer", 1, 2)
    assert got[date(2019, 9, 1)] == (True, "Fall", 2, 3)
    assert got[None] == (None, None, None, 0)


def test_numbers(spark):
    df = spark.createDataFrame([("20190101", 80.0, 250.0), ("n/a", None, 5.0), ("", 0.0, 5.0)],
                               "t string, prev double, cur double")
    rows = df.select(digits_or_zero("t").alias("z"), pct_change("cur", "prev").alias("p")).collect()
    assert [(r.z, r.p) for r in rows] == [(20190101, 212.5), (0, 0.0), (0, 0.0)]


def test_integers_do_not_end_in_a_line_break(spark):
    from tillstar.functions.numbers import digits_or_zero, parse_long
    texts = spark.createDataFrame([("12\r",), ("12\n",), (" 12 ",), ("12",)], "t string")
    got = [tuple(r) for r in texts.select(parse_long("t"), digits_or_zero("t")).collect()]
    assert got == [(None, 0), (None, 0), (12, 0), (12, 12)]
