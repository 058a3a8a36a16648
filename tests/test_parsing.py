"""Number and clock-time parsing of source text."""

from pyspark.sql import functions as F

from tarmac.functions.parsing import hhmm_hour, parse_int, received_date


def test_parse_int_accepts_whole_numbers_only(spark):
    cases = [(" 5 ", 5), ("+5", 5), ("0005", 5), ("\t7\r\n", 7), ("-12", -12), ("00", 0),
             ("5.0", None), ("NA", None), ("", None), ("3000000000", None), ("5 5", None),
             (None, None), ("0.00", None), ("2147483647", 2147483647), ("-2147483648", -2147483648)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_int("s")).collect()]
    assert got == [v for _, v in cases]


def test_hour_truncates_toward_zero_and_keeps_2400(spark):
    cases = [("5", 0), ("59", 0), ("100", 1), ("1275", 12), ("2359", 23), ("2400", 24), ("-150", -1),
             ("NA", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "s string")
    got = [r[0] for r in df.select(hhmm_hour("s")).collect()]
    assert got == [v for _, v in cases]
    assert dict(df.select(hhmm_hour("s").alias("h")).dtypes)["h"] == "int"


def test_received_date_is_utc_and_midnight_starts_a_day(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2023-03-01 00:00:00+00:00",), ("2023-02-28 23:59:59.999999+00:00",)],
                                   "s string")
        df = df.select(F.col("s").cast("timestamp").alias("ts"))
        got = [str(r[0]) for r in df.select(received_date("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2023-03-01", "2023-02-28"]
