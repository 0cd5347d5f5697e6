import datetime as dt

from pyspark.sql import functions as F

from sluice.functions.text import camel_to_snake, clean_texts, cut_utf8
from sluice.functions.times import parse_iso_utc, parse_mdy


def test_camel_to_snake():
    assert camel_to_snake("studentId") == "student_id"
    assert camel_to_snake("HTTPStatusCode") == "http_status_code"
    assert camel_to_snake("meetingTime_id") == "meeting_time_id"
    assert camel_to_snake("meetingTimeId") == "meeting_time_id"
    assert camel_to_snake("already_snake") == "already_snake"


def test_cut_utf8_keeps_whole_characters(spark):
    df = spark.createDataFrame([("aé€",), ("abc",), ("€€",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(cut_utf8(F.col("s"), 4)).collect()]
    assert got == ["aé", "abc", "€", "", None]
    for text in ["aé€xyz", "日本語テキスト", "abééé"]:
        for width in range(0, 12):
            want = text
            while len(want.encode()) > width:
                want = want[:-1]
            got = spark.range(1).select(cut_utf8(F.lit(text), width)).first()[0]
            assert got == want, (text, width)


def test_clean_texts_blank_to_null_and_widths(spark):
    df = spark.createDataFrame([("  \t ", "aé€", "x")], "a string, b string, c string")
    got = df.select(clean_texts([F.col("a"), F.col("b"), F.col("c")], [10, 4, None])).first()[0]
    assert got == [None, "aé", "x"]


def test_time_parsing(spark):
    df = spark.createDataFrame([("2025-01-10T04:56:28.127083Z", "3-7-2025"), ("2025-01-10T04:56:28", "03-07-2025"),
                                ("garbage", "13-40-2025"), ("2025", None)], "t string, d string")
    rows = df.select(parse_iso_utc(F.col("t")).alias("t"), parse_mdy(F.col("d")).alias("d")).collect()
    assert rows[0]["t"] == dt.datetime(2025, 1, 10, 4, 56, 28, 127083)
    assert rows[1]["t"] == dt.datetime(2025, 1, 10, 4, 56, 28)
    assert rows[2]["t"] is None and rows[3]["t"] is None
    assert rows[0]["d"] == dt.date(2025, 3, 7) == rows[1]["d"]
    assert rows[2]["d"] is None and rows[3]["d"] is None
