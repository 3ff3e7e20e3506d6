import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.functions.dates import iso_year, to_day, to_time
from footfall.functions.text import normalize_place_name
from footfall.plans.businesses import span_minutes
from footfall.plans.near_duplicates import shingles

PLACES = [
    ("Philadelphia", "Philadelphia"),
    ("NEW ORLEANS", "New orleans"),
    ("MONTRÉAL", "Montréal"),
    ("St. Pete Beach", "St pete"),
    ("Land O' Lakes", "Land o lakes"),
    ("Wilkes-Barre", "Wilkesbarre"),
    ("Bensalem/Trevose", "Bensalemtrevose"),
    ("Tampa,FL", "Tampafl"),
    ("Tampa, FL 33602", "Tampa"),
    ("Park City", "Park"),
    (" Park City", ""),
    (" Reno", "reno"),
    ("29 Palms", "palms"),
    ("Town Park West", "Town  west"),
    ("A;B", "A;b"),
    ("", ""),
    (None, None),
    ("St. Ashford Beach", "St ashford"),
    (" Elwick", "elwick"),
    ("Galton Park West", "Galton  west"),
    ("Old Town  Mall", "Old town"),
]


def test_place_names(spark):
    df = spark.createDataFrame([(a,) for a, _ in PLACES], "city string")
    got = [r[0] for r in df.select(normalize_place_name("city")).collect()]
    assert got == [b for _, b in PLACES]


DAYS = [
    (" 2016-08-30 18:36:57", dt.date(2016, 8, 30)),
    ("2016-04-26 19:49:16, 2016-08-30 18:36:57", dt.date(2016, 4, 26)),
    ("2016", None), ("NA", None), ("", None), ("2021-02-30 10:00:00", None), (None, None),
    ("2020-02-29", dt.date(2020, 2, 29)),
]


def test_days(spark):
    df = spark.createDataFrame([(a,) for a, _ in DAYS], "s string")
    assert [r[0] for r in df.select(to_day("s")).collect()] == [b for _, b in DAYS]


def test_times_and_iso_year(spark):
    df = spark.createDataFrame([(" 2021-01-01 09:30:00 ",), ("2021-02-30 10:00:00",), ("2021-01-01",)], "s string")
    got = [r[0] for r in df.select(to_time("s")).collect()]
    assert got[0] == dt.datetime(2021, 1, 1, 9, 30) and got[1] is None and got[2] is None
    d = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2020, 12, 31),)], "d date")
    assert [r[0] for r in d.select(iso_year("d")).collect()] == [2020, 2020]


@pytest.mark.parametrize("span,minutes", [
    ("8:0-17:0", 540), ("0:0-0:0", 1440), ("16:0-2:0", 600), ("10:30-21:30", 660),
    ("08:00-17:00", None), ("24:0-1:0", None), ("NA", None), ("9:60-10:0", None), (None, None),
])
def test_span_minutes(spark, span, minutes):
    df = spark.createDataFrame([(span,)], "s string")
    assert df.select(span_minutes("s")).first()[0] == minutes


def test_shingles(spark):
    df = spark.createDataFrame([("a b c d",), ("One  two",), ("A b C a b c",)], "t string")
    got = [sorted(r[0]) for r in df.select(shingles(F.col("t"))).collect()]
    assert got == [["a b c", "b c d"], ["one two"], ["a b c", "b c a", "c a b"]]
