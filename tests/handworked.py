"""A small hand-worked dataset: three businesses, four check-in rows, five reviews, two visitors
and four tips. All values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from footfall.sources import schemas

S, D, L = T.StringType(), T.DoubleType(), T.LongType()

BUSINESS_SCHEMA = T.StructType([
    *[f for f in schemas.BUSINESS.fields if f.name not in ("attributes", "hours")],
    T.StructField("attributes", T.StructType([T.StructField("Parking", S), T.StructField("WiFi", S)])),
    T.StructField("hours", T.StructType([T.StructField("Monday", S)])),
])

BUSINESS = [
    ("Ab1", "Cafe One", "1 Main St", "St. Pete Beach", "FL", "33706", 27.7253, -82.7412, 4.0, 4, 1, "Cafes, Food",
     ("None", "free"), ("8:0-17:0",)),
    ("Cd2", "Cafe One", "2 High St", "NEW ORLEANS", "XMS", "70112", 29.9511, -90.0715, 4.0, 1, 2, None, None, None),
    ("Ef3", "Deli Two", None, "Wilkes-Barre", "PA", "18701", 41.2459, -75.8813, 3.5, 0, 0, "Delis", None, None),
]
CHECKIN = [
    ("Ab1", "2021-01-01 09:00:00, 2021-01-01 18:30:00, 2021-03-10 12:00:00"),
    ("Cd2", "2021-01-01 10:00:00"),
    ("Cd2", "2021-01-01 10:00:00"),
    ("Ef3", None),
]
REVIEW = [
    ("Rv1", "U1", "Ab1", 5.0, 1, 0, 0, "Great", "2021-01-01 20:00:00"),
    ("Rv2", "U2", "Ab1", 5.0, 0, 0, 0, "None", "2021-01-01 21:00:00"),
    ("Rv3", "U1", "Cd2", 5.0, 0, 1, 0, "Fine", "2021-01-01 22:00:00"),
    ("Rv4", "U2", "Ab1", 2.0, 0, 0, 1, "Slow", "2021-03-10 08:00:00"),
    ("Rv5", "U2", "Ab1", 1.0, 0, 0, 0, "Shut", "2021-03-11 08:00:00"),
]
USER = [
    ("U1", "Ana", None, "2015-06-01 10:00:00", "None", "", None, None, None, None, 4.5, *[None] * 11),
    ("U2", "None", None, "2018-02-03 11:00:00", "None", "", None, None, None, None, 3.0, *[None] * 11),
]
TIP = [
    ("U1", "AB1", "Go early", "2021-01-01 09:05:00", 0),
    ("U1", "AB1", "Go early", "2021-01-01 09:05:00", 0),
    ("U2", "Cd2", "None", "2021-01-01 11:00:00", 1),
    ("U9", "Ab1", "Cash only", "2021-03-10 12:10:00", 0),
]


def frames(spark: SparkSession) -> dict:
    return {
        "business": spark.createDataFrame(BUSINESS, BUSINESS_SCHEMA),
        "checkin": spark.createDataFrame(CHECKIN, schemas.CHECKIN),
        "review": spark.createDataFrame(REVIEW, schemas.REVIEW),
        "visitor": spark.createDataFrame(USER, schemas.USER),
        "tip": spark.createDataFrame(TIP, schemas.TIP),
    }
