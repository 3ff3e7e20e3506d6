"""Declared schemas of the five raw entities, the raw JSON business lines, and the cleaned outputs.

Scalar columns are declared so that no scan has to infer them. The nested ``attributes`` and
``hours`` records are structs; their field lists below are the ones the stored tables carry.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L = T.StringType(), T.DoubleType(), T.LongType()

# Business attribute and opening-hour fields, in stored order.
ATTRIBUTE_FIELDS = [
    "BusinessAcceptsCreditCards", "WiFi", "BusinessParking", "RestaurantsPriceRange2",
    "NoiseLevel", "OutdoorSeating", "Alcohol", "GoodForKids",
]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Visitor compliment counters, in stored order.
COMPLIMENT_FIELDS = [
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute", "compliment_list",
    "compliment_note", "compliment_plain", "compliment_cool", "compliment_funny", "compliment_writer",
    "compliment_photos",
]


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BUSINESS = _struct([
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S), ("postal_code", S),
    ("latitude", D), ("longitude", D), ("stars", D), ("review_count", L), ("is_open", L),
    ("categories", S),
    ("attributes", _struct([(f, S) for f in ATTRIBUTE_FIELDS])),
    ("hours", _struct([(f, S) for f in WEEKDAYS])),
])

CHECKIN = _struct([("business_id", S), ("date", S)])

REVIEW = _struct([
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D), ("useful", L),
    ("funny", L), ("cool", L), ("text", S), ("date", S),
])

USER = _struct([
    ("user_id", S), ("name", S), ("review_count", L), ("member_since", S), ("friends", S),
    ("elite", S), ("useful", L), ("funny", L), ("cool", L), ("fans", L), ("average_stars", D),
    *[(f, L) for f in COMPLIMENT_FIELDS],
])

TIP = _struct([("user_id", S), ("business_id", S), ("text", S), ("date", S), ("compliment_count", L)])

BUSINESS_JSON = _struct([("line_id", L), ("line", S)])

# Raw table name -> declared schema. The user entity is stored as the ``visitor`` table.
RAW = {
    "business": BUSINESS,
    "checkin": CHECKIN,
    "review": REVIEW,
    "visitor": USER,
    "tip": TIP,
    "business_json": BUSINESS_JSON,
}

CLEAN_BUSINESS = _struct([
    *[(f.name, f.dataType) for f in BUSINESS.fields if f.name not in ("attributes", "hours")],
    *[(f, S) for f in ATTRIBUTE_FIELDS],
    *[(f, S) for f in WEEKDAYS],
])
STAGED_BUSINESS = _struct([(f.name, f.dataType) for f in BUSINESS.fields if f.name not in ("attributes", "hours")])
CLEAN_CHECKIN = _struct([("business_id", S), ("date", T.DateType())])
CLEAN_REVIEW = _struct([(f.name, T.DateType() if f.name == "date" else f.dataType) for f in REVIEW.fields])
CLEAN_USER = USER
CLEAN_TIP = TIP
STAGED_TIP = _struct([(f.name, T.DateType() if f.name == "date" else f.dataType) for f in TIP.fields])

# Scalar fields of a raw JSON business line: name -> Spark type.
JSON_SCALARS = {
    "business_id": S, "name": S, "address": S, "city": S, "state": S, "postal_code": S,
    "latitude": D, "longitude": D, "stars": D, "review_count": L, "is_open": L, "categories": S,
}
