"""Cleaning and staging of the five raw entities.

``clean_*`` give the cleaned tables the cleaning job writes; ``stage_*`` give the inputs the
reporting job joins. They differ on purpose: staging keeps the string ``None`` in businesses,
casts tip times to days, and fills missing review text. Every plan first collapses exact
repeated rows over all columns (structs included), so a repeated raw record never multiplies a
count downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import to_day
from footfall.functions.text import lowercase, normalize_place_name, recode, sentinel_or_null_to, word_count
from footfall.operators.relational import flatten_structs, sentinel_and_null_to_missing, string_columns

# State code recoding applied to businesses.
STATE_RECODE = {"XMS": "XX"}
# Fill for a business without categories.
UNKNOWN_CATEGORY = "unknownCategory"


def _normalised_business(rows: DataFrame) -> DataFrame:
    return rows.withColumns({
        "business_id": lowercase("business_id"),
        "city": normalize_place_name("city"),
        "state": recode("state", STATE_RECODE),
        "latitude": F.round("latitude", 2),
        "longitude": F.round("longitude", 2),
        "categories": F.coalesce(F.col("categories"), F.lit(UNKNOWN_CATEGORY)),
    })


def stage_business(raw: DataFrame) -> DataFrame:
    """Businesses for the reports: normalised IDs, city, state, coordinates and categories; no nested records."""
    return _normalised_business(raw.distinct()).drop("attributes", "hours")


def business_rows(rows: DataFrame, nested: tuple[str, ...] = ("attributes", "hours")) -> DataFrame:
    """Row-wise business cleaning: as staged, with attribute and hour fields lifted to columns, then
    ``None`` and NULL mapped to ``NA`` in every string column except the ID."""
    flat = flatten_structs(_normalised_business(rows), [c for c in nested if c in rows.columns])
    return sentinel_and_null_to_missing(flat, exclude=("business_id",))


def clean_business(raw: DataFrame, nested: tuple[str, ...] = ("attributes", "hours")) -> DataFrame:
    """Businesses deduplicated and cleaned; see :func:`business_rows`."""
    return business_rows(raw.distinct(), nested)


def clean_checkin(raw: DataFrame) -> DataFrame:
    """Packed check-in rows deduplicated and unpacked; see :func:`checkin_rows`."""
    return checkin_rows(raw.distinct())


def checkin_rows(rows: DataFrame) -> DataFrame:
    """One row per check-in time: packed rows split at every comma, each piece cast to its day.

    A NULL string gives no row; a piece that is not a valid day gives a NULL day. The business ID
    keeps its case.
    """
    pieces = rows.select("business_id", F.explode(F.split("date", ",")).alias("piece"))
    return pieces.select("business_id", to_day("piece").alias("date"))


def _present(df: DataFrame, exprs: dict) -> dict:
    return {c: e for c, e in exprs.items() if c in df.columns}


def copies_by_key(raw: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The columns ``cols`` of ``raw`` with ``key`` first, for tables whose rows equal in ``key``
    are copies of one record.

    For such tables, collapsing exact repeats of the projection gives the same rows as collapsing
    whole rows and then projecting, so wide columns a plan does not use never reach the shuffle.
    """
    return raw.select(key, *[c for c in cols if c != key])


def review_rows(df: DataFrame) -> DataFrame:
    """Row-wise review cleaning: the three IDs lower-cased, times turned into days.

    Works on any projection of the raw review columns (see :func:`copies_by_key`).
    """
    return df.withColumns(_present(df, {
        "review_id": lowercase("review_id"),
        "user_id": lowercase("user_id"),
        "business_id": lowercase("business_id"),
        "date": to_day("date"),
    }))


def clean_review(raw: DataFrame) -> DataFrame:
    """Reviews deduplicated, with all three IDs lower-cased and times turned into days."""
    return review_rows(raw.distinct())


def staged_review_rows(df: DataFrame) -> DataFrame:
    """Row-wise review staging: as :func:`review_rows`, with ``None`` and NULL text filled with ``NA``."""
    cleaned = review_rows(df)
    return cleaned.withColumn("text", sentinel_or_null_to("text")) if "text" in df.columns else cleaned


def stage_review(raw: DataFrame) -> DataFrame:
    """Reviews for the reports: as cleaned, with ``None`` and NULL text filled with ``NA``."""
    return staged_review_rows(raw.distinct())


def review_text_sizes(raw: DataFrame) -> DataFrame:
    """``(review_id, stars, chars, words)`` of the staged reviews.

    Texts are measured before repeats collapse, so only their sizes are shuffled.
    """
    text = sentinel_or_null_to("text")
    return raw.select("review_id", "stars", F.length(text).alias("chars"), word_count(text).alias("words")).distinct()


def review_columns(raw: DataFrame, cols: list[str]) -> DataFrame:
    """Staged reviews restricted to ``cols`` (plus ``review_id``), deduplicated on that projection."""
    return stage_review(copies_by_key(raw, "review_id", cols))


def busy_days(raw: DataFrame, task_rows: int = 1_000_000, key: str = "business_id", day: str = "date") -> DataFrame | None:
    """``(business_id, day, parts)`` of the business-days with more rows than one task should hold, or None without any.

    They are counted on the rows whose hash falls into a fixed share, about a thousand for such a day. The
    count only decides how many tasks share a day, never what is counted in it. There are at most as many
    busy days as ``task_rows`` fits into the table, so the result is small enough to broadcast.
    """
    one_in = max(1, task_rows // 1000)
    share = raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(one_in)) == 0)
    rows = F.count(F.lit(1)) * one_in
    busy = (share.groupBy(lowercase(key).alias("business_id"), to_day(day).alias("day"))
            .agg(F.ceil(rows / task_rows).cast("int").alias("parts")).where("parts > 1")).toArrow()
    return raw.sparkSession.createDataFrame(busy) if busy.num_rows else None


def by_business_day(raw: DataFrame, plan, busy: DataFrame | None, key: str = "business_id", day: str = "date") -> DataFrame:
    """Apply a deduplicating staging ``plan`` so that its output is hash-partitioned by the
    lower-cased business ID and the day.

    The derived keys are added before the deduplication; they are functions of the raw values,
    so grouping on them as well leaves the groups unchanged, while the shuffle that removes
    repeats also places each (business, day) in one partition. Counts per business and day and
    joins on them then reuse that partitioning instead of shuffling again.

    If there are ``busy`` days (see :func:`busy_days`), rows also get a ``day_part`` and are partitioned by it too, so that
    no task gets all rows of such a day. All other days have the one part 0.
    """
    keyed = raw.withColumns({"_key": lowercase(key), "_day": to_day(day)})
    if busy is None:
        staged = plan(keyed.repartition("_key", "_day"))
    else:
        staged = plan(_in_parts(keyed, busy, raw.columns).repartition("_key", "_day", "day_part"))
    return staged.withColumns({key: F.col("_key"), day: F.col("_day")}).drop("_key", "_day")


def _in_parts(keyed: DataFrame, busy: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``day_part``, by a hash of ``cols`` so that repeated rows stay together."""
    days = busy.select(F.col("business_id").alias("_busy_key"), F.col("day").alias("_busy_day"), F.col("parts").alias("_parts"))
    same_day = keyed["_key"].eqNullSafe(days["_busy_key"]) & keyed["_day"].eqNullSafe(days["_busy_day"])
    part = F.coalesce(F.pmod(F.xxhash64(F.lit("part"), *cols), F.col("_parts")), F.lit(0)).cast("int")
    return keyed.join(F.broadcast(days), same_day, "left").withColumn("day_part", part).drop(*days.columns)


def clean_user(raw: DataFrame) -> DataFrame:
    """Users deduplicated, the ID lower-cased, ``None`` and NULL strings mapped to ``NA`` (the ID excepted)."""
    return user_rows(raw.distinct())


def user_rows(rows: DataFrame) -> DataFrame:
    return sentinel_and_null_to_missing(rows.withColumn("user_id", lowercase("user_id")), exclude=("user_id",))


def user_columns(raw: DataFrame, cols: list[str]) -> DataFrame:
    """Cleaned users restricted to ``cols`` (plus ``user_id``), deduplicated on that projection."""
    return clean_user(copies_by_key(raw, "user_id", cols))


def clean_tip(raw: DataFrame) -> DataFrame:
    """Tips deduplicated, both IDs lower-cased (NULL IDs stay NULL), ``None`` and NULL text and date mapped to ``NA``."""
    return tip_rows(raw.distinct())


def tip_rows(rows: DataFrame) -> DataFrame:
    lowered = rows.withColumns({"user_id": lowercase("user_id"), "business_id": lowercase("business_id")})
    return sentinel_and_null_to_missing(lowered, cols=[c for c in string_columns(lowered) if c not in ("user_id", "business_id")])


def stage_tip(raw: DataFrame) -> DataFrame:
    """Tips for the reports: both IDs lower-cased, times turned into days, missing text filled with ``NA``."""
    return raw.distinct().withColumns({
        "user_id": lowercase("user_id"),
        "business_id": lowercase("business_id"),
        "text": sentinel_or_null_to("text"),
        "date": to_day("date"),
    })


def stage_user(raw: DataFrame) -> DataFrame:
    """Users for the reports: the same preparation as the cleaned user table."""
    return clean_user(raw)


def stage_checkin(raw: DataFrame) -> DataFrame:
    """Check-ins for the reports: the same rows as the cleaned check-in table."""
    return clean_checkin(raw)
