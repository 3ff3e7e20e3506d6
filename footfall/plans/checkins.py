"""Check-in activity: daily and weekly counts, quiet spells, hour profiles, city leaders,
and the as-of link from each review to the business's latest earlier check-in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import iso_week, iso_year, month_start, to_time
from footfall.functions.text import lowercase
from footfall.plans.reports import daily_checkin_counts


def daily_checkins(checkins: DataFrame) -> DataFrame:
    """Check-ins per lower-cased business ID and non-NULL day."""
    return daily_checkin_counts(checkins)


def weekly_checkins(daily: DataFrame) -> DataFrame:
    """Check-ins per business and ISO week, with the week's share of the business's check-ins.

    The share's denominator is a window over the weekly rows of one business, which number at
    most 53 per year of history, so no partition grows with the check-in volume.
    """
    weekly = (daily.groupBy("business_id", iso_year("day").alias("iso_year"), iso_week("day").alias("iso_week"))
              .agg(F.sum("checkins").alias("checkins")))
    total = F.sum("checkins").over(Window.partitionBy("business_id"))
    return weekly.withColumn("share", F.col("checkins") / total)


def checkin_gaps(daily: DataFrame) -> DataFrame:
    """Per business: active days, first and last day, the longest gap between consecutive active
    days (0 with one day) and the later day of the first such gap (NULL with one day)."""
    days = daily.select("business_id", "day").distinct()
    w = Window.partitionBy("business_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    per = gaps.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
        F.min_by("day", F.when(F.col("gap").isNotNull(), F.struct(-F.col("gap"), F.col("day")))).alias("gap_end"),
    )
    return per


def checkin_hour_profile(raw_checkins: DataFrame) -> DataFrame:
    """Check-ins per weekday (1 = Monday) and hour, counting pieces that are whole valid times."""
    pieces = raw_checkins.distinct().select(
        lowercase("business_id").alias("business_id"), F.explode(F.split("date", ",")).alias("piece"))
    times = pieces.select("business_id", to_time("piece").alias("ts")).where(F.col("ts").isNotNull())
    return (times.groupBy(((F.dayofweek("ts") + 5) % 7 + 1).alias("weekday"), F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("checkins"), F.count_distinct("business_id").alias("businesses")))


def top_businesses_per_city(daily: DataFrame, businesses: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most checked-in businesses per (city, state), ties broken by business ID.

    The rank filter lets the planner keep only the top ``k`` rows per group within each task
    before the shuffle, so a city with most of the businesses does not gather in one task.
    """
    totals = daily.groupBy("business_id").agg(F.sum("checkins").alias("checkins"))
    places = businesses.where(F.col("business_id").isNotNull()).select("city", "state", "business_id").distinct()
    ranked = places.join(totals, "business_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("city", "state").orderBy(F.desc("checkins"), "business_id")))
    return ranked.where(F.col("rank") <= k).select("city", "state", F.col("rank").cast("int"), "business_id", "checkins")


def review_checkin_asof(reviews: DataFrame, daily: DataFrame) -> DataFrame:
    """For each review with a day: the business's latest check-in day on or before it, and the gap in days.

    As-of join on (business, month): each month's check-in days (at most 31) travel with the
    month, together with the last check-in day before that month. A review then needs only the
    row of its own business and month, so the join is an equi-join whose groups are bounded by the
    calendar, not by how many reviews or check-ins a business has.
    """
    months = (daily.select("business_id", "day").distinct()
              .groupBy("business_id", month_start("day").alias("month"))
              .agg(F.array_sort(F.collect_list("day")).alias("days"), F.max("day").alias("month_last")))
    rows = (reviews.where(F.col("date").isNotNull())
            .select("review_id", "business_id", F.col("date").alias("day"))
            .withColumn("month", month_start("day")))
    # Months with check-ins or reviews, per business; "before" is the last check-in day of any
    # earlier month. The window holds one row per active month of one business.
    active = months.join(rows.select("business_id", "month").distinct(), ["business_id", "month"], "full")
    w = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    active = active.withColumn("before", F.max("month_last").over(w)).select("business_id", "month", "days", "before")
    joined = rows.join(active, ["business_id", "month"], "left")
    same_month = F.array_max(F.filter(F.col("days"), lambda d: d <= F.col("day")))
    last = F.coalesce(same_month, F.col("before"))
    return joined.select("review_id", "business_id", "day", last.alias("last_checkin"),
                         F.datediff("day", last).cast("int").alias("days_since"))


def tip_checkin_proximity(raw_checkins: DataFrame, tips: DataFrame) -> DataFrame:
    """For each tip with a valid time: the nearest check-in time at the same business on the same
    day (earlier or later) and the gap in minutes; NULL when that day has no check-in.

    Check-in times travel as one sorted array per (business, day), so each tip meets only its own
    business-day row in an equi-join.
    """
    times = (raw_checkins.distinct()
             .select(lowercase("business_id").alias("business_id"), F.explode(F.split("date", ",")).alias("piece"))
             .select("business_id", to_time("piece").alias("ts")).where(F.col("ts").isNotNull())
             .groupBy("business_id", F.to_date("ts").alias("day"))
             .agg(F.array_sort(F.collect_list("ts")).alias("times")))
    rows = (tips.where(F.col("business_id").isNotNull())
            .select("user_id", "business_id", to_time("date").alias("tip_time"))
            .where(F.col("tip_time").isNotNull()).withColumn("day", F.to_date("tip_time")))
    joined = rows.join(times, ["business_id", "day"], "left")
    gap = lambda t: F.abs(F.timestamp_diff("SECOND", F.col("tip_time"), t))
    nearest = F.aggregate(
        "times", F.lit(None).cast("timestamp_ntz"),
        lambda best, t: F.when(best.isNull() | (gap(t) < gap(best)), t).otherwise(best))
    return joined.select("user_id", "business_id", "tip_time", nearest.alias("nearest_checkin")).withColumn(
        "minutes", (gap(F.col("nearest_checkin")) / 60.0))
