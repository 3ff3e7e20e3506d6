"""Approximate summaries: distinct authors per business, review-length quantiles, and businesses
holding a large share of all check-ins.

Sketches merge map-side, so each task ships one small sketch per group instead of the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import lowercase

# log2 of the HLL sketch size: about 0.8% standard error; groups with few distinct values stay
# in the sketch's exact list and set modes.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_reviewers(reviews: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-NULL authors per reviewed business (exact set of businesses)."""
    return reviews.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("est_authors"))


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per stars value: exact row count and approximate median, 90th and 99th percentile of ``chars``."""
    agg = reviews.groupBy("stars").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("chars", list(QUANTILES), accuracy).alias("q"))
    return agg.select("stars", "n", *[F.col("q")[i].cast("long").alias(name)
                                      for i, name in enumerate(("p50", "p90", "p99"))])


def heavy_checkin_businesses(checkins: DataFrame, share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``share`` of all check-in rows, with their counts and share.

    Per-business counts combine map-side into one partial count per business and task, which is
    cheaper than any sketch here and exact; the total comes from the same counts.
    """
    counts = (checkins.groupBy(lowercase("business_id").alias("business_id"))
              .agg(F.count(F.lit(1)).alias("est_checkins"))).persist()
    total = counts.agg(F.sum("est_checkins")).first()[0] or 0
    heavy = counts.where(F.col("est_checkins") >= F.lit(share * total))
    return heavy.select("business_id", "est_checkins", (F.col("est_checkins") / F.lit(total)).alias("share"))
