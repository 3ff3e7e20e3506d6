"""Near-duplicate reviews by word-trigram Jaccard similarity, found with banded MinHash.

Texts are known by 128-bit hashes, so that buckets and joins carry no text. Buckets and exact
comparisons run over distinct texts; pairs of reviews are formed only at the end, from text pairs
that passed the exact test and from reviews sharing one text. Reviews sharing a frequent text are
paired in several tasks.

Banding: ``bands`` bands of ``rows`` MinHash values each. Two texts meet in some bucket with
probability 1 - (1 - J^rows)^bands; with 10 bands of 5 rows that is above 0.98 at J = 0.8 and
about 0.27 at J = 0.5. Every candidate is then compared exactly, so no pair below the threshold
is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import MISSING, WHITESPACE_RUN
from footfall.session import written

BANDS = 10
ROWS = 5
THRESHOLD = 0.75
#: Reviews of one text that one task pairs with all others of that text.
COPIES = 2000


def shingles(text: Column) -> Column:
    """Distinct word trigrams of a text (lower-cased words); a text under three words is one shingle.

    The trigrams zip three shifted slices of the word array, so the text is split once per row
    rather than once per position.
    """
    words = F.filter(F.split(F.lower(text), WHITESPACE_RUN), lambda w: w != "")
    n = F.size(words)
    k = F.greatest(n - 2, F.lit(1))
    zipped = F.arrays_zip(F.slice(words, 1, k), F.slice(words, 2, k), F.slice(words, 3, k))
    grams = F.transform(zipped, lambda z: F.concat_ws(" ", z.getField("0"), z.getField("1"), z.getField("2")))
    return F.array_distinct(F.when(n >= 3, grams).otherwise(F.array(F.array_join(words, " "))))


def trigram_hashes(text: Column) -> Column:
    """A hash of each word trigram of a text, repeats included; a text under three words has one."""
    words = F.filter(F.split(F.lower(text), WHITESPACE_RUN), lambda w: w != "")
    k = F.greatest(F.size(words) - 2, F.lit(1))
    zipped = F.arrays_zip(F.slice(words, 1, k), F.slice(words, 2, k), F.slice(words, 3, k))
    hashes = F.transform(zipped, lambda z: F.xxhash64(z))
    return F.when(F.size(hashes) > 0, hashes).otherwise(F.array(F.lit(0).cast("long")))


def band_keys(hashes: np.ndarray, starts: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """For each text, whose shingle hashes begin at ``starts``, one key per band: a hash of the band's MinHash values."""
    odd = np.random.default_rng(5).integers(1 << 62, size=(bands, rows, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.zeros((len(starts), bands), np.uint64)
    for band in range(bands):
        for first, second in odd[band]:
            mixed = hashes * first
            mixed ^= mixed >> np.uint64(32)
            mixed *= second
            keys[:, band] = (keys[:, band] ^ np.minimum.reduceat(mixed, starts)) * first
            keys[:, band] ^= keys[:, band] >> np.uint64(29)
    return keys.view(np.int64)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            hashes = batch["hashes"]
            starts = np.concatenate([[0], np.cumsum(hashes.value_lengths().to_numpy())[:-1]]).astype(np.int64)
            keys = band_keys(hashes.flatten().to_numpy().view(np.uint64), starts)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * keys.shape[1]
            yield pa.RecordBatch.from_arrays([batch["tid"], pa.ListArray.from_arrays(offsets, keys.ravel())], ["tid", "keys"])


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def review_near_duplicates(reviews: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(review_id_a, review_id_b, similarity)`` for review pairs with similarity >= ``threshold``."""
    rows = reviews.where(F.col("text") != F.lit(MISSING)).select("review_id", F.unhex(F.md5("text")).alias("tid"), "text")
    hashed = rows.select("tid", trigram_hashes(F.col("text")).alias("hashes"))
    buckets = written(hashed.mapInArrow(_banded, "tid binary, keys array<bigint>").distinct(), "text-bands").select("tid", F.posexplode("keys").alias("band", "key"))
    left, right = (buckets.select(F.col("tid").alias(name), "band", "key") for name in ("ta", "tb"))
    candidates = written(left.join(right, ["band", "key"]).where(F.col("ta") < F.col("tb")).select("ta", "tb").distinct(), "text-pairs")
    wanted = candidates.select(F.explode(F.array("ta", "tb")).alias("tid")).distinct()
    texts = rows.select("tid", "text").join(wanted, "tid", "left_semi").distinct().select("tid", shingles(F.col("text")).alias("sh"))
    sa, sb = (texts.select(F.col("tid").alias(f"t{x}"), F.col("sh").alias(f"s{x}")) for x in "ab")
    similar = written(candidates.join(sa, "ta").join(sb, "tb").select("ta", "tb", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
                      .where(F.col("similarity") >= threshold), "similar-texts")

    # An ID may stand for several texts, as IDs that differ in letter case do once lower-cased. Only its pairs can repeat.
    ids = written(rows.groupBy("review_id").agg(F.collect_set("tid").alias("tids"))
                  .select("review_id", (F.size("tids") > 1).alias("several"), F.explode("tids").alias("tid")), "text-ids")
    one, several = ids.where("NOT several"), ids.where("several")
    back = similar.select(F.col("tb").alias("ta"), F.col("ta").alias("tb"), "similarity")
    repeated = _across(several, similar.unionByName(back), ids).unionByName(_sharing(several, ids)).where("id_a <> id_b")
    once = _across(one, similar, one).unionByName(_sharing(one, one).where("id_a < id_b"))
    return _ordered(once).unionByName(_ordered(repeated).groupBy("review_id_a", "review_id_b").agg(F.max("similarity").alias("similarity")))


def _across(left: DataFrame, similar: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of IDs whose texts are a pair of ``similar``."""
    return (similar.join(left.select(F.col("review_id").alias("id_a"), F.col("tid").alias("ta")), "ta")
            .join(right.select(F.col("review_id").alias("id_b"), F.col("tid").alias("tb")), "tb").select("id_a", "id_b", "similarity"))


def _sharing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of IDs that have the same text. The left IDs of a frequent text are spread over tasks."""
    parts = right.groupBy("tid").agg(F.ceil(F.count(F.lit(1)) / COPIES).cast("int").alias("parts"))
    mine = left.join(parts, "tid").select("tid", F.col("review_id").alias("id_a"), F.pmod(F.xxhash64("review_id"), F.col("parts")).cast("int").alias("part"))
    others = right.join(parts, "tid").select("tid", F.col("review_id").alias("id_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return mine.join(others, ["tid", "part"]).select("id_a", "id_b", F.lit(1.0).alias("similarity"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("id_a", "id_b").alias("review_id_a"), F.greatest("id_a", "id_b").alias("review_id_b"), "similarity")
