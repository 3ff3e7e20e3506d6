"""Quality rules with robust multivariate outliers per language and source.

Every document gets plain counts, two fixed rules on them, and a vector of transformed ratios.
For each language and source, the minimum covariance determinant (MCD) estimates the centre and
scatter of the three quarters of documents that lie closest together. Documents far from them by
Mahalanobis distance are rejected. The estimate of a source is drawn towards that of its language, the
more the fewer documents it has; other languages have no say.

The estimate takes concentration steps over all documents: distances to the current centre, then
mean and covariance of the closest three quarters. Spark aggregates the moments on each task
before it shuffles them, so a source with a third of all rows is no hot spot.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.common import mapped, stored, texts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"

#: Share of each group's documents whose scatter the estimate minimises.
CORE = 0.75
#: Smallest spread that counts, by feature; without it, a feature that is 0 almost everywhere has no variance.
FLOORS = {"f_length": 0.06, "f_upper": 0.06, "f_marks": 0.08, "f_symbols": 0.08, "f_lines": 0.12, "f_repeats": 0.12}
#: The language's estimate counts as so many documents of each source.
LANGUAGE_WEIGHT = 200
#: Squared distance beyond which a document is rejected: about once in 10^9 for normal features.
MAX_DISTANCE = 54.0
FEATURES = list(FLOORS)
_PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))

_UPPER = bytes(range(65, 91))
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words which the text has twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + WINDOW - max(i, end)
            end = i + WINDOW
    return total


def _measure(text: str) -> tuple[int, ...]:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    return (len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), len(raw) - len(raw.translate(None, _UPPER)), len(raw) - len(raw.translate(None, _MARKS)))


def text_measures(docs: DataFrame) -> DataFrame:
    """The counts of each text, with ``lang`` and ``source``."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]

    def rows(batch):
        measures = np.array([_measure(t) for t in batch["text"]], np.int64).reshape(-1, len(names))
        return {"doc_id": batch["doc_id"], "lang": batch["lang"], "source": batch["source"]} | dict(zip(names, measures.T))

    return mapped(texts(docs, "lang", "source"), rows, "doc_id bigint, lang string, source string, " + ", ".join(f"{n} bigint" for n in names))


def _with_features(measures: DataFrame) -> DataFrame:
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    words = F.greatest(F.col("n_words"), F.lit(1))
    return measures.withColumns({
        "f_length": F.log(chars / words), "f_upper": F.sqrt(F.col("n_upper") / chars), "f_marks": F.sqrt(F.col("n_marks") / chars),
        "f_symbols": F.sqrt(F.col("n_symbols") / words), "f_lines": F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
        "f_repeats": F.sqrt(F.col("n_repeat_words") / words)})


def _solved(moments: DataFrame) -> DataFrame:
    """Centre, inverse scatter and log determinant of each group, from its summed moments."""
    floor = np.diag(np.square(list(FLOORS.values())))
    p = len(FEATURES)

    def solve(frames):
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                mean = np.array(row.sums) / row.n
                square = np.zeros((p, p))
                for (i, j), total in zip(_PAIRS, row.products):
                    square[i, j] = square[j, i] = total / row.n
                scatter = square - np.outer(mean, mean) + floor
                out.append((row.group, row.n, mean, np.linalg.inv(scatter).ravel(), np.linalg.slogdet(scatter)[1]))
            yield pd.DataFrame(out, columns=["group", "n", "mean", "inverse", "log_det"])

    return moments.mapInPandas(solve, "group string, n bigint, mean array<double>, inverse array<double>, log_det double")


def _moments(rows: DataFrame) -> DataFrame:
    return rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.sum(f) for f in FEATURES)).alias("sums"),
        F.array(*(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in _PAIRS)).alias("products"))


def _distances(rows: DataFrame, estimates: DataFrame, how: str = "inner") -> DataFrame:
    p = len(FEATURES)
    gap = [F.col(f) - F.col("mean")[i] for i, f in enumerate(FEATURES)]
    squared = sum((gap[i] * gap[j] * F.col("inverse")[i * p + j] * (1 if i == j else 2) for i, j in _PAIRS), F.lit(0.0))
    return rows.join(estimates, "group", how).withColumn("distance", squared).drop("n", "mean", "inverse", "log_det")


def minimum_covariance(rows: DataFrame, max_steps: int = 30) -> DataFrame:
    """``(group, n, mean, inverse, log_det)``: the MCD estimate over ``group`` and the feature columns.

    Starts from medians and absolute deviations and takes concentration steps until no group's
    log determinant moves by over 0.01.
    """
    medians = rows.groupBy("group").agg(F.array(*(F.percentile_approx(f, 0.5, 2000) for f in FEATURES)).alias("mean"))
    spread = rows.join(medians, "group").groupBy("group", "mean").agg(*(
        F.percentile_approx(F.abs(F.col(f) - F.col("mean")[i]), 0.5, 2000).alias(f"s{i}") for i, f in enumerate(FEATURES)))
    p = len(FEATURES)
    inverse = [1 / (F.pow(1.4826 * F.col(f"s{i}"), 2) + FLOORS[FEATURES[i]] ** 2) if i == j else F.lit(0.0) for i in range(p) for j in range(p)]
    estimates = stored(spread.select("group", "mean", F.array(*inverse).alias("inverse"), F.lit(math.inf).alias("log_det")), "mcd")
    for _ in range(max_steps):
        measured = _distances(rows, estimates)
        cuts = measured.groupBy("group").agg(F.percentile_approx("distance", CORE, 2000).alias("cut"))
        core = measured.join(cuts, "group").where("distance <= cut")
        following = stored(_solved(_moments(core)), "mcd")
        moved = following.join(estimates.select("group", F.col("log_det").alias("before")), "group").agg(F.max(F.col("before") - F.col("log_det"))).first()[0]
        estimates = following
        if moved is None or moved < 0.01:
            break
    return estimates


def distance_limit(n: int) -> float:
    """The squared distance that is as rare as ``MAX_DISTANCE`` if the estimate comes from ``n`` normal documents.

    That distance follows Hotelling's distribution, which is wide for few documents.
    """
    p, free = len(FEATURES), n - len(FEATURES)
    if free <= 0:
        return math.inf

    def log_tail(x: float) -> float:
        term, total = 1.0, 0.0
        for j in range(p // 2):
            total += term
            term *= (free / 2 + j) / (j + 1) * (1 - x)
        return free / 2 * math.log(x) + math.log(total)

    wanted = -MAX_DISTANCE / 2 + math.log(sum((MAX_DISTANCE / 2) ** j / math.factorial(j) for j in range(p // 2)))
    low, high = -2 * MAX_DISTANCE / free, 0.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if log_tail(math.exp(middle)) < wanted else (low, middle)
    return math.expm1(-low) * (n * n - 1) / n


def _drawn_to_language(estimates: DataFrame) -> DataFrame:
    """The estimate of each language and source, mixed with that of the language."""
    p = len(FEATURES)
    names = F.from_json("group", "array<string>")
    whole = estimates.where(F.size(names) == 1).select(F.col("group").alias("whole"), *(F.col(c).alias(f"whole_{c}") for c in ("n", "mean", "inverse")))
    pairs = estimates.where(F.size(names) == 2).drop("log_det").withColumn("whole", F.to_json(F.array(names[0]))).join(whole, "whole")

    def mix(frames):
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                share = row.n / (row.n + LANGUAGE_WEIGHT)
                own, language = (np.linalg.inv(np.reshape(m, (p, p))) for m in (row.inverse, row.whole_inverse))
                gap = row.mean - row.whole_mean
                scatter = share * own + (1 - share) * language + share * (1 - share) * np.outer(gap, gap)
                # Scaled so that one limit holds for languages of any size.
                inverse = np.linalg.inv(scatter) * (MAX_DISTANCE / distance_limit(row.whole_n))
                out.append((row.group, row.whole_mean + share * gap, inverse.ravel()))
            yield pd.DataFrame(out, columns=["group", "mean", "inverse"])

    return pairs.mapInPandas(mix, "group string, mean array<double>, inverse array<double>")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance`` and ``kept``.

    A document fails the fixed rules with under ten words or with over 20 % of its words in
    repeated five-word windows. All others are measured against their language and source (NULL is a
    group of its own). In a language with hardly more documents than features, only the fixed rules
    decide. NULL texts have no words.
    """
    measures = stored(text_measures(docs), "text-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    marked = _with_features(measures).withColumn("base_failed", failed)
    grouped = stored(marked.withColumn("group", F.to_json(F.array("lang", "source"))), "grouped-measures")
    fair = grouped.where("NOT base_failed")
    levels = fair.unionByName(fair.withColumn("group", F.to_json(F.array("lang"))))
    judged = _distances(grouped, _drawn_to_language(minimum_covariance(levels)), "left")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"), "distance")
