"""Stretches of a text that repeat the same few words over and over, and texts without the repeats.

A run is a stretch whose words equal those one period before, as long as it can get. Runs are found
while words are appended. Every completed block of 2^k words is a catcher for its next two to four
block lengths: each appended word completes one window of that length, which two catchers compare
with their own block. An equal window may be half of a square; comparing what stands before and
after both gives the whole run, so squares of one run merge. Equal stretches are told by names of
2^k words, each made from the names of its halves.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.common import mapped, texts

#: Words appended at once.
STRETCH = 1 << 18
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)  # odd multipliers, golden ratio and a prime


class SquareCatcher:
    """Finds the runs of a sequence of word numbers that grows up to ``capacity`` words.

    ``longest`` bounds the length of a run. ``runs`` holds the runs so far as ``{(start, end): period}``.
    """

    def __init__(self, capacity: int, longest: int):
        self.size = 0
        self.longest = longest
        self.names = [np.empty(capacity, np.uint64) for _ in range(max(1, longest.bit_length()))]
        self.runs: dict[tuple[int, int], int] = {}
        self.pending = np.empty((2, 0), np.int64)  # place and period of what reaches the last word and may go on
        self.covered = np.zeros(capacity, np.int64)  # where the farthest run of a short period over each word ends

    def append(self, words: np.ndarray) -> None:
        old, self.size = self.size, self.size + len(words)
        self.names[0][old:self.size] = (words.astype(np.uint64) + np.uint64(1)) * _FIRST
        for level in range(1, len(self.names)):
            half = 1 << level - 1
            first, last = max(0, old - 2 * half + 1), max(0, self.size - 2 * half + 1)
            left, right = (self.names[level - 1][first + x:last + x] for x in (0, half))
            self.names[level][first:last] = ((left ^ left >> np.uint64(31)) * _FIRST ^ right) * _SECOND
        self.runs = {place: period for place, period in self.runs.items() if place[1] != old}
        pending, self.pending = self.pending, np.empty((2, 0), np.int64)
        found = self._merge(*pending)
        for level, names in enumerate(self.names):
            block = 1 << level
            first, last = max(0, old - block + 1), self.size - block + 1
            if last <= first or level and 4 * block > self.longest:
                break
            for start, end, period in found:
                if period <= block:
                    self.covered[start:end] = np.maximum(self.covered[start:end], end)
            found = [run for run in found if run[2] > block]
            windows = np.arange(first, last)
            for back in (2, 3) if level else (1, 2, 3):
                catchers = (windows // block - back) * block
                own = np.searchsorted(catchers, 0)
                hits = own + np.flatnonzero(names[catchers[own:]] == names[windows[own:]])
                # Within a run of a short period, a longer one is a multiple of it.
                hits = hits[self.covered[catchers[hits]] < windows[hits] + block]
                found += self._merge(catchers[hits], windows[hits] - catchers[hits])

    def _merge(self, places: np.ndarray, periods: np.ndarray) -> list[tuple[int, int, int]]:
        """Extend pairs of equal words or blocks, one period apart, to both sides; keep and return the squares."""
        left, right = places.copy(), places.copy()
        for level in reversed(range(len(self.names))):
            block, names = 1 << level, self.names[level]
            some = np.flatnonzero(right + periods + block <= self.size)
            some = some[names[right[some]] == names[right[some] + periods[some]]]
            right[some] += block
            some = np.flatnonzero(left >= block)
            some = some[names[left[some] - block] == names[left[some] - block + periods[some]]]
            left[some] -= block
        ends = right + periods
        open_ = np.flatnonzero(ends == self.size)
        self.pending = np.unique(np.concatenate([self.pending, [left[open_], periods[open_]]], 1), axis=1)
        squares = np.flatnonzero(right - left >= periods)
        found = np.unique(np.stack([left[squares], ends[squares], periods[squares]], 1), axis=0).tolist()
        for start, end, period in found:
            self.runs[start, end] = min(period, self.runs.get((start, end), period))
        return found


def runs_of(texts_words: list[list[bytes]], exponent: int, shortest: int) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of the runs in each text, by start and period."""
    numbers: dict[bytes, int] = {}
    sequence, starts = [], []
    unique = count(1 << 40)  # stands between texts, so that no run crosses from one to the next
    for words in texts_words:
        starts.append(len(sequence))
        for word in words:
            sequence.append(numbers.setdefault(word, len(numbers)))
        sequence.append(next(unique))
    catcher = SquareCatcher(len(sequence), max(map(len, texts_words), default=0))
    codes = np.array(sequence, np.int64)
    for i in range(0, len(codes), STRETCH):
        catcher.append(codes[i:i + STRETCH])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts_words]
    for (start, end), period in catcher.runs.items():
        if end - start >= max(shortest, exponent * period):
            text = bisect_right(starts, start) - 1
            found[text].append((start - starts[text], end - start, period))
    return [sorted(own, key=lambda run: (run[0], run[2])) for own in found]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run has after its first period."""
    gone = bytearray(len(words))
    for start, length, period in runs:
        gone[start + period:start + length] = b"\x01" * (length - period)
    return [word for word, dropped in zip(words, gone) if not dropped] if runs else words


def periodic_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """``doc_id, runs, text`` for each row: its runs and its words without their repeats, joined by spaces.

    A run (``start``, ``length``, ``period``, in words) has at least ``exponent`` periods and ``shortest``
    words. A NULL, empty or blank text has none and becomes the empty text. Rows that repeat a
    ``doc_id`` are looked at one by one.
    """
    def rows(batch):
        out = {"doc_id": batch["doc_id"], "runs": [], "text": []}
        group, size = [], 0

        def finish() -> None:
            for words, runs in zip(group, runs_of(group, exponent, shortest)):
                out["runs"].append([dict(zip(("start", "length", "period"), run)) for run in runs])
                out["text"].append(b" ".join(without_repeats(words, runs)).decode())

        for text in batch["text"]:
            group.append(text.encode().split())
            size += len(group[-1])
            if size >= STRETCH:
                finish()
                group, size = [], 0
        finish()
        return out

    return mapped(texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")), rows,
                  "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest (of equal ones the first), and digests of all runs and of the text without repeats."""
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter"))))
    return (periodic_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.shorter")).alias("period"), F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
