"""Exact deduplication in two passes with a Bloom filter.

The first pass hashes every normalised text and sets bits in a Bloom filter that remembers, for
each bit, whether it was set once or again. The second pass asks it which hashes can occur twice.
Only those rows are shuffled and grouped by their full SHA-256; all others pass straight through.
A false positive costs one shuffled row and never changes the result.

The filter takes 16 bits a row up to 32 MB, which bounds what is broadcast. Beyond 16 million rows
it answers "maybe" more often, and in the end all hashes (never texts) are grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.common import SPACE, stored, texts

SEGMENT_BITS = 1 << 16
MAX_SEGMENTS = 1 << 12
BITS_PER_ROW = 16
PROBES = 4

_BITS = pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("again", pa.binary())])


def text_hashes(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_sha256)`` of each text with every white-space run as one space."""
    return texts(docs).select("doc_id", F.sha2(F.regexp_replace("text", SPACE + "+", " "), 256).alias("text_sha256"))


def _located(hashes: DataFrame, segments: int) -> DataFrame:
    """Add the filter segment of each hash and the long whose four 16-bit parts are its bits there."""
    return hashes.withColumns({
        "segment": F.pmod(F.xxhash64("text_sha256"), F.lit(segments)).cast("int"),
        "bits": F.xxhash64("text_sha256", F.lit(1))})


def _positions(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(bits).view("<u2").reshape(-1, PROBES).astype(np.int64)


def _set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter segments of one task's rows."""
    once: dict[int, np.ndarray] = {}
    again: dict[int, np.ndarray] = {}
    for batch in batches:
        segment, bits = batch["segment"].to_numpy(), batch["bits"].to_numpy()
        order = np.argsort(segment, kind="stable")
        starts = np.flatnonzero(np.diff(segment[order], prepend=-1))
        for part in np.split(order, starts[1:]) if len(order) else []:
            key = int(segment[part[0]])
            seen = once.setdefault(key, np.zeros(SEGMENT_BITS, bool))
            repeated = again.setdefault(key, np.zeros(SEGMENT_BITS, bool))
            distinct, count = np.unique(bits[part], return_counts=True)
            at = _positions(distinct)
            repeated[at[(count > 1) | seen[at].all(axis=1)]] = True
            seen[at] = True
    yield from _packed(once, again)


def _merge_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge segments that several tasks set: a bit that two of them set was set again."""
    once: dict[int, np.ndarray] = {}
    again: dict[int, np.ndarray] = {}
    for batch in batches:
        for key, a, b in zip(batch["segment"].to_pylist(), batch["once"].to_pylist(), batch["again"].to_pylist()):
            a, b = (np.unpackbits(np.frombuffer(x, np.uint8), bitorder="little").astype(bool) for x in (a, b))
            if key in once:
                again[key] |= b | (once[key] & a)
                once[key] |= a
            else:
                once[key], again[key] = a, b
    yield from _packed(once, again)


def _packed(once: dict[int, np.ndarray], again: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for key in once:
        parts = (np.packbits(x[key], bitorder="little").tobytes() for x in (once, again))
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(([key], *([p] for p in parts)), _BITS)], schema=_BITS)


def _as_longs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [np.frombuffer(x, "<i8") for x in batch["again"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["segment"], pa.array(words, pa.list_(pa.int64()))], ["segment", "again"])


def possibly_repeated(hashes: DataFrame, segments: int) -> DataFrame:
    """``hashes`` with ``maybe``: false where the Bloom filter rules out a second equal hash."""
    located = _located(hashes, segments)
    schema = "segment int, once binary, again binary"
    merged = (located.select("segment", "bits").mapInArrow(_set_bits, schema)
              .repartition("segment").mapInArrow(_merge_bits, schema))
    bits = merged.mapInArrow(_as_longs, "segment int, again array<bigint>")
    tests = []
    for i in range(PROBES):
        at = F.shiftrightunsigned("bits", 16 * i).bitwiseAND(F.lit(SEGMENT_BITS - 1)).cast("int")
        tests.append(F.getbit(F.get("again", F.shiftright(at, 6)), at.bitwiseAND(F.lit(63))) == 1)
    maybe = tests[0] & tests[1] & tests[2] & tests[3]
    return (located.join(F.broadcast(bits), "segment", "left")
            .select("doc_id", "text_sha256", F.coalesce(maybe, F.lit(False)).alias("maybe")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after each white-space run becomes one space; NULL
    is the empty text. The least ``doc_id`` of a group of equal texts stays. Rows that repeat a
    ``doc_id`` and its text share one verdict; a group without any ``doc_id`` is kept.
    """
    hashes = stored(text_hashes(docs), "text-hashes")
    segments, wanted = 1, BITS_PER_ROW * hashes.count()
    while segments < MAX_SEGMENTS and segments * SEGMENT_BITS < wanted:
        segments *= 2
    marked = stored(possibly_repeated(hashes, segments), "text-hashes-marked")
    alone = marked.where("NOT maybe").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    rest = marked.where("maybe")
    groups = stored(rest.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text-groups")
    return (alone.unionByName(rest.join(groups, "text_sha256").select(*alone.columns))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
