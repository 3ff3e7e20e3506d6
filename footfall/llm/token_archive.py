"""Token archive: IDs of a corpus in document order, compressed by static range asymmetric numerals.

Documents are sorted by ID, tokenised and cut into segments of some million IDs; a segment is a row
of the archive, which is a Parquet dataset. A segment has one frequency table, shared by its blocks.
Each block interleaves ``LANES`` coder states (rANS, Duda 2013), so that a step codes as many IDs at
once. Blocks are independent, carry a checksum, and keep the coder's states at checkpoints, from
which decoding can start as well.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.common import texts
from footfall.llm.tokens import word_encoder

SEGMENT_IDS = 4_000_000
BLOCK_IDS = 1 << 20
LANES = 2048
CHECKPOINT_STEPS = 128
SCALE = 18
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(SCALE)
_SLOT = np.uint64((1 << SCALE) - 1)

SCHEMA = ("part int, segment int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, symbols binary, frequencies binary, "
          "blocks array<struct<n: int, crc32: bigint, states: binary, checkpoints: array<int>, words: binary>>")


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct IDs and their frequencies, scaled to sum up to ``2 ** SCALE`` with none at 0."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << SCALE
    scaled = np.maximum(1, counts * (total - len(symbols)) // counts.sum()).astype(np.int64)
    spare = total - int(scaled.sum())
    scaled[np.argmax(scaled)] += spare
    return symbols.astype("<u4"), scaled.astype("<u4")


def encode_block(places: np.ndarray, frequencies: np.ndarray) -> dict:
    """Code a block, given as places in the frequency table, from its end to its start."""
    n = len(places)
    steps = -(-n // LANES)
    grid = np.concatenate([places, np.full(steps * LANES - n, places[-1])]).reshape(steps, LANES)
    frequency = frequencies.astype(np.uint64)
    starts = np.cumsum(frequency) - frequency
    state = np.full(LANES, _LOW)
    words, states, counts = [], [], []
    for step in reversed(range(steps)):
        f = frequency[grid[step]]
        over = state >= f << np.uint64(63 - SCALE)
        words.append((state[over] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        state = np.where(over, state >> _WORD, state)
        whole = state // f
        state = (whole << _BITS) + (state - whole * f) + starts[grid[step]]
        counts.append(len(words[-1]))
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.astype("<u8").tobytes())
    after = np.cumsum(counts[::-1])
    return {"n": n, "states": b"".join(reversed(states)), "words": b"".join(w.tobytes() for w in reversed(words)),
            "checkpoints": [0, *(int(x) for x in after[CHECKPOINT_STEPS - 1:-1:CHECKPOINT_STEPS])]}


def decode_from(block: dict, checkpoint: int, frequencies: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Places in the frequency table from one checkpoint up to the next or the block's end."""
    frequency = frequencies.astype(np.uint64)
    starts = np.cumsum(frequency) - frequency
    state = np.frombuffer(block["states"], "<u8", LANES, checkpoint * LANES * 8).astype(np.uint64)
    words, at = np.frombuffer(block["words"], "<u4"), block["checkpoints"][checkpoint]
    steps = min(CHECKPOINT_STEPS, -(-block["n"] // LANES) - checkpoint * CHECKPOINT_STEPS)
    out = np.empty((steps, LANES), np.int32)
    for step in range(steps):
        slot = state & _SLOT
        place = slots[slot]
        out[step] = place
        state = frequency[place] * (state >> _BITS) + slot - starts[place]
        under = np.flatnonzero(state < _LOW)
        state[under] = state[under] << _WORD | words[at:at + len(under)]
        at += len(under)
    return out.ravel()[:block["n"] - checkpoint * CHECKPOINT_STEPS * LANES]


def encode_segment(ids: np.ndarray) -> dict:
    symbols, frequencies = frequency_table(ids)
    places = np.searchsorted(symbols, ids)
    blocks = [encode_block(places[i:i + BLOCK_IDS], frequencies) | {"crc32": zlib.crc32(ids[i:i + BLOCK_IDS].tobytes())} for i in range(0, len(ids), BLOCK_IDS)]
    return {"n_ids": len(ids), "symbols": symbols.tobytes(), "frequencies": frequencies.tobytes(), "blocks": blocks}


def decode_segment(segment: dict) -> np.ndarray:
    """The segment's IDs; a block that doesn't match its checksum raises an error."""
    symbols, frequencies = (np.frombuffer(segment[k], "<u4") for k in ("symbols", "frequencies"))
    slots = np.repeat(np.arange(len(symbols), dtype=np.int32), frequencies)
    out = []
    for block in segment["blocks"]:
        ids = symbols[np.concatenate([decode_from(block, i, frequencies, slots) for i in range(len(block["checkpoints"]))])]
        if zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError("a block of the token archive doesn't match its checksum")
        out.append(ids)
    return np.concatenate(out)


def write_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the archive of ``docs`` to ``path``, in ascending ``doc_id`` (NULL first).

    A document is its IDs by the tokenizer in the file ``tokenizer``, which must drop white space,
    then ``end_id``; a NULL or empty text is ``end_id`` alone.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(SCHEMA))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        part, segment = TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0

        def row() -> pa.RecordBatch:
            coded = encode_segment(np.frombuffer(b"".join(encoded), "<u4"))
            coded |= {"part": part, "segment": segment, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in encoded]}
            return pa.RecordBatch.from_pylist([coded], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                encoded.append(encoder.encode(text.as_py()) + end)
                size += len(encoded[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield row()
                    doc_ids, encoded, size, segment = [], [], 0, segment + 1
        if doc_ids:
            yield row()

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SCHEMA).write.option("compression", "none").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` (little-endian unsigned 32-bit) of each document of an archive."""
    segments = spark.read.schema(SCHEMA).parquet(path)
    sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (segments.select("part", "segment", within.alias("within")).join(sizes.select("part", before.alias("before")), "part")
              .select("part", "segment", (F.col("before") + F.col("within")).alias("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                segment = batch.slice(i, 1).to_pylist()[0]
                ids = decode_segment(segment)
                ends = np.cumsum(segment["lengths"])
                parts = [ids[e - n:e].tobytes() for n, e in zip(segment["lengths"], ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment["doc_ids"], pa.int64()), pa.array(segment["first"] + ends - segment["lengths"]), pa.array(segment["lengths"], pa.int64()),
                     pa.array(parts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return (segments.join(starts, ["part", "segment"])
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
