"""Packing of tokenised documents into training sequences of equal length and similar cost.

A piece of a document attends only to itself, so its cost is linear in its length plus a
quadratic part. Pieces are placed in descending length, each into the sequence of lowest cost so
far that still has room. A document is cut where it is longer than a sequence, or where no
sequence has room for it any more; so every sequence is full.

Documents are packed in blocks of some million tokens within the task that read them. Nothing is
shuffled, memory is bounded, and a lost task packs its own rows again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.common import texts
from footfall.llm.tokens import byte_encoder

BLOCK_TOKENS = 2_000_000
#: Cost of attention per squared token, where the rest of the model costs 1 a token (width 1024).
QUADRATIC = 1 / 6144

_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def cost(length: int) -> float:
    return length + QUADRATIC * length * length


def pack(lengths: list[int], size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(document, start, length, sequence, offset)`` of the pieces of documents so long.

    All sequences hold ``size`` tokens, but for what remains at the end: it fills sequences of
    a power of two, so no sequence needs padding.
    """
    sequences = 0
    rest = []
    for document, length in enumerate(lengths):
        start = 0
        while length - start >= size:
            yield document, start, size, sequences, 0
            start, sequences = start + size, sequences + 1
        if start < length:
            rest.append((length - start, document, start))
    full, tail = divmod(sum(length for length, _, _ in rest), size)
    room = [size] * full + [1 << bit for bit in reversed(range(tail.bit_length())) if tail >> bit & 1]
    open_: list[list[tuple[float, int]]] = [[] for _ in range(size + 1)]  # by room left: (cost, sequence)
    lowest = np.full(size + 1, np.inf)
    for sequence, left in enumerate(room):
        heappush(open_[left], (0.0, sequence))
        lowest[left] = 0.0
    taken = [0] * len(room)
    for length, document, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        while length:
            left = length + int(lowest[length:].argmin())
            if not open_[left]:
                left = 1 + int(lowest[1:].argmin())
            spent, sequence = heappop(open_[left])
            lowest[left] = open_[left][0][0] if open_[left] else np.inf
            piece = min(length, left)
            yield document, start, piece, sequences + sequence, taken[sequence]
            taken[sequence] += piece
            if left > piece:
                heappush(open_[left - piece], (spent + cost(piece), sequence))
                lowest[left - piece] = open_[left - piece][0][0]
            start, length = start + piece, length - piece


def packed_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    A document is its IDs by the byte-level tokenizer in the file ``tokenizer``, then ``end_id``;
    a NULL or empty text is ``end_id`` alone. ``start`` is the piece's place in its document,
    ``offset`` that in its sequence. Rows that repeat a ``doc_id`` are packed one by one.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(ids: list, encoded: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        columns: list[list] = [[] for _ in _PIECES]
        last = first
        for document, start, length, sequence, offset in pack([len(x) // 4 for x in encoded], size):
            own = encoded[document]
            crc = zlib.crc32(memoryview(own)[4 * start:4 * (start + length)])
            for column, value in zip(columns, (ids[document], start, length, crc, len(own) // 4, first + sequence, offset)):
                column.append(value)
            last = max(last, first + sequence + 1)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES), last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        ids, encoded, tokens = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                encoded.append(encoder.encode(text.as_py()) + end)
                tokens += len(encoded[-1]) // 4
                if tokens >= BLOCK_TOKENS:
                    out, sequence = pieces(ids, encoded, sequence)
                    yield out
                    ids, encoded, tokens = [], [], 0
        if ids:
            yield pieces(ids, encoded, sequence)[0]

    return texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(run, SCHEMA)
