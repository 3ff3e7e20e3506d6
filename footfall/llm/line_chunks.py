"""Removal of passages that repeat across a corpus, line by line.

A chunk is a line with the next one, or a line of many words alone. Where a chunk starts and ends depends
on its own lines only, so a passage has the same chunks wherever it stands. Each chunk of a repeated passage
is repeated too, so the chunks that occur again cover such a passage from its first to its last line. They are
removed after a comparison of their bytes; the first occurrence, by document and place, stays. Blank lines
don't count as lines, but go with the passage around them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.common import mapped, stored, texts

#: A line of more words is a passage of its own.
LONG_LINE = 50


def chunks(lines: list[str]) -> list[tuple[int, int]]:
    """First and last line of each chunk."""
    filled = [i for i, line in enumerate(lines) if line and not line.isspace()]
    return [*zip(filled, filled[1:]), *((i, i) for i in filled if len(lines[i].split()) > LONG_LINE)]


def _hashes(docs: DataFrame) -> DataFrame:
    def rows(batch):
        found = []
        for row, text in zip(batch["row"], batch["text"]):
            lines = text.split("\n")
            found += [(row, start, end, xxh3_64_intdigest("\n".join(lines[start:end + 1]).encode()) - (1 << 63)) for start, end in chunks(lines)]
        return dict(zip(("row", "start", "end", "hash"), zip(*found))) if found else None

    return mapped(docs.select("row", "text"), rows, "row bigint, start int, end int, hash bigint")


def _chunk_texts(docs: DataFrame) -> DataFrame:
    """The chunks at the ``places`` of each row."""
    def rows(batch):
        found = []
        for row, doc_id, text, places in zip(batch["row"], batch["doc_id"], batch["text"], batch["places"]):
            lines = text.split("\n")
            found += [(row, doc_id, p["start"], p["end"], "\n".join(lines[p["start"]:p["end"] + 1])) for p in places]
        return dict(zip(("row", "doc_id", "start", "end", "chunk"), zip(*found))) if found else None

    return mapped(docs.select("row", "doc_id", "text", "places"), rows, "row bigint, doc_id bigint, start int, end int, chunk string")


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_chunks_removed`` for each row; NULL is the empty text.

    Rows without a ``doc_id`` come first in the order that decides which occurrence stays.
    """
    numbered = texts(docs).withColumn("row", F.monotonically_increasing_id())
    hashes = _hashes(numbered)
    repeated = stored(hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated-hashes")
    places = hashes.join(repeated, "hash").groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("places"))
    possible = stored(_chunk_texts(numbered.join(places, "row")).withColumn("hash", F.xxhash64("chunk")), "repeated-chunks")
    # Grouping by the chunk itself compares bytes, so an equal hash alone removes nothing.
    first = stored(possible.groupBy("hash", "chunk").agg(F.min(F.struct("doc_id", "row", "start", "end")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "first-chunks")
    # In a run of equal lines, a chunk that shares a line with the first occurrence is no second one.
    again = (F.col("row") != F.col("first.row")) | (F.col("start") > F.col("first.end"))
    removed = possible.join(first, ["hash", "chunk"]).where(again).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("places"))

    def rows(batch):
        kept = []
        for text, places in zip(batch["text"], batch["places"]):
            if places:
                gone = {i for p in places for i in range(p["start"], p["end"] + 1)}
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            kept.append(text)
        return {"doc_id": batch["doc_id"], "text": kept, "n_chunks_removed": [len(p or ()) for p in batch["places"]]}

    return mapped(numbered.join(removed, "row", "left").select("doc_id", "text", "places"), rows, "doc_id bigint, text string, n_chunks_removed int")
