"""Phrases of two and three words that occur together far more often than apart, per language.

The counts come from stripes: each prefix of two words keys a counter of the words that follow it,
the end of a piece among them. Tasks build stripes over some million words at a time, equal
prefixes meet by a shuffle, and their counters are added up. A stripe then holds all there is to know
about its prefix: the longer phrases it starts, its own frequency (the total), and the most frequent
of the longer phrases, which may make it redundant.

Words that are too rare for any phrase end a piece. A bit map of fixed size tells them apart: where the
vocabulary outgrows it, some rare words pass and are counted for nothing, but no phrase is lost.

A prefix of two very frequent words has too many followers for one task, so its stripe is dealt over
several by the following word. There are at most a few hundred such words, whatever the size of the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.common import stored

#: Words counted at once by a task; three word numbers below this fit into 63 bits.
BLOCK_WORDS = 1 << 19
#: Words of the corpus whose stripes one task adds up.
TASK_WORDS = 1 << 20
#: A word that makes up more than one in so many words is very frequent.
FREQUENT = 500
#: Tasks that share the followers of a prefix of two very frequent words.
SHARES = 64

#: Bits of the map of words that are frequent enough for a phrase (16 MB).
MAP_BITS = 1 << 27

_PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_PLAIN = bytes(10 if c in _PIECE_ENDS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_STRIPES = pa.schema([("prefix", pa.string()), ("followers", pa.string())])
_TOTALS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("f", pa.int64()), ("longer", pa.int64())])


class _Words:
    """Words of texts as numbers; 0 stands between pieces."""

    def __init__(self):
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b"\n"], self.numbers[b""]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        words = text.encode().translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
        codes = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self.parts += [codes[codes != 1], np.zeros(1, np.int64)]
        self.size += len(words)

    def take(self) -> tuple[pa.Array, np.ndarray]:
        codes = np.concatenate([*self.parts, np.zeros(2, np.int64)])
        return pa.array([b"", b"", *list(self.numbers)[2:]], pa.binary()).cast(pa.string()), codes


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """The words of each language, some million at a time."""
    open_: dict[str, _Words] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            words = open_.setdefault(lang, _Words())
            size -= words.size
            words.add(text.as_py())
            size += words.size
            if size >= BLOCK_WORDS:
                yield from ((lang, *words.take()) for lang, words in open_.items())
                open_, size = {}, 0
    yield from ((lang, *words.take()) for lang, words in open_.items())


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, f`` of all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in _blocks(batches):
            counts = np.bincount(codes, minlength=len(words))[2:]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), words[2:], pa.array(counts)], ["lang", "word", "f"])

    return docs.mapInArrow(run, "lang string, word string, f bigint").groupBy("lang", "word").agg(F.sum("f").alias("f"))


def word_map(words: DataFrame) -> np.ndarray:
    """A bit map of the hashes of ``words``."""
    slot = F.crc32(F.col("word").cast("binary")) % MAP_BITS
    # The functions number bits from 1 and put 32768 of them into a bucket.
    buckets = words.groupBy(F.bitmap_bucket_number(slot + 1).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)).alias("bits"))
    found = np.zeros(MAP_BITS // 8, np.uint8)
    for row in buckets.collect():
        found[(row.bucket - 1) * 4096:row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return found


def stripes(docs: DataFrame, known: np.ndarray, frequent: list[str]) -> DataFrame:
    """``prefix, followers``: counters of the words after each two, as ``word count word count ...``.

    A prefix is the language, the share and two words, one a line. Words that aren't ``known`` count as the end of a piece, which is
    the empty word. Prefixes of two ``frequent`` words have a stripe for each share from 1, others one with share 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in _blocks(batches):
            hot = pc.is_in(words, pa.array(frequent, pa.string())).to_numpy(zero_copy_only=False)
            slots = np.fromiter((crc32(word.as_py().encode()) % MAP_BITS for word in words), np.int64, len(words))
            numbers = np.where(shared.value[slots >> 3] >> (slots & 7) & 1, np.arange(len(words)), 0)
            numbers[:2] = 0
            codes = numbers[codes]
            first, second, third = codes[:-2], codes[1:-1], codes[2:]
            some = (first > 0) & (second > 0)
            if not some.any():
                continue
            size = len(words)
            pairs, pair = np.unique(first[some] * size + second[some], return_inverse=True)
            keys, counts = np.unique(pair * size + third[some], return_counts=True)
            pair, third = keys // size, keys % size
            share = np.zeros(len(keys), np.int32)
            spread = np.flatnonzero((hot[pairs // size] & hot[pairs % size])[pair])
            share[spread] = [1 + crc32(word.encode()) % SHARES for word in words.take(pa.array(third[spread])).to_pylist()]
            order = np.lexsort((share, pair)) if len(spread) else slice(None)
            pair, third, share, counts = pair[order], third[order], share[order], counts[order]
            starts = np.flatnonzero(np.r_[True, (np.diff(pair) != 0) | (np.diff(share) != 0)])
            entries = pc.binary_join_element_wise(words.take(pa.array(third)), pa.array(counts).cast(pa.string()), " ")
            followers = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[starts, len(pair)], pa.int32()), entries), " ")
            heads = pairs[pair[starts]]
            prefixes = pc.binary_join_element_wise(pa.scalar(lang), pa.array(share[starts]).cast(pa.string()), words.take(pa.array(heads // size)), words.take(pa.array(heads % size)), "\n")
            yield from pa.table([prefixes, followers], schema=_STRIPES).to_batches(max_chunksize=1 << 16)

    return docs.mapInArrow(run, "prefix string, followers string")


def phrase_counts(merged: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, words, f, longer`` of the phrases that occur ``least`` times, from stripes dealt by prefix.

    ``longer`` is the frequency of the most frequent phrase that has one word more.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=_STRIPES).combine_chunks()
        if not table.num_rows:
            return
        heads = table["prefix"].combine_chunks().dictionary_encode()
        parts = pc.split_pattern(table["followers"], " ").combine_chunks()
        owner = np.repeat(heads.indices.to_numpy(), np.diff(parts.offsets.to_numpy()) // 2)
        flat = parts.flatten()
        even = np.arange(0, len(flat), 2)
        words = flat.take(pa.array(even)).dictionary_encode()
        counts = flat.take(pa.array(even + 1)).cast(pa.int64()).to_numpy()
        size = len(words.dictionary)
        keys = owner.astype(np.int64) * size + words.indices.to_numpy()
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
        counts, keys = np.add.reduceat(counts[order], starts), keys[order][starts]
        owner, word = keys // size, keys % size
        firsts = np.flatnonzero(np.r_[True, np.diff(owner) != 0])
        total = np.add.reduceat(counts, firsts)
        extends = (words.dictionary.take(pa.array(word)).to_numpy(zero_copy_only=False) != "") & (counts >= least)
        longer = np.maximum.reduceat(np.where(extends, counts, 0), firsts)
        rows = []
        partial = ~pc.match_substring_regex(heads.dictionary, r"\n0\n[^\n]*\n[^\n]*$").to_numpy(zero_copy_only=False)  # totals of shares are added up later
        kept = (total >= least) | partial[owner[firsts]]
        for head, f, more in zip(heads.dictionary.take(pa.array(owner[firsts][kept])).to_pylist(), total[kept].tolist(), longer[kept].tolist()):
            lang, _, first, second = head.rsplit("\n", 3)
            rows.append((lang, f"{first} {second}", 2, f, more))
        for head, third, f in zip(heads.dictionary.take(pa.array(owner[extends])).to_pylist(), words.dictionary.take(pa.array(word[extends])).to_pylist(), counts[extends].tolist()):
            lang, _, first, second = head.rsplit("\n", 3)
            rows += [(lang, f"{first} {second} {third}", 3, f, 0), (lang, f"{second} {third}", 2, 0, f)]
        for i in range(0, len(rows), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows[i:i + (1 << 16)]), _TOTALS)], schema=_TOTALS)

    return (merged.mapInArrow(run, "lang string, phrase string, words int, f bigint, longer bigint")
            .groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"), F.max("longer").alias("longer")).where(F.col("f") >= least))


def collocations(docs: DataFrame, least: int = 10, best: int = 2000, redundant_percent: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of the ``best`` phrases of each language.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends; phrases are two or three words
    of one piece. ``a`` is the phrase's frequency, at least ``least``; ``l`` and ``r`` those of its two parts, cut where
    the score is lowest; ``n`` all words of the language. The score is a million times a * a / (l * r), rounded down.
    A phrase goes if a longer one around it has ``redundant_percent`` of its frequency. Equal scores rank by frequency, then by
    the phrase's bytes. A NULL language is ``und``; NULL and empty texts have no words.
    """
    own = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(word_counts(own), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    n = totals.agg(F.sum("n")).first()[0] or 0
    frequent = sorted({row.word for row in words.where(F.col("f") * FREQUENT > n).collect()})
    tasks = max(own.sparkSession.sparkContext.defaultParallelism, -(-n // TASK_WORDS))
    known = word_map(words.where(F.col("f") >= least))
    merged = stripes(own, known, frequent).repartition(tasks, "prefix")
    phrases = stored(phrase_counts(merged, least), "phrase-counts")
    parts = phrases.select("lang", "phrase", "f").union(words.where(F.col("f") >= least).select("lang", "word", "f"))
    cut = F.expr("""explode(transform(sequence(1, words - 1), k -> struct(
        k, substring_index(phrase, ' ', k) as left, substring_index(phrase, ' ', k - words) as right)))""")
    cuts = (phrases.where(F.col("longer") * 100 < F.col("f") * redundant_percent).select("lang", "phrase", F.col("f").alias("a"), cut.alias("cut"))
            .select("lang", "phrase", "a", "cut.*"))
    score = F.expr("(cast(1000000 as decimal(7, 0)) * (cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
