"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

1. Every document gets its set of word shingles and a MinHash signature. Documents with equal
   sets become one class, so copies are never paired with each other.
2. Each class is posted under its signature's coordinate-value pairs. Two classes that agree in at
   least ``MIN_MATCHES`` of ``COORDINATES`` coordinates share one of their ``PREFIX`` rarest pairs,
   so only those are followed: each class points to the first class posted under the pair. The
   connected pointers form families; no family's pairs are written out.
3. Within a family, coordinate collisions are counted for blocks of classes. Pairs above the match
   threshold, best first, are confirmed on their full shingle sets; pairs whose classes are already
   linked are skipped, as they can't change a component.

A pair at similarity 0.8 falls short of the match threshold with a probability of about 3 in
100,000. Families larger than a block are compared block by block, over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.common import mapped, stored, texts
from footfall.operators.graph import connected_components

COORDINATES = 32
MIN_MATCHES = 16
PREFIX = COORDINATES - MIN_MATCHES + 1
BLOCK = 256

_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 2**64, COORDINATES, np.uint64) | np.uint64(1)
_TERMS = _RNG.integers(0, 2**64, COORDINATES, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles; a shorter text is one shingle."""
    words = np.array(list(map(xxh3_64_intdigest, text.lower().split())), np.uint64)
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    size = min(width, len(words))
    mixed = np.full(n, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i:i + n]) * _STEP
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate, the least hash; its low five bits tell the coordinate."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 2048):
        hashed = shingles[start:start + 2048, None] * _FACTORS + _TERMS
        np.minimum(least, hashed.min(axis=0), out=least)
    return ((least & ~np.uint64(31)) | np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    def rows(batch):
        sets = [shingle_set(text, width) for text in batch["text"]]
        return {"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "set_sum": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "set_mix": [int(np.bitwise_xor.reduce(s * (s >> np.uint64(7) | np.uint64(1))).view(np.int64)) if len(s) else 0 for s in sets],
                "signature": [signature(s) if len(s) else None for s in sets]}

    return mapped(texts(docs).withColumn("text", F.col("text").cast("binary")), rows,
                  "doc_id bigint, n_shingles bigint, set_sum bigint, set_mix bigint, signature array<bigint>")


def _families(classes: DataFrame) -> DataFrame:
    """``(doc_id, family)`` of the classes that share enough frequent coordinate values with others."""
    posts = classes.select("doc_id", F.explode("signature").alias("pair"))
    shared = posts.groupBy("pair").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    followed = posts.join(shared, "pair").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "pair", "first"))).alias("posts"))
    unshared = F.lit(COORDINATES) - F.size("posts")
    pointers = followed.select("doc_id", F.explode(F.slice("posts", F.lit(1), F.greatest(F.lit(0), F.lit(PREFIX) - unshared))).alias("post"))
    edges = pointers.select(F.col("doc_id").alias("src"), F.col("post.first").alias("dst")).where("src != dst").distinct()
    edges = stored(edges, "signature-pointers")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return connected_components(nodes, edges).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def _confirmed(width: int, percent: int):
    """Links of one pair of blocks (or within one block) as a forest over its classes."""
    def links(group: pa.Table) -> pa.Table:
        ids, blocks = group["doc_id"].to_numpy(), group["block"].to_numpy()
        signatures = np.array(group["signature"].to_pylist(), np.int64)
        texts_, sets, parent = group["text"], {}, list(range(len(ids)))

        def root(x):
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        def full_set(x):
            if x not in sets:
                sets[x] = shingle_set(texts_[x].as_py(), width)
            return sets[x]

        matches = np.zeros((len(ids), len(ids)), np.uint8)
        for i in range(COORDINATES):
            matches += signatures[:, i, None] == signatures[None, :, i]
        a, b = np.nonzero(np.triu(matches >= MIN_MATCHES, 1))
        if blocks[0] != blocks[-1] or len(set(blocks)) > 1:
            across = blocks[a] != blocks[b]
            a, b = a[across], b[across]
        found = []
        for i in np.argsort(-matches[a, b].astype(np.int16), kind="stable"):
            x, y = int(a[i]), int(b[i])
            if root(x) == root(y):
                continue
            s, t = full_set(x), full_set(y)
            if 100 * min(len(s), len(t)) < percent * max(len(s), len(t)):
                continue
            common = len(np.intersect1d(s, t, assume_unique=True))
            if 100 * common >= percent * (len(s) + len(t) - common):
                parent[root(x)] = root(y)
                found.append((ids[x], ids[y]))
        return pa.table({"src": pa.array([x for x, _ in found], pa.int64()), "dst": pa.array([y for _, y in found], pa.int64())})

    return links


def _links(docs: DataFrame, classes: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = (families.join(sizes, "family").withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")))
    members = placed.join(classes.select("doc_id", "signature"), "doc_id").join(texts(docs).dropDuplicates(["doc_id"]), "doc_id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = (members.select("family", "block", other, "doc_id", "signature", F.col("text").cast("binary").alias("text"))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return (paired.groupBy("family", "low", "high")
            .applyInArrow(_confirmed(width, percent), "src bigint, dst bigint"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``width``-word shingles (A-Z lower-cased, words
    separated by ASCII white space) share at least ``percent`` percent of their union.
    ``component_id`` is the least document reachable over links, which is the one kept. A text
    with fewer words is one shingle. Documents without words or without a ``doc_id`` link with nothing.
    """
    signed = stored(_signatures(docs, width), "signatures")
    key = ["n_shingles", "set_sum", "set_mix"]
    linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(linkable.groupBy(*key).agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "shingle-classes")
    families = stored(_families(classes), "signature-families")
    links = stored(_links(docs, classes, families, width, percent), "confirmed-links")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    components = connected_components(nodes, links).withColumnRenamed("node", "doc_id")
    labels = stored(classes.drop("signature").join(components, "doc_id", "left")
                    .select(*key, F.coalesce("component", "doc_id").alias("component_id")), "class-components")
    alone = signed.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (linkable.join(labels, key).select("doc_id", "n_shingles", "component_id").unionByName(alone)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
