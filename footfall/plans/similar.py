"""Businesses with the most similar category sets (Jaccard index), five per business, exactly.

Businesses with equal sets are one class. The classes are split into blocks, and each task compares
one block with another. It keeps the few best classes for each class, so no pairs are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.businesses import category_list
from footfall.session import checkpoint_root

TOP = 5
#: Classes in a block that looks for similar ones, and in a block that is searched.
LOOKING, SEARCHED = 1 << 13, 1 << 15


def category_sets(businesses: DataFrame) -> DataFrame:
    """``(business_id, cats)``: the sorted union of a business's categories over its rows."""
    rows = businesses.where(F.col("business_id").isNotNull()).select("business_id", category_list().alias("c"))
    sets = rows.groupBy("business_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("c")))).alias("cats"))
    return sets.where(F.size("cats") > 0)


def _best_in_block(looking: pa.Table, searched: pa.Table, places: int) -> pa.Table:
    """The first ``places`` searched classes for each looking class, by similarity, then name."""
    searched = searched.sort_by("class").combine_chunks()
    sizes = pc.list_value_length(searched["cats"]).to_numpy()
    cats = pc.list_flatten(searched["cats"]).combine_chunks().dictionary_encode()
    codes = cats.indices.to_numpy()
    owners = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(codes, kind="stable")]
    having = dict(zip(cats.dictionary.to_pylist(), np.split(owners, np.cumsum(np.bincount(codes))[:-1]))) if len(codes) else {}
    a, b, similarity = [], [], []
    for i, own in enumerate(looking["cats"].to_pylist()):
        shared = [having[c] for c in own if c in having]
        if not shared:
            continue
        common = np.bincount(np.concatenate(shared), minlength=len(sizes))
        score = common / (sizes + len(own) - common)
        # The last place among the first thousand can only rise, so whatever is below it is out.
        some = score[:1024]
        least = np.partition(some, -places)[-places] if len(some) > places else 0
        found = np.flatnonzero((score >= least) & (common > 0))
        found = found[np.argsort(-score[found], kind="stable")[:places]]
        a.append(np.full(len(found), i))
        b.append(found)
        similarity.append(score[found])
    a, b, similarity = (np.concatenate([np.zeros(0, t), *x]) for t, x in ((np.int64, a), (np.int64, b), (np.float64, similarity)))
    return pa.table({"a": looking["class"].take(pa.array(a)), "b": searched["class"].take(pa.array(b)), "similarity": similarity})


def similar_classes(classes: DataFrame, places: int) -> DataFrame:
    """``(a, b, similarity)``: for each class ``a``, the first ``places`` classes with a category in common, itself included."""
    n = classes.count()
    rows, columns = (max(1, -(-n // size)) for size in (LOOKING, SEARCHED))
    block = lambda count: F.pmod(F.xxhash64("class"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    looking = classes.select("class", "cats", block(rows).alias("row"), every(columns).alias("column"))
    searched = classes.select("class", "cats", every(rows).alias("row"), block(columns).alias("column"))
    best = looking.groupBy("row", "column").cogroup(searched.groupBy("row", "column")).applyInArrow(
        lambda left, right: _best_in_block(left, right, places), "a string, b string, similarity double")
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    return best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places).drop("place")


def similar_businesses(businesses: DataFrame, k: int = TOP) -> DataFrame:
    """``(business_id, rank, other_id, similarity)`` for the ``k`` most similar other businesses."""
    checkpoint_root(businesses.sparkSession)
    sets = category_sets(businesses).checkpoint()
    # A business may be on its own class's list, hence one place more.
    first = Window.partitionBy("cats").orderBy("business_id")
    classes = (sets.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
               .groupBy("cats").agg(F.array_sort(F.collect_list("business_id")).alias("ids"))
               .select(F.col("ids")[0].alias("class"), "cats", "ids").checkpoint())

    # A class is named by its first business, so the first businesses are all in the first classes.
    others = similar_classes(classes, k + 1).join(classes.select(F.col("class").alias("b"), "ids"), "b")
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "other_id")
    best = (others.select("a", "similarity", F.explode("ids").alias("other_id"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place"))
    members = sets.join(classes.select("cats", F.col("class").alias("a")), "cats").select("business_id", "a")
    order = Window.partitionBy("business_id").orderBy(F.desc("similarity"), "other_id")
    return (members.join(best, "a").where(F.col("business_id") != F.col("other_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("business_id", "rank", "other_id", "similarity"))
