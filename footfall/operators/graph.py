"""Graph algorithms over edge DataFrames ``(src, dst)`` of node IDs, which may be strings or numbers.

All algorithms are iterations of joins and aggregations whose per-round work is linear in the
edges; none gathers a neighbourhood into one task or forms all pairs of neighbours. Iterative
algorithms cut their lineage with reliable checkpoints in the session's checkpoint folder, so a
lost executor recomputes at most the rounds since the last checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def numbered(nodes: DataFrame, name: str) -> DataFrame:
    """The distinct ``name`` column with a number ``node`` for each, far shorter to shuffle than a long ID."""
    return _cut(nodes.select(name, F.monotonically_increasing_id().alias("node")))


def _shuffled(df: DataFrame) -> DataFrame:
    """``df``, to be joined by a shuffle: loops that broadcast it each round would gather it on the driver time and again."""
    return df.hint("merge")


def undirected(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as ``(src, dst)`` with ``src < dst``; self-loops removed."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())


def _differs(a: DataFrame, b: DataFrame, cols: list[str]) -> bool:
    """True when two duplicate-free tables differ, found with one full outer join."""
    joined = a.withColumn("_a", F.lit(True)).join(b.withColumn("_b", F.lit(True)), cols, "full_outer")
    return joined.where(F.col("_a").isNull() | F.col("_b").isNull()).limit(1).count() > 0


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least_neighbour = both.groupBy("src").agg(F.min("dst").alias("m")).withColumn("m", F.least("m", "src"))
    return (both.where(F.col("dst") > F.col("src")).join(_shuffled(least_neighbour), "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least_neighbour = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    pointed = oriented.join(_shuffled(least_neighbour), "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = least_neighbour.select("src", F.col("m").alias("dst"))
    return pointed.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, component)`` where ``component`` is the least node ID of the node's component.

    Alternates the large-star and small-star rounds of Kiveris et al. (2014), which converge to
    one star per component centred on its least node within O(log^2 n) rounds.
    """
    current = _cut(undirected(edges))
    for _ in range(max_rounds):
        nxt = _cut(_small_star(_large_star(current)))
        changed = _differs(nxt, current, ["src", "dst"])
        current = nxt
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    pointers = current.groupBy("src").agg(F.min("dst").alias("component"))
    return (nodes.join(pointers, nodes.node == pointers.src, "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             max_iter: int = 500) -> DataFrame:
    """``(node, rank)``: PageRank with uniform teleport; mass of nodes without out-edges is spread
    evenly. Iterates until the largest relative change of any rank is below ``tol``; the
    remaining error is then about ``tol * damping / (1 - damping)`` relative.

    Each iteration is one join of the edges with the current ranks and one aggregation; the
    convergence test and the next dangling mass come from a single small action. The rank table
    is checkpointed every iteration: it is one row per node, far smaller than the edges, and the
    checkpoint keeps each iteration's plan constant in size.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    weights = links.join(links.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg")), "src")
    weights = weights.select("src", "dst", (1.0 / F.col("outdeg")).alias("w")).persist(StorageLevel.MEMORY_AND_DISK)
    has_out = weights.select(F.col("src").alias("node")).distinct().withColumn("_out", F.lit(True))
    base = nodes.join(has_out, "node", "left").select("node", F.coalesce("_out", F.lit(False)).alias("_out"))
    base = _cut(base)
    ranks = base.withColumn("rank", F.lit(1.0 / n))
    dangling = float(base.where(~F.col("_out")).count()) / n
    ranks = _cut(ranks)
    for i in range(1, max_iter + 1):
        contrib = (weights.join(_shuffled(ranks.select(F.col("node").alias("src"), "rank")), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        new = (ranks.join(_shuffled(contrib), "node", "left")
               .select("node", "_out", F.col("rank").alias("_old"),
                       (F.lit((1.0 - damping) / n) + damping * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("rank")))
        new = _cut(new)
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("delta"),
                        F.sum(F.when(~F.col("_out"), F.col("rank")).otherwise(0.0)).alias("dangling")).first()
        ranks = new.drop("_old")
        dangling = float(stats["dangling"] or 0.0)
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    else:
        raise RuntimeError("pagerank did not converge")
    weights.unpersist()
    return ranks.select("node", "rank")


def triangle_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, degree, triangles)`` over the undirected simple graph.

    Edges are oriented from the lower to the higher (degree, ID), which bounds every out-list by
    sqrt(2m). For each oriented edge (u, v), the later part of u's out-list meets the out-list of v;
    their intersection is the set of triangles whose first two corners are u and v, so each triangle
    is found exactly once.
    """
    und = undirected(edges).persist(StorageLevel.MEMORY_AND_DISK)
    ends = und.select(F.col("src").alias("node")).unionAll(und.select(F.col("dst").alias("node")))
    degree = ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    d_src = degree.select(F.col("node").alias("src"), F.col("degree").alias("ds"))
    d_dst = degree.select(F.col("node").alias("dst"), F.col("degree").alias("dd"))
    ranked = und.join(d_src, "src").join(d_dst, "dst")
    forward = F.struct(F.col("ds"), F.col("src")) < F.struct(F.col("dd"), F.col("dst"))
    first, last = F.struct(F.col("ds").alias("degree"), F.col("src").alias("node")), F.struct(F.col("dd").alias("degree"), F.col("dst").alias("node"))
    oriented = ranked.select(F.when(forward, F.col("src")).otherwise(F.col("dst")).alias("u"), F.when(forward, last).otherwise(first).alias("v"))
    out = oriented.groupBy("u").agg(F.array_sort(F.collect_list("v")).getField("node").alias("out"))
    later = (out.select("u", "out", F.posexplode("out").alias("at", "v")).where(F.col("at") + 1 < F.size("out"))
             .select("u", "v", F.slice("out", F.col("at") + 2, F.size("out")).alias("later")))
    meet = (later.join(out.select(F.col("u").alias("v"), F.col("out").alias("out_v")), "v")
            .select("u", "v", F.array_intersect("later", "out_v").alias("w")))
    # Each triangle found at edge (u, v) through w credits u, v and w once; all credits of an
    # edge come from one array, so the intersections are computed once.
    n = F.size("w").cast("long")
    credit = lambda node, t: F.struct(node.alias("node"), t.alias("t"))
    per_edge = F.concat(F.array(credit(F.col("u"), n), credit(F.col("v"), n)),
                        F.transform("w", lambda x: credit(x, F.lit(1).cast("long"))))
    credits = meet.where(F.size("w") > 0).select(F.inline(per_edge))
    tri = credits.groupBy("node").agg(F.sum("t").alias("triangles"))
    result = (nodes.join(degree, "node", "left").join(tri, "node", "left")
              .select("node", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
                      F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))
    return result

#: Least rise of the modularity for which nodes go on moving between groups.
MIN_GAIN = 1e-3


def _settled(nodes: DataFrame, both: DataFrame, ends: int) -> DataFrame:
    """``(node, label, degree)`` after moving single nodes for as long as that raises the modularity
    by over ``MIN_GAIN`` a round.

    ``both`` has each edge in both directions with its weight. Each round, a random half of the nodes
    may move, each to the neighbouring group with the best gain; as the other half rests, neighbours
    don't just swap groups.
    """
    current = nodes.select("node", F.col("node").alias("label"), "degree")
    best, highest, since, turn = current, -float("inf"), 0, 0
    while since < 2:
        near = both.join(_shuffled(current.select(F.col("node").alias("dst"), "label")), "dst").select(F.col("src").alias("node"), "label", "weight")
        own = current.select("node", "label", F.lit(0).cast("long").alias("weight"))
        totals = current.groupBy("label").agg(F.sum("degree").alias("total"))
        options = (near.unionByName(own).groupBy("node", "label").agg(F.sum("weight").alias("weight")).join(_shuffled(totals), "label")
                   .join(_shuffled(current.select("node", F.col("label").alias("own"), "degree")), "node"))
        stays = F.col("label") == F.col("own")
        gain = F.col("weight") - F.col("degree") * (F.col("total") - F.when(stays, F.col("degree")).otherwise(0)) / ends
        moved = options.groupBy("node", "own", "degree").agg(
            F.max_by("label", F.struct(F.round(gain, 9), stays, "label")).alias("target"), F.sum(F.when(stays, F.col("weight"))).alias("inside"))
        may = F.pmod(F.xxhash64("node", F.lit(turn // 2)), F.lit(2)) == turn % 2
        following = _cut(moved.select("node", F.when(may, F.col("target")).otherwise(F.col("own")).alias("label"), "degree", "inside"))
        modularity = (following.agg(F.sum("inside")).first()[0] / ends - totals.agg(F.sum(F.pow(F.col("total") / ends, 2))).first()[0])
        if modularity > highest + MIN_GAIN:
            best, highest, since = current, modularity, 0
        else:
            since += 1
        current, turn = following.select("node", "label", "degree"), turn + 1
    return best


def communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)``: groups with more edges inside than their degrees would give by chance.

    Follows the Louvain method (Blondel et al. 2008): nodes move between groups while that raises
    the modularity; then each group becomes one node, and this repeats until no groups join.
    Nodes without edges stay alone.
    """
    und = undirected(edges)
    both = _cut(und.unionByName(und.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).withColumn("weight", F.lit(1).cast("long")))
    ends = both.count()
    labels = _cut(nodes.select("node", F.col("node").alias("label")))
    if not ends:
        return labels
    level = _cut(both.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree")))
    groups = level.count()
    while True:
        settled = _settled(level, both, ends)
        names = settled.select("node", F.col("label").alias("group"))
        labels = _cut(labels.join(_shuffled(names.withColumnRenamed("node", "label")), "label", "left").select("node", F.coalesce("group", "label").alias("label")))
        level = _cut(settled.groupBy(F.col("label").alias("node")).agg(F.sum("degree").alias("degree")))
        if (fewer := level.count()) == groups:
            return labels
        groups = fewer
        src, dst = (_shuffled(names.select(F.col("node").alias(end), F.col("group").alias(f"{end}_group"))) for end in ("src", "dst"))
        both = _cut(both.join(src, "src").join(dst, "dst").where("src_group <> dst_group")
                    .groupBy(F.col("src_group").alias("src"), F.col("dst_group").alias("dst")).agg(F.sum("weight").alias("weight")))
