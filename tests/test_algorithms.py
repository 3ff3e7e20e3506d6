"""Graph, sketch and similarity operators against brute-force versions on small built inputs."""

import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from footfall.operators import graph
from footfall.plans import near_duplicates, sketches, staging
from footfall.sources.tables import RawTables


def _graph(spark, edges, extra_nodes=()):
    nodes = sorted({x for e in edges for x in e} | set(extra_nodes))
    return (spark.createDataFrame([(n,) for n in nodes], "node string"),
            spark.createDataFrame(edges, "src string, dst string"), nodes)


EDGES = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "f"), ("g", "h"), ("h", "i"), ("i", "j"),
         ("j", "g"), ("g", "i"), ("k", "k"), ("b", "a")]


def test_components_on_built_graph(spark):
    nodes, edges, _ = _graph(spark, EDGES, extra_nodes=("z",))
    got = dict(map(tuple, graph.connected_components(nodes, edges).collect()))
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "g", "h": "g",
                   "i": "g", "j": "g", "k": "k", "z": "z"}


def test_triangles_on_built_graph(spark):
    nodes, edges, _ = _graph(spark, EDGES)
    got = {r.node: (r.degree, r.triangles) for r in graph.triangle_counts(nodes, edges).collect()}
    assert got["a"] == (2, 1) and got["c"] == (3, 1) and got["d"] == (1, 0)
    assert got["g"] == (3, 2) and got["i"] == (3, 2) and got["h"] == (2, 1) and got["k"] == (0, 0)


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(3)
    names = [f"n{i}" for i in range(30)]
    edges = sorted({(rnd.choice(names), rnd.choice(names)) for _ in range(70)})
    nodes, edf, order = _graph(spark, edges, extra_nodes=names)
    got = dict(map(tuple, graph.pagerank(nodes, edf).collect()))
    n = len(order)
    links = {(s, d) for s, d in edges if s != d}
    out = {v: sum(1 for s, _ in links if s == v) for v in order}
    r = {v: 1.0 / n for v in order}
    for _ in range(3000):
        dangling = sum(r[v] for v in order if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * (sum(r[s] / out[s] for s, d in links if d == v) + dangling / n) for v in order}
        if max(abs(new[v] - r[v]) for v in order) < 1e-15:
            r = new
            break
        r = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - r[v]) / r[v] for v in order) < 1e-6


def test_approx_distinct_reviewers_bounds(spark, sf001):
    reviews = staging.stage_review(RawTables(spark, sf001).review)
    est = sketches.approx_distinct_reviewers(reviews)
    exact = reviews.groupBy("business_id").agg(F.count_distinct("user_id").alias("exact"))
    for r in est.join(exact, "business_id", "full").collect():
        if r.exact < 100:
            assert r.est_authors == r.exact
        else:
            assert abs(r.est_authors - r.exact) <= 0.05 * r.exact


def test_quantiles_within_rank_bounds(spark, sf001):
    reviews = staging.stage_review(RawTables(spark, sf001).review)
    sizes = staging.review_text_sizes(RawTables(spark, sf001).review)
    got = {r.stars: r for r in sketches.approx_review_length_quantiles(sizes).collect()}
    lengths = {}
    for r in reviews.select("stars", F.length("text").alias("n")).collect():
        lengths.setdefault(r.stars, []).append(r.n)
    for stars, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[stars].n == n
        for q, v in ((0.5, got[stars].p50), (0.9, got[stars].p90), (0.99, got[stars].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_heavy_checkin_businesses_bounds(spark, sf001):
    checkins = staging.clean_checkin(RawTables(spark, sf001).checkin)
    got = {r.business_id: r.est_checkins for r in sketches.heavy_checkin_businesses(checkins).collect()}
    exact = {r[0]: r[1] for r in checkins.groupBy(F.lower("business_id")).count().collect()}
    n = sum(exact.values())
    assert {b for b, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[b] >= 0.009 * n and abs(got[b] - exact[b]) <= 0.001 * n for b in got)


def _shingles(t):
    w = [x for x in re.split(r"\s+", t.lower()) if x]
    return {" ".join(w)} if len(w) < 3 else {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def test_near_duplicates_against_all_pairs(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(60)]
    base = [" ".join(rnd.choice(vocab) for _ in range(40)) for _ in range(25)]
    texts = []
    for i, b in enumerate(base):
        texts.append(b)
        words = b.split()
        words[rnd.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(b)
    texts += ["short", "short", "NA", "two words"]
    # made-up reviews: near and exact copies of invented word sequences
    rows = [(f"r{i:03d}", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "review_id string, text string")
    got = {(r[0], r[1]): r[2] for r in near_duplicates.review_near_duplicates(df).collect()}
    expected = {}
    for (ia, ta), (ib, tb) in itertools.combinations([r for r in rows if r[1] != "NA"], 2):
        sa, sb = _shingles(ta), _shingles(tb)
        expected[(ia, ib)] = len(sa & sb) / len(sa | sb)
    high = [k for k, v in expected.items() if v >= 0.8]
    assert len(high) > 50
    assert sum(1 for k in high if k in got) >= 0.9 * len(high)
    assert all(expected[k] >= 0.7 and math.isclose(v, expected[k], rel_tol=1e-12) for k, v in got.items())


def test_city_name_resolution_groups_case_and_accent_variants(spark):
    from footfall.plans.places import city_name_resolution
    # made-up staged rows: four spellings of one place, one other place, one in another state, places in another script
    rows = [("b1", "Montréal", "QC"), ("b2", "Montreal", "QC"), ("b3", "Montreal", "QC"), ("b4", "montreal", "QC"),
            ("b5", "Laval", "QC"), ("b6", "Montreal", "ON"), ("b7", None, "QC"), ("b8", "", "QC"),
            ("b9", "Москва", "RU"), ("b10", "МОСКВА", "RU"), ("b11", "Москва", "RU"), ("b12", "Киров", "RU"), ("b13", "Montre\u0301al", "QC")]
    df = spark.createDataFrame(rows, "business_id string, city string, state string")
    got = {(r.state, r.city): (r.canonical_city, r.businesses, r.variants) for r in city_name_resolution(df).collect()}
    assert got[("QC", "Montréal")] == ("Montreal", 1, 4) and got[("QC", "montreal")] == ("Montreal", 1, 4)
    assert got[("QC", "Montreal")] == ("Montreal", 2, 4) and got[("QC", "Laval")] == ("Laval", 1, 1)
    assert got[("ON", "Montreal")] == ("Montreal", 1, 1) and got[("QC", "")] == ("", 1, 1)
    assert got[("RU", "МОСКВА")] == ("Москва", 1, 2) and got[("RU", "Киров")] == ("Киров", 1, 1)
    assert ("QC", None) not in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_businesses_equals_all_pairs(spark, scale):
    from footfall.plans.similar import category_sets, similar_businesses
    from tests.support import tables_dir
    staged = staging.stage_business(RawTables(spark, tables_dir(scale)).business)
    sets = {r.business_id: set(r.cats) for r in category_sets(staged).collect()}
    expected = []
    for b, a in sets.items():
        scored = sorted(((-(len(a & t) / len(a | t)), o) for o, t in sets.items() if o != b and a & t))
        expected += [(b, i + 1, o, -s) for i, (s, o) in enumerate(scored[:5])]
    got = [tuple(r) for r in similar_businesses(staged).collect()]
    assert sorted(got) == sorted(expected)


def test_similar_businesses_with_a_crowded_category(spark):
    from footfall.plans.similar import similar_businesses
    # made-up businesses: many share one category, a few carry extra ones
    rows = [(f"b{i:03d}", "Food" if i % 4 else "Food, Bars", 4.0) for i in range(60)]
    rows += [("x1", "Bars, Tea", 3.0), ("x2", "Tea", 3.0), ("x3", None, 1.0)]
    df = spark.createDataFrame(rows, "business_id string, categories string, stars double")
    sets = {b: {c.strip() for c in (cats or "").split(",") if c.strip()} for b, cats, _ in rows}
    expected = []
    for b, a in sets.items():
        scored = sorted(((-(len(a & t) / len(a | t)), o) for o, t in sets.items() if o != b and a & t))
        expected += [(b, i + 1, o, -s) for i, (s, o) in enumerate(scored[:5])]
    assert sorted(tuple(r) for r in similar_businesses(df).collect()) == sorted(expected)


def test_star_prediction_beats_majority_share(spark, sf001):
    from footfall.plans import learning
    reviews = staging.review_columns(RawTables(spark, sf001).review, ["text", "stars", "date"])
    preds = learning.review_star_prediction(reviews).persist()
    q = learning.star_prediction_quality(preds).first()
    assert q.test_rows == preds.count() > 0
    assert q.accuracy >= q.majority_share + 0.10
    assert preds.where("predicted_stars < 1 or predicted_stars > 5").count() == 0


def test_similar_businesses_with_forty_categories(spark):
    from footfall.plans.similar import similar_businesses

    # made-up businesses: one with 40 categories, others with ever fewer of them
    rows = [(f"b{n:02d}", ", ".join(f"c{i:02d}" for i in range(n))) for n in (40, 36, 20, 10, 5, 2, 1)]
    found = similar_businesses(spark.createDataFrame(rows, "business_id string, categories string")).where("business_id = 'b40'")
    assert [(r.other_id, r.similarity) for r in found.orderBy("rank").collect()] == [("b36", 0.9), ("b20", 0.5), ("b10", 0.25), ("b05", 0.125), ("b02", 0.05)]


def test_similar_classes_keeps_few_pairs_of_a_crowded_category(spark, monkeypatch):
    from footfall.plans import similar

    # made-up classes that all share one category, compared in several blocks
    monkeypatch.setattr(similar, "LOOKING", 40)
    monkeypatch.setattr(similar, "SEARCHED", 70)
    sets = {f"b{i:03d}": {"Food", *(f"c{d}" for d in str(i))} for i in range(200)}
    classes = spark.createDataFrame([(c, sorted(s)) for c, s in sets.items()], "class string, cats array<string>")
    expected = [(a, b, -s) for a, own in sets.items()
                for s, b in sorted((-len(own & other) / len(own | other), b) for b, other in sets.items())[:6]]
    assert sorted(tuple(r) for r in similar.similar_classes(classes, 6).collect()) == sorted(expected)


def test_communities_recover_planted_groups(spark):
    from footfall.operators.graph import communities

    # two made-up rings of ten friends with all chords of length 2 and 3, joined by one edge
    edges = [(f"{g}{i}", f"{g}{(i + d) % 10}") for g in "ab" for i in range(10) for d in (1, 2, 3)] + [("a0", "b0")]
    nodes = spark.createDataFrame([(f"{g}{i}",) for g in "ab" for i in range(10)] + [("alone",)], "node string")
    found = {r.node: r.label for r in communities(nodes, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert {frozenset(n for n in found if found[n] == label) for label in found.values()} == {
        frozenset(f"a{i}" for i in range(10)), frozenset(f"b{i}" for i in range(10)), frozenset(["alone"])}


def test_graph_loops_broadcast_no_table(spark, monkeypatch):
    plans = []

    def cut(df, own=graph._cut):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return own(df)

    monkeypatch.setattr(graph, "_cut", cut)
    # two made-up triangles of friends, joined by one edge
    nodes, edges, _ = _graph(spark, [("a", "b"), ("b", "c"), ("c", "a"), ("d", "e"), ("e", "f"), ("f", "d"), ("a", "d")])
    assert graph.communities(nodes, edges).select("label").distinct().count() == 2
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastHashJoin" in p for p in plans)


def test_topic_model_reads_the_texts_a_fixed_number_of_times(spark):
    from footfall.plans import learning

    # made-up reviews; the accumulator counts how often their texts are read
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    rows = [(f"b{i % 4}", f"good {'pizza pasta' if i % 2 else 'haircut colour'} here") for i in range(40)]
    reviews = spark.createDataFrame(rows, "business_id string, text string").withColumn("text", seen.asNondeterministic()("text"))
    mix = learning.review_topic_model(reviews, k=2).groupBy("business_id").agg(F.sum("weight").alias("w")).collect()
    assert len(mix) == 4 and all(abs(r.w - 1) < 1e-6 for r in mix)
    assert read.value <= 4 * len(rows)


def test_near_duplicates_pairs_copies_in_parts_and_ids_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COPIES", 3)
    # made-up reviews: many copies of one text, and an ID that stands for two of three texts
    long = [f"w{i}" for i in range(40)]
    near = " ".join([*long[:-1], "other"])
    rows = [(f"r{i:02d}", "the same words") for i in range(20)] + [("x", " ".join(long)), ("x", near), ("y", near), ("blank", " ")]
    got = [tuple(r) for r in near_duplicates.review_near_duplicates(spark.createDataFrame(rows, "review_id string, text string")).collect()]
    assert sorted(got) == [*((f"r{a:02d}", f"r{b:02d}", 1.0) for a, b in itertools.combinations(range(20), 2)), ("x", "y", 1.0)]


def test_near_duplicates_keep_texts_out_of_bands(spark):
    """Sketches are numbers made in batches, as many for a long text as for a short one."""
    hashes = spark.createDataFrame([("a b c d",), ("A b  c d",), ("two words",), (" ",)], "text string").select(near_duplicates.trigram_hashes(F.col("text"))).collect()
    assert [len(r[0]) for r in hashes] == [2, 2, 1, 1] and hashes[0] == hashes[1]
