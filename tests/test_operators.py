"""General-purpose operators on small built tables (all values made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from footfall.operators import quality as q
from footfall.operators import relational as r


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(
        [("a", "1", "4.5", "2020-01-01"), ("b", "x", None, "bad"), (None, None, None, None), ("c", "2", "3", "2021-02-30")],
        "k string, n string, f string, d string")


def test_conforming_and_bad_records_partition_the_rows(people):
    types = {"k": q.TEXT, "n": q.INT, "f": q.FLOAT, "d": q.DATE}
    conforming = q.count_conforming(people, types).first()[0]
    bad_any = q.count_bad_records(people, types, how="any").first()[0]
    bad_all = q.count_bad_records(people, types, how="all").first()[0]
    assert (conforming, bad_any, bad_all) == (1, 3, 1)
    assert conforming + bad_any == people.count()
    verdict = q.conformance_verdict(people, types).first()
    assert (verdict.rows, verdict.passes) == (4, False)


def test_overlong_any_lists_rows(spark):
    df = spark.createDataFrame([("abc", "x"), ("ab", "xyz"), ("a", None)], "a string, b string")
    assert sorted(map(tuple, q.overlong_any(df, {"a": 2, "b": 2}).collect())) == [("ab", "xyz"), ("abc", "x")]


def test_lenient_cast_gives_null(people):
    out = r.lenient_cast(people, {"n": "int", "f": "double", "d": "date"}).orderBy(F.col("k").asc_nulls_last()).collect()
    assert [row.n for row in out] == [1, None, 2, None]
    assert out[0].f == 4.5 and out[2].d is None


def test_explode_and_split_packed(spark):
    df = spark.createDataFrame([("b1", "x, y,,x"), ("b2", None), ("b3", "")], "id string, s string")
    assert r.explode_packed(df, "s").count() == 5
    assert r.split_packed(df, "s").where("id = 'b1'").first().s == ["x", " y", "", "x"]


def test_flatten_structs_raises_on_collision(spark):
    df = spark.createDataFrame([(1, (2, 3))], "a int, s struct<a:int,b:int>")
    with pytest.raises(ValueError):
        r.flatten_structs(df, ["s"])
    assert r.flatten_structs(spark.createDataFrame([(1, None)], "x int, s struct<a:int,b:int>"), ["s"]).columns == ["x", "a", "b"]


def test_fills_and_sentinels(spark):
    df = spark.createDataFrame([("None", None, 1), ("v", "w", None)], "a string, b string, n int")
    assert [tuple(x) for x in r.fill_strings(r.sentinel_to_null(df), exclude=("b",)).collect()] == [("NA", None, 1), ("v", "w", None)]


def test_round_coordinates_half_up(spark):
    df = spark.createDataFrame([(1.005, -82.745), (27.7253, None)], "latitude double, longitude double")
    assert [tuple(x) for x in r.round_coordinates(df).collect()] == [(1.01, -82.75), (27.73, None)]


def test_cluster_settings_cover_the_largest_shuffle():
    from footfall.session import cluster_settings
    conf = cluster_settings(100 << 40, executor_cores=8, executors=1000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert cluster_settings(1 << 30, 4, 10)["spark.sql.shuffle.partitions"] == "120"
    assert conf["spark.sql.adaptive.enabled"] == "true"
