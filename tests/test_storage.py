"""Stored datasets: replacement that stops at any rename, merges by bucket, single files."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.session import join_path
from footfall.sources import files, jsonl, keyed


class Stopped(Exception):
    pass


@pytest.fixture
def stop_at(monkeypatch):
    """Make the n-th rename of a replacement fail, as if the process had ended there."""
    def arm(n):
        real, calls = files.move_unless_done, []

        def move(spark, source, target):
            calls.append(source)
            if len(calls) == n:
                raise Stopped
            real(spark, source, target)

        monkeypatch.setattr(files, "move_unless_done", move)
        return lambda: monkeypatch.setattr(files, "move_unless_done", real)
    return arm


@pytest.mark.parametrize("n", [1, 2, 3])
def test_a_stopped_replacement_is_finished_at_the_next_access(spark, tmp_path, stop_at, n):
    out = str(tmp_path)
    jsonl.json_sink(spark.range(5), out, "numbers")
    resume = stop_at(n)
    with pytest.raises(Stopped):
        jsonl.json_sink(spark.range(100, 107), out, "numbers", replace=True)
    resume()
    assert sorted(r.id for r in jsonl.read_dataset(spark, out, "numbers", "id long").collect()) == [*range(100, 107)]
    assert spark.read.json(join_path(out, "numbers")).count() == 7
    assert jsonl.json_sink(spark.range(2), out, "numbers", replace=True) == 2


ROW = StructType().add("review_id", "string").add("stars", "double").add("text", "string")


def _reviews(spark, ids, text):
    return spark.range(max(ids) + 1).where(F.col("id").isin(list(ids))).select(
        F.concat(F.lit("r"), "id").alias("review_id"), (F.col("id") % 5).cast("double").alias("stars"), F.lit(text).alias("text"))


def _files(out):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{out}/review/*/part-*")}


def _texts(spark, out):
    return {r.review_id: r.text for r in jsonl.read_dataset(spark, out, "review", ROW).collect()}


def test_a_merge_rewrites_only_what_changes(spark, tmp_path):
    out = str(tmp_path)
    keyed.upsert_dataset(spark, out, "review", _reviews(spark, range(200), "old"), "review_id", ROW, buckets=16)
    before = _files(out)
    batch = _reviews(spark, [3, 500], "new").union(_reviews(spark, [7], "old"))  # one changed, one new, one as stored
    touched = keyed.upsert_dataset(spark, out, "review", batch, "review_id", ROW)
    after = _files(out)
    assert 1 <= len(touched) <= 2
    assert {p for p in before if after.get(p) != before[p]} == {p for p in before if int(p.split("_bucket=")[1].split("/")[0]) in touched}
    expected = {f"r{i}": "old" for i in range(200)} | {"r3": "new", "r500": "new"}
    assert _texts(spark, out) == expected
    assert keyed.upsert_dataset(spark, out, "review", batch, "review_id", ROW) == [] and _files(out) == after
    with pytest.raises(ValueError):
        keyed.upsert_dataset(spark, out, "review", batch, "stars", ROW)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5])
def test_a_stopped_merge_loses_no_review(spark, tmp_path, stop_at, n):
    out = str(tmp_path)
    keyed.upsert_dataset(spark, out, "review", _reviews(spark, range(60), "old"), "review_id", ROW, buckets=2)
    resume = stop_at(n)
    with pytest.raises(Stopped):
        keyed.upsert_dataset(spark, out, "review", _reviews(spark, range(40, 80), "new"), "review_id", ROW)
    resume()
    assert _texts(spark, out) == {f"r{i}": "old" if i < 40 else "new" for i in range(80)}


def test_a_plain_dataset_gets_buckets_with_its_first_merge(spark, tmp_path):
    out = str(tmp_path)
    null_key = spark.createDataFrame([(None, 1.0, "kept")], ROW)
    jsonl.json_sink(_reviews(spark, range(5), "old").union(null_key), out, "review")
    keyed.upsert_dataset(spark, out, "review", _reviews(spark, [4, 5], "new"), "review_id", ROW, buckets=4)
    assert _texts(spark, out) == {"r0": "old", "r1": "old", "r2": "old", "r3": "old", "r4": "new", "r5": "new", None: "kept"}


@pytest.mark.parametrize("rows", [0, 1000])
def test_one_file_holds_all_rows_in_order(spark, tmp_path, rows):
    frame = spark.range(rows).repartition(5).select((F.col("id") * 7 % 1000).alias("a"))
    assert jsonl.json_sink(jsonl.in_one_file(frame, ["a"]), str(tmp_path), "one") == rows
    found = glob.glob(f"{tmp_path}/one/part-*")
    assert len(found) == 1
    with open(found[0]) as lines:
        assert [*lines] == [f'{{"a":{i}}}\n' for i in range(rows)]


@pytest.mark.parametrize("stretch", [1, 7, 64, 1 << 20])
def test_joined_files_hold_all_bytes_in_order(spark, tmp_path, stretch):
    texts = [b"", b"one\n", b"", b"a longer second part\n" * 3, b"3\n", b""]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}").write_bytes(text)
    files.join_files(spark, [str(tmp_path / f"{i}") for i in range(len(texts))], str(tmp_path / "new" / "all"), stretch)
    assert (tmp_path / "new" / "all").read_bytes() == b"".join(texts)


@pytest.mark.parametrize("rows", [0, 1000])
def test_joined_parts_are_one_file_in_the_order_of_the_rows(spark, tmp_path, rows):
    source, out = str(tmp_path / "parts"), str(tmp_path / "out")
    jsonl.json_sink(spark.range(0, rows, 1, 12), source, "one")
    assert jsonl.join_parts(spark, source, out, "one")
    [found] = files.data_files(spark, join_path(out, "one"))
    assert [r.id for r in jsonl.read_dataset(spark, out, "one", "id bigint").orderBy(F.monotonically_increasing_id()).collect()] == [*range(rows)]
    with open(files.mounted_path(spark, found)) as lines:
        assert [*lines] == [f'{{"id":{i}}}\n' for i in range(rows)]
    with pytest.raises(FileExistsError):
        jsonl.join_parts(spark, source, out, "one")
