"""File-system helpers over the Hadoop FileSystem API of the session (local, HDFS or object stores)."""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of a joined file that one task writes.
STRETCH = 64 << 20


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; the target must not exist yet, its parent folder is made if missing."""
    fs, src = _fs(spark, source)
    to = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(src, to):
        raise OSError(f"could not move {source} to {target}")


def move_unless_done(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder unless the target is there already, from an earlier or a concurrent attempt."""
    if not exists(spark, target):
        try:
            move(spark, source, target)
        except Exception:  # the file system's own errors differ; what counts is whether the target is there
            if not exists(spark, target):
                raise


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(text.encode())
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file this process created in the current run (used for markers it wrote itself)."""
    fs, p = _fs(spark, path)
    fs.delete(p, False)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the visible data files directly inside ``path``, sorted by name."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = sorted(s.getPath().toString() for s in fs.listStatus(p)
                   if s.isFile() and not s.getPath().getName().startswith(("_", ".")))
    return names


def move_into(spark: SparkSession, source_file: str, folder: str) -> str:
    """Atomically move one file into ``folder`` (how files are published to a streaming source)."""
    fs, src = _fs(spark, source_file)
    jvm = spark._jvm
    target_dir = jvm.org.apache.hadoop.fs.Path(folder)
    fs.mkdirs(target_dir)
    target = jvm.org.apache.hadoop.fs.Path(target_dir, src.getName())
    if not fs.rename(src, target):
        raise OSError(f"could not move {source_file} into {folder}")
    return target.toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system knows it; None for file systems that are not mounted, such as HDFS."""
    fs, p = _fs(spark, path)
    qualified = fs.makeQualified(p).toUri()
    return qualified.getPath() if qualified.getScheme() == "file" else None


def join_files(spark: SparkSession, sources: Sequence[str], target: str, stretch: int = STRETCH) -> None:
    """Write the bytes of ``sources``, one file after the other, to the new file ``target``; all are mounted paths.

    Each task fills one stretch of the target, so none reads more than ``stretch`` bytes, whatever the size of the
    files. A task that runs again writes the same bytes to the same place.
    """
    sizes = [os.path.getsize(source) for source in sources]
    ends = list(accumulate(sizes, initial=0))[1:]
    size = sum(sizes)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "xb") as out:
        out.truncate(size)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                at, end = number * stretch, min((number + 1) * stretch, size)
                with open(target, "r+b") as out:
                    out.seek(at)
                    while at < end:
                        i = bisect_right(ends, at)
                        with open(sources[i], "rb") as source:
                            source.seek(at - ends[i] + sizes[i])
                            while at < min(ends[i], end):
                                block = source.read(min(ends[i], end, at + (1 << 20)) - at)
                                if not block:
                                    raise OSError(f"{sources[i]} became shorter while it was copied")
                                out.write(block)
                                at += len(block)
            yield batch

    if size:
        stretches = -(-size // stretch)
        spark.range(0, stretches, 1, stretches).mapInArrow(fill, "id bigint").write.format("noop").mode("overwrite").save()
