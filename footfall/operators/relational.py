"""Relational building blocks: struct columns, missing values, packed lists, casts and ordering.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark expressions, so Catalyst
can prune, push down and fuse them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.text import MISSING, SENTINEL, sentinel_or_null_to
from footfall.session import written

#: A table of so many row hashes, at 16 bytes each, may be broadcast.
BROADCAST_HASHES = 1 << 20


def _row_hash(df: DataFrame) -> Column:
    return F.struct(F.xxhash64(*df.columns).alias("low"), F.xxhash64(F.lit(1), *df.columns).alias("high"))


def repeated_hashes(df: DataFrame) -> DataFrame:
    """128-bit hashes that several rows of ``df`` have. Only hashes are shuffled."""
    counts = df.groupBy(_row_hash(df).alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return written(counts.select("hash"), "repeated-hashes")


def repeated_rows(df: DataFrame, repeated: DataFrame, wanted: bool = True) -> DataFrame:
    """The rows of ``df`` whose hash is in ``repeated``, or the others."""
    small = F.broadcast(repeated) if repeated.count() <= BROADCAST_HASHES else repeated
    return df.join(small, _row_hash(df) == small["hash"], "left_semi" if wanted else "left_anti")


def distinct_rows(df: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The rows of ``df`` once each, like ``distinct``, for wide tables with few repeats.

    Rows with a hash of their own pass straight through; only the others, which ``repeated`` holds if it is known,
    are shuffled and compared. With more repeated hashes than can be broadcast, all rows are shuffled.
    """
    repeated = repeated if repeated is not None else repeated_hashes(df)
    if repeated.count() > BROADCAST_HASHES:
        return df.distinct()
    return repeated_rows(df, repeated, wanted=False).union(repeated_rows(df, repeated).distinct())


def flatten_structs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Lift the fields of struct columns to top level, unprefixed, in the struct's position.

    A NULL struct gives NULL fields. Field names come from the data, so a field that would
    collide with another column raises instead of silently shadowing it.
    """
    out: list[Column] = []
    names: list[str] = []
    fields_of = {f.name: f.dataType for f in df.schema.fields}
    for name in df.columns:
        if name in cols:
            dtype = fields_of[name]
            if not isinstance(dtype, T.StructType):
                raise TypeError(f"{name} is not a struct column")
            for field in dtype.fields:
                out.append(F.col(name).getField(field.name).alias(field.name))
                names.append(field.name)
        else:
            out.append(F.col(name))
            names.append(name)
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"flattening would duplicate columns: {clashes}")
    return df.select(*out)


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def sentinel_to_null(df: DataFrame, sentinel: str = SENTINEL, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn an exact, case-sensitive whole-cell sentinel into NULL in top-level string columns."""
    targets = list(cols) if cols is not None else string_columns(df)
    return df.withColumns({c: F.when(F.col(c) == F.lit(sentinel), F.lit(None).cast("string")).otherwise(F.col(c))
                           for c in targets})


def fill_strings(df: DataFrame, value: str = MISSING, exclude: Iterable[str] = ()) -> DataFrame:
    """Fill NULL in every top-level string column except ``exclude``; other types stay NULL."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in string_columns(df, exclude)})


def sentinel_and_null_to_missing(df: DataFrame, cols: Iterable[str] | None = None,
                                 exclude: Iterable[str] = ()) -> DataFrame:
    """Map NULL and the sentinel ``None`` to ``NA`` in string columns, in one projection."""
    targets = list(cols) if cols is not None else string_columns(df, exclude)
    return df.withColumns({c: sentinel_or_null_to(c) for c in targets})


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def top_k(df: DataFrame, keys: Sequence[str], k: int = 5) -> DataFrame:
    """The first ``k`` rows in ascending key order, NULLs first; planned as a take-ordered."""
    return sort_rows(df, keys).limit(k)


def split_packed(df: DataFrame, col: str, sep: str = ",") -> DataFrame:
    """Replace a packed string by the array of its pieces, spaces and empty pieces kept."""
    return df.withColumn(col, F.split(col, sep))


def explode_packed(df: DataFrame, col: str, sep: str = ",") -> DataFrame:
    """One row per piece of a packed string, repeats kept; NULL gives no row, ``""`` gives one."""
    return df.withColumn(col, F.explode(F.split(col, sep)))


def round_coordinates(df: DataFrame, cols: Sequence[str] = ("latitude", "longitude"), scale: int = 2) -> DataFrame:
    """Round half-up to ``scale`` decimals of each value's shortest decimal form."""
    return df.withColumns({c: F.round(c, scale) for c in cols})


def lenient_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns, giving NULL where a value does not convert (never failing the job)."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
