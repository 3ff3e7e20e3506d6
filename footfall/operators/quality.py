"""Data-quality checks that return their findings as DataFrames instead of printing them.

Checks that summarise a table compute all their counts in one aggregation, so each check is a
single scan; checks that list offending values group them so each value appears once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.dates import to_day
from footfall.functions.text import SENTINEL, lowercase

# Expected type names understood by the conformance checks.
TEXT, INT, FLOAT, DATE = "text", "int", "float", "date"


def converts(c: Column | str, kind: str) -> Column:
    """True when the value converts to ``kind``: non-NULL, an int whose whole part fits 32 bits,
    or a date whose text starts with a valid yyyy-MM-dd after leading spaces."""
    col = F.col(c) if isinstance(c, str) else c
    if kind == TEXT:
        return col.isNotNull()
    if kind == INT:
        return col.try_cast("int").isNotNull()
    if kind == FLOAT:
        return col.try_cast("float").isNotNull()
    if kind == DATE:
        return to_day(col.cast("string")).isNotNull()
    raise ValueError(f"unknown type {kind}")


def _all(preds: Sequence[Column]) -> Column:
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def _any(preds: Sequence[Column]) -> Column:
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def type_conformance(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """One row: ``rows``, ``conforming`` (every checked column converts), ``bad_all`` (none converts),
    ``bad_any`` (some fails) and ``passes`` (all rows conform)."""
    ok = [converts(c, kind) for c, kind in checks.items()]
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_all(ok)).alias("conforming"),
        F.count_if(_all([~p for p in ok])).alias("bad_all"),
        F.count_if(_any([~p for p in ok])).alias("bad_any"),
    )
    return agg.withColumn("passes", F.col("conforming") == F.col("rows"))


def domain_check(df: DataFrame, col: str, allowed: Sequence) -> DataFrame:
    """One row: values outside ``allowed`` (NULL is not a violation) and a verdict."""
    agg = df.agg(F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(list(allowed))).alias("violations"))
    return agg.withColumn("passes", F.col("violations") == 0)


def overlong_values(df: DataFrame, limits: Mapping[str, int], entity: str) -> DataFrame:
    """``(entity, column_name, value, length, rows)`` for every value longer than its column's limit.

    ``rows`` counts the rows of ``df`` carrying the value; NULLs are never listed. All columns are
    checked in one scan: each row emits one candidate per over-long column.
    """
    candidates = F.array(*[
        F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, n in limits.items()
    ])
    hits = df.select(F.explode(F.filter(candidates, lambda x: x.isNotNull())).alias("hit")).select("hit.*")
    return (hits.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(entity).alias("entity"), "column_name", "value",
                    F.length("value").cast("int").alias("length"), "rows"))


def key_uniqueness(df: DataFrame, key: str, entity: str) -> DataFrame:
    """One row comparing non-NULL, distinct and distinct lower-cased counts of a key."""
    agg = df.agg(
        F.count(key).alias("non_null"),
        F.count_distinct(key).alias("distinct_values"),
        F.count_distinct(lowercase(key)).alias("distinct_lowered"),
    )
    return agg.select(
        F.lit(entity).alias("entity"), F.lit(key).alias("key_column"), "non_null", "distinct_values",
        "distinct_lowered",
        ((F.col("non_null") == F.col("distinct_values")) & (F.col("distinct_values") == F.col("distinct_lowered"))).alias("passes"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, null_count, rows)`` for every top-level column, in one scan.

    A struct is NULL only when the whole struct is NULL. The counts are unpivoted on the single
    aggregated row, so the work is one aggregation whatever the column count.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)])
    return agg.select(F.lit(table_name).alias("table_name"), F.inline(pairs), F.col("__rows").alias("rows"))


def duplicate_groups(df: DataFrame, cols: Sequence[str] | None = None, name: str = "occurrences") -> DataFrame:
    """Each combination of ``cols`` (all columns by default) that occurs at least twice, with its count.

    NULL matches NULL. Counts combine map-side, so a very frequent row costs one partial count per task.
    """
    keys = list(cols) if cols is not None else df.columns
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def key_coverage(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """One row: distinct non-NULL child keys, how many exist in the parent (exact match), and the rest."""
    pk = parent_key or key
    keys = child.where(F.col(key).isNotNull()).select(key).distinct()
    targets = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias(key)).distinct()
    flagged = keys.join(targets.withColumn("_found", F.lit(1)), key, "left")
    agg = flagged.agg(F.count(F.lit(1)).alias("tip_authors"), F.count("_found").alias("found"))
    return agg.withColumn("missing", F.col("tip_authors") - F.col("found"))


def reference_orphans(child: DataFrame, ref: str, parent: DataFrame, target: str) -> DataFrame:
    """One row: child rows, rows with NULL reference, and rows whose lower-cased reference matches
    no lower-cased target value.

    Child rows are first counted per lower-cased reference, so a hot reference costs one partial
    count per task and the join sees each reference once.
    """
    targets = (parent.where(F.col(target).isNotNull()).select(lowercase(target).alias("_ref")).distinct()
               .withColumn("_hit", F.lit(True)))
    refs = child.groupBy(lowercase(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_rows"))
    flagged = refs.join(targets, "_ref", "left")
    return flagged.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_rows"))), F.lit(0)).alias("null_refs"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNotNull() & F.col("_hit").isNull(), F.col("_rows"))), F.lit(0)).alias("orphans"),
    )


def table_profile(df: DataFrame, key: str, table_name: str, max_key_length: int = 22) -> DataFrame:
    """One row profiling a raw table from a single scan.

    Rows are first grouped into distinct rows with their copy counts (one shuffle); every other
    figure is then a weighted sum or a distinct count over those groups.
    """
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    sentinels = sum((F.when(F.col(c) == F.lit(SENTINEL), 1).otherwise(0) for c in string_cols), F.lit(0))
    nulls = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in df.columns), F.lit(0))
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_row = grouped.select(
        F.col(key).alias("_key"), "_copies",
        (sentinels * F.col("_copies")).alias("_sentinels"),
        (nulls * F.col("_copies")).alias("_nulls"),
    )
    return per_row.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_copies"))), F.lit(0)).alias("key_nulls"),
        F.count_distinct("_key").alias("key_distinct"),
        F.count_distinct(lowercase("_key")).alias("key_distinct_lowered"),
        F.coalesce(F.sum(F.when(F.length("_key") > max_key_length, F.col("_copies"))), F.lit(0)).alias("overlong_keys"),
        F.coalesce(F.sum("_sentinels"), F.lit(0)).alias("sentinel_cells"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).alias("null_cells"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def casefold_collisions(df: DataFrame, key: str, entity: str) -> DataFrame:
    """IDs that differ only in letter case: ``(entity, lowered_id, raw_ids, n_raw)``.

    Distinct stored IDs are found first, so each lowered group holds only its case variants.
    """
    ids = df.where(F.col(key).isNotNull()).select(F.col(key).alias("raw_id")).distinct()
    grouped = ids.groupBy(lowercase("raw_id").alias("lowered_id")).agg(
        F.array_sort(F.collect_list("raw_id")).alias("raw_ids"), F.count(F.lit(1)).alias("n_raw"))
    return grouped.where(F.col("n_raw") >= 2).select(F.lit(entity).alias("entity"), "lowered_id", "raw_ids", "n_raw")


# ---------------------------------------------------------------- shared-scan summaries
#
# The functions below return named aggregate expressions rather than DataFrames, so that several
# checks over one table are computed by a single aggregation.

def conformance_aggregates(checks: Mapping[str, str], prefix: str = "") -> dict[str, Column]:
    ok = [converts(c, kind) for c, kind in checks.items()]
    return {
        f"{prefix}rows": F.count(F.lit(1)),
        f"{prefix}conforming": F.count_if(_all(ok)),
        f"{prefix}bad_all": F.count_if(_all([~p for p in ok])),
        f"{prefix}bad_any": F.count_if(_any([~p for p in ok])),
    }


def domain_aggregates(col: str, allowed: Sequence, prefix: str = "") -> dict[str, Column]:
    return {f"{prefix}violations": F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(list(allowed)))}


def key_aggregates(key: str, prefix: str = "") -> dict[str, Column]:
    return {
        f"{prefix}non_null": F.count(key),
        f"{prefix}distinct_values": F.count_distinct(key),
        f"{prefix}distinct_lowered": F.count_distinct(lowercase(key)),
    }


def null_aggregates(df: DataFrame, prefix: str = "") -> dict[str, Column]:
    return {f"{prefix}{c}": F.count_if(F.col(c).isNull()) for c in df.columns}


def distinct_aggregates(cols: Sequence[str], prefix: str = "") -> dict[str, Column]:
    return {f"{prefix}{c}": F.count_distinct(c) for c in cols}


def summary(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """One row holding every named aggregate, computed in one pass over ``df``."""
    return df.agg(*[expr.alias(name) for name, expr in aggregates.items()])


def count_conforming(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """One row: rows where every listed column converts to its expected type."""
    return type_conformance(df, types).select("conforming")


def count_bad_records(df: DataFrame, types: Mapping[str, str], how: str = "all") -> DataFrame:
    """One row: rows where all (``how="all"``) or some (``how="any"``) listed columns fail to convert."""
    if how not in ("all", "any"):
        raise ValueError("how must be 'all' or 'any'")
    return type_conformance(df, types).select(F.col(f"bad_{how}").alias("bad_records"))


def conformance_verdict(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """One row: the row count, conforming rows and whether every row conforms."""
    return type_conformance(df, types).select("rows", "conforming", "passes")


def overlong_any(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Rows where any listed column is longer than its limit."""
    return df.where(_any([F.length(c) > n for c, n in limits.items()]))
