"""Raw JSON Lines business records: parse with a declared schema, quarantine malformed lines,
and clean records whose attribute and hour keys vary from line to line.

Each line is parsed once into a VARIANT value, so field types can be inspected before they are
cast: a number where text is expected, or text where a number is expected, gives NULL and flags
the record instead of failing the job or being silently coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.plans.staging import clean_business
from footfall.sources.schemas import WEEKDAYS

# Scalar fields of a JSON business record and their types.
JSON_FIELDS = {
    "business_id": "string", "name": "string", "address": "string", "city": "string", "state": "string",
    "postal_code": "string", "latitude": "double", "longitude": "double", "stars": "double",
    "review_count": "bigint", "is_open": "bigint", "categories": "string",
}
NESTED = ("attributes", "hours")
INGEST_COLUMNS = ["business_id", "name", "city", "state", "stars", "review_count", "is_open"]

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _field(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", "variant")


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def typed_field(record: Column, name: str, dtype: str) -> tuple[Column, Column]:
    """(value, misfit) for one field: the value when its JSON type fits ``dtype``, else NULL;
    ``misfit`` is true when a non-null value is present but does not fit."""
    value = _field(record, name)
    kind = _kind(value)
    present = value.isNotNull() & (kind != "VOID")
    if dtype == "string":
        fits = kind == "STRING"
        out = F.try_variant_get(value, "$", "string")
    elif dtype == "double":
        fits = _is_number(kind)
        out = F.try_variant_get(value, "$", "double")
    elif dtype == "bigint":
        whole = F.try_variant_get(value, "$", "bigint")
        fits = _is_number(kind) & whole.isNotNull() & (whole.cast("double") == F.try_variant_get(value, "$", "double"))
        out = whole
    else:
        raise ValueError(dtype)
    ok = present & fits
    return F.when(ok, out), F.coalesce(present & ~fits, F.lit(False))


def object_field(record: Column, name: str) -> tuple[Column, Column]:
    """(map, misfit) for a nested object: key -> string value, JSON null giving a NULL value."""
    value = _field(record, name)
    kind = _kind(value)
    present = value.isNotNull() & (kind != "VOID")
    is_object = kind.startswith("OBJECT")
    as_map = F.from_json(F.to_json(value), T.MapType(T.StringType(), T.StringType()))
    return F.when(present & is_object, as_map), F.coalesce(present & ~is_object, F.lit(False))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_record``: the line's single JSON object as a VARIANT, or NULL when the trimmed line
    is not exactly one JSON object (truncated, not JSON, empty, or followed by more text)."""
    text = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    is_object = F.coalesce(_kind(first).startswith("OBJECT"), F.lit(False))
    return lines.withColumn("_record", F.when(single & is_object, first))


def business_records(lines: DataFrame, fields: dict[str, str] = JSON_FIELDS,
                     checked: tuple[str, ...] | None = None) -> DataFrame:
    """Parsed business lines: ``line_id``, every scalar field, ``attributes``/``hours`` maps and
    ``bad_types`` (a present value of the ``checked`` fields, all by default, or of the nested
    objects does not fit its type). Malformed lines are left out (see :func:`quarantine`)."""
    parsed = parse_lines(lines).where(F.col("_record").isNotNull())
    rec = F.col("_record")
    cols, misfits = [F.col("line_id")], []
    for name, dtype in fields.items():
        value, misfit = typed_field(rec, name, dtype)
        cols.append(value.alias(name))
        if checked is None or name in checked:
            misfits.append(misfit)
    for name in NESTED:
        value, misfit = object_field(rec, name)
        cols.append(value.alias(name))
        misfits.append(misfit)
    bad = misfits[0]
    for m in misfits[1:]:
        bad = bad | m
    return parsed.select(*cols, bad.alias("bad_types"))


def ingest_business_json(lines: DataFrame) -> DataFrame:
    """The parsed records with the business identity, rating and nested fields."""
    fields = {c: JSON_FIELDS[c] for c in INGEST_COLUMNS}
    return business_records(lines, fields).select("line_id", *INGEST_COLUMNS, *NESTED, "bad_types")


def quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines with their ``line_id`` and text."""
    return parse_lines(lines).where(F.col("_record").isNull()).select("line_id", "line")


def nested_keys(records: DataFrame, cols: tuple[str, ...] = NESTED) -> dict[str, list[str]]:
    """Distinct keys of each map column: weekday names in week order, then the rest sorted.

    One scan finds the keys of all columns. The key vocabulary is small (attribute and day names),
    so only the distinct key set reaches the driver.
    """
    def named(column: str) -> Column:
        keys = F.coalesce(F.map_keys(column), F.array().cast("array<string>"))
        return F.transform(keys, lambda key: F.struct(F.lit(column).alias("column"), key.alias("key")))

    found = records.select(F.inline(F.concat(*map(named, cols)))).distinct().collect()
    keys = {c: sorted(row["key"] for row in found if row["column"] == c) for c in cols}
    return {c: [d for d in WEEKDAYS if d in own] + [k for k in own if k not in WEEKDAYS] for c, own in keys.items()}


def lift_maps(records: DataFrame, keys: dict[str, list[str]]) -> DataFrame:
    """Replace each map column by one struct with a field per known key, in the column's place."""
    return records.withColumns({
        col: F.when(F.col(col).isNotNull(),
                    F.struct(*[F.col(col).getItem(k).alias(k) for k in names]))
        for col, names in keys.items()
    })


def clean_business_from_json(lines: DataFrame) -> DataFrame:
    """Business cleaning over raw JSON lines: every attribute and hour key found becomes its own
    column, then the rules of :func:`clean_business` apply (dedup, normalisation, ``NA`` fill)."""
    records = business_records(lines)
    present = {c: k for c, k in nested_keys(records).items() if k}
    lifted = lift_maps(records, present).drop("line_id", "bad_types", *[c for c in NESTED if c not in present])
    names = [k for ks in present.values() for k in ks]
    if len(names) != len(set(names)) or set(names) & set(JSON_FIELDS):
        lifted = lifted.withColumns({
            c: F.struct(*[F.col(c).getField(k).alias(f"{c}_{k}") for k in ks]) for c, ks in present.items()})
    return clean_business(lifted, nested=tuple(present))
