"""The cleaning job: five raw entities in, five cleaned JSON Lines datasets out, with their checks.

``run_cleaning`` stages nothing globally and caches nothing. A first pass over an input finds the hashes
of repeated rows, a second one cleans and writes it; only repeated rows are shuffled. Checks that
count rows are counted by these passes, others read a few columns. A dataset appears complete, with its checks, or not at all. A
restarted run (``resume=True``) keeps datasets a stopped run finished and writes the others
anew, and returns the written checks of both; unfinished writes are never read.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.operators import quality as q
from footfall.operators.relational import distinct_rows, repeated_hashes, repeated_rows
from footfall.plans import ingest, quality, staging
from footfall.session import scratch_path
from footfall.sources import jsonl, schemas
from footfall.sources.tables import RawTables

# Output dataset -> (raw table, cleaning plan, declared schema of the written table)
DATASETS = {
    "business": ("business", staging.business_rows, schemas.CLEAN_BUSINESS),
    "checkin": ("checkin", staging.checkin_rows, schemas.CLEAN_CHECKIN),
    "review": ("review", staging.review_rows, schemas.CLEAN_REVIEW),
    "user": ("visitor", staging.user_rows, schemas.CLEAN_USER),
    "tip": ("tip", staging.tip_rows, schemas.CLEAN_TIP),
}
# The key of each dataset that has one, and other identifiers whose distinct values are counted.
KEYS = {"business": "business_id", "review": "review_id", "user": "user_id"}
DISTINCT_IDS = {"checkin": ("business_id",), "review": ("business_id", "user_id")}
# Prefix of the datasets holding each entity's check results.
QUALITY = "quality"
CHECKS = "check string, result string"
SUMMARY = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("rows_written", T.LongType())])


def _stored_figures(dataset: str, raw: DataFrame) -> dict[str, Column]:
    """Figures over the rows as stored, counted while the job looks for repeats."""
    if dataset == "business":
        return q.conformance_aggregates(quality.BUSINESS_TYPES, "conformance_") | q.null_aggregates(raw, "nulls_")
    return {}


def _cleaned_figures(dataset: str) -> dict[str, Column]:
    """Figures over the rows without repeats, counted while the job writes them."""
    types = {"review": quality.REVIEW_TYPES, "user": quality.USER_TYPES, "tip": quality.TIP_TYPES}
    figures = q.conformance_aggregates(types[dataset], "conformance_") if dataset in types else {}
    if dataset == "business":
        figures |= q.domain_aggregates("is_open", quality.OPEN_FLAGS, "is_open_")
    if dataset in KEYS:
        figures[f"{KEYS[dataset]}_non_null"] = F.count(KEYS[dataset])
    return figures


def _distinct_figures(dataset: str) -> dict[str, Column]:
    """Distinct counts, which repeats don't change; they need a pass over a few narrow columns."""
    figures = q.distinct_aggregates(DISTINCT_IDS.get(dataset, ()), "distinct_")
    if dataset in KEYS:
        keys = q.key_aggregates(KEYS[dataset], f"{KEYS[dataset]}_")
        figures |= {name: figure for name, figure in keys.items() if "distinct" in name}
    return figures


def _findings(dataset: str, raw: dict[str, DataFrame], repeated: DataFrame) -> dict[str, DataFrame]:
    """The checks that list what they find."""
    table = DATASETS[dataset][0]
    source = raw[table]
    checks: dict[str, DataFrame] = {}
    if table in quality.OVERLONG_LIMITS:
        limits = quality.OVERLONG_LIMITS[table]
        checks["overlong_values"] = q.overlong_values(q.overlong_any(source, limits).distinct(), limits, table)
    if dataset == "tip":
        checks["duplicate_groups"] = q.duplicate_groups(repeated_rows(source, repeated))
        if "visitor" in raw:
            checks["tip_author_coverage"] = q.key_coverage(source, raw["visitor"], "user_id")
    return checks


def check_records(spark: SparkSession, figures: dict[str, dict[str, int]], findings: dict[str, DataFrame]) -> DataFrame:
    """All checks of an entity as one table of ``(check, result)``, ``result`` a JSON record per result row."""
    counted = spark.createDataFrame([(check, json.dumps(record)) for check, record in figures.items() if record], CHECKS)
    return quality.union_all([counted, *(frame.select(F.lit(check).alias("check"), F.to_json(F.struct(*frame.columns)).alias("result"))
                                         for check, frame in findings.items())])


@dataclass
class CleaningResult:
    """Rows written, for each dataset its check results as ``(check, result)``, and the datasets kept from a stopped run."""

    summary: DataFrame
    checks: dict[str, DataFrame] = field(default_factory=dict)
    kept: frozenset[str] = frozenset()


def check_log(result: CleaningResult) -> DataFrame:
    """Every count of the cleaning checks as ``(dataset, check_name, column_name, value, kept)``.

    ``column_name`` is ``*`` for checks of whole rows. Columns without over-long values count 0 of them.
    """
    spark = result.summary.sparkSession
    logs = []
    for dataset, checks in result.checks.items():
        table, key = DATASETS[dataset][0], KEYS.get(dataset)
        names = {"conformance_conforming": ("conforming", "*"), "conformance_bad_all": ("bad_all", "*"), "is_open_violations": ("violations", "is_open"),
                 f"{key}_non_null": ("non_null", key), f"{key}_distinct_values": ("distinct_values", key)}
        names |= {f"distinct_{c}": ("distinct_ids", c) for c in DISTINCT_IDS.get(dataset, ())}
        names |= {f"nulls_{c}": ("null_count", c) for c in schemas.RAW[table].fieldNames()}
        named = spark.createDataFrame([(metric, *name) for metric, name in names.items()], "metric string, check_name string, column_name string")
        counts = (checks.where(F.col("check").isin("summary", "raw_summary"))
                  .select(F.explode(F.from_json("result", "map<string, bigint>")).alias("metric", "value")).join(named, "metric")
                  .select("check_name", "column_name", "value"))
        logs.append(counts.withColumn("dataset", F.lit(dataset)))
        limits = quality.OVERLONG_LIMITS.get(table)
        if limits:
            found = (checks.where(F.col("check") == "overlong_values").select(F.from_json("result", "column_name string, rows bigint").alias("r"))
                     .select("r.*"))
            zero = spark.createDataFrame([(c, 0) for c in limits], "column_name string, rows bigint")
            logs.append(found.union(zero).groupBy("column_name").agg(F.sum("rows").alias("value"))
                        .select(F.lit("overlong").alias("check_name"), "column_name", "value", F.lit(dataset).alias("dataset")))
        if dataset == "tip":
            groups = checks.where(F.col("check") == "duplicate_groups").agg(F.count(F.lit(1)).alias("value"))
            logs.append(groups.select(F.lit("repeated_groups").alias("check_name"), F.lit("*").alias("column_name"), "value", F.lit(dataset).alias("dataset")))
            authors = checks.where(F.col("check") == "tip_author_coverage").select(F.explode(F.from_json("result", "map<string, bigint>")).alias("check_name", "value"))
            logs.append(authors.where(F.col("check_name") != "missing").select("check_name", F.lit("user_id").alias("column_name"), "value", F.lit(dataset).alias("dataset")))
    kept = F.col("dataset").isin(sorted(result.kept)) if result.kept else F.lit(False)
    return quality.union_all(logs).select("dataset", "check_name", "column_name", "value", kept.alias("kept"))


def _observed(df: DataFrame, figures: dict[str, Column]) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """``df`` with ``figures`` counted by the next job that reads it, and a way to get them afterwards."""
    if not figures:
        return df, dict
    counts = Observation()
    return df.observe(counts, *(figure.alias(name) for name, figure in figures.items())), lambda: counts.get


def _clean_and_write(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str, name: str, replace: bool,
                     resume: bool) -> tuple[str, int, bool]:
    table, plan, _ = DATASETS[name]
    source = raw[table]
    if resume and jsonl.is_complete(spark, out_dir, name):
        return name, jsonl.count_rows(spark, out_dir, name), True
    stored, stored_figures = _observed(source, _stored_figures(name, source))
    repeated = repeated_hashes(stored)
    rows, cleaned_figures = _observed(distinct_rows(source, repeated), _cleaned_figures(name))
    attempt, n = jsonl.write_aside(plan(rows), out_dir, name)
    distinct = _distinct_figures(name)
    figures = {"raw_summary": stored_figures(),
               "summary": cleaned_figures() | (q.summary(source, distinct).first().asDict() if distinct else {})}
    # The checks are there before the dataset is, so a finished dataset always has them.
    jsonl.json_sink(check_records(spark, figures, _findings(name, raw, repeated)), out_dir, f"{QUALITY}.{name}", replace=replace or resume)
    jsonl.publish(spark, out_dir, name, attempt)
    return name, n, False


def run_cleaning(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str, replace: bool = False,
                 resume: bool = False, datasets=tuple(DATASETS)) -> CleaningResult:
    """Clean and write each dataset below ``out_dir``; return rows written per dataset and the checks.

    The checks of each entity are written as the dataset ``quality.<dataset>``. The entities are
    independent, so their jobs are submitted concurrently and Spark interleaves their stages.
    ``replace`` supersedes finished datasets already there (otherwise they are an error);
    ``resume`` keeps finished datasets of a stopped run and rewrites only the unfinished ones.
    Any write error fails the job.
    """
    if not replace and not resume:
        existing = [n for n in datasets if jsonl.is_complete(spark, out_dir, n)]
        if existing:
            raise FileExistsError(f"datasets {existing} already exist below {out_dir}")
    with ThreadPoolExecutor(max_workers=len(datasets)) as pool:
        done = list(pool.map(lambda n: _clean_and_write(spark, raw, out_dir, n, replace, resume), datasets))
    checks = {n: jsonl.read_dataset(spark, out_dir, f"{QUALITY}.{n}", CHECKS) for n in datasets}
    return CleaningResult(spark.createDataFrame([(name, rows) for name, rows, _ in done], SUMMARY), checks,
                          frozenset(name for name, _, kept in done if kept))


def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    tables = RawTables(spark, tables_dir)
    return {t: tables[t] for t, _, _ in DATASETS.values()}


def run_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole cleaning job into a fresh output location; return rows written per dataset."""
    return run_cleaning(spark, _raw(spark, tables_dir), scratch_path(spark, "cleaning")).summary


def _written(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    out = scratch_path(spark, f"clean-{dataset}")
    run_cleaning(spark, _raw(spark, tables_dir), out, datasets=(dataset,))
    return jsonl.read_dataset(spark, out, dataset, DATASETS[dataset][2])


def clean_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned businesses, as written and read back."""
    return _written(spark, tables_dir, "business")


def clean_checkin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned check-ins, one row per check-in time, as written and read back."""
    return _written(spark, tables_dir, "checkin")


def clean_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reviews, as written and read back."""
    return _written(spark, tables_dir, "review")


def clean_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned visitors, as written and read back."""
    return _written(spark, tables_dir, "user")


def clean_tip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tips, as written and read back."""
    return _written(spark, tables_dir, "tip")


def json_export_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned businesses written as JSON Lines and read back with the declared schema."""
    out = scratch_path(spark, "export")
    cleaned = staging.clean_business(RawTables(spark, tables_dir).business)
    jsonl.json_sink(cleaned, out, "business")
    return jsonl.read_dataset(spark, out, "business", schemas.CLEAN_BUSINESS)


def ingest_business_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed raw JSON business lines with typed fields, nested maps and a type-mismatch flag.

    Malformed lines are written aside; see :func:`ingest_lines`.
    """
    return ingest_lines(RawTables(spark, tables_dir).business_json, scratch_path(spark, "ingest"))[0]


def ingest_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """The parsed lines and the number of malformed ones.

    Malformed lines are written with their ``line_id`` as the dataset ``malformed_lines`` below
    ``out_dir``; their number is logged as a warning.
    """
    malformed = jsonl.json_sink(ingest.quarantine(lines), out_dir, "malformed_lines")
    if malformed:
        logging.getLogger(__name__).warning("%d malformed lines are in %s/malformed_lines", malformed, out_dir)
    return ingest.ingest_business_json(lines), malformed


def clean_business_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business cleaning over raw JSON lines, every attribute and hour key lifted to a column."""
    return ingest.clean_business_from_json(RawTables(spark, tables_dir).business_json)
