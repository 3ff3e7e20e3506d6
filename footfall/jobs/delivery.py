"""Whole deliveries: everything cleaned and reported in one go, as folders or as single files, and
cleaning straight from delivered JSON Lines files that may hold broken lines."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.jobs import cleaning, reporting_job
from footfall.operators import quality as q
from footfall.plans import quality, reports
from footfall.session import join_path, scratch_path, written
from footfall.sources import files, jsonl, schemas

DATASETS = (*cleaning.DATASETS, *reporting_job.REPORTS)
CORRUPT = "_corrupt_record"
TYPES = {"business": quality.BUSINESS_TYPES, "review": quality.REVIEW_TYPES, "user": quality.USER_TYPES, "tip": quality.TIP_TYPES}


def _schemas(raw: dict[str, DataFrame]) -> dict[str, T.StructType]:
    """Columns and types of each of the eight datasets."""
    built = reporting_job.build_reports(reporting_job.staged_inputs(raw))
    return {name: schema for name, (_, _, schema) in cleaning.DATASETS.items()} | {name: report.schema for name, report in built.items()}


def publish(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str, replace: bool = False) -> DataFrame:
    """Write the five cleaned datasets and the three reports below ``out_dir`` and count what can be read.

    Each folder is opened by its path alone. One row per dataset: ``rows`` and ``filled_cells``, its non-NULL cells.
    """
    cleaning.run_cleaning(spark, raw, out_dir, replace=replace)
    reporting_job.run_reporting(spark, raw, out_dir, replace=replace)
    counts = []
    for name, schema in _schemas(raw).items():
        stored = spark.read.schema(schema).json(join_path(out_dir, name))
        filled = reduce(lambda a, b: a + b, (F.count(c) for c in stored.columns))
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows"), filled.alias("filled_cells")).select(F.lit(name).alias("dataset"), "*"))
    return quality.union_all(counts)


def publish_all_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and filled cells of all eight datasets, as written and opened by name."""
    return publish(spark, reporting_job.raw_inputs(spark, tables_dir), scratch_path(spark, "published"))


def export(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str) -> None:
    """Write the cleaned datasets and the reports below ``out_dir`` as folders of one data file each.

    They are made in parallel as usual, in a folder of their own; then their part files are joined. Reports keep their order.
    File systems that are not mounted let a file have one writer only; there, one task per dataset writes its file.
    """
    parts = scratch_path(spark, "export-parts")
    cleaning.run_cleaning(spark, raw, parts)
    reporting_job.run_reporting(spark, raw, parts)

    def join(name: str) -> bool:
        return jsonl.join_parts(spark, parts, out_dir, name)

    def write(item: tuple[str, T.StructType]) -> None:
        name, schema = item
        order = reports.REPORT_ORDER if name in reporting_job.REPORTS else ()
        jsonl.json_sink(jsonl.in_one_file(jsonl.read_dataset(spark, parts, name, schema), order), out_dir, name)

    with ThreadPoolExecutor(max_workers=4) as pool:
        left = [name for name, joined in zip(DATASETS, pool.map(join, DATASETS)) if not joined]
        if left:
            list(pool.map(write, ((name, schema) for name, schema in _schemas(raw).items() if name in left)))


def file_summary(spark: SparkSession, location: str, name: str) -> tuple[str, int, int, int | None]:
    """Data files and lines of a dataset and, for a report, the lines that sort before the line above them."""
    path = join_path(location, name)
    n_files, lines = len(files.data_files(spark, path)), jsonl.count_rows(spark, location, name)
    if name not in reporting_job.REPORTS:
        return name, n_files, lines, None

    # Splits of the file are compared within themselves, then each with the last line of the one before.
    rows = (spark.read.schema("business_name string, checkin_date string").json(path)
            .select(F.input_file_block_start().alias("split"), F.monotonically_increasing_id().alias("line"), F.struct("business_name", "checkin_date").alias("place")))
    above = F.lag("place").over(Window.partitionBy("split").orderBy("line"))
    splits = rows.withColumn("above", above).groupBy("split").agg(
        F.count_if(F.col("place") < F.col("above")).alias("misplaced"), F.min_by("place", "line").alias("first"), F.max_by("place", "line").alias("last"))
    before = F.lag("last").over(Window.orderBy("split"))
    turned = F.coalesce((F.col("first") < F.col("before")).cast("int"), F.lit(0))
    return name, n_files, lines, splits.withColumn("before", before).agg(F.sum(F.col("misplaced") + turned)).first()[0] or 0


def export_single_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines and misplaced lines of the eight datasets after their export as single files."""
    out = scratch_path(spark, "export")
    export(spark, reporting_job.raw_inputs(spark, tables_dir), out)
    return spark.createDataFrame([file_summary(spark, out, name) for name in DATASETS],
                                 "dataset string, data_files bigint, lines bigint, misplaced bigint")


def clean_json_files(spark: SparkSession, paths: dict[str, str], out_dir: str) -> DataFrame:
    """Run the cleaning job on JSON Lines files of the raw tables, given by table name.

    Lines that are no whole JSON record of their table are written with their text as ``malformed.<dataset>``; the others are cleaned.
    One row per dataset: ``lines``, ``malformed``, ``bad_records`` (malformed, or no checked column converts) and ``rows_written``.
    """
    raw, counts = {}, []
    for dataset, (table, _, _) in cleaning.DATASETS.items():
        schema = schemas.RAW[table]
        lines = spark.read.schema(T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])).json(paths[table])
        # Parsed once; each later pass reads only the columns that it needs.
        lines = written(lines, f"parsed-{table}")
        whole = lines.where(F.col(CORRUPT).isNull())
        malformed = jsonl.json_sink(lines.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line")), out_dir, f"malformed.{dataset}")
        raw[table] = whole.drop(CORRUPT)
        figures = q.conformance_aggregates(TYPES[dataset]) if dataset in TYPES else {"rows": F.count(F.lit(1))}
        found = q.summary(raw[table], figures).first().asDict()
        counts.append((dataset, found["rows"] + malformed, malformed, found.get("bad_all", 0) + malformed))
    rows = cleaning.run_cleaning(spark, raw, out_dir).summary
    return spark.createDataFrame(counts, "dataset string, lines bigint, malformed bigint, bad_records bigint").join(rows, "dataset")
