"""Order file I/O: ingest the branch CSV exports and write the monthly archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import day_month_year
from tallyloom.functions.missing import MISSING_MARKERS, nullify_missing, number
from tallyloom.functions.text import plain_decimal
from tallyloom.operators.cleaning import normalize_column_names
from tallyloom.operators.reshape import union_with_source_label
from tallyloom.project import Project, Source
from tallyloom.session import run_concurrently
from tallyloom.sources.deliveries import FILE_PATH_COL

ARCHIVE_DATASETS = {"csv": "archive/orders/csv", "parquet": "archive/orders/parquet"}


def load_order_files(
    spark: SparkSession, source: Source, skip: bool = True
) -> DataFrame:
    """Read all monthly branch CSV files into one DataFrame, regardless of column order.

    A file with mismatched columns is skipped with a warning, or raises an error if ``skip`` is false. Each row
    includes its source file path relative to the data directory.
    """
    project = Project(spark, source)
    pattern = project.catalog.dataset("raw/order_files").uri.removeprefix(
        project.config.data_dir.rstrip("/")
    )
    orders = normalize_column_names(
        project.catalog.load("raw/order_files", skip).withColumnRenamed(
            "Orderno", "order_no"
        )
    )
    relative_path = F.substring_index(FILE_PATH_COL, "/", -pattern.count("/"))
    parsed_cols = {
        FILE_PATH_COL: relative_path,
        "unit_price": plain_decimal(F.col("unit_price")),
    }
    return nullify_missing(orders, ["", *MISSING_MARKERS]).withColumns(parsed_cols)


def catalog_save_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Archive the ledger as CSV and Parquet partitioned by month, and return control totals read back from the files.

    Rows without a parseable date are written to the 'unknown' partition.
    """
    catalog = Project(spark, source).catalog
    month = F.substring_index(
        day_month_year(F.col("ledger_date")).cast("string"), "-", 2
    )
    ledger = catalog.load("raw/orders").withColumn(
        "ledger_month", F.coalesce(month, F.lit("unknown"))
    )

    def archive_and_reload(key: str) -> DataFrame:
        catalog.save_partitions(ledger, key)
        return catalog.load(key, ledger_month="*")

    archived_dfs = run_concurrently(
        spark, [partial(archive_and_reload, key) for key in ARCHIVE_DATASETS.values()]
    )
    monthly_groups = union_with_source_label(
        dict(zip(ARCHIVE_DATASETS, archived_dfs)), "file_format"
    ).groupBy("file_format", "ledger_month")
    return monthly_groups.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.nullif(F.col("customername"), F.lit(""))).alias(
            "n_customers"
        ),
        F.sum(number("selling_price")).alias("total_selling_price"),
    )
