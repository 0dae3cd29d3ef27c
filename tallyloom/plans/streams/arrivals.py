"""Incremental plans. Each processes the files that have arrived since its last run in the same work directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.marketing.inputs import MixProject
from tallyloom.plans.pricing.cleaning import clean_product_master
from tallyloom.project import Project, Source
from tallyloom.streaming.orders import ingest_sales, track_customers
from tallyloom.streaming.panel import refresh_adstocks
from tallyloom.streaming.predictions import track_errors
from tallyloom.streaming.runner import StreamRun, StreamSettings

SALES_OVERVIEW_COLS = [
    "row_id",
    "order_no",
    "ledger_date",
    "customername",
    "sku",
    "brand",
    "model_family",
    "item_condition",
    "quantity",
    "unit_cost",
    "unit_price",
]


def stream_sales_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Clean new order lines, enrich them with product data and append to the sales table. Return its main columns."""
    project = Project(spark, source)
    run, orders = _open_stream(project, "sales_ingest", "orders")
    return ingest_sales(
        run, orders, clean_product_master(spark, project.config)
    ).select(*SALES_OVERVIEW_COLS)


def stream_customer_history(spark: SparkSession, source: Source) -> DataFrame:
    """Update each customer's line count, first and latest purchase, and latest purchase gap from new order lines."""
    return track_customers(
        *_open_stream(Project(spark, source), "customer_history", "orders")
    )


def stream_adstock_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Update the weekly data and each media channel's adstock from new panel rows, including late and restated rows."""
    project = MixProject(spark, source)
    run, panel = _open_stream(project, "adstock_refresh", "panel")
    weekly_df = refresh_adstocks(
        run, panel, project.roles, project.settings.features.usual_half_life
    )
    return weekly_df.drop(*project.roles.media)


def stream_prediction_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Update each price model's daily error metrics and large-error counts from new predictions."""
    return track_errors(
        *_open_stream(Project(spark, source), "prediction_errors", "predictions")
    )


def _open_stream(
    project: Project, job_name: str, dataset_name: str
) -> tuple[StreamRun, DataFrame]:
    settings = StreamSettings(**project.config.section("streaming"))
    run = StreamRun(
        project.spark, f"{project.config.work_dir}/streams/{job_name}", settings
    )
    landing_dataset, raw_dataset = (
        project.catalog.dataset(f"{stage}/{dataset_name}")
        for stage in ("arriving", "raw")
    )
    return run, run.files(
        landing_dataset.uri, landing_dataset.schema or raw_dataset.schema
    )
