"""Data quality checks for a new batch of orders and products."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.exploration import health_tables
from tallyloom.functions.missing import MISSING_MARKERS, nullify_missing
from tallyloom.functions.text import whole_number
from tallyloom.operators import health
from tallyloom.operators.census import ValueCountProfile
from tallyloom.operators.keys import classify_key_presence, profile_join
from tallyloom.operators.reshape import union_with_source_label
from tallyloom.operators.rules import count_rule_violations, product_matches
from tallyloom.project import Project, Source, load
from tallyloom.session import run_concurrently
from tallyloom.sources.reports import Tables
from tallyloom.sources.scratch import checkpoint

ORDERS = "order_ledger"
PRODUCTS = "product_master"

# Null placeholders used by the branches, in addition to the standard markers.
BRANCH_NULL_MARKERS = ("", "-")


def data_discovery_report(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the order and product tables, and return summary quality metrics and SKU coverage between them.

    The ``data_discovery`` report has the details: column summaries, rule checks, and unmatched and duplicate SKUs.
    """
    project = Project(spark, source)
    raw_tables = _load_raw_tables(project)

    def profile_table(df: DataFrame) -> Tables:
        return health_tables(ValueCountProfile(df, markers=MISSING_MARKERS))

    sku_presence = classify_key_presence(
        *[
            nullify_missing(df.select("sku"), MISSING_MARKERS)
            for df in raw_tables.values()
        ]
    )
    skus, *profiles = run_concurrently(
        spark,
        [
            partial(checkpoint, sku_presence),
            *[partial(profile_table, df) for df in raw_tables.values()],
        ],
    )
    order_count = F.col("a_rows")
    master_count = F.col("b_rows")
    tables = {
        f"{name}_{title}": table
        for name, profile in zip(raw_tables, profiles)
        for title, table in profile.items()
    }
    tables |= {
        "order_rules": order_rule_checks(spark, project.config),
        "unlisted_skus": skus.filter(master_count == 0).select(
            "sku", order_count.alias("order_rows")
        ),
        "repeated_skus": skus.filter(master_count > 1).select(
            "sku", master_count.alias("master_rows")
        ),
    }
    report = project.write_report(
        "data_discovery", tables, {"datasets": project.catalog.keys()}
    )

    coverage = {
        name: skus.agg(
            F.count_if(other_count == 0).alias("unmatched_skus"),
            F.count_if(row_count > 1).alias("repeated_skus"),
        )
        for name, row_count, other_count in (
            (ORDERS, order_count, master_count),
            (PRODUCTS, master_count, order_count),
        )
    }
    quality_metrics = union_with_source_label(
        {name: report[f"{name}_health"] for name in raw_tables}, "table_name"
    )
    return quality_metrics.join(
        union_with_source_label(coverage, "table_name"), "table_name"
    )


def order_rule_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Count order lines with a non-integer quantity, or with totals that don't match quantity times unit amount."""
    orders = load(spark, source, "raw/orders").withColumn(
        "quantity", whole_number(F.col("quantity"))
    )
    quantity = F.col("quantity")
    rules = {
        "quantity_integer": quantity.isNotNull(),
        "cost_total": product_matches(
            quantity, F.col("unit_cost"), F.col("selling_cost")
        ),
        "price_total": product_matches(
            quantity, F.col("unit_price"), F.col("selling_price")
        ),
    }
    return count_rule_violations(orders, rules)


def sku_set_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """List each raw SKU with the tables it appears in, its share of order lines and a duplicate-in-master flag."""
    orders, products = _load_raw_tables(Project(spark, source)).values()
    return classify_key_presence(
        orders, products, ["sku"], labels=("orders_only", "master_only")
    ).select(
        "sku",
        "presence",
        F.col("a_rows").alias("order_rows"),
        F.col("b_rows").alias("master_rows"),
        F.try_divide("a_rows", F.lit(orders.count())).alias("order_share"),
        (F.col("b_rows") > 1).alias("repeated_in_master"),
    )


def merge_expectations(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each join type between raw orders (A) and raw products (B): key overlap, row count and dropped keys."""
    return profile_join(
        *_load_raw_tables(Project(spark, source)).values(), keys=["sku"]
    )


def missing_values_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the columns of both tables by missing values, counting null placeholders as missing."""
    raw_tables = _load_raw_tables(Project(spark, source))
    markers = [*MISSING_MARKERS, *BRANCH_NULL_MARKERS]
    return union_with_source_label(
        {name: health.missing_values(df, markers) for name, df in raw_tables.items()},
        "table_name",
    )


def duplicate_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate order lines, with their first and last ``row_id`` and number of occurrences."""
    return health.find_duplicate_rows(load(spark, source, "raw/orders"), "row_id")


def duplicate_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each column of the order and product tables duplicates an earlier column."""
    raw_tables = _load_raw_tables(Project(spark, source))
    results = run_concurrently(
        spark, [partial(health.duplicate_columns, df) for df in raw_tables.values()]
    )
    return union_with_source_label(dict(zip(raw_tables, results)), "table_name")


def _load_raw_tables(project: Project) -> dict[str, DataFrame]:
    """Load the order and product tables without ``row_id``, which only records ingestion order."""
    dataset_keys = {ORDERS: "raw/orders", PRODUCTS: "raw/product"}
    return {
        name: project.catalog.load(key).drop("row_id")
        for name, key in dataset_keys.items()
    }
