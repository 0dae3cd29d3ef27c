"""Standalone preprocessing steps for the raw order ledger, for previewing each one before using it in a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.features.encoding import TargetEncoding
from tallyloom.features.numeric import OutlierTreatment
from tallyloom.functions.columns import alias_columns
from tallyloom.functions.dates import calendar_parts, day_month_year
from tallyloom.operators.splits import sample_exact
from tallyloom.plans.orders.profile import MONETARY_COLS
from tallyloom.project import Project, Source, load


def order_calendar_features(spark: SparkSession, source: Source) -> DataFrame:
    """Derive year, quarter, month, week, weekday and period labels per order line; null for unparseable dates."""
    date_col = F.col("ledger_date")
    dates_df = load(spark, source, "raw/orders").select(
        "row_id", day_month_year(date_col).alias("ledger_date")
    )
    return dates_df.withColumns(calendar_parts(date_col))


def outlier_capping(spark: SparkSession, source: Source) -> DataFrame:
    """Return unit cost, selling price and gross profit with three-sigma outliers capped and, separately, mean-imputed.

    The fitted bounds are saved as the ``order_outlier_bounds`` artifact for reuse on later batches.
    """
    project = Project(spark, source)
    orders = project.catalog.load("raw/orders")
    treatment = OutlierTreatment.fit(
        orders, ["unit_cost", "selling_price", "gp"], "sigma", "replace"
    )
    project.artifact("order_outlier_bounds").save(treatment)
    treated_cols = {}
    for name in treatment.bounds:
        treated_cols |= {
            f"{name}_capped": treatment.capped(name),
            f"{name}_replaced": treatment.replaced(name),
        }
    return orders.select("row_id", *alias_columns(treated_cols))


def outlier_dropping(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the rows where every monetary column lies between its exact 1st and 99th percentiles."""
    amounts = load(spark, source, "raw/orders").select("row_id", *MONETARY_COLS)
    return OutlierTreatment.fit(
        amounts, MONETARY_COLS, "percentile", "drop", low=0.01, high=0.99
    ).transform(amounts)


def target_encoding(spark: SparkSession, source: Source) -> DataFrame:
    """Target-encode customer, SKU and salesperson using the smoothed mean unit price of each category."""
    orders = load(spark, source, "raw/orders")
    columns = ["customername", "sku", "sales_person"]
    encoded_df = TargetEncoding.fit(orders, columns, "unit_price").transform(
        orders.select("row_id", *columns)
    )
    return encoded_df.withColumnsRenamed({name: f"{name}_encoded" for name in columns})


def sample_by_fraction(
    spark: SparkSession, source: Source, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Deterministically sample an exact ``fraction`` of the order lines, with their features and unit price."""
    orders = load(spark, source, "raw/orders").select(
        "row_id", "customername", "sku", "unit_price"
    )
    return sample_exact(orders, ["row_id"], fraction, seed)
