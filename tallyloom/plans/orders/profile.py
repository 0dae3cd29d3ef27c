"""Data profiling for the raw order ledger. Strings are not normalized and rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import association, distributions, health, profiling
from tallyloom.project import Source, load

MONETARY_COLS = ["unit_cost", "unit_price", "selling_cost", "selling_price", "gp"]
CATEGORICAL_COLS = [
    "customername",
    "sku",
    "business_unit",
    "sales_person",
    "channel",
    "source_channel",
]

# Steps of 1%, refined to 0.2% in both tails, where the outliers are.
CURVE_PER_MILLES = sorted({*range(0, 1001, 10), *range(0, 10, 2), *range(990, 1000, 2)})
APPROX_PERCENTILES = [1, 10, 25, 50, 75, 90, 99]


def variable_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ledger column's data type, exact value and distinct counts, and a sample value."""
    return profiling.summarize_columns(_load_orders(spark, source))


def distinct_counts_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each column's distinct count per business unit in a single pass that shuffles only sketches."""
    return profiling.approx_distinct_counts(
        _load_orders_with_business_unit(spark, source), by=["business_unit"]
    )


def outlier_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count three-sigma outliers, IQR outliers and infinite values in each monetary column."""
    return health.count_outliers(_load_orders(spark, source), MONETARY_COLS)


def percentile_table(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each monetary column's exact percentile curve, with finer steps in both tails."""
    return profiling.compute_percentile_curve(
        _load_orders(spark, source), MONETARY_COLS, CURVE_PER_MILLES
    )


def percentile_table_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate seven percentiles of each monetary column per business unit in a single pass."""
    return profiling.approx_percentiles(
        _load_orders_with_business_unit(spark, source),
        MONETARY_COLS,
        APPROX_PERCENTILES,
        ["business_unit"],
    )


def frequency_top_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten most frequent values of each categorical column, with their relative frequencies."""
    return profiling.top_levels(_load_orders(spark, source), CATEGORICAL_COLS, k=10)


def order_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return value counts and relative frequencies for each categorical column, including rare values."""
    return profiling.compute_level_counts(_load_orders(spark, source), CATEGORICAL_COLS)


def correlation_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation ratio (0 to 1) between each categorical column and the unit price."""
    return association.compute_correlation_ratio(
        _load_orders(spark, source), CATEGORICAL_COLS, "unit_price"
    )


def bivariate_category_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate each pair of the organisational columns, for grouped bar charts."""
    columns = ["business_unit", "channel", "sales_person", "source_channel"]
    return distributions.count_category_pairs(_load_orders(spark, source), columns)


def bivariate_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact box plot statistics of unit price for every customer, SKU and channel, regardless of group size."""
    return distributions.compute_boxplot_stats(
        _load_orders(spark, source), ["customername", "sku", "channel"], "unit_price"
    )


def _load_orders(spark: SparkSession, source: Source) -> DataFrame:
    return load(spark, source, "raw/orders")


def _load_orders_with_business_unit(spark: SparkSession, source: Source) -> DataFrame:
    return _load_orders(spark, source).filter(F.col("business_unit").isNotNull())
