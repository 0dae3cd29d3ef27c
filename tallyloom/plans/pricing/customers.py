"""Predictability of customer purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.evaluation import multilabel
from tallyloom.functions.dates import QUARTERLY, period_label
from tallyloom.plans.pricing.runs import build_sales_table
from tallyloom.project import Source
from tallyloom.sources.scratch import materialize


def multilabel_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate, per quarter, a baseline that predicts each active customer repeats the previous quarter's brands.

    Any brand prediction model has to beat this baseline. Returns don't count as purchases.
    """
    sales = build_sales_table(spark, source).filter(F.col("quantity") > 0)
    quarter = F.trunc("ledger_date", "quarter").alias("quarter")
    join_keys = ["customername", "quarter"]
    purchases = materialize(
        sales.select("customername", quarter, "brand").dropna().distinct()
    )
    baseline = purchases.withColumn("quarter", F.add_months("quarter", 3)).join(
        purchases.select(*join_keys).distinct(), join_keys
    )
    actual, predicted = (
        df.withColumn("period", period_label(F.col("quarter"), QUARTERLY))
        for df in (purchases, baseline)
    )
    return multilabel.multilabel_metrics(
        actual, predicted, ["period"], "customername", "brand"
    )
