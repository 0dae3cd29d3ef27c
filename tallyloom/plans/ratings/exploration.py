"""Exploratory analysis of the ratings table. Duplicate airings are included unless duplication is being measured."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.choices import require_choice
from tallyloom.exploration import exploration_tables, segment_summary, segment_tables
from tallyloom.functions.columns import numeric_columns, text_columns
from tallyloom.functions.dates import iso_day
from tallyloom.functions.missing import MISSING_MARKERS, nullify_missing
from tallyloom.operators import profiling
from tallyloom.operators.cleaning import replace_spaces_in_names
from tallyloom.operators.fingerprint import fingerprint
from tallyloom.operators.views import ViewSpec
from tallyloom.plans.ratings import RATING_COL
from tallyloom.project import Project, Source, load


def load_ratings_table(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the ratings export, save it, and register it as a table that can be queried by name."""
    catalog = Project(spark, source).catalog
    airings = nullify_missing(
        replace_spaces_in_names(catalog.load("raw/ratings")).drop(
            "airing_id", "reach", "user_rating"
        )
    )
    catalog.save(
        airings.withColumn("release_date", iso_day(F.col("release_date"))),
        "cleaned/ratings",
    )
    return catalog.table("cleaned/ratings")


def ratings_fingerprint(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a content hash of the ratings export to detect changes between deliveries."""
    return fingerprint(load(spark, source, "raw/ratings"))


def categorical_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each string column: missing values, cardinality, most frequent values and date coverage."""
    airings = load(spark, source, "raw/ratings")
    return profiling.categorical_profile(airings, text_columns(airings), "air_date")


def ratings_eda_report(spark: SparkSession, source: Source) -> DataFrame:
    """Write the full ``ratings`` EDA report and return an overview with one row per non-identifier column.

    ``association`` is the correlation with the rating for numeric columns and the correlation ratio for strings.
    """
    project = Project(spark, source)
    id_cols = ["airing_id", "air_date"]
    airings = nullify_missing(project.catalog.table("raw/ratings"), MISSING_MARKERS)
    report = project.write_report(
        "ratings", exploration_tables(airings, RATING_COL, id_cols)
    )
    is_text = F.col("data_type") == "string"
    return (
        report["variables"]
        .filter(~F.col("column_name").isin(id_cols))
        .join(report["missing_values"], "column_name", "left")
        .join(
            report["numeric_profile"].select("column_name", "mean", "std"),
            "column_name",
            "left",
        )
        .join(report["key_drivers"], "column_name", "left")
        .select(
            "column_name",
            F.when(is_text, "text").otherwise("numeric").alias("kind"),
            "n_missing",
            F.col("n_unique").alias("n_distinct"),
            "mean",
            "std",
            F.coalesce("association", F.when(is_text, 0.0)).alias("association"),
        )
    )


def ratings_segmented_eda(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise numeric columns per channel. The ``ratings_by_channel`` report also lists the top category levels."""
    project = Project(spark, source)
    airings = project.catalog.table("raw/ratings").filter(F.col("channel").isNotNull())

    def build_summaries() -> DataFrame:
        duplicate_counts = airings.groupBy("channel").agg(
            (F.count("*") - F.count_distinct("airing_id")).alias("n_copies")
        )
        summary = segment_summary(
            airings, "channel", numeric_columns(airings, ["airing_id"]), RATING_COL
        )
        return summary.join(duplicate_counts, "channel").select(
            *summary.columns[:3], "n_copies", *summary.columns[3:]
        )

    top_levels = profiling.top_levels(
        airings, text_columns(airings, ["channel"]), by=["channel"]
    )
    return project.write_report(
        "ratings_by_channel", {"summaries": build_summaries, "top_levels": top_levels}
    )["summaries"]


def ratings_segment_health(
    spark: SparkSession,
    source: Source,
    segments: Sequence[str] = ("channel", "channel_slot"),
    target: str = RATING_COL,
) -> DataFrame:
    """Write the full ``ratings_by_segment`` report and return data quality metrics and correlations per segment.

    A segment is a combination of non-null values of ``segments``, by default a channel's time slot.
    """
    project = Project(spark, source)
    segment_cols = list(segments)
    airings = (
        project.catalog.table("raw/ratings")
        .drop("airing_id")
        .dropna(subset=segment_cols)
    )
    notes = {"segments": segment_cols, "target": target}
    report = project.write_report(
        "ratings_by_segment", segment_tables(airings, segment_cols, target), notes
    )

    def build_correlation_expr(col_a: str, col_b: str) -> Column:
        is_pair = F.col("column_a").isin(col_a, col_b) & F.col("column_b").isin(
            col_a, col_b
        )
        return F.max(F.when(is_pair, F.col("correlation"))).alias(
            f"corr_{col_a}_{col_b}"
        )

    pairs = combinations(
        [target, *sorted(numeric_columns(airings, [*segment_cols, target]))], 2
    )
    correlations = (
        report["correlation_and_covariance"]
        .groupBy(*segment_cols)
        .agg(*[build_correlation_expr(*pair) for pair in pairs])
    )
    outlier_counts = (
        report["outliers"]
        .groupBy(*segment_cols)
        .agg(F.sum("n_outliers").alias("n_outliers"))
    )
    return (
        report["health"]
        .join(outlier_counts, segment_cols, "left")
        .fillna(0, "n_outliers")
        .join(correlations, segment_cols)
    )


def explore_filtered_means(
    spark: SparkSession, source: Source, view: str = "afternoon_films"
) -> DataFrame:
    """Run a saved view; by default, the daily mean rating and length of popular afternoon films per channel."""
    project = Project(spark, source)
    views = project.config.section("views")
    require_choice("view", view, views)
    return ViewSpec(**views[view]).run(project.catalog.load("raw/ratings"))
