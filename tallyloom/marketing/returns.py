"""Media spend, return on investment (ROI) and response curves for alternative budgets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import sum_or_zero
from tallyloom.functions.columns import constant
from tallyloom.functions.dates import YEARLY
from tallyloom.functions.missing import number
from tallyloom.operators.reshape import explode_periods

PERIOD_COLUMNS = ["period_level", "period_label"]

# Response curves range from 0.1x to 3x the actual spend.
CURVE_STEPS = 30
STEPS_PER_BUDGET = 10


def aggregate_spend(bookings: DataFrame, period_levels: Sequence[str]) -> DataFrame:
    """Aggregate ``n_bookings`` and ``spend`` per period and channel. Undated bookings count only in the overall total."""
    daily_spend = bookings.filter(F.col("channel").isNotNull()).groupBy(
        "channel", "spend_date"
    )
    daily_spend = daily_spend.agg(
        F.count("*").alias("n"), F.sum(number("amount")).alias("amount")
    )
    by_period = explode_periods(daily_spend, "spend_date", period_levels).groupBy(
        *PERIOD_COLUMNS, "channel"
    )
    return by_period.agg(
        F.sum("n").alias("n_bookings"), sum_or_zero(F.col("amount")).alias("spend")
    )


def media_spend(bookings: DataFrame, media: Sequence[str]) -> DataFrame:
    """Sum ``spend`` per ``date`` and media variable (``channel``), mapping each variable to one booked channel.

    An exact name match is preferred. The fallback is the first-booked channel with the same prefix before the
    first dot, such as ``tv.national`` for ``tv``.
    """
    channel = F.col("channel")
    channel_prefix = F.substring_index(channel, ".", 1)
    media_prefixes = {medium: medium.split(".")[0] for medium in media}
    candidate_channels = (
        bookings.filter(channel_prefix.isin(*media_prefixes.values()))
        .groupBy(channel)
        .agg(F.min("row_id").alias("first"))
    )
    best_match_exprs = [
        F.min(
            F.when(
                channel_prefix == media_prefixes[medium],
                F.struct(channel != medium, "first", channel),
            )
        )["channel"]
        for medium in media
    ]
    source_channels = dict(
        zip(media, candidate_channels.agg(*best_match_exprs).first())
    )

    by_date = bookings.filter(channel.isin(*source_channels.values())).groupBy(
        channel, F.col("spend_date").alias("date")
    )
    matched_media = F.array_compact(
        F.array(
            *[
                F.when(channel == source, medium)
                for medium, source in source_channels.items()
            ]
        )
    )
    return by_date.agg(F.sum(number("amount")).alias("spend")).select(
        "date", F.explode(matched_media).alias("channel"), "spend"
    )


def compute_roi(
    sales: DataFrame, spend: DataFrame, period_levels: Sequence[str]
) -> DataFrame:
    """Compute ``roi``, spend and sales shares, and their ratio for each channel and period with sales.

    Both inputs have one row per date and channel, so the data volume is bounded by the number of calendar dates.
    """
    join_keys = [*PERIOD_COLUMNS, "channel"]
    period_sales, period_spend = (
        explode_periods(df, "date", period_levels)
        .groupBy(*join_keys)
        .agg(F.sum(measure).alias(measure))
        for df, measure in ((sales, "sales"), (spend, "spend"))
    )
    period_window = Window.partitionBy(*PERIOD_COLUMNS)
    shares = {
        f"{name}_per": F.try_divide(name, F.sum(name).over(period_window))
        for name in ("spend", "sales")
    }
    return (
        period_sales.join(period_spend, join_keys, "left")
        .withColumns({"roi": F.try_divide("sales", "spend"), **shares})
        .withColumn("efficiency", F.try_divide("sales_per", "spend_per"))
    )


def response_curves(
    sales: DataFrame, spend: DataFrame, betas: Mapping[str, float]
) -> DataFrame:
    """Project each channel's latest-year sales at other spend levels, under both log-log and semi-log models."""
    year = F.col("period_label").cast("int")
    yearly_roi = compute_roi(sales, spend, [YEARLY])
    latest_roi = yearly_roi.withColumn(
        "_latest", year == F.max(year).over(Window.partitionBy("channel"))
    ).filter("_latest")
    curve_points = latest_roi.withColumn(
        "step_no", F.explode(F.sequence(F.lit(1), F.lit(CURVE_STEPS)))
    )

    spend_ratio = F.col("step_no") / STEPS_PER_BUDGET
    actual_spend = F.col("spend")
    beta = constant(dict(betas), "map<string, double>")[F.col("channel")]
    scalable_sales = F.when(actual_spend != 0, F.col("sales"))
    return curve_points.select(
        "channel",
        "step_no",
        (spend_ratio - 1).alias("multiplier"),
        beta.alias("beta"),
        "sales",
        "spend",
        (actual_spend * spend_ratio).alias("new_spend"),
        (actual_spend * spend_ratio - actual_spend).alias("spend_change"),
        (scalable_sales * F.pow(spend_ratio, beta)).alias("new_sales_loglog"),
        (scalable_sales * F.expm1(beta * spend_ratio)).alias("new_sales_semilog"),
    )
