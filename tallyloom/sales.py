"""Cleaning logic for the order ledger and product master, shared by batch and streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import text_columns
from tallyloom.functions.dates import day_month_year
from tallyloom.functions.missing import nullify_missing
from tallyloom.functions.text import clean_text, whole_number
from tallyloom.operators.cleaning import (
    coalesce_columns,
    deduplicate_by_key,
    parse_columns,
    transform_columns,
)
from tallyloom.operators.joins import lookup, measure_table_bytes, selective_lookup
from tallyloom.operators.partitioning import spread
from tallyloom.sources.scratch import materialize

ORDER_PARSERS = {
    "order_no": whole_number,
    "invoice_no": whole_number,
    "quantity": whole_number,
    "ledger_date": day_month_year,
}


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Clean products and deduplicate them by SKU, keeping the row with the lowest ``row_id``.

    Missing colour and memory size fall back to the secondary system's ``ext_`` columns.
    """
    valid_df = raw_df.withColumn("sku", clean_text(F.col("sku"))).filter(
        F.col("sku").isNotNull()
    )
    return (
        deduplicate_by_key(valid_df, ["sku"], "row_id")
        .drop("row_id")
        .transform(transform_columns, text_columns(raw_df, ["sku"]), clean_text)
        .transform(coalesce_columns, ["color", "ext_color"])
        .transform(coalesce_columns, ["memory_size", "ext_memory_size"])
    )


def clean_orders(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed and cleaned order lines, and the lines rejected for an unparseable number or date."""
    parsed_df, rejected_df = parse_columns(raw_df, ORDER_PARSERS)
    return (
        nullify_missing(
            transform_columns(parsed_df, text_columns(parsed_df), clean_text)
        ),
        rejected_df,
    )


def get_purchase_days(sales: DataFrame) -> DataFrame:
    """Return one row per customer and purchase day, with its ``first_line`` and the ``gap`` since the previous one.

    The window runs over daily aggregates to limit skew: even a customer with a third of all lines fits in one task.
    """
    date = F.col("ledger_date")
    by_customer_day = sales.filter(F.col("customername").isNotNull()).groupBy(
        "customername", date
    )
    gap = F.datediff(
        date, F.lag(date).over(Window.partitionBy("customername").orderBy(date))
    )
    return by_customer_day.agg(F.min("row_id").alias("first_line")).withColumn(
        "gap", gap
    )


def with_customer_history(
    sales: DataFrame,
    purchase_days: DataFrame,
    n_buckets: int | None = None,
    persist_markers: Callable[[DataFrame], DataFrame] = lambda df: df,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``first_time_customer`` and ``days_since_last_purchase`` from materialized ``get_purchase_days`` output.

    ``first_time_customer`` is 1 for all lines on a customer's first day. ``days_since_last_purchase`` is measured from
    the customer's previous line, so only a day's first line can be non-zero. Both are 0 when the customer is null.

    Markers are computed from the key columns alone and joined back on ``row_id``. The full rows are therefore
    partitioned to match ``n_buckets`` buckets on ``row_id``, and input bucketed that way needs no shuffle or sort.
    If the result is read more than once, ``persist_markers`` can persist the narrow marker table, leaving only a scan
    of ``sales``. Pass ``keys_from`` to read the keys from a cheaper source of the same lines.
    """
    join_keys = ["customername", "ledger_date"]
    row_id = F.col("row_id")
    gap = F.col("gap")
    first_days = purchase_days.filter(
        gap.isNull() & F.col("first_line").isNotNull()
    ).select(*join_keys, F.lit(1).alias("_first"))
    first_days_bytes = measure_table_bytes(first_days)
    key_source = sales if keys_from is None else keys_from
    line_keys = key_source.filter(row_id.isNotNull()).select(row_id, *join_keys)
    repeat_purchases = purchase_days.filter(gap.isNotNull()).select(
        F.col("first_line").alias("row_id"), *join_keys, gap
    )
    markers = selective_lookup(
        line_keys, first_days, join_keys, first_days_bytes
    ).unionByName(repeat_purchases, allowMissingColumns=True)
    markers = spread(
        markers.toDF("_line", "_name", "_date", "_new", "_gap"), ["_line"], n_buckets
    )
    # Deduplicate with one sort: the two hash tables of ``distinct`` would compete with a writer's sort for task memory.
    row_number = F.row_number().over(
        Window.partitionBy(*markers.columns).orderBy("_line")
    )
    markers = persist_markers(
        markers.withColumn("_copy", row_number)
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )
    null_id_days = key_source.filter(row_id.isNull()).select(*join_keys).distinct()
    null_id_first_days = materialize(
        lookup(
            null_id_days, first_days, join_keys, "inner", table_bytes=first_days_bytes
        )
    )
    partitioned_sales = spread(
        lookup(sales, null_id_first_days, join_keys), ["row_id"], n_buckets
    )

    # Customer and date disambiguate duplicate IDs. Equality predicates would make them join keys and add a shuffle.
    marker_customer = F.col("_name")
    marker_date = F.col("_date")
    is_same_customer_day = F.col("customername").between(
        marker_customer, marker_customer
    ) & F.col("ledger_date").between(marker_date, marker_date)
    joined_df = partitioned_sales.join(
        markers.hint("shuffle_hash"),
        (row_id == F.col("_line")) & is_same_customer_day,
        "left",
    )
    history_cols = {
        "first_time_customer": F.coalesce("_first", "_new", F.lit(0)),
        "days_since_last_purchase": F.zeroifnull("_gap"),
    }
    return joined_df.withColumns(history_cols).drop("_first", *markers.columns)
