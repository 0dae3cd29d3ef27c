"""Process streams of raw order lines. No watermark is set, so late data is never dropped."""

from collections.abc import Iterator
from contextlib import nullcontext

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyloom.functions.dates import day_month_year
from tallyloom.functions.text import clean_text
from tallyloom.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_on_keys,
    lookup,
    compute_lookup_sizes,
)
from tallyloom.sales import clean_orders
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import cached
from tallyloom.streaming.runner import StreamRun

CUSTOMER_SHARDS = 2048

# Fields of a history, the partial aggregate of a customer's order lines. Dates are days since the Unix epoch.
_HISTORY_FIELDS = [
    "n_lines",
    "first_day",
    "first_day_lines",
    "previous_day",
    "last_day",
]
_NULL_DAY_SENTINEL = -(2**40)


def ingest_sales(run: StreamRun, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Append cleaned order lines joined with product data to ``sales``, and unparseable lines to ``rejected``.

    ``products`` is a stored table with one row per cleaned SKU. Returns the sales table.
    """
    lookup_sizes = compute_lookup_sizes(products)
    # A lookup against a table too large to broadcast scans the lines three times, so cache them to clean only once.
    maybe_cached = (
        cached if lookup_sizes["table_bytes"] > MAX_BROADCAST_BYTES else nullcontext
    )
    valid_stream, rejected_stream = clean_orders(orders)
    sales_table = run.table(
        "sales",
        join_on_keys(valid_stream, products, ["sku"], "inner", null_safe=False).schema,
    )
    rejected_table = run.table("rejected", rejected_stream.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = clean_orders(batch_df)

        def append_sales() -> None:
            with maybe_cached(valid_df):
                sales_table.write(
                    lookup(valid_df, products, ["sku"], "inner", **lookup_sizes),
                    batch_id,
                )

        run_concurrently(
            run.spark,
            [append_sales, lambda: rejected_table.write(rejected_df, batch_id)],
        )

    run.process(orders, process_batch)
    return sales_table.read()


def track_customers(
    run: StreamRun, orders: DataFrame, n_shards: int = CUSTOMER_SHARDS
) -> DataFrame:
    """Upsert each customer's line count, first and last purchase dates and latest gap in days into ``customers``.

    The state store holds a five-integer history per customer. Histories can be merged in any order, so tasks
    pre-aggregate before the shuffle, and even a hot key with a third of all lines adds little cost.
    Customers are hashed into ``n_shards`` state keys, each of which is updated in a single Python call.
    ``n_shards`` must not change when a stream is resumed from its checkpoint.
    """
    name = clean_text(F.col("customername"))
    day = F.unix_date(day_month_year(F.col("ledger_date")))
    state_schema = "names string, histories binary"
    shard = F.pmod(F.xxhash64("customername"), F.lit(n_shards))
    history_schema = "customername string, history array<bigint>"
    partials_df = orders.select(
        name.alias("customername"), day.alias("day")
    ).mapInArrow(_build_partial_histories, history_schema)
    updates_df = (
        partials_df.withColumn("shard", shard)
        .groupBy("shard")
        .applyInPandasWithState(
            _update_history_state,
            history_schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    n_lines, first_day, first_day_lines, previous_day, last_day = (
        F.col("history")[i] for i in range(len(_HISTORY_FIELDS))
    )
    customers_df = updates_df.select(
        "customername",
        n_lines.alias("n_lines"),
        F.date_from_unix_date(first_day.cast("int")).alias("first_date"),
        F.date_from_unix_date(last_day.cast("int")).alias("last_date"),
        first_day_lines.alias("first_day_lines"),
        F.zeroifnull(last_day - F.nullif(previous_day, F.lit(_NULL_DAY_SENTINEL)))
        .cast("int")
        .alias("days_since_last_purchase"),
    )
    return run.upsert(customers_df, "customers", ["customername"])


def _build_partial_histories(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for lines in filter(
        len, (batch.drop_null().sort_by("customername") for batch in batches)
    ):
        names = lines["customername"].dictionary_encode()
        days = lines["day"].to_numpy().astype(np.int64)
        line_histories = np.column_stack(
            np.broadcast_arrays(1, days, 1, _NULL_DAY_SENTINEL, days)
        )
        histories = _merge_histories(line_histories, names.indices.to_numpy())
        yield pa.record_batch(
            {"customername": names.dictionary, "history": histories.tolist()}
        )


def _update_history_state(
    _: tuple[int], pieces: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge partial histories into the shard's state and yield the updated customers."""
    # Cleaned names contain no line breaks, so they can be stored newline-delimited.
    stored_names, history_bytes = state.get if state.exists else ("", b"")
    names = np.array(stored_names.splitlines(), object)
    histories = np.frombuffer(history_bytes, np.int64)
    updated_ids = np.empty(0, int)
    for batch in pieces:
        group_ids, names = pd.factorize(np.concatenate([names, batch["customername"]]))
        updated_ids = np.union1d(updated_ids, group_ids[len(group_ids) - len(batch) :])
        sort_order = np.argsort(group_ids)
        combined = np.concatenate([histories.ravel(), *batch["history"]]).reshape(
            -1, len(_HISTORY_FIELDS)
        )
        histories = _merge_histories(combined[sort_order], group_ids[sort_order])
    state.update(("\n".join(names), histories.tobytes()))
    yield pd.DataFrame(
        {"customername": names[updated_ids], "history": histories[updated_ids].tolist()}
    )


def _merge_histories(histories: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Merge histories by customer. ``group_ids`` holds each row's zero-based customer index and must be sorted."""
    offsets = np.flatnonzero(np.diff(group_ids, prepend=-1))
    n_lines, first_day, first_day_lines, previous_day, last_day = histories.T
    min_day = np.minimum.reduceat(first_day, offsets)
    max_day = np.maximum.reduceat(last_day, offsets)
    min_day_lines = np.add.reduceat(
        first_day_lines * (first_day == min_day[group_ids]), offsets
    )
    second_last_day = np.maximum.reduceat(
        np.where(last_day < max_day[group_ids], last_day, previous_day), offsets
    )
    return np.column_stack(
        [
            np.add.reduceat(n_lines, offsets),
            min_day,
            min_day_lines,
            second_last_day,
            max_day,
        ]
    )
