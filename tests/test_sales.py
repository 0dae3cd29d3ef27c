"""Tests for enriching sales lines with customer purchase history."""

import re
from datetime import date

import pytest

from tallyloom.operators import joins
from tallyloom.sales import get_purchase_days, with_customer_history
from tallyloom.sources.scratch import materialize


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_adds_customer_history_without_extra_bucketing_shuffle(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    lines = [
        (1, "a", 1),
        (1, "a", 1),
        (None, "a", 1),
        (2, "a", 5),
        (3, "a", 5),
        (2, "b", 5),
        (2, None, 5),
        (1, "b", 7),
    ]
    rows = [
        (row_id, name, date(2022, 1, day), i)
        for i, (row_id, name, day) in enumerate(lines)
    ]
    sales = materialize(
        table(rows, "row_id bigint, customername string, ledger_date date, payload int")
    )
    enriched_df = with_customer_history(
        sales, materialize(get_purchase_days(sales))
    ).repartition(8, "row_id")
    assert (
        enriched_df._jdf.queryExecution().executedPlan().initialPlan().nodeName()
        != "Exchange"
    )
    result = [
        tuple(row)[4:]
        for row in sorted(enriched_df.collect(), key=lambda row: row.payload)
    ]
    assert result == [(1, 0), (1, 0), (1, 0), (0, 4), (0, 0), (1, 0), (0, 0), (0, 2)]


def test_history_lookup_shuffles_only_first_day_lines_with_many_customers(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5000)
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    n_lines, n_customers = 10_000, 200
    day = f"date_add(DATE '2022-01-01', if(id < {n_customers}, 0, 3)) AS ledger_date"
    sales = materialize(
        spark.range(n_lines).selectExpr(
            "id row_id", f"string(id % {n_customers}) customername", day
        )
    )
    enriched_df = with_customer_history(sales, materialize(get_purchase_days(sales)))
    result = [
        tuple(row)[3:]
        for row in sorted(enriched_df.collect(), key=lambda row: row.row_id)
    ]
    assert result == [(1, 0)] * n_customers + [(0, 3)] * n_customers + [(0, 0)] * (
        n_lines - 2 * n_customers
    )

    enriched_df.explain("formatted")
    n_shuffled = sum(
        map(
            float,
            re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out),
        )
    )
    # The input isn't bucketed, so every row has to be shuffled once.
    assert n_lines <= n_shuffled < 1.2 * n_lines
