"""Edge-case tests for column functions. The malformed strings are synthetic."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import pearson, sample_std
from tallyloom.functions.columns import constant
from tallyloom.functions.dates import day_month_year, iso_day, period_label
from tallyloom.functions.missing import nullify_missing
from tallyloom.functions.numeric import (
    count_cuts_below,
    equal_width_bin,
    guarded_log,
    rounded_ratio,
)
from tallyloom.functions.text import clean_text, plain_decimal, snake_case, whole_number


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            clean_text,
            "string",
            {
                " A\tb.\u00a0C ": "a b c",
                "Île_2": "le 2",
                "N/A": "n a",
                " NA.": None,
                "-": None,
            },
        ),
        (
            whole_number,
            "string",
            {
                " -12 ": -12,
                "007": 7,
                "+1": None,
                "1\n": None,
                "1.0": None,
                "9" * 19: None,
            },
        ),
        (
            plain_decimal,
            "string",
            {"-1.50": -1.5, "3": 3.0, ".5": 0.5, " 1": None, "1e3": None, "NaN": None},
        ),
        (
            day_month_year,
            "string",
            {" 7/3/2022": date(2022, 3, 7), "30/2/2022": None, "7/3/22": None},
        ),
        (
            iso_day,
            "string",
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
        ),
        (
            guarded_log,
            "double",
            {1.0: 0.0, math.e: 1.0, 0.0: 0.0, -1.0: 0.0, None: 0.0},
        ),
        (
            lambda v: count_cuts_below(v, [1.0, 2.0, 2.0]),
            "double",
            {1.0: 0, 1.5: 1, 2.0: 1, 2.5: 3, None: None},
        ),
        (
            lambda v: equal_width_bin(v, 0.0, 8.0, 4),
            "double",
            {-1.0: 0, 2.0: 1, 8.0: 3, 99.0: 3, None: None},
        ),
        (lambda v: equal_width_bin(v, 5.0, 5.0, 4), "double", {5.0: 0}),
        (
            lambda d: period_label(d, "Monthly"),
            "date",
            {date(2022, 7, 1): "2022-7", None: None},
        ),
    ],
)
def test_column_functions_handle_edge_cases(table, function, kind, cases):
    df = table([(value,) for value in cases], f"v {kind}")
    assert dict(df.select("v", function(F.col("v"))).collect()) == cases


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("LedgerDate", "ledger_date"),
        ("Sales Person", "sales_person"),
        ("SKU", "sku"),
        ("SKUCount (%)", "sku_count"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


def test_constant_preserves_precision_and_is_constant_folded(spark, capsys):
    value = {'Ü "x"': [0.1 + 0.2, 1e-320, -1.7e308, None, math.inf], "": []}
    df = spark.range(1).select(constant(value, "map<string, array<double>>").alias("c"))
    df.explain()
    assert df.first().c == value and "from_json" not in capsys.readouterr().out


def test_rounded_ratio_is_exact_beyond_double_precision(table):
    large = 10**30
    cases = {
        (5, 2): 2,
        (7, 2): 4,
        (5 * large + 1, 2 * large): 3,
        (0, 3): 0,
        (1, 0): None,
    }
    df = table(
        [tuple(map(Decimal, pair)) for pair in cases],
        "a decimal(35, 0), b decimal(35, 0)",
    )
    assert {
        (a, b): n
        for a, b, n in df.select("a", "b", rounded_ratio(df.a, df.b)).collect()
    } == cases


def test_nullify_missing_handles_dotted_column_names(table):
    df = table(
        [(math.nan, "NA"), (-math.inf, "na"), (1.0, None)],
        "`tv.local` double, `a b` string",
    )
    assert nullify_missing(df, ["NA"]).collect() == [
        (None, None),
        (None, "na"),
        (1.0, None),
    ]


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(0, 1001, numPartitions=7).select(
        F.lit(0.1).alias("x"), F.col("id").cast("double").alias("y")
    )
    assert df.agg(sample_std(df.x), pearson(df.x, df.y)).first() == (0.0, None)
