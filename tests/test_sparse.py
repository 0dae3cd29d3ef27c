"""Test sparse one-hot encoding, and check ridge with DataFrame-backed coefficients against dense least squares."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tallyloom.features.sparse import SparseOneHot
from tallyloom.models import sparse_ridge
from tallyloom.models.sparse_ridge import SparseRidge
from tallyloom.operators import joins
from tests.support import to_pandas


def indicators(
    categorical_pdf: pd.DataFrame, numeric_pdf: pd.DataFrame
) -> pd.DataFrame:
    """Build the dense design matrix, with one column per feature and level."""
    dense = {
        name: values.to_frame("")
        for name, values in numeric_pdf.assign(intercept=1.0).items()
    }
    dummies = {
        name: pd.get_dummies(values.fillna(""), dtype=float)
        for name, values in categorical_pdf.items()
    }
    design = pd.concat(dense | dummies, axis=1)
    design.attrs["n_dense"] = len(dense)
    return design


def ridge_loss(
    x: pd.DataFrame, y: pd.Series, betas: pd.Series, penalty: float = 1.0
) -> float:
    return ((y - x @ betas) ** 2).sum() + penalty * (
        betas[x.columns[x.attrs["n_dense"] :]] ** 2
    ).sum()


def min_ridge_loss(x: pd.DataFrame, y: pd.Series, penalty: float = 1.0) -> float:
    penalty_rows = penalty**0.5 * np.eye(x.shape[1])[x.attrs["n_dense"] :]
    betas = np.linalg.lstsq(
        np.vstack([x, penalty_rows]), np.append(y, np.zeros(len(penalty_rows)))
    )[0]
    return ridge_loss(x, y, pd.Series(betas, x.columns), penalty)


def generate_sales(n_rows: int) -> pd.DataFrame:
    """Generate skewed sales data with collinear features.

    SKU almost determines cost, each customer has one seller, and one customer accounts for a third of the rows.
    """
    rng = np.random.default_rng(0)
    sku = rng.zipf(1.2, n_rows) % 300
    customer = np.minimum(rng.integers(0, 150, n_rows), 100)
    cost = 1e4 + 50 * rng.random(300)[sku] + 0.01 * rng.normal(size=n_rows)
    price = (
        1.2 * cost + 9 * np.sin(sku) + 5 * np.cos(customer) + rng.normal(size=n_rows)
    )
    categorical_pdf = pd.DataFrame(
        {"sku": sku, "customer": customer, "seller": customer // 10}
    ).astype(str)
    return categorical_pdf.replace({"customer": {"7": None}}).assign(
        cost=cost, flat=3.0, price=price
    )


def test_one_hot_vectors_store_only_active_levels(spark, table):
    train_df = spark.range(50_000).withColumns(
        {"sku": F.format_string("%05d", "id"), "shop": F.lit(None).cast("string")}
    )
    encoder = SparseOneHot.fit(train_df, ["sku", "shop"], ["x"])
    df = table(
        [("00007", None, 0.1), ("49999", "new", None), ("new", "", -2.0)],
        "sku string, shop string, x double",
    )
    actual = {row.sku: row.features for row in encoder.transform(df).collect()}
    assert all(
        isinstance(vector, SparseVector) and len(vector.indices) <= 3
        for vector in actual.values()
    )
    expected = {
        "00007": {0: 1, 8: 1, 50_001: 0.1},
        "49999": {50_000: 1, 50_001: 0},
        "new": {0: 1, 50_001: -2},
    }
    assert actual == {
        sku: SparseVector(50_002, entries) for sku, entries in expected.items()
    }


def test_spark_estimators_accept_encoded_vectors(spark):
    df = spark.range(200).withColumns(
        {"level": F.col("id") % 40, "label": (F.col("id") % 40 * 2).cast("double")}
    )
    encoded_df = SparseOneHot.fit(df, ["level"]).transform(df)
    assert sorted(
        LinearRegression(fitIntercept=False).fit(encoded_df).coefficients
    ) == pytest.approx(range(0, 80, 2))


def test_ridge_converges_to_minimum_loss_in_few_iterations(spark):
    sales = generate_sales(3000)
    model = SparseRidge.fit(
        spark.createDataFrame(sales),
        ["sku", "customer", "seller"],
        ["cost", "flat"],
        "price",
        2.0,
    )
    x = indicators(sales.iloc[:, :3], sales[["cost", "flat"]])
    betas = to_pandas(model.coefficients(), "feature", "level")
    assert ridge_loss(x, sales["price"], betas["beta"], 2) <= min_ridge_loss(
        x, sales["price"], 2
    ) * (1 + 1e-5)
    assert model.converged and model.n_steps <= 25 and model.slopes["flat"] == 0


def test_ridge_reaches_minimum_loss_when_levels_exceed_broadcast_limit(
    table, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    # The factors of a balanced design are orthogonal, so the solver converges in one iteration.
    df = table(
        [(a, b, float(ord(a) * ord(b) % 7)) for a in "pqr" for b in "wxyz"],
        "a string, b string, y double",
    )
    model = SparseRidge.fit(df, ["a", "b"], [], "y")
    pdf = to_pandas(df)
    x = indicators(pdf[["a", "b"]], pdf[[]])
    betas = to_pandas(model.coefficients(), "feature", "level")["beta"]
    assert model.n_steps == 1 and ridge_loss(x, pdf["y"], betas) == pytest.approx(
        min_ridge_loss(x, pdf["y"])
    )


def test_ridge_avoids_per_iteration_joins_when_coefficients_fit_in_broadcast(
    table, monkeypatch
):
    monkeypatch.setattr(sparse_ridge._ConjugateGradientSolver, "_joined_product", None)
    df = table(
        [(a, b, float(ord(a) * ord(b) % 7)) for a in "pqr" for b in "wxyz"],
        "a string, b string, y double",
    )
    model = SparseRidge.fit(df.repartition(3), ["a", "b"], [], "y")
    pdf = to_pandas(df)
    x = indicators(pdf[["a", "b"]], pdf[[]])
    betas = to_pandas(model.coefficients(), "feature", "level")["beta"]
    assert ridge_loss(x, pdf["y"], betas) == pytest.approx(min_ridge_loss(x, pdf["y"]))
