"""Formula and recipe regressions against dense least squares in NumPy."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest

from tablelearn.operators.formula import Formula
from tablelearn.operators.recipe import exact_medians
from tablelearn.plans import devices as jobs
from tablelearn.plans.common import regression_rows
from tablelearn.sources.tables import FEATURES


def ridge(x, y):
    """Coefficients and intercept with the centred columns spelled out."""
    mx, my = x.mean(axis=0), y.mean()
    w = np.linalg.solve((x - mx).T @ (x - mx) + np.eye(x.shape[1]), (x - mx).T @ (y - my))
    return w, my - mx @ w


def device_of(spark, folder):
    table = spark.read.parquet(f"{folder}/observation_devices.parquet").toPandas().set_index("obs_id").device_model
    table = table.str.strip().str.lower()
    return table[table.notna() & (table != "")]


@pytest.mark.parametrize("size", ["sf_small", "odd_dir"])
def test_formula_fit_equals_indicator_columns(spark, size, request):
    folder = request.getfixturevalue(size)
    rows = regression_rows(spark, folder).toPandas()
    rows["device"] = rows.obs_id.map(device_of(spark, folder).groupby(level=0).first())
    rows = rows[rows.device.notna()]
    levels = sorted(rows.device.unique())[1:]
    numeric = ["f01", "f02", "f03", "f04", "f08"]
    x = np.column_stack([rows[numeric].to_numpy(), *[(rows.device == level).to_numpy(float) for level in levels]])
    w, b = ridge(x, rows.target.to_numpy())
    expected = dict(zip([*numeric, *[f"device_model={level}" for level in levels]], w)) | {"intercept": b}
    counts = rows.device.value_counts()
    got = jobs.device_ridge_fit(spark, folder).collect()
    assert len(got) == len(expected)
    for row in got:
        assert math.isclose(row["estimate"], expected[row["term"]], rel_tol=1e-7, abs_tol=1e-7)
        assert row["n_rows"] == counts.get(row["term"].partition("=")[2], len(rows))


@pytest.mark.parametrize("size", ["sf_small", "odd_dir"])
def test_recipe_predictions_equal_plain_steps(spark, size, request):
    folder = request.getfixturevalue(size)
    raw = spark.read.parquet(f"{folder}/observations.parquet").toPandas()
    rows = raw.sort_values("ingested_at", kind="stable").drop_duplicates("obs_id", keep="last")
    rows = rows[rows.target.notna() & ~(rows.weight < 0)].reset_index(drop=True)
    rows["device"] = rows.obs_id.map(device_of(spark, folder).groupby(level=0).first())
    fit = (rows.obs_id % 5 != 0).to_numpy()
    x = rows[FEATURES].to_numpy(float)
    missing = ~np.isfinite(x)
    for column, gaps in zip(x.T, missing.T):
        column[gaps] = statistics.median(column[fit & ~gaps].tolist())
    six = FEATURES.index("f06")
    x[:, six] = np.log1p(np.maximum(x[:, six], 0))
    x = (x - x[fit].mean(axis=0)) / x[fit].std(axis=0, ddof=1)
    counts = rows.device[fit].value_counts()
    levels = counts.index[counts >= 0.01 * fit.sum()]
    x = np.column_stack([x, *[(rows.device == level).to_numpy(float) for level in levels]])
    w, b = ridge(x[fit], rows.target[fit].to_numpy())
    expected = pd.DataFrame({"target": rows.target, "pred": b + x @ w, "n": missing.sum(axis=1)}).set_index(rows.obs_id)[~fit]
    got = jobs.recipe_ridge_predict(spark, folder).toPandas().set_index("obs_id").loc[expected.index]
    assert len(got) == len(expected) and (got.n_imputed == expected.n).all() and (got.target == expected.target).all()
    assert np.allclose(got.pred, expected.pred, rtol=1e-7, atol=1e-7)


def test_medians(spark):
    rng = np.random.default_rng(0)
    columns = {
        "spread": [*map(float, rng.normal(size=997)), 1e300, -1e300, 1e308],
        "ties": [*map(float, rng.integers(0, 3, 1000))],
        "apart": [1.0] * 500 + [2.0] * 500,
        "gaps": [None, math.nan, math.inf, 5.0] * 250,
    }
    rows = spark.createDataFrame([*map(list, zip(*columns.values()))], ", ".join(f"{c} double" for c in columns))
    expected = {c: statistics.median([v for v in values if v is not None and math.isfinite(v)]) for c, values in columns.items()}
    assert exact_medians(rows, list(columns)) == pytest.approx(expected, rel=1e-15)
    with pytest.raises(ValueError):
        exact_medians(rows.limit(0), ["ties"])


def test_formulas(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 3, "x", "y")], "y double, a double, b int, c string, d string")
    assert Formula.parse("y ~ b + c", rows) == Formula("y", ("b",), "c")
    assert Formula.parse(" y~. ", rows.drop("d")) == Formula("y", ("a", "b"), "c")
    for wrong in ["y", "y ~", "y ~ a +", "y ~ nothing", "y ~ y", "y ~ c + d"]:
        with pytest.raises(ValueError):
            Formula.parse(wrong, rows)
