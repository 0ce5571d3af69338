import numpy as np
import pytest

F10 = [f"f{j:02d}" for j in range(1, 11)]


def _terms(df):
    return {r.term: r.estimate for r in df.collect()}


def _enet_objective(x, y, w, b, alpha, rho):
    r = y - b - x @ w
    return (r @ r) / (2 * len(y)) + alpha * rho * np.abs(w).sum() + 0.5 * alpha * (1 - rho) * (w @ w)


def test_refuses_invalid_table(spark):
    from tablelearn.operators.linear import fit_linear
    from tablelearn.operators.moments import InvalidTrainingTable

    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 1.0), (3.0, 4.0)], "a double, y double")
    with pytest.raises(InvalidTrainingTable):
        fit_linear(df, ["a"], "y")
    one = spark.createDataFrame([(1.0, 2.0)], "a double, y double")
    with pytest.raises(InvalidTrainingTable):
        fit_linear(one, ["a"], "y")
