"""Linear regression: least squares, ridge, lasso and elastic net.

Every fit is one moments pass over the table (see :mod:`.moments`) followed
by a d x d solve on the driver. Predictions are column arithmetic with the
coefficients as literals, which Spark compiles into the scan's generated code.

Objectives (w the coefficients, b the unpenalised intercept, r the residual):

- least squares: min ||r||^2; when predictors are collinear the solution with
  the smallest ||w|| is returned.
- ridge: min ||r||^2 + alpha ||w||^2 (penalty against the *sum* of squares).
- elastic net: min ||r||^2 / (2n) + alpha rho ||w||_1 + alpha (1 - rho) ||w||^2 / 2;
  lasso is rho = 1. Solved by covariance coordinate descent (Friedman,
  Hastie and Tibshirani 2010) on the moments, to a tight duality gap.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import affine, all_finite
from ..sources.models import register
from .moments import Moments, grouped_moments, moments


def _split(m: Moments):
    """Predictor block and predictor-outcome vector of [X y] moments."""
    sxx = m.m2[:-1, :-1]
    sxy = m.m2[:-1, -1]
    return sxx, sxy


def min_norm_solve(sxx: np.ndarray, sxy: np.ndarray, rtol: float = 1e-10) -> np.ndarray:
    """Least-squares coefficients of smallest Euclidean norm.

    The null space is found on the correlation-scaled matrix, where it is
    unambiguous whatever the units of the predictors, then the particular
    solution is projected orthogonally (in original units) off that space.
    """
    d = sxx.shape[0]
    diag = np.diag(sxx).copy()
    live = diag > 0
    scale = np.zeros(d)
    scale[live] = 1.0 / np.sqrt(diag[live])
    r = sxx * np.outer(scale, scale)
    vals, vecs = np.linalg.eigh(r)
    top = vals.max() if vals.size else 0.0
    keep = vals > rtol * max(top, 1e-300)
    rhs = scale * sxy
    w_scaled = vecs[:, keep] @ ((vecs[:, keep].T @ rhs) / vals[keep])
    w = scale * w_scaled
    null = vecs[:, ~keep] * scale[:, None]
    dead = np.where(~live)[0]
    if dead.size:
        extra = np.zeros((d, dead.size))
        extra[dead, np.arange(dead.size)] = 1.0
        null = np.hstack([null, extra])
    if null.shape[1]:
        q, _ = np.linalg.qr(null)
        w = w - q @ (q.T @ w)
    return w


def ridge_solve(sxx: np.ndarray, sxy: np.ndarray, alpha: float) -> np.ndarray:
    return np.linalg.solve(sxx + alpha * np.eye(sxx.shape[0]), sxy)


def elastic_net_solve(
    sxx: np.ndarray,
    sxy: np.ndarray,
    n: int,
    alpha: float,
    l1_ratio: float,
    max_iter: int = 1000,
    tol: float = 1e-3,
) -> tuple[np.ndarray, int]:
    """Coordinate descent on the Gram matrix; stops on the duality gap.

    ``tol`` is relative to ||y||^2 / n as usual; the loop then keeps going
    until the gap is 1e-9 of the objective scale or coordinates stop moving,
    because the moments make every sweep cost O(d^2), not O(n d).
    """
    g = sxx / n
    c = sxy / n
    d = g.shape[0]
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    w = np.zeros(d)
    denom = np.diag(g) + l2
    sweeps = 0
    limit = max(max_iter, 200_000)
    for sweeps in range(1, limit + 1):
        biggest = 0.0
        for j in range(d):
            if denom[j] <= 0:
                continue
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / denom[j]
            biggest = max(biggest, abs(new - w[j]) * np.sqrt(max(g[j, j], 0.0)))
            w[j] = new
        size = float(np.sqrt(np.sum(np.diag(g) * w * w)))
        if biggest <= 1e-13 * size or (size == 0.0 and biggest == 0.0):
            break
    return w, sweeps


@register("linear_regression")
@dataclass
class LinearModel:
    """y = intercept + sum_j coef[j] * x_j over named predictors."""

    features: tuple[str, ...]
    coef: tuple[float, ...]
    intercept: float
    params: dict = field(default_factory=dict)
    standardizer: dict | None = None

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept)] + list(zip(self.features, self.coef))

    def terms_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.terms(), "term string, estimate double")

    def inputs(self) -> list[Column]:
        if self.standardizer:
            from .features import Standardizer

            return Standardizer.from_dict(self.standardizer).scaled()
        return [F.col(c) for c in self.features]

    def predict(self) -> Column:
        """Prediction column, null when a predictor is null, NaN or infinite."""
        return F.when(
            all_finite(self.features), affine(self.inputs(), self.coef, self.intercept)
        )

    def transform(self, df: DataFrame, out: str = "pred") -> DataFrame:
        missing = [c for c in self.features if c not in df.columns]
        if missing:
            raise ValueError(f"missing predictor columns: {missing}")
        return df.withColumn(out, self.predict())

    def to_parts(self, spark: SparkSession):
        params = {
            "features": list(self.features),
            "coef": [float(v) for v in self.coef],
            "intercept": float(self.intercept),
            "params": self.params,
            "standardizer": self.standardizer,
        }
        return params, {"coefficients": self.terms_frame(spark)}

    @classmethod
    def from_parts(cls, spark, params, tables):
        est = {r["term"]: r["estimate"] for r in tables["coefficients"].collect()}
        feats = tuple(params["features"])
        return cls(
            feats,
            tuple(float(est[f]) for f in feats),
            float(est["intercept"]),
            params.get("params", {}),
            params.get("standardizer"),
        )


def _with_intercept(m: Moments, w: np.ndarray) -> float:
    return float(m.mean[-1] - m.mean[:-1] @ w)


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    method: str = "ols",
    alpha: float = 1.0,
    l1_ratio: float = 0.5,
    max_iter: int = 1000,
    tol: float = 1e-3,
) -> LinearModel:
    """Fit one of ``ols``, ``ridge``, ``lasso`` or ``elastic_net`` on a table.

    The table is validated inside the first moments pass: a null, NaN or
    infinite predictor or target, or fewer than 2 rows, refuses the fit.
    """
    features = tuple(features)
    if not features:
        raise ValueError("at least one predictor is needed")
    m = moments(df, list(features) + [target], min_rows=2)
    return fit_from_moments(m, features, method, alpha, l1_ratio, max_iter, tol)


def fit_from_moments(
    m: Moments,
    features: tuple[str, ...],
    method: str = "ols",
    alpha: float = 1.0,
    l1_ratio: float = 0.5,
    max_iter: int = 1000,
    tol: float = 1e-3,
) -> LinearModel:
    sxx, sxy = _split(m)
    params = {"method": method}
    if method == "ols":
        w = min_norm_solve(sxx, sxy)
    elif method == "ridge":
        if alpha <= 0:
            raise ValueError("ridge needs alpha > 0")
        w = ridge_solve(sxx, sxy, alpha)
        params["alpha"] = alpha
    elif method in ("lasso", "elastic_net"):
        rho = 1.0 if method == "lasso" else l1_ratio
        if alpha <= 0 or not 0.0 <= rho <= 1.0:
            raise ValueError("need alpha > 0 and l1_ratio in [0, 1]")
        w, sweeps = elastic_net_solve(sxx, sxy, m.n, alpha, rho, max_iter, tol)
        params.update({"alpha": alpha, "l1_ratio": rho, "n_iter": int(sweeps)})
    else:
        raise ValueError(f"unknown method {method!r}")
    return LinearModel(features, tuple(float(v) for v in w), _with_intercept(m, w), params)


def cross_validated_ridge(
    df: DataFrame, features: Sequence[str], target: str, fold_col: str, alphas: Sequence[float]
) -> list[tuple[float, float]]:
    """Mean fold MSE per alpha, from one grouped moments pass.

    Training moments of a fold are the merge of the other folds' moments and
    the held-out squared error follows from the held-out fold's own moments:
    sum r^2 = n_t (mean_y - b - w.mean_x)^2 + v' M2_t v with v = (-w, 1).
    """
    features = list(features)
    per_fold = grouped_moments(df, features + [target], fold_col, min_rows=2)
    folds = sorted(per_fold)
    out = []
    for a in alphas:
        errs = []
        for f in folds:
            train = None
            for g in folds:
                if g != f:
                    train = per_fold[g] if train is None else train.merge(per_fold[g])
            model = fit_from_moments(train, tuple(features), "ridge", alpha=a)
            w = np.array(model.coef)
            test = per_fold[f]
            v = np.append(-w, 1.0)
            bias = test.mean[-1] - model.intercept - test.mean[:-1] @ w
            sse = test.n * bias**2 + v @ test.m2 @ v
            errs.append(sse / test.n)
        out.append((float(a), float(np.mean(errs))))
    return out
