"""Brute-force SQL statements of the neighbour jobs (all probe-point pairs).

They compute the same results as the cell-pruned searches by enumerating
every pair, so they serve as exact references on small tables.
"""

from __future__ import annotations

DIM = 8


def _valid(t: str) -> str:
    return (
        f"({t}.coords IS NOT NULL AND len({t}.coords) = {DIM} AND "
        f"coalesce(list_bool_and(list_transform({t}.coords, lambda x: isfinite(x))), false))"
    )


def _terms(fmt: str) -> str:
    return " + ".join(fmt.format(a=f"q.coords[{i + 1}]", b=f"p.coords[{i + 1}]") for i in range(DIM))


def _max(fmt: str) -> str:
    return "greatest(" + ", ".join(fmt.format(a=f"q.coords[{i + 1}]", b=f"p.coords[{i + 1}]") for i in range(DIM)) + ")"


def distance_sql(metric: str, p: float = 3.0) -> str:
    if metric == "euclidean":
        return f"sqrt({_terms('({a} - {b}) * ({a} - {b})')})"
    if metric == "manhattan":
        return _terms("abs({a} - {b})")
    if metric == "chebyshev":
        return _max("abs({a} - {b})")
    if metric == "minkowski":
        return f"pow({_terms('pow(abs({a} - {b}), ' + repr(p) + ')')}, {1.0 / p!r})"
    if metric == "braycurtis":
        return f"CASE WHEN ({_terms('abs({a} + {b})')}) <> 0 THEN ({_terms('abs({a} - {b})')}) / ({_terms('abs({a} + {b})')}) END"
    if metric == "canberra":
        return _terms("coalesce(CASE WHEN abs({a}) + abs({b}) <> 0 THEN abs({a} - {b}) / (abs({a}) + abs({b})) END, 0.0)")
    if metric == "cosine":
        qq = " + ".join(f"q.coords[{i + 1}] * q.coords[{i + 1}]" for i in range(DIM))
        pp = " + ".join(f"p.coords[{i + 1}] * p.coords[{i + 1}]" for i in range(DIM))
        den = f"(sqrt({qq}) * sqrt({pp}))"
        return f"1.0 - CASE WHEN {den} <> 0 THEN ({_terms('{a} * {b}')}) / {den} END"
    if metric == "correlation":
        mq = "((" + " + ".join(f"q.coords[{i + 1}]" for i in range(DIM)) + f") / {float(DIM)})"
        mp = "((" + " + ".join(f"p.coords[{i + 1}]" for i in range(DIM)) + f") / {float(DIM)})"
        cq = [f"(q.coords[{i + 1}] - {mq})" for i in range(DIM)]
        cp = [f"(p.coords[{i + 1}] - {mp})" for i in range(DIM)]
        num = " + ".join(f"{x} * {y}" for x, y in zip(cq, cp))
        den = f"(sqrt({' + '.join(f'{x} * {x}' for x in cq)}) * sqrt({' + '.join(f'{y} * {y}' for y in cp)}))"
        return f"1.0 - CASE WHEN {den} <> 0 THEN ({num}) / {den} END"
    raise ValueError(metric)


def _pairs(metric: str, point_filter: str = "true", p: float = 3.0) -> str:
    return f"""
  SELECT q.probe_id, p.point_id, p.label, p.y, {distance_sql(metric, p)} AS distance
  FROM probes q JOIN points p ON {_valid('q')} AND {_valid('p')} AND ({point_filter})"""


def _ranked(metric: str, point_filter: str = "true", k: int = 5) -> str:
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY distance, point_id) AS rank
  FROM ({_pairs(metric, point_filter)}) d WHERE distance IS NOT NULL
) WHERE rank <= {k}"""


NEAREST_POINTS_SQL = f"""
SELECT probe_id, rank::INTEGER AS rank, point_id, distance FROM ({_ranked('euclidean')})
"""

NEAREST_POINTS_BY_METRIC_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS metric, probe_id, rank::INTEGER AS rank, point_id, distance FROM ({_ranked(m)})"
    for m in ("manhattan", "chebyshev", "minkowski", "braycurtis", "canberra", "cosine", "correlation")
)

NEIGHBOUR_VOTE_SQL = f"""
WITH nn AS ({_ranked('euclidean', 'p.label IS NOT NULL')}),
votes AS (SELECT probe_id, label, count(*) AS n FROM nn GROUP BY probe_id, label),
best AS (SELECT probe_id, arg_max(label, n * 1000000 - label) AS pred_label FROM votes GROUP BY probe_id)
SELECT probes.probe_id, best.pred_label::INTEGER AS pred_label
FROM probes LEFT JOIN best USING (probe_id)
"""

NEIGHBOUR_SHARES_SQL = f"""
WITH nn AS ({_ranked('euclidean', 'p.label IS NOT NULL')}),
votes AS (SELECT probe_id, label, count(*) AS n FROM nn GROUP BY probe_id, label),
labels AS (SELECT DISTINCT label FROM points p WHERE {_valid('p')} AND label IS NOT NULL),
grid AS (SELECT q.probe_id, {_valid('q')} AS ok, labels.label FROM probes q, labels)
SELECT grid.probe_id, grid.label::INTEGER AS label,
       CASE WHEN ok THEN coalesce(votes.n, 0) / 5.0 END AS proba
FROM grid LEFT JOIN votes USING (probe_id, label)
"""

NEIGHBOUR_MEAN_SQL = f"""
WITH nn AS ({_ranked('euclidean', 'p.y IS NOT NULL')}),
pred AS (SELECT probe_id, avg(y) AS pred FROM nn GROUP BY probe_id)
SELECT probes.probe_id, pred.pred FROM probes LEFT JOIN pred USING (probe_id)
"""

HOLDOUT_NEIGHBOUR_ERROR_SQL = f"""
WITH q AS (SELECT point_id AS probe_id, coords, label AS qlabel, y AS qy FROM points
           WHERE point_id % 5 = 0 AND y IS NOT NULL),
d AS (
  SELECT q.probe_id, q.qlabel, q.qy, p.point_id, p.y,
         {distance_sql('euclidean')} AS distance
  FROM q JOIN points p ON {_valid('q')} AND {_valid('p')} AND p.point_id % 5 <> 0 AND p.y IS NOT NULL
),
nn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY distance, point_id) AS rank FROM d) WHERE rank <= 5),
pred AS (SELECT probe_id, qlabel, qy, avg(y) AS pred FROM nn GROUP BY ALL)
SELECT qlabel::INTEGER AS label, count(*)::BIGINT AS n, sqrt(avg((pred - qy) * (pred - qy))) AS rmse,
       avg(abs(pred - qy)) AS mae
FROM pred GROUP BY qlabel
"""

FOLD_VOTE_ACCURACY_SQL = f"""
WITH lp AS (SELECT * FROM points p WHERE {_valid('p')} AND label IS NOT NULL),
d AS (
  SELECT q.point_id AS probe_id, q.label AS qlabel, p.point_id, p.label,
         {distance_sql('euclidean')} AS distance
  FROM lp q JOIN lp p ON q.point_id % 5 <> p.point_id % 5
),
nn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY distance, point_id) AS rank FROM d) WHERE rank <= 9),
ks AS (SELECT unnest([1, 3, 5, 7, 9]) AS k),
votes AS (SELECT k, probe_id, qlabel, label, count(*) AS n FROM nn JOIN ks ON rank <= k GROUP BY ALL),
best AS (SELECT k, probe_id, any_value(qlabel) AS qlabel, arg_max(label, n * 1000000 - label) AS pred FROM votes GROUP BY k, probe_id),
acc AS (SELECT k, count(*) FILTER (WHERE pred = qlabel) / (SELECT count(*) FROM lp) AS accuracy FROM best GROUP BY k)
SELECT k::INTEGER AS k, accuracy, accuracy = max(accuracy) OVER () AND k = min(k) FILTER (WHERE accuracy = (SELECT max(accuracy) FROM acc)) OVER () AS best
FROM acc
"""


def _pc(metric: str, p: float = 3.0) -> str:
    return distance_sql(metric, p).replace("p.coords", "c.center")


_JS_TERMS = []
for _i in range(1, DIM + 1):
    _px = f"(abs(q.coords[{_i}]) / sq)"
    _qy = f"(abs(c.center[{_i}]) / sc)"
    _JS_TERMS.append(
        f"(CASE WHEN {_px} > 0 THEN {_px} * ln(2.0 * {_px} / ({_px} + {_qy})) ELSE 0.0 END"
        f" + CASE WHEN {_qy} > 0 THEN {_qy} * ln(2.0 * {_qy} / ({_px} + {_qy})) ELSE 0.0 END)"
    )
_SUM_ABS_Q = " + ".join(f"abs(coords[{i}])" for i in range(1, DIM + 1))
_SUM_ABS_C = " + ".join(f"abs(center[{i}])" for i in range(1, DIM + 1))
_METRIC_COLS = ",\n  ".join(
    f"CASE WHEN {_valid('q')} THEN {_pc(m)} END AS {m}"
    for m in ("euclidean", "manhattan", "chebyshev", "minkowski", "braycurtis", "canberra", "cosine", "correlation")
)

PROBE_CENTROID_DISTANCES_SQL = f"""
SELECT q.probe_id, c.centroid_id,
  {_METRIC_COLS},
  CASE WHEN {_valid('q')} AND sq <> 0 AND sc <> 0
       THEN sqrt(greatest(0.0, ({" + ".join(_JS_TERMS)}) / 2.0)) END AS jensenshannon
FROM (SELECT *, {_SUM_ABS_Q} AS sq FROM probes) q,
     (SELECT *, {_SUM_ABS_C} AS sc FROM start_centroids) c
"""

_DOT = " + ".join(f"q.coords[{i}] * c.center[{i}]" for i in range(1, DIM + 1))
_SQ = " + ".join(f"(q.coords[{i}] - c.center[{i}]) * (q.coords[{i}] - c.center[{i}])" for i in range(1, DIM + 1))

PROBE_CENTROID_KERNELS_SQL = f"""
SELECT q.probe_id, c.centroid_id,
  CASE WHEN {_valid('q')} THEN {_DOT} END AS linear,
  CASE WHEN {_valid('q')} THEN pow({1.0 / DIM!r} * ({_DOT}) + 0.0, 3.0) END AS polynomial,
  CASE WHEN {_valid('q')} THEN exp(-{1.0 / DIM!r} * ({_SQ})) END AS rbf,
  CASE WHEN {_valid('q')} THEN tanh({1.0 / DIM!r} * ({_DOT}) + 0.0) END AS tanh
FROM probes q, start_centroids c
"""
