"""Imported ensembles checked against a plain per-row walk of the model files."""

import json
import math

import numpy as np
import pytest

from tablelearn.plans import imported_forests as I

F10 = [f"f{j:02d}" for j in range(1, 11)]


def _xgb_walk(model, x):
    learner = model["learner"]
    trees = learner["gradient_booster"]["model"]["trees"]
    info = learner["gradient_booster"]["model"]["tree_info"]
    k = max(info) + 1
    out = [0.0] * k
    for t, tree in zip(info, trees):
        n = 0
        while tree["left_children"][n] != -1:
            v = x[tree["split_indices"][n]]
            if v is None or math.isnan(v):
                n = tree["left_children"][n] if tree["default_left"][n] else tree["right_children"][n]
            else:
                go = np.float32(v) < np.float32(tree["split_conditions"][n])
                n = tree["left_children"][n] if go else tree["right_children"][n]
        out[t] += tree["split_conditions"][n]
    return out, float(learner["learner_model_param"]["base_score"])


def _lgb_trees(body):
    blocks = body.split("\n\nTree=")[1:]
    trees = []
    for b in blocks:
        kv = dict(line.split("=", 1) for line in b.split("end of trees")[0].splitlines()[1:] if "=" in line)
        trees.append(kv)
    head = dict(line.split("=", 1) for line in body.split("\n\nTree=")[0].splitlines() if "=" in line)
    return trees, int(head["num_tree_per_iteration"])


def _lgb_walk(body, x):
    trees, per = _lgb_trees(body)
    out = [0.0] * per
    for t, tr in enumerate(trees):
        leaves = [float(v) for v in tr["leaf_value"].split()]
        if int(tr["num_leaves"]) == 1:
            out[t % per] += leaves[0]
            continue
        sf = [int(v) for v in tr["split_feature"].split()]
        th = [float(v) for v in tr["threshold"].split()]
        dt = [int(v) for v in tr["decision_type"].split()]
        lc = [int(v) for v in tr["left_child"].split()]
        rc = [int(v) for v in tr["right_child"].split()]
        n = 0
        while n >= 0:
            v = x[sf[n]]
            v = float("nan") if v is None else v
            miss = (dt[n] >> 2) & 3
            dl = (dt[n] >> 1) & 1
            if math.isnan(v) and miss == 2:
                left = bool(dl)
            else:
                if math.isnan(v):
                    v = 0.0
                left = bool(dl) if (miss == 1 and v == 0.0) else v <= th[n]
            n = lc[n] if left else rc[n]
        out[t % per] += leaves[-n - 1]
    return out


@pytest.fixture(scope="module")
def reference(spark, sf_mid):
    models = spark.read.parquet(f"{sf_mid}/forest_models.parquet").collect()
    batch = spark.read.parquet(f"{sf_mid}/scoring_batch.parquet").collect()
    out = {}
    for m in models:
        for r in batch:
            x = [r[f] for f in F10]
            if m.format == "xgboost_json":
                marg, base = _xgb_walk(json.loads(m.body), x)
                if m.mode == "regression":
                    val = base + marg[0]
                elif len(marg) == 1:
                    val = [1 / (1 + math.exp(-(math.log(base / (1 - base)) + marg[0])))]
                else:
                    e = np.exp(np.array(marg) - max(marg))
                    val = list(e / e.sum())
            else:
                marg = _lgb_walk(m.body, x)
                if m.mode == "regression":
                    val = marg[0]
                elif len(marg) == 1:
                    val = [1 / (1 + math.exp(-marg[0]))]
                else:
                    e = np.exp(np.array(marg) - max(marg))
                    val = list(e / e.sum())
            out[(m.model_id, r.row_id)] = val
    return out


def test_values(spark, sf_mid, reference):
    rows = I.imported_forest_value(spark, sf_mid).collect()
    assert len(rows) == 2 * 1500
    for r in rows:
        assert r.value == pytest.approx(reference[(r.model_id, r.row_id)], rel=1e-12, abs=1e-12)


def test_probabilities_and_classes(spark, sf_mid, reference):
    probs = {}
    for r in I.imported_forest_proba(spark, sf_mid).collect():
        probs.setdefault((r.model_id, r.row_id), {})[r.class_index] = r.proba
    for key, p in probs.items():
        ref = reference[key]
        if len(ref) == 1:
            assert p[1] == pytest.approx(ref[0], rel=1e-12) and p[0] == pytest.approx(1 - ref[0], rel=1e-12)
        else:
            assert [p[i] for i in range(len(ref))] == pytest.approx(ref, rel=1e-12)
        assert sum(p.values()) == pytest.approx(1.0)
    for r in I.imported_forest_class(spark, sf_mid).collect():
        p = probs[(r.model_id, r.row_id)]
        if len(p) == 2:
            assert r.class_index == (1 if p[1] > 0.5 else 0)
        else:
            assert r.class_index == min(k for k, v in p.items() if v == max(p.values()))


def test_node_tables(spark, sf_mid):
    x = I.forest_import_xgboost(spark, sf_mid)
    l = I.forest_import_lightgbm(spark, sf_mid)
    assert x.filter("is_leaf").filter("feature is not null or left is not null").count() == 0
    assert l.filter("not is_leaf").filter("missing_type is null").count() == 0
    assert x.select("model_id", "tree", "node").distinct().count() == x.count()
    assert l.select("model_id", "tree", "node").distinct().count() == l.count()
