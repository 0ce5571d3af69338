import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators import neighbors
from tablelearn.plans import neighbors as N
from tablelearn.plans import neighbors_sql as S
from tests.conftest import assert_frames_match, run_sql

CASES = [
    (N.knn_join_exact, S.NEAREST_POINTS_SQL, ["probe_id", "rank"]),
    (N.probe_centroid_distances, S.PROBE_CENTROID_DISTANCES_SQL, ["probe_id", "centroid_id"]),
    (N.probe_centroid_kernels, S.PROBE_CENTROID_KERNELS_SQL, ["probe_id", "centroid_id"]),
    (N.knn_classify, S.NEIGHBOUR_VOTE_SQL, "probe_id"),
    (N.knn_class_proba, S.NEIGHBOUR_SHARES_SQL, ["probe_id", "label"]),
    (N.knn_regress, S.NEIGHBOUR_MEAN_SQL, "probe_id"),
    (N.knn_regress_holdout, S.HOLDOUT_NEIGHBOUR_ERROR_SQL, "label"),
    (N.knn_join_by_metric, S.NEAREST_POINTS_BY_METRIC_SQL, ["metric", "probe_id", "rank"]),
    (N.knn_k_cv, S.FOLD_VOTE_ACCURACY_SQL, "k"),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_brute_force(spark, sf_mid, job, sql, key):
    assert_frames_match(job(spark, sf_mid), run_sql(sf_mid, sql), key, rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("job,sql,key", CASES[:7], ids=[c[0].__name__ for c in CASES[:7]])
def test_odd_rows(spark, odd_dir, job, sql, key):
    assert_frames_match(job(spark, odd_dir), run_sql(odd_dir, sql), key, rel=1e-9, abs_=1e-9)


def test_exact_search_is_independent_of_cell_count(spark, sf_small):
    from tablelearn.operators.neighbors import build_index, search

    pts = spark.read.parquet(f"{sf_small}/points.parquet")
    probes = spark.read.parquet(f"{sf_small}/probes.parquet")
    outs = []
    for nlist in (1, 7, 40):
        idx = build_index(pts.repartition(3), "point_id", "coords", 8, nlist=nlist)
        res = search(idx, probes, "probe_id", "coords", 5)
        outs.append(sorted((r.qid, r.rank, r.nid, r.distance) for r in res.collect()))
    assert outs[0] == outs[1] == outs[2]


def test_far_points_and_copies_cost_few_visits(spark, monkeypatch):
    from tablelearn.operators import neighbors

    monkeypatch.setattr(neighbors, "LEAF_POINTS", 40)  # so that the copies fill several leaves
    rng = np.random.default_rng(3)
    x = np.r_[rng.normal(0, 1, (3000, 3)), rng.uniform(-200, 200, (60, 3)), np.repeat([[2.0, 0.0, 1.0]], 200, 0)]
    rows = [(int(i), [float(v) for v in p]) for i, p in enumerate(x)]
    points = spark.createDataFrame(rows, "id long, at array<double>")
    index = neighbors.build_index(points, "id", "at", 3, nlist=60)
    visits, meet = [], neighbors.meet
    monkeypatch.setattr(neighbors, "meet", lambda hosts, guests: visits.append(guests.count()) or meet(hosts, guests))
    found = neighbors.search(index, points, "id", "at", 4, apart=(F.col("id"), F.col("id"))).collect()
    got = {(r.qid, r["rank"]): (r.nid, r.distance) for r in found}
    assert len(got) == len(found) == 4 * len(x)
    for i in range(len(x)):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        d[i] = np.inf
        for rank, j in enumerate(np.lexsort((np.arange(len(x)), d))[:4], 1):
            assert got[i, rank] == (j, pytest.approx(d[j], abs=1e-12))
    # Cells of far points have wide radii, which reach the dense part but hold nothing near it.
    assert sum(visits) < 15 * len(x)


def test_ivfflat_recall_and_full_probe(spark, sf_mid):
    exact = {(r.probe_id, r.point_id) for r in N.knn_join_exact(spark, sf_mid).collect()}
    approx = N.knn_join_ivfflat(spark, sf_mid).collect()
    assert len({(r.probe_id, r.point_id) for r in approx}) == len(approx)
    recall = sum((r.probe_id, r.point_id) in exact for r in approx) / len(exact)
    assert recall >= 0.95


def _recall_and_error(spark, folder, job):
    import pandas as pd

    from tablelearn.plans import neighbors as N

    exact = N.knn_join_exact(spark, folder).toPandas()
    got = job(spark, folder).toPandas()
    pts = pd.read_parquet(f"{folder}/points.parquet").set_index("point_id")
    prb = pd.read_parquet(f"{folder}/probes.parquet").set_index("probe_id")
    e = exact.groupby("probe_id").point_id.apply(set)
    g = got.groupby("probe_id").point_id.apply(set)
    recall = np.mean([len(e[p] & g.get(p, set())) / len(e[p]) for p in e.index])
    true = np.array([
        np.linalg.norm(np.array(prb.coords[r.probe_id]) - np.array(pts.coords[r.point_id]))
        for r in got.itertuples()
    ])
    assert got.groupby("probe_id").point_id.nunique().equals(got.groupby("probe_id").size())
    assert got.groupby("probe_id").size().max() <= 5
    return recall, np.abs(got.distance.to_numpy() - true), true


def test_ivfsq_recall_and_decoded_distance(spark, sf_mid):
    from tablelearn.plans import neighbors as N

    recall, err, true = _recall_and_error(spark, sf_mid, N.knn_join_ivfsq)
    assert recall >= 0.9
    # 8-bit codes over each cell's range: almost every distance within 5 % or 0.05.
    assert np.mean((err > 0.05) & (err > 0.05 * true)) <= 0.05


def test_ivfpq_recall_and_approximate_distance(spark, sf_mid):
    from tablelearn.plans import neighbors as N

    recall, err, true = _recall_and_error(spark, sf_mid, N.knn_join_ivfpq)
    assert recall >= 0.8
    assert np.mean(err > 0.25 * true) <= 0.02


def test_saved_index_is_loaded_and_earlier_searches_stay_readable(spark, sf_small, monkeypatch):
    from tablelearn.operators import neighbors

    first = N.knn_join_exact(spark, sf_small)
    monkeypatch.setattr(neighbors, "train_centres", None)  # a second training would fail
    second = N.knn_join_exact(spark, sf_small)
    N.knn_join_ivfflat(spark, sf_small).collect()
    rows = [sorted(map(tuple, found.collect())) for found in (second, first)]
    assert rows[0] == rows[1] and rows[0]


def test_metrics_share_the_cells_of_their_space(spark, odd_dir, tmp_path, monkeypatch):
    trained, train = [], neighbors.train_centres
    monkeypatch.setattr(neighbors, "train_centres", lambda *a, **k: trained.append(1) or train(*a, **k))
    monkeypatch.setattr(N, "store_dir", lambda spark: str(tmp_path))
    found = {m: N.point_index(spark, odd_dir, metric=m) for m in N.METRICS}
    assert len(trained) == 3 and {m: i.metric for m, i in found.items()} == {m: m for m in N.METRICS}


def test_nearest_outside_a_component_skips_its_own_cells(spark, monkeypatch):
    rng = np.random.default_rng(5)
    at = np.concatenate([rng.normal(centre, 1.0, (300, 3)) for centre in (0.0, 30.0, 70.0)])
    rows = [(i, i // 300, x.tolist()) for i, x in enumerate(at)]
    points = spark.createDataFrame(rows, "id long, part long, at array<double>")
    index = neighbors.build_index(points, "id", "at", 3, nlist=30, payload=("part",))
    visited = []
    visit = neighbors._visit
    monkeypatch.setattr(neighbors, "_visit", lambda index, hosts, visitors, *rest: visited.append(visitors) or visit(index, hosts, visitors, *rest))
    probes = points.withColumnRenamed("part", "own")
    found = neighbors.search(index, probes, "id", "at", 1, keep=("own",), apart=(F.col("own"), F.col("part")), nearest_of="own").toPandas()
    far = np.sqrt(((at[:, None] - at) ** 2).sum(axis=2))
    for own in range(3):
        inside = np.arange(900) // 300 == own
        assert found[found.own == own].distance.min() == pytest.approx(far[inside][:, ~inside].min())
    # Without bounds, each of the 900 points visits the cells of its own part too, about ten for each.
    assert sum(v.count() for v in visited) < 4_000
