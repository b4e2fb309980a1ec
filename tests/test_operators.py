"""Operators on small frames built by the tests, with hand-checked values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clustrum.functions.columns import nearest_center, utc_datetime_text, utc_day, utc_hour, utc_weekend
from clustrum.functions.records import parse_records, positional_features
from clustrum.operators.bisecting import fit_bisecting
from clustrum.operators.gmm import MixtureParams, fit_labelled_mixture, posteriors
from clustrum.operators.kmeans import cluster_sizes, cost, fit_kmeans
from clustrum.operators.pca import fit_pca, project
from clustrum.operators.prepare import (
    assemble, clean, feature_stats, global_stats, invalid_rows, standardize_by, standardize_with)
from clustrum.operators.report import first_rows, name_clusters, top_n_per_group
from clustrum.sources.tables import read_csv


def test_zscore_constant_feature_is_zero(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 3.0, 7.0)], "id long, a double, b double")
    stats = global_stats(df, ["a", "b"])
    rows = standardize_with(df, stats, ["a", "b"]).orderBy("id").select("z_a", "z_b").collect()
    assert [tuple(r) for r in rows] == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def test_zscore_by_group_one_row_group_gives_zeros(spark):
    df = spark.createDataFrame([(1, "g", 5.0), (2, "h", 1.0), (3, "h", 3.0)], "id long, s string, a double")
    out = {r["id"]: r["z_a"] for r in standardize_by(df, ["a"], "s").collect()}
    assert out == {1: 0.0, 2: -1 / math.sqrt(2), 3: 1 / math.sqrt(2)}


def test_assemble_raises_on_null_and_skips_in_skip_mode(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 2.0, 3.0), (3, float("nan"), 1.0),
                                (4, float("inf"), 1.0)], "id long, a double, b double")
    with pytest.raises(Exception):
        assemble(df, ["a", "b"]).collect()
    kept = {r["id"]: r["features"] for r in assemble(df, ["a", "b"], handle_invalid="skip").collect()}
    assert set(kept) == {2, 4}
    assert kept[4][0] == float("inf")


def test_clean_drops_invalid_and_copies(spark):
    rows = [(1, 1.0), (1, 1.0), (2, None), (3, float("nan")), (4, float("-inf")), (5, 2.0)]
    df = spark.createDataFrame(rows, "id long, a double")
    assert sorted(r["id"] for r in clean(df, ["a"]).collect()) == [1, 5]
    reasons = {r["id"]: r["reason"] for r in invalid_rows(df, ["a"]).collect()}
    assert reasons == {2: "null a", 3: "non-finite a", 4: "non-finite a"}


def test_feature_stats_sample_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,)], "a double")
    r = feature_stats(df, ["a"]).first()
    assert r["n"] == 3 and r["mean_a"] == pytest.approx(7 / 3)
    assert r["std_a"] == pytest.approx(np.std([1, 2, 4], ddof=1))


def test_nearest_center_tie_goes_to_lower_id(spark):
    df = spark.createDataFrame([(1.0, 1.0)], "x double, y double")
    c, d = nearest_center(["x", "y"], [[0.0, 0.0], [2.0, 2.0]])
    r = df.select(c.alias("c"), d.alias("d")).first()
    assert r["c"] == 0 and r["d"] == 2.0


def _two_blobs(spark, n=40, seed=3):
    rng = np.random.default_rng(seed)
    a = rng.normal(0, 0.3, (n, 2))
    b = rng.normal(5, 0.3, (n, 2)) + [0, 1]
    pts = np.vstack([a, b])
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "id long, x double, y double"), pts


def _numpy_lloyd(pts, ids):
    i0 = np.lexsort((ids, pts[:, 0]))[0]
    i1 = np.lexsort((ids, -pts[:, 0]))[0]
    c = np.array(sorted([pts[i0].tolist(), pts[i1].tolist()]))
    for _ in range(100):
        a = (((pts - c[1]) ** 2).sum(1) < ((pts - c[0]) ** 2).sum(1)).astype(int)
        new = np.array(sorted([pts[a == j].mean(0).tolist() for j in range(2)]))
        if np.allclose(new, c, atol=0, rtol=1e-14):
            return new
        c = new
    return c


def test_kmeans_matches_brute_force_lloyd(spark):
    df, pts = _two_blobs(spark)
    model = fit_kmeans(df, ["x", "y"])
    expected = _numpy_lloyd(pts, np.arange(len(pts)))
    assert np.allclose(model.centers, expected, rtol=1e-12)
    assert model.centers == sorted(model.centers)
    sizes = cluster_sizes(df, model)
    assert sum(sizes) == len(pts) and sizes == [40, 40]
    n, c = cost(df, model)
    assert n == 80 and c == pytest.approx(
        sum(min(((p - q) ** 2).sum() for q in expected) for p in pts), rel=1e-9)


def test_kmeans_centre_is_mean_of_its_rows(spark):
    df, _ = _two_blobs(spark, seed=9)
    model = fit_kmeans(df, ["x", "y"])
    means = (model.assign(df).groupBy("cluster").agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
             .orderBy("cluster").collect())
    for j, r in enumerate(means):
        assert model.centers[j] == pytest.approx([r["x"], r["y"]], rel=1e-12)


def test_kmeans_keeps_empty_cluster_when_rows_coincide(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 1.0)], "id long, x double")
    model = fit_kmeans(df, ["x"])
    assert cluster_sizes(df, model) == [3, 0]


def test_bisecting_two_leaves_equal_kmeans(spark):
    df, _ = _two_blobs(spark, seed=5)
    tree = fit_bisecting(df, ["x", "y"], k=2)
    km = fit_kmeans(df, ["x", "y"])
    assert np.allclose(tree.leaf_model().centers, km.centers, rtol=1e-12)
    a = tree.assign(df, "t").join(km.assign(df, "k"), "id")
    assert a.where("t != k").count() == 0


def test_bisecting_four_leaves_tree_is_consistent(spark):
    rng = np.random.default_rng(1)
    pts = np.vstack([rng.normal(m, 0.2, (25, 2)) for m in ([0, 0], [0, 6], [6, 0], [6, 6])])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                               "id long, x double, y double")
    tree = fit_bisecting(df, ["x", "y"], k=4)
    assert len(tree.leaves) == 4
    for parent, (l, r) in tree.children.items():
        assert tree.sizes[l] + tree.sizes[r] == tree.sizes[parent]
    counts = {r["cluster"]: r["count"] for r in tree.assign(df).groupBy("cluster").count().collect()}
    assert sorted(counts.values()) == [25, 25, 25, 25]


def test_pca_projection_does_not_centre(spark):
    df = spark.createDataFrame([(11.0, 11.0), (12.0, 12.0), (13.0, 13.0)], "a double, b double")
    pca = fit_pca(df, ["a", "b"], k=1)
    xs = sorted(abs(r["x"]) for r in project(df, pca, ("x",), dtype="double").collect())
    assert xs == pytest.approx([15.5563, 16.9706, 18.3848], abs=1e-4)


def test_pca_axes_orthonormal_and_sign_normalised(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 3)) @ np.array([[3, 1, 0], [0, 1, 0.5], [0, 0, 0.2]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    pca = fit_pca(df, ["a", "b", "c"], k=2)
    axes = np.array(pca.axes)
    assert np.allclose(axes @ axes.T, np.eye(2), atol=1e-10)
    for a in axes:
        assert a[np.argmax(np.abs(a))] > 0
    vals = np.sort(np.linalg.eigvalsh(np.cov(x.T)))[::-1]
    assert np.allclose(pca.eigenvalues, vals, rtol=1e-9)


def test_mixture_outlier_gets_uniform_posterior(spark):
    params = MixtureParams(["x", "y"], [0.9, 0.1], [[0.0, 0.0], [10.0, 10.0]],
                           [np.eye(2).tolist(), np.eye(2).tolist()])
    df = spark.createDataFrame([(100.0, 100.0), (0.1, 0.0)], "x double, y double")
    rows = posteriors(df, params).collect()
    assert rows[0]["p0"] == pytest.approx(0.5) and rows[0]["cluster"] == 0
    assert rows[1]["p0"] > 0.99 and rows[1]["p0"] + rows[1]["p1"] == pytest.approx(1.0)


def test_labelled_mixture_matches_numpy(spark):
    rng = np.random.default_rng(4)
    a = rng.normal(0, 1, (60, 2))
    b = rng.normal(3, 0.5, (40, 2))
    rows = [(float(x), float(y), 0) for x, y in a] + [(float(x), float(y), 1) for x, y in b]
    df = spark.createDataFrame(rows + [(0.0, 0.0, None)], "x double, y double, label int")
    p = fit_labelled_mixture(df, ["x", "y"], "label")
    assert p.weights == pytest.approx([0.6, 0.4])
    assert np.allclose(p.covariances[1], np.cov(b.T, ddof=0), rtol=1e-9)
    pt = np.array([1.0, 1.0])

    def dens(m, c):
        d = pt - m
        return math.exp(-0.5 * d @ np.linalg.inv(c) @ d) / math.sqrt((2 * math.pi) ** 2 * np.linalg.det(c))

    u = [2.0 ** -52 + w * dens(np.array(m), np.array(c))
         for w, m, c in zip(p.weights, p.means, p.covariances)]
    got = posteriors(spark.createDataFrame([(1.0, 1.0)], "x double, y double"), p).first()
    assert got["p0"] == pytest.approx(u[0] / sum(u), rel=1e-9)


def test_name_clusters_unknown_id_is_null(spark):
    df = spark.createDataFrame([(0,), (1,), (7,)], "cluster int")
    names = [r["name"] for r in name_clusters(df, {0: "Not Occupied", 1: "Occupied"}).orderBy("cluster").collect()]
    assert names == ["Not Occupied", "Occupied", None]


def test_top_n_per_group_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    rows = [(int(g), int(i), float(v)) for i, (g, v) in
            enumerate(zip(rng.choice([0, 0, 0, 0, 1, 2], 500), rng.normal(size=500)))]
    df = spark.createDataFrame(rows, "g int, id long, v double")
    got = top_n_per_group(df, ["g"], [F.col("v"), F.col("id")], 3, salt_key="id", buckets=16)
    got = sorted((r["g"], r["rank"], r["id"]) for r in got.collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))[:3]
        want += [(g, k + 1, m[1]) for k, m in enumerate(members)]
    assert got == want


def test_small_top_n_is_cut_in_each_task_and_large_top_n_in_buckets(spark):
    df = spark.range(3000).select((F.col("id") % 2).alias("g"), "id")
    small = top_n_per_group(df, ["g"], [F.col("id")], 5, salt_key="id")
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "WindowGroupLimit" in plan.split("Exchange")[1]
    for n in (5, 150):
        got = top_n_per_group(df, ["g"], [F.col("id")], n, salt_key="id", buckets=16).collect()
        assert {(r["g"], r["rank"], r["id"]) for r in got} == {(g, k + 1, g + 2 * k) for g in (0, 1) for k in range(n)}
        assert len(got) == 2 * n


def test_first_rows_per_listed_group(spark):
    df = spark.createDataFrame([(s, i) for s in ("a", "b") for i in range(20, 0, -1)], "s string, id long")
    got = first_rows(df, [F.col("id")], 3, "s", ["a", "b"]).collect()
    assert sorted((r["s"], r["id"]) for r in got) == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("b", 3)]


def test_utc_helpers_ignore_session_time_zone(spark):
    import datetime as dt
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2026, 3, 7, 23, 30, 5, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        r = df.select(utc_day("t").alias("d"), utc_hour("t").alias("h"), utc_weekend("t").alias("w"),
                      utc_datetime_text("t").alias("s")).first()
        assert str(r["d"]) == "2026-03-07" and r["h"] == 23 and r["w"] is True
        assert r["s"] == "2026-03-07 23:30:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Made-up gateway lines for the tests, covering the quirks real files have.
LINES = [
    ("7,2024-01-01 09:00:00,21.5,27.25,430,950.5,0.0042,1", True, 7),
    ('"8","2024-01-01 09:01:00",20.25,25.5,0,460,0.0037,0', True, 8),
    ("9, 2024-01-01 09:02:00, 20.5, 25.5, 0, 460, 0.0037, 0\r", True, 9),
    ("10,2024-01-01 09:03:00,20.5,25.5,0,460,0.0037,0\r\n", True, 10),
    ("9007199254740993,d,1,2,3,4,5,0", True, 9007199254740993),
    ('"id","date","Temperature","Humidity","Light","CO2","HumidityRatio","Occupancy"', False, None),
    ("11,d,NA,2,3,4,5,0", False, None),
    ("12,d,1,2,3,4,5", False, None),
    ("13,d,1,2,3,4,5,0,1,2", False, None),
    ("", False, None),
    ("#" + "~" * 5000, False, None),
    ("14,d,1,2,Infinity,4,5,0", False, None),
    ("1.5,d,1,2,3,4,5,0", False, None),
]


def test_parse_record_quirks(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(LINES)], "n int, value string")
    got = {r["n"]: r for r in parse_records(df, "value").collect()}
    for i, (_, valid, key) in enumerate(LINES):
        assert got[i]["valid"] == valid, LINES[i][0][:40]
        assert got[i]["id"] == key
    assert got[0]["features"] == [21.5, 27.25, 430.0, 950.5, 0.0042]
    assert got[5]["header"] is True and got[5]["reason"] == "header"
    assert got[6]["reason"] == "feature" and got[7]["reason"] == "width"


def test_positional_features_keep_extra_fields(spark):
    df = spark.createDataFrame([("13,d,1,2,3,4,5,0,1,2",), ("1,2,3",), ("a,b,1,x",), ("a,b,1,y,x",), ("k,d,1.5,9\r",)],
                               "value string")
    got = [r["f"] for r in df.select(positional_features("value").alias("f")).collect()]
    assert got == [[1.0, 2.0, 3.0, 4.0, 5.0, 0.0, 1.0], None, [1.0], None, [1.5]]


def test_csv_header_one_name_short(spark, scratch):
    path = f"{scratch}/short.csv"
    with open(path, "w") as fh:
        fh.write("a,b,c\n1,2,3,4\n5,6,7,8\n")
    rows = read_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 3), (5, 6, 7)]
