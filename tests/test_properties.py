"""Jobs without a fixed output, checked by their laws or by brute force on small tables."""

import math

import duckdb
import numpy as np
import pytest

from clustrum.plans import occupancy, traffic

FEATURES = ["Temperature", "Humidity", "Light", "CO2", "HumidityRatio"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _valid_rows(folder):
    cond = " AND ".join(f"isfinite({f})" for f in FEATURES)
    return duckdb.sql(f"SELECT DISTINCT ON (id) * FROM '{folder}/room_readings.parquet' WHERE {cond}").df()


def _zscored(df):
    out = {}
    for split, g in df.groupby("split"):
        x = g[FEATURES].to_numpy(float)
        sd = x.std(0, ddof=1) if len(x) > 1 else np.zeros(x.shape[1])
        z = np.where(sd > 0, (x - x.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
        out[split] = (g["id"].to_numpy(), z, g["Occupancy"].to_numpy())
    return out


def test_quantiles_within_rank_error(spark, folder):
    got = occupancy.approx_feature_quantiles(spark, folder).collect()
    cond = "SELECT DISTINCT ON (id) * FROM '{}/room_readings.parquet'".format(folder)
    df = duckdb.sql(cond).df()
    assert len(got) == 3 * 5 * 5
    for r in got:
        vals = df[df["split"] == r["split"]][r["feature"]].to_numpy(float)
        vals = np.sort(vals[np.isfinite(vals)])
        n = len(vals)
        lo = np.searchsorted(vals, r["value"], "left") + 1
        hi = np.searchsorted(vals, r["value"], "right")
        assert hi >= lo, "value must be an element"
        target = r["p"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_gmm_assign_matches_numpy_posteriors(spark, folder):
    z = _zscored(_valid_rows(folder))
    ids, x, occ = z["train"]
    keep = ~np.isnan(occ.astype(float))
    x, lab = x[keep], occ[keep].astype(int)
    params = []
    for j in (0, 1):
        xj = x[lab == j]
        params.append((len(xj) / len(x), xj.mean(0), np.cov(xj.T, ddof=0)))

    def logpdf(p, m, c):
        vals, vecs = np.linalg.eigh(c)
        keep = vals > 2.0 ** -52 * vals.max() * len(vals)
        inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
        d = p - m
        return -0.5 * (len(m) * math.log(2 * math.pi) + np.log(vals[keep]).sum()) - 0.5 * d @ inv @ d

    got = {r["id"]: r for r in occupancy.gmm_assign(spark, folder).collect()}
    for split in ("test1", "test2"):
        tid, tx, _ = z[split]
        for i, p in zip(tid, tx):
            u = [2.0 ** -52 + w * math.exp(logpdf(p, m, c)) for w, m, c in params]
            p0 = u[0] / sum(u)
            assert got[i]["p0"] == pytest.approx(p0, rel=1e-6, abs=1e-12)
            assert got[i]["cluster"] == (0 if u[0] >= u[1] else 1)


def test_sample_scatter_points_are_members_with_exact_counts(spark, folder):
    full = {r["id"]: tuple(r) for r in occupancy.pca_project(spark, folder)
            .select("split", "id", "x", "y", "cluster").collect()}
    sample = occupancy.sample_scatter_points(spark, folder, n=100).collect()
    per_split = {}
    for r in sample:
        assert tuple(r) == full[r["id"]]
        per_split[r["split"]] = per_split.get(r["split"], 0) + 1
    for split in ("test1", "test2"):
        available = sum(1 for v in full.values() if v[0] == split)
        assert per_split.get(split, 0) == min(100, available)
    assert len({r["id"] for r in sample}) == len(sample)


def test_sampled_kmeans_close_to_full_fit(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    full = {(r["cluster"], r["position"]): r["value"] for r in occupancy.kmeans_fit(spark, folder).collect()}
    for seed in (1, 2, 11):
        sampled = occupancy.sampled_kmeans(spark, folder, fraction=0.01, seed=seed).collect()
        for r in sampled:
            assert abs(r["value"] - full[(r["cluster"], r["position"])]) < 0.05
        assert sampled[0]["sample_rows"] > 0


def test_gmm_fit_weights_and_covariances(spark, folder):
    rows = occupancy.gmm_fit(spark, folder).collect()
    weights = {r["component"]: r["weight"] for r in rows}
    assert sum(weights.values()) == pytest.approx(1.0)
    for j in weights:
        cov = np.array([r["covariance"] for r in sorted(rows, key=lambda r: r["position"]) if r["component"] == j])
        assert np.allclose(cov, cov.T) and np.all(np.linalg.eigvalsh(cov) > -1e-9)


def test_occupancy_gmm_sizes_sum_to_training_rows(spark, folder):
    z = _zscored(_valid_rows(folder))
    rows = occupancy.occupancy_gmm(spark, folder).collect()
    r = rows[0]
    assert r["train_size0"] + r["train_size1"] == len(z["train"][0])
    total = {x["split"]: x["total"] for x in rows}
    assert total["all"] == total["test1"] + total["test2"]


def test_traffic_gmm_posteriors_sum_to_one(spark, folder):
    rows = traffic.traffic_gmm(spark, folder).collect()
    assert rows and all(abs(r["p0"] + r["p1"] - 1) < 1e-12 for r in rows)
    assert all(r["cluster"] == (0 if r["p0"] >= r["p1"] else 1) for r in rows)


def test_bisecting_tree_sizes_are_consistent(spark, folder):
    nodes = {r["node"]: r for r in occupancy.bisecting_tree(spark, folder).collect()}
    leaves = [n for n in nodes.values() if n["leaf"] is not None]
    assert len(leaves) == 4
    assert sum(n["size"] for n in leaves) == nodes[1]["size"]
    for n in nodes.values():
        if n["parent"] is not None:
            p = nodes[n["parent"]]
            kids = [c for c in nodes.values() if c["parent"] == p["node"]]
            assert sum(c["size"] for c in kids) == p["size"]


def test_k_sweep_costs_fall_with_k(spark, folder):
    rows = sorted(occupancy.kmeans_k_sweep(spark, folder, ks=range(2, 5)).collect(), key=lambda r: r["k"])
    n = len(_zscored(_valid_rows(folder))["train"][0])
    assert all(sum(r["sizes"]) == n for r in rows)
    assert rows[0]["cost"] >= rows[-1]["cost"]


def test_pca_explained_variance_shares(spark, folder):
    rows = sorted(occupancy.pca_explained_variance(spark, folder).collect(), key=lambda r: r["component"])
    _, x, _ = _zscored(_valid_rows(folder))["train"]
    vals = np.sort(np.linalg.eigvalsh(np.cov(x.T)))[::-1]
    assert [r["eigenvalue"] for r in rows] == pytest.approx(vals.tolist(), rel=1e-9)
    assert rows[-1]["cumulative"] == pytest.approx(1.0)


def test_pca_fit_matches_numpy_axes(spark, folder):
    rows = occupancy.pca_fit(spark, folder).collect()
    _, x, _ = _zscored(_valid_rows(folder))["train"]
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    for comp in (1, 2):
        v = vecs[:, np.argsort(vals)[::-1][comp - 1]]
        v = -v if v[np.argmax(np.abs(v))] < 0 else v
        got = [r["loading"] for r in sorted(rows, key=lambda r: r["position"]) if r["component"] == comp]
        assert got == pytest.approx(v.tolist(), abs=1e-9)
