"""Results of mixture, ageing, projection and stream jobs against plain Python and NumPy versions."""

from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from clustrum.plans import lines, occupancy
from clustrum.session import new_work_dir

FEATURES = ["Temperature", "Humidity", "Light", "CO2", "HumidityRatio"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def valid(folder):
    finite = " and ".join(f"isfinite({f})" for f in FEATURES)
    rows = duckdb.sql(f"select distinct * exclude room from '{folder}/room_readings.parquet' where {finite} order by id")
    return rows.df()


def nearest(x, centers):
    return (((x - centers[1]) ** 2).sum(1) < ((x - centers[0]) ** 2).sum(1)).astype(int)


def two_centers(x):
    """Rows are in order of their ids, so the first extreme is the one with the lowest id."""
    c = np.array(sorted([x[x[:, 0].argmin()].tolist(), x[x[:, 0].argmax()].tolist()]))
    while True:
        j = nearest(x, c)
        new = np.array(sorted(x[j == i].mean(0).tolist() if (j == i).any() else c[i].tolist() for i in (0, 1)))
        if np.abs(new - c).max() < 1e-12:
            return new
        c = new


def z(rows):
    x = rows[FEATURES].to_numpy(float)
    return (x - x.mean(0)) / x.std(0, ddof=1)


def test_mixture_without_labels(spark, folder):
    rows = valid(folder)
    train = z(rows[rows.split == "train"])
    member = nearest(train, two_centers(train))
    share = np.stack([1.0 - member, member])

    def densities(x):
        return np.stack([w / len(train) * np.exp(-0.5 * ((x - m) @ np.linalg.inv(c) * (x - m)).sum(1))
                         / np.sqrt(np.linalg.det(2 * np.pi * c)) for w, m, c in zip(weight, mean, cov)])

    for _ in range(200):
        weight = share.sum(1)
        mean = share @ train / weight[:, None]
        cov = [(train - m).T * s @ (train - m) / w for m, s, w in zip(mean, share, weight)]
        f = densities(train)
        share = f / f.sum(0)
    order = sorted((0, 1), key=lambda j: mean[j].tolist())
    found = {r.id: r for r in occupancy.gmm_em_assign(spark, folder).collect()}
    for split in ("test1", "test2"):
        part = rows[rows.split == split]
        f = densities(z(part))[order] + 2.0 ** -52
        p = f / f.sum(0)
        assert np.allclose([[found[i].p0, found[i].p1] for i in part.id], p.T, atol=1e-7)
        assert [found[i].cluster for i in part.id] == (p[1] > p[0]).astype(int).tolist()
    assert len(found) == (rows.split != "train").sum()


def test_mixture_leaves_constant_features_out(spark):
    r = np.random.default_rng(2)
    rows = [(i, *map(float, r.normal(3 * (i % 2), 1, 2)), 7.0) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, a double, b double, same double")
    from clustrum.operators.gmm import varying_features
    assert varying_features(df, ["a", "b", "same"]) == ["a", "b"]


def test_models_age(spark, folder):
    rows = valid(folder)
    days = (rows.date.dt.tz_convert(None) if rows.date.dt.tz else rows.date) - np.datetime64("2026-03-02")
    rows["week"] = np.maximum(days.dt.days // 7, 0)
    want = {}
    for fit in sorted(rows.week.unique()):
        own = rows[rows.week == fit][FEATURES].to_numpy(float)
        mean, deviation = own.mean(0), own.std(0, ddof=1)
        centers = two_centers((own - mean) / deviation)
        for later in range(fit + 1, rows.week.max() + 1):
            part = rows[rows.week == later]
            j = nearest((part[FEATURES].to_numpy(float) - mean) / deviation, centers)
            wrong = int((part.Occupancy.notna() & (part.Occupancy != j)).sum())
            want[fit, later] = (wrong, len(part), wrong / len(part))
    found = {(r.fit_week, r.scored_week): tuple(r)[2:] for r in occupancy.occupancy_model_aging(spark, folder).collect()}
    assert found == want and len(want) > 3


def test_a_period_of_equal_rows_has_one_cluster(spark):
    df = spark.createDataFrame([(1, 0, 1, 5.0), (2, 0, 0, 5.0), (3, 1, 1, 9.0), (4, 1, None, 1.0), (5, 1, 0, 2.0)],
                               "id long, week int, label int, x double")
    assert [tuple(r) for r in occupancy.age_models(df, "week", "label", ["x"]).collect()] == [(0, 1, 1, 3, 1 / 3)]
    assert occupancy.age_models(df.limit(0), "week", "label", ["x"]).count() == 0


def test_projected_points(spark, folder):
    rows = valid(folder)
    train = z(rows[rows.split == "train"])
    values, axes = np.linalg.eigh(np.cov(train.T))
    axes = axes[:, values.argsort()[::-1][:2]]
    axes *= np.sign(axes[np.abs(axes).argmax(0), [0, 1]])
    centers = two_centers(train)
    projected = {r.id: r for r in occupancy.pca_project(spark, folder).collect()}
    plotted = defaultdict(dict)
    for r in occupancy.scatter_points(spark, folder).collect():
        plotted[r.split][r.id] = r
    for split in ("test1", "test2"):
        part = rows[rows.split == split]
        x = z(part)
        assert np.allclose([[projected[i].x, projected[i].y] for i in part.id], x @ axes, atol=1e-5)
        assert [projected[i].cluster for i in part.id] == nearest(x, centers).tolist()
        first = part.id.tolist()[:1000]
        assert sorted(plotted[split]) == first
        assert np.allclose([[plotted[split][i].x, plotted[split][i].y] for i in first], (x @ axes)[:1000], atol=1e-5)


def test_topic_messages_hold_the_readings(spark, folder):
    rows = valid(folder)
    found = sorted((r.value.decode().split(",") for r in lines.topic_sink(spark, folder).collect()), key=lambda v: int(v[0]))
    assert [int(v[0]) for v in found] == rows.id.tolist()
    assert [[float(x) for x in v[2:7]] for v in found] == rows[FEATURES].values.tolist()
    assert [v[7] for v in found] == ["" if x != x else str(int(x)) for x in rows.Occupancy.astype(float)]


# -- streams -------------------------------------------------------------------

def fields(text):
    """A line's key and features, or None; plain Python reading of the record layout."""
    parts = [p.strip(" ") for p in text.removesuffix("\n").removesuffix("\r").split(",")]
    try:
        key, numbers = parts[0].strip('"'), [float(p) for p in parts[2:7]]
        return (int(key), numbers) if len(parts) == 8 and np.isfinite(numbers).all() else None
    except ValueError:
        return None


def history_model(folder, decay):
    rows = duckdb.sql(f"select file, line_no, value from '{folder}/reading_lines.parquet' "
                      "where file like '%/history/%' order by file, line_no").fetchall()
    first = {}
    for _, _, value in rows:
        if r := fields(value):
            first.setdefault(r[0], r[1])
    x = np.array([first[i] for i in sorted(first)])
    return fold(x, two_centers(x), np.ones(2), decay)


def fold(x, centers, weights, decay):
    """One decayed update of two centres with the rows of ``x``."""
    j = nearest(x, centers)
    n = np.bincount(j, minlength=2)
    total = np.stack([x[j == i].sum(0) for i in (0, 1)])
    weights = decay * weights
    centers = np.where(n[:, None] > 0, (weights[:, None] * centers + total) / (weights + n)[:, None], centers)
    return centers, weights + n


# -- tables and centres ----------------------------------------------------------

def test_keyed_table_rewrites_only_touched_buckets(spark):
    import os

    from clustrum.streaming.keyed_table import KeyedTable

    def add_up(rows):
        return rows.groupBy("id").agg(F.sum("n").alias("n"))

    def folders():
        return {f"{b}/{f}" for b in os.listdir(root) for f in os.listdir(f"{root}/{b}") if f.startswith("bucket")}

    root = new_work_dir(spark, "keyed")
    table = KeyedTable(spark, root, "id long, n long", "id", buckets=8)
    assert table.read().count() == 0
    table.merge(spark.range(100).withColumn("n", F.lit(1).cast("long")), 0, add_up)
    first = folders()
    one = spark.createDataFrame([(7, 5), (7000, 1)], "id long, n long")
    for _ in range(2):  # a repeated micro-batch changes nothing twice
        table.merge(add_up(one), 1, add_up)
    assert 1 <= len(folders() - first) <= 2
    table.merge(one.limit(0), 2, add_up)
    assert len(first - folders()) == len({f for f in folders() - first if f.split("/")[1] in {x.split("/")[1] for x in first}})
    assert {r.id: r.n for r in table.read().collect()} == {i: 1 for i in range(100)} | {7: 6, 7000: 1}
    assert KeyedTable(spark, root, "id long, n long", "id", buckets=8).read().count() == 101


def test_climate_states(spark, folder):
    rows = valid(folder)
    rows = rows[rows.split == "train"].sort_values(["Temperature", "id"])
    x, k = z(rows), 60
    spaced = x[[j * (len(x) - 1) // (k - 1) for j in range(k)]]

    def nearest_of(c):
        sq = ((x[:, None] - c) ** 2).sum(2)
        return sq.argmin(1), sq.min(1)

    for _ in range(300):
        j, _ = nearest_of(spaced)
        spaced = np.stack([x[j == i].mean(0) if (j == i).any() else spaced[i] for i in range(k)])
    found = occupancy.room_climate_states(spark, folder, k).orderBy("state").collect()
    centers = [r.center for r in found]
    j, sq = nearest_of(np.array(centers))
    assert len(found) == k and centers == sorted(centers)
    assert [r.readings for r in found] == np.bincount(j, minlength=k).tolist() and min(r.readings for r in found) > 0
    assert [r.occupied for r in found] == np.bincount(j, rows.Occupancy.fillna(0) == 1, k).tolist()
    assert [r.labeled for r in found] == np.bincount(j, rows.Occupancy.notna(), k).tolist()
    assert np.allclose([r.cost for r in found], np.bincount(j, sq, k))
    assert sq.sum() <= nearest_of(spaced)[1].sum()


def test_fewer_distinct_rows_than_centers(spark):
    from clustrum.operators.many_kmeans import fit_many
    df = spark.createDataFrame([(1, 2.0, 0.0), (2, 1.0, 5.0), (3, 1.0, 5.0)], "id long, a double, b double")
    assert fit_many(df, ["a", "b"], "id", 3).tolist() == [[1.0, 5.0], [2.0, 0.0]]
    assert len(fit_many(df.limit(0), ["a", "b"], "id", 3)) == 0
    assert fit_many(df, ["a", "b"], "id", 2).tolist() == [[1.0, 5.0], [2.0, 0.0]]
