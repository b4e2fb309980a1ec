"""Studies of occupancy detection against separate fits and the conditions of an optimum."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clustrum.operators.kmeans import fit_kmeans
from clustrum.operators.logistic import fit_logistic
from clustrum.plans import occupancy, studies
from clustrum.plans.common import Z, occupancy_scaled


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_every_subset_is_judged_as_by_its_own_fit(spark, folder):
    found = {r.features: r for r in studies.occupancy_sensor_subsets(spark, folder).collect()}
    assert len(found) == 31
    pooled = occupancy.occupancy_kmeans(spark, folder).where("split = 'all'").first()
    whole = found["Temperature+Humidity+Light+CO2+HumidityRatio"]
    assert (whole.mismatches, whole.total) == (pooled.mismatches, pooled.total)
    scaled = occupancy_scaled(occupancy.readings(spark, folder), extra=["Occupancy"]).cache()
    for names in (["Light"], ["Humidity", "CO2"], ["Temperature", "Light", "HumidityRatio"]):
        model = fit_kmeans(scaled.where("split = 'train'"), [f"z_{n}" for n in names])
        wrong = model.assign(scaled.where("split != 'train'")).where("Occupancy != cluster").count()
        assert found["+".join(names)].mismatches == wrong
    scaled.unpersist()


def test_chances_come_from_the_only_minimum(spark, folder):
    rows = occupancy_scaled(occupancy.readings(spark, folder), extra=["Occupancy"]).toPandas()
    train = rows[(rows.split == "train") & rows.Occupancy.isin([0, 1])]
    found = studies.occupancy_from_labels(spark, folder).toPandas().set_index("id")
    tests = rows[rows.split != "train"].set_index("id").loc[found.index]
    assert len(found) == (rows.split != "train").sum() and found.index.is_unique
    odds = np.log(found.p / (1 - found.p)).to_numpy()
    inner = np.abs(odds) < 15  # farther out, a chance holds too few digits to tell its odds
    x = np.column_stack([tests[Z], np.ones(len(tests))])
    w = np.linalg.lstsq(x[inner], odds[inner], rcond=None)[0]
    x = np.column_stack([train[Z], np.ones(len(train))])
    slope = x.T @ (1 / (1 + np.exp(-x @ w)) - train.Occupancy) / len(train) + 0.01 * np.r_[w[:-1], 0]
    assert slope == pytest.approx(np.zeros(6), abs=1e-6)
    assert (found.predicted == (found.p > 0.5)).all()


def test_one_label_or_none(spark):
    rows = spark.createDataFrame([(0.5, 1), (1.5, 1), (2.5, None), (0.0, 7)], "a double, y int")
    for part, chance in ((rows, 1.0), (rows.where("y is null"), None), (rows.limit(0), None)):
        model = fit_logistic(part, ["a"], "y", 0.005)
        assert {r.p for r in rows.select(model.chance().alias("p")).collect()} == {chance}


def test_separable_labels_have_a_minimum(spark):
    rows = spark.createDataFrame([(float(v), int(v > 0)) for v in (-2, -1, 1, 2)], "a double, y int")
    model = fit_logistic(rows, ["a"], "y", 0.005)
    assert model.intercept == pytest.approx(0, abs=1e-9) and 1 < model.weights[0] < 10
    assert rows.where((model.chance() > 0.5) != (F.col("y") == 1)).count() == 0
