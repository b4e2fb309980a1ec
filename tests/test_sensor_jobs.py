"""Jobs against pandas, and inputs that once lost rows or failed."""

import datetime as dt
import os

import pandas as pd
import pytest

from clustrum.operators.bisecting import fit_bisecting
from clustrum.operators.gmm import fit_labelled_mixture, posteriors
from clustrum.operators.kmeans import fit_kmeans
from clustrum.plans import occupancy, traffic
from clustrum.plans.common import occupancy_rows
from clustrum.streaming.upsert import TopicUpsert

# Made-up gateway records for the tests.
RECORD = "{},2026-03-02 09:00:00,{},40.0,100.0,500.0,0.004,1"
MESSAGE = "value binary, partition int, offset bigint, timestamp timestamp"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_only_needed_columns_are_read(spark, data_dir):
    rows = occupancy_rows(occupancy.readings(spark, f"{data_dir}/sf0.001"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "CO2#" in plan and not any(f"{c}#" in plan for c in ("date", "room", "Occupancy"))


def test_room_cluster_transitions(spark, folder):
    scored = occupancy.Fitted(spark, folder, extra=["date", "room"]).scored() \
        .select("room", "date", "id", "cluster").toPandas().sort_values(["room", "date", "id"])
    step = scored.groupby("room").cluster.diff()
    want = {room: (len(g), int((step[g.index] == 1).sum()), int((step[g.index] == -1).sum()))
            for room, g in scored.groupby("room")}
    got = occupancy.room_cluster_transitions(spark, folder).collect()
    assert {r["room"]: (r["readings"], r["to_occupied"], r["to_empty"]) for r in got} == want
    assert all(r["switch_rate"] is None if r["readings"] == 1 else
               r["switch_rate"] == pytest.approx((r["to_occupied"] + r["to_empty"]) / (r["readings"] - 1))
               for r in got)


def test_traffic_jam_episodes(spark, folder):
    s = traffic.RawFit(spark, folder).scored().toPandas().sort_values(["report_id", "ts"])
    begins = ((s.report_id != s.report_id.shift()) | (s.cluster.shift() != 1)
              | (s.ts - s.ts.shift() > pd.Timedelta("60min")))
    s = s.assign(jam=begins.cumsum())[s.cluster == 1]
    want = {(g.report_id.iloc[0], g.ts.min(), g.ts.max(), len(g), g.avgMeasuredTime.max(), g.vehicleCount.sum())
            for _, g in s.groupby("jam")}
    got = traffic.traffic_jam_episodes(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_any_k_starts_at_equal_steps_and_numbers_by_centre(spark):
    rows = [(i, float(v), 0.0) for i, v in enumerate([0, 1, 10, 11, 20, 21])]
    model = fit_kmeans(spark.createDataFrame(rows, "id long, a double, b double"), ["a", "b"], k=3)
    assert model.centers == [[0.5, 0.0], [10.5, 0.0], [20.5, 0.0]] and model.sizes_at_fit == [2, 2, 2]


def test_tree_splits_when_only_later_features_differ(spark):
    rows = [(i, 1.0, float(v)) for i, v in enumerate([0, 1, 10, 11])]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    assert fit_bisecting(df, ["a", "b"]).leaf_model().centers == fit_kmeans(df, ["a", "b"]).centers
    same = spark.createDataFrame([(1, 1.0, 2.0), (2, 1.0, 2.0)], "id long, a double, b double")
    assert len(fit_bisecting(same, ["a", "b"]).leaves) == 1


def test_mixture_with_a_missing_label(spark):
    df = spark.createDataFrame([(0.0, 1), (1.0, 1), (2.0, 1), (1.0, None)], "a double, label int")
    got = posteriors(df, fit_labelled_mixture(df, ["a"], "label")).collect()
    assert all(r["cluster"] == 1 and r["p0"] < 1e-9 for r in got)


def test_upsert_merges_batches_after_one_without_records(spark, scratch):
    job = TopicUpsert(spark, scratch)

    def batch(*messages):
        return spark.createDataFrame(
            [(bytearray(v.encode()), 0, o, dt.datetime(2026, 3, 2, 9, 0, o)) for o, v in messages], MESSAGE)

    job.merge_batch(batch((0, "id,date,a,b,c,d,e,f")), 0)
    assert job.latest().count() == 0
    job.merge_batch(batch((1, RECORD.format(7, "20.5")), (2, RECORD.format(8, "20.5"))), 1)
    for _ in range(2):  # the second time replays the batch
        job.merge_batch(batch((3, RECORD.format(7, "21.5"))), 2)
    got = {r["id"]: (r["features"][0], r["versions"]) for r in job.latest().collect()}
    assert got == {7: (21.5, 2), 8: (20.5, 1)}
