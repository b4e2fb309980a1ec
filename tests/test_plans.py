"""Physical plans: native expressions only, pushed-down scans, no single-partition windows."""

import pytest

from clustrum.operators.kmeans import CentroidModel
from clustrum.plans import lines, occupancy, traffic
from clustrum.plans.common import Z, occupancy_scaled


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [occupancy.kmeans_assign, occupancy.pca_project, occupancy.gmm_assign,
                                 traffic.traffic_kmeans, lines.parse_reading_lines,
                                 lines.stream_line_quality, occupancy.preview_rows,
                                 occupancy.scatter_points, occupancy.room_daily_occupied_share])
def test_no_python_in_plans(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = occupancy.readings(spark, f"{data_dir}/sf0.001").where("split = 'train'").select("id", "CO2")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,train)]" in plan
    assert "ReadSchema: struct<id:bigint,CO2:double,split:string>" in plan


def test_assignment_is_generated_code(spark, data_dir):
    scaled = occupancy_scaled(occupancy.readings(spark, f"{data_dir}/sf0.001"))
    model = CentroidModel(Z, [[0.0] * 5, [1.0] * 5])
    plan = _plan(model.assign(scaled).groupBy("cluster").count())
    assert "WholeStageCodegen" in plan or "*(" in plan
