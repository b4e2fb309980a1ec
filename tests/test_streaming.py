"""Streaming k-means: the update rule, replay safety and restart from a checkpoint."""

import math
import os
import random
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from clustrum.session import gather, local_frame
from clustrum.sources.tables import read_table, stream_table


# Made-up gateway records for the tests.
def _record(key, f, quoted=False):
    k = f'"{key}"' if quoted else str(key)
    return f"{k},2026-03-02 09:00:00,{f[0]},{f[1]},{f[2]},{f[3]},{f[4]},0"


def _history_and_batches(seed=1):
    rng = np.random.default_rng(seed)
    lo = [20, 25, 0, 450, 0.004]
    hi = [22, 27, 450, 900, 0.0045]

    def pt():
        base = lo if rng.random() < 0.6 else hi
        return [round(b + rng.normal(0, 0.1) * (1 + b / 10), 6) for b in base]

    key = 5_000_000_000
    history = [("gw00/history/readings-00000.txt", 1, '"id","date","a","b","c","d","e","f"')]
    for i in range(60):
        history.append(("gw00/history/readings-00000.txt", i + 2, _record(key, pt(), i % 4 == 0)))
        key += 1
    batches = []
    for b in range(4):
        name = f"gw00/incoming/batch-{b:06d}.txt"
        rows = []
        for i in range(15):
            rows.append((name, i + 1, _record(key, pt(), i % 3 == 0)))
            key += 1
        rows.append((name, 16, rows[0][2]))           # a repeated record
        rows.append((name, 17, "12,d,NA,1,2,3,4,0"))  # a malformed record
        if b == 2:
            rows.append((name, 18, _record(key - 20, pt())))  # a key first seen in batch 1
        batches.append(rows)
    return history, batches


def _write_batch(folder, i, rows):
    os.makedirs(folder, exist_ok=True)
    t = pa.table({"file": [r[0] for r in rows], "line_no": pa.array([r[1] for r in rows], pa.int32()),
                  "value": [r[2] for r in rows]})
    path = f"{folder}/batch-{i:06d}.parquet"
    pq.write_table(t, path)
    stamp = time.time() - 1000 + i
    os.utime(path, (stamp, stamp))


def _lines_frame(spark, history, batches):
    rows = history + [r for b in batches for r in b]
    return spark.createDataFrame(rows, "file string, line_no int, value string")


@pytest.mark.parametrize("name", ["sensor_messages", "room_readings"])
def test_small_files_of_a_table_share_a_trigger(spark, data_dir, scratch, name):
    table = read_table(spark, f"{data_dir}/sf0.001", name)
    table.repartition(6).write.parquet(f"{scratch}/{name}.parquet")
    counts = []
    (stream_table(spark, scratch, name).writeStream.foreachBatch(lambda rows, _: counts.append(rows.count()))
     .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    assert counts == [table.count()]


def test_gathered_frames_have_a_task_per_core_until_they_are_large(spark):
    shuffled = spark.range(1000).repartition(64)
    cores = spark.sparkContext.defaultParallelism
    assert gather(shuffled, 1000).rdd.getNumPartitions() == cores
    assert gather(shuffled, 100_000_000).rdd.getNumPartitions() == 64
    assert gather(shuffled, 1000).count() == 1000


def _tasks_in_python(spark, work) -> int:
    """How many frames that ``work`` makes are read by Python workers."""
    made = []
    create = type(spark).createDataFrame

    def spy(session, *args, **kwargs):
        df = create(session, *args, **kwargs)
        made.append("LocalRelation" not in df._jdf.queryExecution().optimizedPlan().toString())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", spy)
        work()
    assert made
    return sum(made)


def test_a_local_frame_keeps_rows_and_types(spark):
    rows = [(7, "a", [[1.5, 2.0], [3.0, 4.0]]), (8, None, None)]
    df = local_frame(spark, rows, "i bigint, s string, c array<array<double>>")
    assert [tuple(r) for r in df.collect()] == rows and df.dtypes[2] == ("c", "array<array<double>>")
    assert local_frame(spark, [], "i int").collect() == []
