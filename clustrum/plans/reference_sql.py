"""Reference SQL (DuckDB dialect) stating what several queries return.

Tables are visible as views under their own names (``room_readings``,
``traffic_readings``, ``reading_lines``, ``sensor_messages``).  The Lloyd
iterations of the two-centre fits are unrolled as a fixed number of
rounds, each one assigning rows to the nearest centre and averaging, with
centres renumbered in lexicographic order every round; on the sensor
tables the fixed point is reached in a handful of rounds.  These
statements exist to test the DataFrame jobs against an independent
engine; the jobs themselves never run them.
"""

from __future__ import annotations

#: Rounds of nearest-centre averaging unrolled in the reference SQL.
LLOYD_ROUNDS = 15

OCC = ["Temperature", "Humidity", "Light", "CO2", "HumidityRatio"]
TRF = ["avgMeasuredTime", "avgSpeed", "vehicleCount"]


def _finite(cols):
    return " AND ".join(f"isfinite(CAST({c} AS DOUBLE))" for c in cols)


def _z(col, mean, std):
    return f"CASE WHEN {std} IS NULL OR {std} = 0 THEN 0.0 ELSE ({col} - {mean}) / {std} END"


def _sqdist(prefix_row, prefix_c, d):
    return " + ".join(f"({prefix_row}{i} - {prefix_c}{i}) * ({prefix_row}{i} - {prefix_c}{i})"
                      for i in range(d))


def _lloyd(src: str, key: str, d: int, name: str = "centers") -> str:
    """CTEs ending in ``{name}(cluster, v0..v{d-1})`` for rows ``src(key, v0..)``."""
    v = ", ".join(f"v{i}" for i in range(d))
    order = ", ".join(f"v{i}" for i in range(d))
    ctes = [f"""{name}_0 AS (
  SELECT row_number() OVER (ORDER BY {order}) - 1 AS cluster, {v} FROM (
    (SELECT {v} FROM {src} ORDER BY v0, {key} LIMIT 1)
    UNION ALL
    (SELECT {v} FROM {src} ORDER BY v0 DESC, {key} LIMIT 1)))"""]
    for r in range(1, LLOYD_ROUNDS + 1):
        prev = f"{name}_{r - 1}"
        piv = ", ".join([f"max(CASE WHEN cluster = 0 THEN v{i} END) AS a{i}" for i in range(d)]
                        + [f"max(CASE WHEN cluster = 1 THEN v{i} END) AS b{i}" for i in range(d)])
        avgs = ", ".join(f"avg(v{i}) AS v{i}" for i in range(d))
        keep = ", ".join(f"coalesce(n.v{i}, p.v{i}) AS v{i}" for i in range(d))
        ctes.append(f"""{name}_{r} AS (
  SELECT row_number() OVER (ORDER BY {", ".join(f"v{i}" for i in range(d))}) - 1 AS cluster, {v}
  FROM (SELECT {keep} FROM {prev} p LEFT JOIN (
    SELECT CASE WHEN ({_sqdist("s.v", "q.b", d)}) < ({_sqdist("s.v", "q.a", d)}) THEN 1 ELSE 0 END AS cluster,
           {avgs.replace("avg(v", "avg(s.v")}
    FROM {src} s, (SELECT {piv} FROM {prev}) q GROUP BY 1) n USING (cluster)))""")
    ctes.append(f"{name} AS (SELECT * FROM {name}_{LLOYD_ROUNDS})")
    return ",\n".join(ctes)


def _assign(src: str, centers: str, d: int) -> str:
    """SELECT of ``src`` rows with ``cluster`` (nearest, ties 0) and ``sq`` (squared distance)."""
    piv = ", ".join([f"max(CASE WHEN cluster = 0 THEN v{i} END) AS a{i}" for i in range(d)]
                    + [f"max(CASE WHEN cluster = 1 THEN v{i} END) AS b{i}" for i in range(d)])
    da, db = _sqdist("s.v", "q.a", d), _sqdist("s.v", "q.b", d)
    return (f"SELECT s.*, CASE WHEN ({db}) < ({da}) THEN 1 ELSE 0 END AS cluster, "
            f"least({da}, {db}) AS sq FROM {src} s, (SELECT {piv} FROM {centers}) q")


# -- occupancy ----------------------------------------------------------------

OCCUPANCY_VALID_ROWS = f"""valid AS (
  SELECT DISTINCT ON (id) id, date, upper(trim(room)) AS room, {", ".join(OCC)}, Occupancy, split
  FROM room_readings WHERE {_finite(OCC)}),
split_stats AS (
  SELECT split, {", ".join(f"avg({c}) AS m{i}, stddev_samp({c}) AS s{i}" for i, c in enumerate(OCC))}
  FROM valid GROUP BY split),
train_stats AS (SELECT * FROM split_stats WHERE split = 'train'),
zs AS (
  SELECT v.*, {", ".join(_z(c, f"t.m{i}", f"t.s{i}") + f" AS v{i}" for i, c in enumerate(OCC))}
  FROM valid v JOIN split_stats t USING (split)),
zt AS (
  SELECT v.*, {", ".join(_z(c, f"t.m{i}", f"t.s{i}") + f" AS v{i}" for i, c in enumerate(OCC))}
  FROM valid v, train_stats t),
train_z AS (SELECT * FROM zs WHERE split = 'train')"""

OCCUPANCY_SCORED = f"""WITH {OCCUPANCY_VALID_ROWS},
{_lloyd("train_z", "id", 5)},
scored AS ({_assign("zs", "centers", 5)}),
tests AS (SELECT * FROM scored WHERE split IN ('test1', 'test2'))"""

SCALER_FIT_SQL = f"""WITH {OCCUPANCY_VALID_ROWS}
{" UNION ALL ".join(f"SELECT {i} AS position, '{c}' AS feature, m{i} AS mean, s{i} AS std FROM train_stats" for i, c in enumerate(OCC))}"""

STANDARDIZE_BY_SPLIT_SQL = f"""WITH {OCCUPANCY_VALID_ROWS}
SELECT id, split, [v0, v1, v2, v3, v4] AS z FROM zs"""

STANDARDIZE_SQL = f"""WITH {OCCUPANCY_VALID_ROWS}
SELECT id, split, [v0, v1, v2, v3, v4] AS z FROM zt"""

VECTOR_COMPONENTS_SQL = f"""WITH {OCCUPANCY_VALID_ROWS}
SELECT id, CAST(v0 AS FLOAT) AS x, CAST(v1 AS FLOAT) AS y FROM zt"""

ASSEMBLE_FEATURES_SQL = f"""SELECT id, [{", ".join(f"CAST({c} AS DOUBLE)" for c in OCC)}] AS features
FROM room_readings WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in OCC)}"""

FEATURE_PROFILE_SQL = "WITH d AS (SELECT DISTINCT ON (id) * FROM room_readings)\n" + \
    "\nUNION ALL\n".join(
        f"""SELECT split, '{c}' AS feature, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isfinite({c})) AS bad,
  min({c}) FILTER (WHERE isfinite({c})) AS min, max({c}) FILTER (WHERE isfinite({c})) AS max,
  avg({c}) FILTER (WHERE isfinite({c})) AS mean, stddev_samp({c}) FILTER (WHERE isfinite({c})) AS std
FROM d GROUP BY split""" for c in OCC)

LOAD_ROOM_READINGS_SQL = f"""SELECT DISTINCT ON (id) id, date, upper(trim(room)) AS room, {", ".join(OCC)}, Occupancy, split
FROM room_readings WHERE {_finite(OCC)}"""

KMEANS_FIT_SQL = f"""{OCCUPANCY_SCORED}
{" UNION ALL ".join(f"SELECT cluster, {i} AS position, v{i} AS value FROM centers" for i in range(5))}"""

KMEANS_ASSIGN_SQL = f"""{OCCUPANCY_SCORED}
SELECT id, split, cluster, sqrt(sq) AS distance FROM scored"""

CLUSTER_SIZES_SQL = f"""{OCCUPANCY_SCORED}
SELECT c.cluster, count(s.id) AS size, 2 AS k
FROM (SELECT 0 AS cluster UNION ALL SELECT 1) c
LEFT JOIN (SELECT * FROM scored WHERE split = 'train') s USING (cluster) GROUP BY c.cluster"""

KMEANS_COST_SQL = f"""{OCCUPANCY_SCORED}
SELECT count(*) AS rows, sum(sq) AS cost, sum(sq) / count(*) AS mean_cost FROM scored WHERE split = 'train'"""

SPLIT_COUNTS_SQL = f"""{OCCUPANCY_SCORED}
SELECT split, count(*) AS total,
  count(*) FILTER (WHERE Occupancy IS NOT NULL AND Occupancy <> cluster) AS mismatches,
  count(*) FILTER (WHERE Occupancy IS NULL) AS unlabeled
FROM tests GROUP BY split"""

MISMATCH_RATE_SQL = f"""{OCCUPANCY_SCORED},
c AS (SELECT count(*) FILTER (WHERE Occupancy IS NOT NULL AND Occupancy <> cluster) AS mismatches,
             count(*) AS total FROM tests)
SELECT mismatches, total, CAST(mismatches AS DOUBLE) / nullif(total, 0) AS mismatch_rate,
  least(CAST(mismatches AS DOUBLE) / nullif(total, 0), 1 - CAST(mismatches AS DOUBLE) / nullif(total, 0)) AS aligned_rate
FROM c"""

_EVAL = """per AS (SELECT split, count(*) FILTER (WHERE Occupancy IS NOT NULL AND Occupancy <> cluster) AS mismatches,
                  count(*) AS total FROM tests GROUP BY split),
ev AS (SELECT * FROM per UNION ALL SELECT 'all', sum(mismatches), sum(total) FROM per)"""

OCCUPANCY_KMEANS_SQL = f"""{OCCUPANCY_SCORED},
{_EVAL}
SELECT split, mismatches, total, CAST(mismatches AS DOUBLE) / total AS mismatch_rate,
  least(CAST(mismatches AS DOUBLE) / total, 1 - CAST(mismatches AS DOUBLE) / total) AS aligned_rate FROM ev"""

OCCUPANCY_BISECTING_SQL = f"""{OCCUPANCY_SCORED},
{_EVAL},
sizes AS (SELECT count(*) FILTER (WHERE cluster = 0) AS s0, count(*) FILTER (WHERE cluster = 1) AS s1
          FROM scored WHERE split = 'train')
SELECT split, mismatches, total, CAST(mismatches AS DOUBLE) / total AS mismatch_rate,
  s0 AS train_size0, s1 AS train_size1 FROM ev, sizes"""

OCCUPANCY_KMEANS_TRAIN_SCALING_SQL = f"""WITH {OCCUPANCY_VALID_ROWS},
train_zt AS (SELECT * FROM zt WHERE split = 'train'),
{_lloyd("train_zt", "id", 5)},
scored AS ({_assign("zt", "centers", 5)}),
tests AS (SELECT * FROM scored WHERE split IN ('test1', 'test2')),
{_EVAL}
SELECT split, mismatches, total, CAST(mismatches AS DOUBLE) / total AS mismatch_rate FROM ev"""

COMPARE_OCCUPANCY_CLUSTERERS_SQL = f"""{OCCUPANCY_SCORED},
c AS (SELECT count(*) FILTER (WHERE Occupancy IS NOT NULL AND Occupancy <> cluster) AS mismatches,
             count(*) AS total FROM tests)
SELECT m.method, mismatches, total, CAST(mismatches AS DOUBLE) / total AS mismatch_rate
FROM c, (SELECT 'kmeans' AS method UNION ALL SELECT 'bisecting') m"""

ALGORITHM_AGREEMENT_SQL = f"""{OCCUPANCY_SCORED}
SELECT split, count(*) AS rows, count(*) AS agree, 1.0 AS agree_rate FROM tests GROUP BY split"""

FILTER_MISMATCHES_SQL = f"""{OCCUPANCY_SCORED}
SELECT id, split, date, room, Occupancy, cluster FROM tests
WHERE Occupancy IS NOT NULL AND Occupancy <> cluster"""

NAME_CLUSTERS_SQL = f"""{OCCUPANCY_SCORED}
SELECT id, split, cluster, CASE cluster WHEN 1 THEN 'Occupied' WHEN 0 THEN 'Not Occupied' END AS name
FROM tests"""

CLUSTER_LABEL_CROSSTAB_SQL = f"""{OCCUPANCY_SCORED}
SELECT split, cluster, Occupancy AS occupancy, count(*) AS rows FROM tests GROUP BY ALL"""

PREVIEW_ROWS_SQL = f"""{OCCUPANCY_SCORED}
SELECT split, id, [v0, v1, v2, v3, v4] AS z, Occupancy, cluster FROM tests
QUALIFY row_number() OVER (PARTITION BY split ORDER BY id) <= 5"""

CLUSTER_MAJORITY_LABEL_SQL = f"""{OCCUPANCY_SCORED},
votes AS (SELECT cluster, Occupancy, count(*) AS n FROM scored
          WHERE split = 'train' AND Occupancy IS NOT NULL GROUP BY ALL),
best AS (SELECT c.cluster,
           CASE WHEN count(v.n) FILTER (WHERE v.n = (SELECT max(n) FROM votes w WHERE w.cluster = c.cluster)) = 1
                THEN max(v.Occupancy) FILTER (WHERE v.n = (SELECT max(n) FROM votes w WHERE w.cluster = c.cluster))
                ELSE c.cluster END AS label
         FROM (SELECT 0 AS cluster UNION ALL SELECT 1) c LEFT JOIN votes v USING (cluster) GROUP BY c.cluster)
SELECT t.split, count(*) AS labeled, count(*) FILTER (WHERE b.label = t.Occupancy) AS correct,
  CAST(count(*) FILTER (WHERE b.label = t.Occupancy) AS DOUBLE) / count(*) AS accuracy,
  (SELECT label FROM best WHERE cluster = 0) AS label0, (SELECT label FROM best WHERE cluster = 1) AS label1
FROM tests t JOIN best b USING (cluster) WHERE t.Occupancy IS NOT NULL GROUP BY t.split"""

BISECTING_FIT_SQL = f"""{OCCUPANCY_SCORED}
SELECT c.cluster, p.position,
  CASE p.position WHEN 0 THEN v0 WHEN 1 THEN v1 WHEN 2 THEN v2 WHEN 3 THEN v3 ELSE v4 END AS value,
  (SELECT count(*) FROM scored s WHERE s.split = 'train' AND s.cluster = c.cluster) AS size
FROM centers c, range(5) p(position)"""

BISECTING_ASSIGN_SQL = f"""{OCCUPANCY_SCORED}
SELECT id, split, cluster FROM tests"""

CENTERS_IN_RAW_UNITS_SQL = f"""{OCCUPANCY_SCORED}
{" UNION ALL ".join(f"SELECT cluster, {i} AS position, '{c}' AS feature, CASE WHEN t.s{i} IS NULL OR t.s{i} = 0 THEN t.m{i} ELSE v{i} * t.s{i} + t.m{i} END AS raw FROM centers, train_stats t" for i, c in enumerate(OCC))}"""

NEAREST_READINGS_TO_CENTERS_SQL = f"""{OCCUPANCY_SCORED}
SELECT cluster, CAST(row_number() OVER (PARTITION BY cluster ORDER BY sqrt(sq), id) AS INT) AS rank,
  id, sqrt(sq) AS distance, {", ".join(OCC)}
FROM scored WHERE split = 'train'
QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY sqrt(sq), id) <= 5"""

READING_DISTANCE_OUTLIERS_SQL = f"""{OCCUPANCY_SCORED}
SELECT CAST(row_number() OVER (ORDER BY sqrt(sq) DESC, id) AS INT) AS rank, id, room, cluster, sqrt(sq) AS distance
FROM scored WHERE split = 'train'
QUALIFY row_number() OVER (ORDER BY sqrt(sq) DESC, id) <= 100"""

ROOM_DAILY_OCCUPIED_SHARE_SQL = f"""{OCCUPANCY_SCORED}
SELECT room, CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS readings,
  count(*) FILTER (WHERE cluster = 1) AS occupied,
  CAST(count(*) FILTER (WHERE cluster = 1) AS DOUBLE) / count(*) AS share
FROM scored GROUP BY ALL"""

LABEL_SILHOUETTE_SQL = f"""WITH {OCCUPANCY_VALID_ROWS},
l AS (SELECT *, {" + ".join(f"v{i} * v{i}" for i in range(5))} AS q FROM zt
      WHERE split = 'train' AND Occupancy IS NOT NULL),
g AS (SELECT Occupancy, avg(q) AS gq, {", ".join(f"avg(v{i}) AS g{i}" for i in range(5))} FROM l GROUP BY Occupancy),
ab AS (SELECT l.id,
         l.q - 2 * ({" + ".join(f"l.v{i} * o.g{i}" for i in range(5))}) + o.gq AS a,
         l.q - 2 * ({" + ".join(f"l.v{i} * x.g{i}" for i in range(5))}) + x.gq AS b
       FROM l JOIN g o ON o.Occupancy = l.Occupancy JOIN g x ON x.Occupancy <> l.Occupancy)
SELECT count(*) AS rows, avg(CASE WHEN greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM ab"""

STREAM_SCORE_TABLE_SQL = f"""{OCCUPANCY_SCORED},
tz AS (SELECT * FROM zt WHERE split IN ('test1', 'test2')),
streamed AS ({_assign("tz", "centers", 5)})
SELECT id, split, cluster FROM streamed"""

TABLE_AS_STREAM_SQL = f"""WITH {OCCUPANCY_VALID_ROWS}
SELECT CAST(floor((row_number() OVER (ORDER BY id) - 1) / 1000) AS BIGINT) AS batch_id, id,
  [{", ".join(OCC)}] AS features
FROM valid WHERE split IN ('test1', 'test2')"""

REPLAY_TABLE_AS_STREAM_SQL = f"""WITH {OCCUPANCY_VALID_ROWS}
SELECT id, split, CAST(floor((row_number() OVER (ORDER BY id) - 1) / 1000) AS BIGINT) AS batch_id
FROM valid WHERE split IN ('test1', 'test2')"""


def _grouped_lloyd(src: str, group: str, key: str, d: int, name: str = "gc") -> str:
    """Per-group two-centre Lloyd rounds: ``{name}(group, a0.., b0..)`` with a < b."""
    v = ", ".join(f"v{i}" for i in range(d))
    a = ", ".join(f"a{i}" for i in range(d))
    b = ", ".join(f"b{i}" for i in range(d))
    swap = " OR ".join(
        "(" + " AND ".join([f"b{j} = a{j}" for j in range(i)] + [f"b{i} < a{i}"]) + ")" for i in range(d))

    def ordered(sel):
        cols = ", ".join([f"CASE WHEN {swap} THEN b{i} ELSE a{i} END AS a{i}" for i in range(d)]
                         + [f"CASE WHEN {swap} THEN a{i} ELSE b{i} END AS b{i}" for i in range(d)])
        return f"SELECT {group}, {cols} FROM ({sel})"

    lo = f"arg_min([{v}], ({'v0'}, {key}))"
    hi = f"arg_max([{v}], (v0, -{key}))"
    start = (f"SELECT {group}, " + ", ".join(f"lo[{i + 1}] AS a{i}" for i in range(d)) + ", "
             + ", ".join(f"hi[{i + 1}] AS b{i}" for i in range(d))
             + f" FROM (SELECT {group}, {lo} AS lo, {hi} AS hi, count(DISTINCT [{v}]) AS nd "
             + f"FROM {src} GROUP BY {group}) WHERE nd >= 2")
    ctes = [f"{name}_0 AS ({ordered(start)})"]
    da = " + ".join(f"(s.v{i} - c.a{i}) * (s.v{i} - c.a{i})" for i in range(d))
    db = " + ".join(f"(s.v{i} - c.b{i}) * (s.v{i} - c.b{i})" for i in range(d))
    for r in range(1, LLOYD_ROUNDS + 1):
        prev = f"{name}_{r - 1}"
        sums = ", ".join([f"avg(CASE WHEN cl = 0 THEN v{i} END) AS n0_{i}" for i in range(d)]
                         + [f"avg(CASE WHEN cl = 1 THEN v{i} END) AS n1_{i}" for i in range(d)])
        sel = (f"SELECT p.{group}, " + ", ".join(f"coalesce(q.n0_{i}, p.a{i}) AS a{i}" for i in range(d)) + ", "
               + ", ".join(f"coalesce(q.n1_{i}, p.b{i}) AS b{i}" for i in range(d))
               + f" FROM {prev} p LEFT JOIN (SELECT {group}, {sums} FROM (SELECT s.*, CASE WHEN ({db}) < ({da}) "
               + f"THEN 1 ELSE 0 END AS cl FROM {src} s JOIN {prev} c USING ({group})) GROUP BY {group}) q USING ({group})")
        ctes.append(f"{name}_{r} AS ({ordered(sel)})")
    ctes.append(f"{name} AS (SELECT * FROM {name}_{LLOYD_ROUNDS})")
    return ",\n".join(ctes)


PER_ROOM_KMEANS_SQL = f"""WITH valid AS (
  SELECT DISTINCT ON (id) id, upper(trim(room)) AS room, {", ".join(OCC)}
  FROM room_readings WHERE split = 'train' AND {_finite(OCC)}),
rs AS (SELECT room, {", ".join(f"avg({c}) AS m{i}, stddev_samp({c}) AS s{i}" for i, c in enumerate(OCC))} FROM valid GROUP BY room),
rz AS (SELECT v.room, v.id, {", ".join(_z(c, f"t.m{i}", f"t.s{i}") + f" AS v{i}" for i, c in enumerate(OCC))}
       FROM valid v JOIN rs t USING (room)),
{_grouped_lloyd("rz", "room", "id", 5)},
sc AS (SELECT s.room, CASE WHEN ({" + ".join(f"(s.v{i} - c.b{i}) * (s.v{i} - c.b{i})" for i in range(5))})
                          < ({" + ".join(f"(s.v{i} - c.a{i}) * (s.v{i} - c.a{i})" for i in range(5))}) THEN 1 ELSE 0 END AS cluster,
       least({" + ".join(f"(s.v{i} - c.a{i}) * (s.v{i} - c.a{i})" for i in range(5))},
             {" + ".join(f"(s.v{i} - c.b{i}) * (s.v{i} - c.b{i})" for i in range(5))}) AS sq
       FROM rz s JOIN gc c USING (room))
SELECT room, count(*) AS rows, count(*) FILTER (WHERE cluster = 0) AS size0,
  count(*) FILTER (WHERE cluster = 1) AS size1, sum(sq) AS cost FROM sc GROUP BY room"""

# -- traffic -------------------------------------------------------------------

TRAFFIC_VALID_ROWS = f"""valid AS (
  SELECT * FROM traffic_readings
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in TRF)} AND upper(trim(status)) = 'OK'
  QUALIFY row_number() OVER (PARTITION BY report_id, ts ORDER BY reading_id) = 1),
raw AS (SELECT *, {", ".join(f"CAST({c} AS DOUBLE) AS v{i}" for i, c in enumerate(TRF))} FROM valid)"""

TRAFFIC_SCORED = f"""WITH {TRAFFIC_VALID_ROWS},
{_lloyd("raw", "reading_id", 3)},
scored AS ({_assign("raw", "centers", 3)})"""

LOAD_TRAFFIC_READINGS_SQL = f"""WITH {TRAFFIC_VALID_ROWS}
SELECT reading_id, report_id, ts, avgMeasuredTime, avgSpeed, medianMeasuredTime, vehicleCount FROM valid"""

TRAFFIC_KMEANS_SQL = f"""{TRAFFIC_SCORED}
SELECT reading_id, report_id, ts, v0 AS avgMeasuredTime, v1 AS avgSpeed, v2 AS vehicleCount, cluster FROM scored"""

CLUSTER_CENTERS_SQL = f"""{TRAFFIC_SCORED}
{" UNION ALL ".join(f"SELECT cluster, {i} AS position, '{c}' AS feature, v{i} AS value FROM centers" for i, c in enumerate(TRF))}"""

FILTER_CLUSTER_SQL = f"""{TRAFFIC_SCORED}
SELECT reading_id, report_id, ts, avgSpeed, avgMeasuredTime, vehicleCount FROM scored WHERE cluster = 1"""

TRAFFIC_CLUSTER_PROFILE_SQL = f"""{TRAFFIC_SCORED}
{" UNION ALL ".join(f"SELECT cluster, '{c}' AS measure, count(*) AS reports, avg({c}) AS mean, min({c}) AS min, max({c}) AS max FROM scored GROUP BY cluster" for c in TRF)}"""

TRAFFIC_HOURLY_CLUSTER_MIX_SQL = f"""{TRAFFIC_SCORED}
SELECT isodow(timezone('UTC', ts)) >= 6 AS weekend, CAST(hour(timezone('UTC', ts)) AS INT) AS hour, cluster,
  count(*) AS reports FROM scored GROUP BY ALL"""

TRAFFIC_SEGMENT_CLUSTER_SHARE_SQL = f"""{TRAFFIC_SCORED}
SELECT report_id, count(*) AS reports, count(*) FILTER (WHERE cluster = 1) AS congested,
  CAST(count(*) FILTER (WHERE cluster = 1) AS DOUBLE) / count(*) AS share FROM scored GROUP BY report_id"""

TRAFFIC_UNUSUAL_DELAYS_SQL = f"""WITH {TRAFFIC_VALID_ROWS},
timed AS (SELECT *, ts < TIMESTAMPTZ '2026-03-16 00:00:00+00' AS past, date_trunc('hour', timezone('UTC', ts)) AS h FROM valid),
history AS (SELECT report_id, hour(h) AS hh, isodow(h) >= 6 AS weekend, median(avgMeasuredTime) AS usual
  FROM timed WHERE past GROUP BY ALL),
judged AS (SELECT report_id, h, hour(h) AS hh, isodow(h) >= 6 AS weekend, count(*) AS reports, median(avgMeasuredTime) AS travel_time
  FROM timed WHERE NOT past GROUP BY ALL)
SELECT report_id, timezone('UTC', h) AS hour_start, reports, travel_time, usual, travel_time / nullif(usual, 0) AS ratio
FROM judged LEFT JOIN history USING (report_id, hh, weekend)"""

TRAFFIC_BISECTING_SQL = f"""WITH {TRAFFIC_VALID_ROWS},
st AS (SELECT {", ".join(f"avg(v{i}) AS m{i}, stddev_samp(v{i}) AS s{i}" for i in range(3))} FROM raw),
zr AS (SELECT r.reading_id, r.report_id, {", ".join(_z(f"r.v{i}", f"st.m{i}", f"st.s{i}") + f" AS v{i}" for i in range(3))} FROM raw r, st),
{_lloyd("zr", "reading_id", 3)},
scored AS ({_assign("zr", "centers", 3)})
SELECT reading_id, report_id, v0 AS z_avgMeasuredTime, v1 AS z_avgSpeed, v2 AS z_vehicleCount, cluster FROM scored"""

# -- lines and messages ----------------------------------------------------------


def _parsed(src: str, value: str, extra: str) -> str:
    return f"""p0 AS (SELECT {extra}, string_split(regexp_replace({value}, '(\\r\\n|\\n|\\r)$', ''), ',') AS parts FROM {src}),
p1 AS (SELECT *, len(parts) AS n, regexp_replace(trim(parts[1]), '^"(.*)"$', '\\1') AS key_text,
  [TRY_CAST(trim(parts[3]) AS DOUBLE), TRY_CAST(trim(parts[4]) AS DOUBLE), TRY_CAST(trim(parts[5]) AS DOUBLE),
   TRY_CAST(trim(parts[6]) AS DOUBLE), TRY_CAST(trim(parts[7]) AS DOUBLE)] AS f FROM p0),
parsed AS (SELECT *, CASE WHEN regexp_matches(key_text, '^[+-]?[0-9]+$') THEN TRY_CAST(key_text AS BIGINT) END AS id,
  n = 8 AND regexp_matches(key_text, '^[+-]?[0-9]+$') AND TRY_CAST(key_text AS BIGINT) IS NOT NULL
  AND list_bool_and(list_transform(f, lambda x: coalesce(isfinite(x), false))) AS valid,
  key_text = 'id' AS header FROM p1)"""


LINES_PARSED = _parsed("reading_lines", "value", "file, line_no")
MESSAGES_PARSED = _parsed("sensor_messages", "decode(value)", '"partition", "offset", "timestamp"')

PARSE_READING_LINES_SQL = f"""WITH {LINES_PARSED}
SELECT file, line_no, id, f AS features FROM parsed WHERE valid"""

PARSE_KEYED_SQL = PARSE_READING_LINES_SQL

PARSE_KEYED_QUOTED_SQL = f"""WITH {LINES_PARSED}
SELECT file, line_no, id, f AS features FROM parsed WHERE valid AND starts_with(trim(parts[1]), '"')"""

PROJECT_COLUMNS_SQL = f"""WITH {LINES_PARSED}
SELECT id, f AS features FROM parsed WHERE valid"""

TOPIC_SOURCE_SQL = """SELECT "partition", "offset", "timestamp", decode(value) AS value FROM sensor_messages"""

CSV_SCAN_SQL = "SELECT * FROM room_readings"

TEXT_SCAN_SQL = "SELECT file, regexp_replace(value, '\\r$', '') AS value FROM reading_lines"

PARSE_FEATURES_SQL = """WITH p AS (SELECT file, line_no,
    list_transform(string_split(regexp_replace(value, '\\r$', ''), ','), lambda x: trim(x)) AS parts FROM reading_lines),
q AS (SELECT file, line_no, len(parts) AS n,
    list_transform(parts[3:len(parts) - 1], lambda x: TRY_CAST(x AS DOUBLE)) AS f FROM p)
SELECT file, line_no, f AS features FROM q
WHERE n >= 4 AND list_bool_and(list_transform(f, lambda x: coalesce(isfinite(x), false)))"""

STREAM_LINE_QUALITY_SQL = f"""WITH {LINES_PARSED},
g AS (SELECT split_part(file, '/', 1) AS gateway, * FROM parsed),
rep AS (SELECT gateway, sum(c - 1) AS repeats FROM (SELECT gateway, id, count(*) AS c FROM g WHERE valid GROUP BY ALL) GROUP BY gateway)
SELECT gateway, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid, count(*) FILTER (WHERE header) AS headers,
  count(*) - count(*) FILTER (WHERE valid) - count(*) FILTER (WHERE header) AS invalid,
  coalesce(max(rep.repeats), 0) AS repeats
FROM g LEFT JOIN rep USING (gateway) GROUP BY gateway"""

DECODE_TOPIC_MESSAGES_SQL = f"""WITH {MESSAGES_PARSED}
SELECT "partition", "offset", "timestamp", id, f AS features FROM parsed WHERE valid"""

DEDUPE_TOPIC_RETRIES_SQL = f"""WITH {MESSAGES_PARSED}
SELECT id, "partition", "offset", "timestamp", f AS features, count(*) OVER (PARTITION BY id) AS copies
FROM parsed WHERE valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") = 1"""

TOPIC_UPSERT_LATEST_SQL = f"""WITH {MESSAGES_PARSED}
SELECT id, f AS features, "partition", "offset", "timestamp", count(*) OVER (PARTITION BY id) AS versions
FROM parsed WHERE valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1"""


def _history_state(decay: float) -> str:
    piv = ", ".join([f"max(CASE WHEN cluster = 0 THEN v{i} END) AS a{i}" for i in range(5)]
                    + [f"max(CASE WHEN cluster = 1 THEN v{i} END) AS b{i}" for i in range(5)])
    da, db = _sqdist("h.v", "q.a", 5), _sqdist("h.v", "q.b", 5)
    return f"""{LINES_PARSED},
hist AS (SELECT id, {", ".join(f"f[{i + 1}] AS v{i}" for i in range(5))} FROM parsed
         WHERE valid AND file LIKE '%/history/%'
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY file, line_no) = 1),
{_lloyd("hist", "id", 5, "warm")},
got AS (SELECT CASE WHEN ({db}) < ({da}) THEN 1 ELSE 0 END AS cluster, count(*) AS m,
          {", ".join(f"sum(h.v{i}) AS s{i}" for i in range(5))}
        FROM hist h, (SELECT {piv} FROM warm) q GROUP BY 1),
state AS (SELECT w.cluster, {decay} + coalesce(g.m, 0) AS weight,
  {", ".join(f"CASE WHEN g.m > 0 THEN ({decay} * w.v{i} + g.s{i}) / ({decay} + g.m) ELSE w.v{i} END AS v{i}" for i in range(5))}
  FROM warm w LEFT JOIN got g USING (cluster))"""


STREAM_WARM_START_SQL = f"""WITH {_history_state(0.3)}
SELECT CAST(0 AS BIGINT) AS batch_id, cluster, p.position,
  CASE p.position WHEN 0 THEN v0 WHEN 1 THEN v1 WHEN 2 THEN v2 WHEN 3 THEN v3 ELSE v4 END AS value, 1.0 AS weight
FROM warm, range(5) p(position)"""

STREAM_KMEANS_UPDATE_SQL = f"""WITH {_history_state(0.3)}
SELECT cluster, p.position,
  CASE p.position WHEN 0 THEN v0 WHEN 1 THEN v1 WHEN 2 THEN v2 WHEN 3 THEN v3 ELSE v4 END AS value, weight
FROM state, range(5) p(position)"""


STREAM_ASSIGN_SQL = f"""WITH {_history_state(0.3)},
lv AS (SELECT file, line_no, id, {", ".join(f"f[{i + 1}] AS v{i}" for i in range(5))} FROM parsed WHERE valid),
scored AS ({_assign("lv", "state", 5)})
SELECT file, line_no, id, cluster FROM scored"""

_INCOMING_FIRST = """inc AS (SELECT *, dense_rank() OVER (ORDER BY file) - 1 AS batch_id FROM parsed
        WHERE file LIKE '%/incoming/%'),
first AS (SELECT file, line_no, batch_id, id, {v} FROM inc WHERE valid
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY file, line_no) = 1)""".format(
    v=", ".join(f"f[{i + 1}] AS v{i}" for i in range(5)))

STREAM_SCORE_FILE_SQL = f"""WITH {_history_state(0.3)},
{_INCOMING_FIRST},
scored AS ({_assign("first", "state", 5)})
SELECT id, cluster, file FROM scored"""

BATCH_REPORT_SINK_SQL = f"""WITH {_history_state(0.3)},
{_INCOMING_FIRST},
scored AS ({_assign("first", "state", 5)})
SELECT CAST(batch_id AS BIGINT) AS batch_id, id, cluster FROM scored"""

STREAM_PREVIEW_SQL = f"""WITH {_history_state(0.3)},
{_INCOMING_FIRST},
scored AS ({_assign("first", "state", 5)})
SELECT CAST(batch_id AS BIGINT) AS batch_id, id, cluster FROM scored
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY id) <= 10"""

STREAM_BATCH_CLUSTER_COUNTS_SQL = f"""WITH {_history_state(0.3)},
{_INCOMING_FIRST},
scored AS ({_assign("first", "state", 5)})
SELECT CAST(batch_id AS BIGINT) AS batch_id, cluster, count(*) AS rows FROM scored GROUP BY ALL"""

STREAM_RESTART_FROM_CHECKPOINT_SQL = f"""WITH {_history_state(0.3)},
{_INCOMING_FIRST},
scored AS ({_assign("first", "state", 5)})
SELECT id, cluster, file, (SELECT count(DISTINCT file) FROM parsed WHERE file LIKE '%/incoming/%') AS batch_count
FROM scored"""

STREAM_SCORE_TOPIC_SQL = f"""WITH {_history_state(0.1)},
m0 AS (SELECT "partition", "offset", string_split(regexp_replace(decode(value), '(\\r\\n|\\n|\\r)$', ''), ',') AS parts
       FROM sensor_messages),
m1 AS (SELECT *, len(parts) AS n, regexp_replace(trim(parts[1]), '^"(.*)"$', '\\1') AS key_text,
  [TRY_CAST(trim(parts[3]) AS DOUBLE), TRY_CAST(trim(parts[4]) AS DOUBLE), TRY_CAST(trim(parts[5]) AS DOUBLE),
   TRY_CAST(trim(parts[6]) AS DOUBLE), TRY_CAST(trim(parts[7]) AS DOUBLE)] AS f FROM m0),
live AS (SELECT TRY_CAST(key_text AS BIGINT) AS id, {", ".join(f"f[{i + 1}] AS v{i}" for i in range(5))} FROM m1
  WHERE n = 8 AND regexp_matches(key_text, '^[+-]?[0-9]+$') AND TRY_CAST(key_text AS BIGINT) IS NOT NULL
  AND list_bool_and(list_transform(f, lambda x: coalesce(isfinite(x), false)))
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(key_text AS BIGINT) ORDER BY "partition", "offset") = 1),
scored AS ({_assign("live", "state", 5)})
SELECT id, cluster FROM scored"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "scaler_fit": SCALER_FIT_SQL,
        "standardize": STANDARDIZE_SQL,
        "standardize_by_split": STANDARDIZE_BY_SPLIT_SQL,
        "vector_components": VECTOR_COMPONENTS_SQL,
        "assemble_features": ASSEMBLE_FEATURES_SQL,
        "feature_profile": FEATURE_PROFILE_SQL,
        "load_room_readings": LOAD_ROOM_READINGS_SQL,
        "kmeans_fit": KMEANS_FIT_SQL,
        "kmeans_assign": KMEANS_ASSIGN_SQL,
        "cluster_sizes": CLUSTER_SIZES_SQL,
        "kmeans_cost": KMEANS_COST_SQL,
        "split_counts": SPLIT_COUNTS_SQL,
        "mismatch_rate": MISMATCH_RATE_SQL,
        "occupancy_kmeans": OCCUPANCY_KMEANS_SQL,
        "occupancy_bisecting": OCCUPANCY_BISECTING_SQL,
        "occupancy_kmeans_train_scaling": OCCUPANCY_KMEANS_TRAIN_SCALING_SQL,
        "compare_occupancy_clusterers": COMPARE_OCCUPANCY_CLUSTERERS_SQL,
        "algorithm_agreement": ALGORITHM_AGREEMENT_SQL,
        "filter_mismatches": FILTER_MISMATCHES_SQL,
        "name_clusters": NAME_CLUSTERS_SQL,
        "cluster_label_crosstab": CLUSTER_LABEL_CROSSTAB_SQL,
        "preview_rows": PREVIEW_ROWS_SQL,
        "cluster_majority_label": CLUSTER_MAJORITY_LABEL_SQL,
        "bisecting_fit": BISECTING_FIT_SQL,
        "bisecting_assign": BISECTING_ASSIGN_SQL,
        "centers_in_raw_units": CENTERS_IN_RAW_UNITS_SQL,
        "nearest_readings_to_centers": NEAREST_READINGS_TO_CENTERS_SQL,
        "reading_distance_outliers": READING_DISTANCE_OUTLIERS_SQL,
        "room_daily_occupied_share": ROOM_DAILY_OCCUPIED_SHARE_SQL,
        "label_silhouette": LABEL_SILHOUETTE_SQL,
        "per_room_kmeans": PER_ROOM_KMEANS_SQL,
        "load_traffic_readings": LOAD_TRAFFIC_READINGS_SQL,
        "traffic_kmeans": TRAFFIC_KMEANS_SQL,
        "cluster_centers": CLUSTER_CENTERS_SQL,
        "filter_cluster": FILTER_CLUSTER_SQL,
        "traffic_cluster_profile": TRAFFIC_CLUSTER_PROFILE_SQL,
        "traffic_hourly_cluster_mix": TRAFFIC_HOURLY_CLUSTER_MIX_SQL,
        "traffic_segment_cluster_share": TRAFFIC_SEGMENT_CLUSTER_SHARE_SQL,
        "traffic_bisecting": TRAFFIC_BISECTING_SQL,
        "traffic_unusual_delays": TRAFFIC_UNUSUAL_DELAYS_SQL,
        "parse_reading_lines": PARSE_READING_LINES_SQL,
        "parse_features": PARSE_FEATURES_SQL,
        "parse_keyed": PARSE_KEYED_SQL,
        "parse_keyed_quoted": PARSE_KEYED_QUOTED_SQL,
        "project_columns": PROJECT_COLUMNS_SQL,
        "topic_source": TOPIC_SOURCE_SQL,
        "csv_scan": CSV_SCAN_SQL,
        "stream_line_quality": STREAM_LINE_QUALITY_SQL,
        "decode_topic_messages": DECODE_TOPIC_MESSAGES_SQL,
        "dedupe_topic_retries": DEDUPE_TOPIC_RETRIES_SQL,
        "topic_upsert_latest": TOPIC_UPSERT_LATEST_SQL,
    }
