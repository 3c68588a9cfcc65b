"""Reference SQL (DuckDB dialect) stating what some jobs return, over views
named like the tables. Tests compare the Spark jobs with these statements;
instants are compared through epoch seconds, so the SQL session's zone does
not matter."""

# Clean readings (valid ts and value, the last arrival per series and ts),
# then count, value range and time span per series.
SERIES_SUMMARY = """
WITH c AS (
  SELECT series, ts, arg_max(value, seq) AS value
  FROM readings
  WHERE ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY series, ts)
SELECT series, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM c GROUP BY series
"""

# Mean and count per series and UTC hour over every fetched copy.
HOURLY_MEAN = """
SELECT series, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, avg(value) AS mean, count(*) AS n
FROM readings
WHERE ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY series, floor(epoch(ts) / 3600)
"""

# Readings from 168 hours before to 24 hours after 2026-01-20 12:00 UTC.
SLICE_HORIZON = """
SELECT seq, series, ts, value FROM readings
WHERE epoch(ts) BETWEEN epoch(TIMESTAMPTZ '2026-01-20 12:00:00+00') - 168 * 3600
                    AND epoch(TIMESTAMPTZ '2026-01-20 12:00:00+00') + 24 * 3600
"""

# One row per series and ts: the last arrival for gauge series, the first otherwise;
# a NULL value is an ordinary value, hence the _null variants.
DEDUPE_READINGS = """
SELECT CASE WHEN series LIKE '%:q' OR series LIKE '%:w' THEN max(seq) ELSE min(seq) END AS seq,
       series, ts,
       CASE WHEN series LIKE '%:q' OR series LIKE '%:w' THEN arg_max_null(value, seq) ELSE arg_min_null(value, seq) END AS value,
       CASE WHEN series LIKE '%:q' OR series LIKE '%:w' THEN arg_max_null(fetched_at, seq)
            ELSE arg_min_null(fetched_at, seq) END AS fetched_at
FROM readings WHERE ts IS NOT NULL GROUP BY series, ts
"""

# Discharge over stage per station and time from the clean q and w series.
VELOCITY_PROXY = """
WITH c AS (
  SELECT series, ts, arg_max(value, seq) AS value
  FROM readings
  WHERE ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY series, ts),
q AS (SELECT regexp_replace(series, ':q$', '') AS station, ts, value AS q FROM c WHERE series LIKE '%:q'),
w AS (SELECT regexp_replace(series, ':w$', '') AS station, ts, value AS w FROM c WHERE series LIKE '%:w')
SELECT station, ts, q, w, CASE WHEN w = 0 THEN NULL ELSE q / w END AS proxy
FROM q JOIN w USING (station, ts)
"""

# Lake level as a percentage of the 875.5-876.5 m band.
RESERVOIR_FILL = """
SELECT site, collected_at, try_cast(trim(tarnsee_w_time) AS TIMESTAMP) AS ts,
       (tarnsee_w_mnn - 875.5) / (876.5 - 875.5) * 100 AS fill_pct
FROM snapshots WHERE tarnsee_w_mnn IS NOT NULL
"""

# Canal rows with a valid local time and a flow, duplicates kept.
UNION_VINTAGES = """
SELECT row_id, canal, vintage, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS ts, level_m, q_m3s
FROM canal
WHERE regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
  AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND q_m3s IS NOT NULL
"""

ORACLES = {
    "series_summary": SERIES_SUMMARY,
    "hourly_mean": HOURLY_MEAN,
    "slice_horizon": SLICE_HORIZON,
    "dedupe_readings": DEDUPE_READINGS,
    "velocity_proxy": VELOCITY_PROXY,
    "reservoir_fill": RESERVOIR_FILL,
    "union_vintages": UNION_VINTAGES,
}


def _berlin_instant(local: str, first_valid: bool) -> str:
    """SQL for a naive Europe/Berlin time as an instant: a repeated autumn time
    takes summer time; a skipped spring time moves to the first valid instant
    (``first_valid``) or keeps the winter offset."""
    gap = f"timezone('Europe/Berlin', date_trunc('hour', {local}))" if first_valid \
        else f"timezone('Europe/Berlin', {local})"
    return (f"CASE WHEN timezone('Europe/Berlin', timezone('Europe/Berlin', {local})) <> {local} THEN {gap} "
            f"WHEN timezone('Europe/Berlin', timezone('Europe/Berlin', {local}) - INTERVAL 1 HOUR) = {local} "
            f"THEN timezone('Europe/Berlin', {local}) - INTERVAL 1 HOUR "
            f"ELSE timezone('Europe/Berlin', {local}) END")


# Latest valid value per gauge series by arrival and per canal by time, with
# its age in minutes at 2026-05-01 00:00 UTC and a stale flag above 72 hours.
LATEST_WITH_AGE = f"""
WITH r AS (
  SELECT 'readings' AS source, series AS name, arg_max(ts, seq) AS ts, arg_max(value, seq) AS value
  FROM readings WHERE ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY series),
c0 AS (
  SELECT canal, row_id, q_m3s, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS lt FROM canal
  WHERE q_m3s IS NOT NULL AND regexp_full_match(time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')),
c1 AS (SELECT canal, row_id, q_m3s, {_berlin_instant('lt', True)} AS ts FROM c0 WHERE lt IS NOT NULL),
c AS (
  SELECT 'canal' AS source, canal AS name, max(ts) AS ts, arg_max(q_m3s, {{'t': ts, 'r': row_id}}) AS value
  FROM c1 GROUP BY canal)
SELECT source, name, ts, value,
       CAST(round((epoch(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch(ts)) / 60) AS BIGINT) AS age_min,
       round((epoch(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch(ts)) / 60) > 4320 AS stale
FROM (SELECT source, name, ts, value FROM r UNION ALL SELECT source, name, ts, value FROM c)
"""

# Per point and issue: 6 h and 24 h rain sums from the issue's local hour (or
# position 0 when that hour is absent), NULLs skipped, empty ranges 0.
HORIZON_SUMS = """
WITH f AS (
  SELECT DISTINCT point, issued_at, pos, ts, value FROM forecasts
  WHERE origin = 'forecast' AND variable = 'precipitation'),
s AS (
  SELECT point, issued_at,
         coalesce(min(CASE WHEN ts = date_trunc('hour', timezone('Europe/Berlin', issued_at)) THEN pos END), 0) AS st
  FROM f GROUP BY point, issued_at)
SELECT point, issued_at,
       coalesce(sum(CASE WHEN pos >= st AND pos < st + 6 THEN value END), 0) AS sum_6h,
       coalesce(sum(CASE WHEN pos >= st AND pos < st + 24 THEN value END), 0) AS sum_24h
FROM f JOIN s USING (point, issued_at) GROUP BY point, issued_at
"""

# Per issue and day position 0..7: the weighted daily rain of basin 'middle'
# over the points that returned a series, NULL days counting 0, two decimals.
AREA_WEIGHTED_RAIN = """
WITH w AS (SELECT point, any_value(weight) AS weight FROM catchment WHERE basin = 'middle' GROUP BY point),
f AS (
  SELECT DISTINCT f.point, f.issued_at, f.pos, f.ts, f.value, w.weight
  FROM forecasts f JOIN w USING (point)
  WHERE f.origin = 'forecast' AND f.variable = 'precipitation_sum'),
surv AS (SELECT DISTINCT issued_at, point, weight FROM f),
tot AS (SELECT issued_at, sum(weight) AS wt, min(point) AS first_point FROM surv GROUP BY issued_at),
days AS (SELECT issued_at, wt, first_point, unnest(range(0, 8)) AS day FROM tot),
sums AS (SELECT issued_at, pos AS day, sum(weight * coalesce(value, 0)) AS ws FROM f WHERE pos < 8 GROUP BY ALL),
starts AS (SELECT issued_at, point, min(CAST(ts AS DATE)) AS start_date FROM f WHERE pos = 0 GROUP BY ALL)
SELECT d.issued_at, CAST(d.day AS INTEGER) AS day, st.start_date,
       round(coalesce(s.ws, 0) / d.wt, 2) AS rain_mm
FROM days d LEFT JOIN sums s ON s.issued_at = d.issued_at AND s.day = d.day
LEFT JOIN starts st ON st.issued_at = d.issued_at AND st.point = d.first_point
"""

# Per point and issue: the four soil layers at the issue's local hour, or at the
# smallest position when that hour is absent; soil_time from the top layer.
VALUE_AT_HOUR = """
WITH f AS (
  SELECT point, issued_at, replace(variable, 'soil_moisture_', '') AS layer, pos, ts, value,
         ts <> date_trunc('hour', timezone('Europe/Berlin', issued_at)) AS off
  FROM forecasts WHERE origin = 'forecast' AND variable LIKE 'soil_moisture_%'),
pick AS (
  SELECT point, issued_at, layer, arg_min(value, {'o': off, 'p': pos}) AS value,
         arg_min(ts, {'o': off, 'p': pos}) AS ts
  FROM f GROUP BY ALL)
SELECT point, issued_at,
       max(CASE WHEN layer = '0_to_7cm' THEN ts END) AS soil_time,
       max(CASE WHEN layer = '0_to_7cm' THEN value END) AS m_0_to_7cm,
       max(CASE WHEN layer = '7_to_28cm' THEN value END) AS m_7_to_28cm,
       max(CASE WHEN layer = '28_to_100cm' THEN value END) AS m_28_to_100cm,
       max(CASE WHEN layer = '100_to_255cm' THEN value END) AS m_100_to_255cm
FROM pick GROUP BY point, issued_at
"""

# The most upstream gauge's readings of the last 48 h before 2026-01-20 12:00
# UTC, scaled by the ratio of the most downstream to the most upstream gauge.
ANCHORED_UPSTREAM = """
WITH g AS (SELECT DISTINCT river, series, ord FROM gauges),
e AS (SELECT river, min(ord) AS o_far, max(ord) AS o_near FROM g GROUP BY river),
far AS (SELECT g.river, g.series FROM g JOIN e ON g.river = e.river AND g.ord = e.o_far),
near AS (SELECT g.river, g.series FROM g JOIN e ON g.river = e.river AND g.ord = e.o_near),
c AS (
  SELECT series, ts, arg_max(value, seq) AS value FROM readings
  WHERE ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY series, ts),
anchor AS (
  SELECT series, arg_max(value, ts) AS v FROM c
  WHERE epoch(ts) <= epoch(TIMESTAMPTZ '2026-01-20 12:00:00+00') GROUP BY series),
ratio AS (
  SELECT far.river, far.series AS far_series,
         CASE WHEN af.v = 0 THEN NULL ELSE an.v / af.v END AS ratio
  FROM far JOIN near ON far.river = near.river
  LEFT JOIN anchor af ON af.series = far.series LEFT JOIN anchor an ON an.series = near.series)
SELECT ratio.river, c.ts, c.value AS far_value, ratio.ratio, c.value * ratio.ratio AS scaled
FROM c JOIN ratio ON c.series = ratio.far_series
WHERE epoch(c.ts) > epoch(TIMESTAMPTZ '2026-01-20 12:00:00+00') - 48 * 3600
  AND epoch(c.ts) <= epoch(TIMESTAMPTZ '2026-01-20 12:00:00+00')
"""

# Every discharge reading through every stored curve by piecewise-linear
# lookup, constant beyond both ends; NULL or NaN gives NULL.
APPLY_CURVE = """
WITH r AS (SELECT seq, value FROM readings WHERE series LIKE '%:q'),
j AS (SELECT r.seq, r.value AS v, c.curve, c.knots,
             len(list_filter(c.knots, lambda k: k.x <= r.value)) AS b, len(c.knots) AS n
      FROM r CROSS JOIN curves c)
SELECT seq, curve,
  CASE WHEN v IS NULL OR isnan(v) THEN NULL
       WHEN b = 0 THEN knots[1].y
       WHEN b >= n THEN knots[n].y
       ELSE knots[b].y + (knots[b + 1].y - knots[b].y) * (v - knots[b].x) / (knots[b + 1].x - knots[b].x) END AS y
FROM j
"""

ORACLES.update({
    "latest_with_age": LATEST_WITH_AGE,
    "horizon_sums": HORIZON_SUMS,
    "area_weighted_rain": AREA_WEIGHTED_RAIN,
    "value_at_hour": VALUE_AT_HOUR,
    "anchored_upstream": ANCHORED_UPSTREAM,
    "apply_curve": APPLY_CURVE,
})


_ISO = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?"
_NAIVE = "try_cast(trim(time) AS TIMESTAMP)"

# sensor_log with each row's canonical minute instant ``ts`` (NULL when the
# time is no ISO date-time): offsets honoured, naive times in Europe/Berlin,
# plus 30 seconds, truncated to the minute.
SENSOR_KEYED = f"""
keyed AS (
  SELECT *, date_trunc('minute', t0 + INTERVAL 30 SECOND) AS ts FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(time), '{_ISO}') THEN
      CASE WHEN regexp_matches(trim(time), '(Z|[+-]\\d{{2}}:?\\d{{2}})$') THEN try_cast(trim(time) AS TIMESTAMPTZ)
           ELSE {_berlin_instant(_NAIVE, False)} END END AS t0
    FROM sensor_log)),
series AS (
  SELECT sensor, ts, arg_min(percent, row_id) AS percent, min(row_id) AS row_id
  FROM keyed WHERE ts IS NOT NULL AND percent IS NOT NULL GROUP BY sensor, ts)"""

_USABLE = """
usable AS (
  SELECT sensor, ts, percent FROM series
  WHERE percent >= 57 AND hour(timezone('Europe/Berlin', ts)) >= 8 AND hour(timezone('Europe/Berlin', ts)) < 20),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 900 THEN 1 ELSE 0 END AS new
  FROM usable WINDOW w AS (PARTITION BY sensor ORDER BY ts)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY sensor ORDER BY ts) AS run FROM marked),
runs AS (
  SELECT sensor, min(ts) AS start, max(ts) AS "end", max(percent) AS peak FROM numbered
  GROUP BY sensor, run HAVING epoch(max(ts)) - epoch(min(ts)) >= 1800)"""

# Each sensor_log row's time as its canonical minute instant.
CANONICALIZE_TIME = f"WITH {SENSOR_KEYED} SELECT row_id, ts FROM keyed"

# Sensor levels of at least 57 cm in local hours 08:00 to 20:00.
FILTER_USABLE = f"WITH {SENSOR_KEYED}, {_USABLE.strip()} SELECT sensor, ts, percent FROM usable"

# Usable runs: split at gaps over 15 minutes, kept when at least 30 minutes long.
USABLE_RUNS = f"WITH {SENSOR_KEYED}, {_USABLE.strip()} SELECT sensor, start, \"end\", peak FROM runs"

# Per sensor, the usable run that ends last.
LAST_USABLE_SLOT = f"""WITH {SENSOR_KEYED}, {_USABLE.strip()}
SELECT sensor, arg_max(start, "end") AS start, max("end") AS "end", arg_max(peak, "end") AS peak_cm
FROM runs GROUP BY sensor"""

# The 1,100 newest points of each sensor series, rank 1 the newest.
RECENT_TAIL = f"""WITH {SENSOR_KEYED}
SELECT sensor, CAST(rank AS INTEGER) AS rank, ts, percent FROM (
  SELECT sensor, ts, percent, row_number() OVER (PARTITION BY sensor ORDER BY ts DESC) AS rank FROM series)
WHERE rank <= 1100"""

# Uploaded rows upserted into the live rows per sensor and minute.
UPSERT_SERIES = f"""WITH {SENSOR_KEYED}
SELECT sensor, ts,
       CASE WHEN max(CASE WHEN source LIKE 'upload:%' THEN 1 ELSE 0 END) = 1
            THEN arg_max(percent, CASE WHEN source LIKE 'upload:%' THEN row_id END)
            ELSE arg_min(percent, row_id) END AS percent,
       CASE WHEN max(CASE WHEN source LIKE 'upload:%' THEN 1 ELSE 0 END) = 1 THEN 'incoming' ELSE 'existing' END
         AS origin
FROM keyed WHERE ts IS NOT NULL AND percent IS NOT NULL AND (source = 'live' OR source LIKE 'upload:%')
GROUP BY sensor, ts"""

# The 0.999 percentile (linear interpolation) of the absolute step per sensor.
STEP_PERCENTILE = f"""WITH {SENSOR_KEYED},
steps AS (SELECT sensor, abs(percent - lag(percent) OVER (PARTITION BY sensor ORDER BY ts)) AS step FROM series)
SELECT sensor, count(step) AS n_steps, quantile_cont(step, 0.999) AS p999 FROM steps
WHERE step IS NOT NULL GROUP BY sensor"""

# Rows in stored order without single-point spikes judged on original neighbours.
DESPIKE_POINTS = """
WITH r AS (
  SELECT row_id, sensor, percent,
         lag(percent) OVER w AS p, lead(percent) OVER w AS q
  FROM sensor_log WHERE percent IS NOT NULL WINDOW w AS (PARTITION BY sensor ORDER BY row_id))
SELECT row_id, sensor, percent FROM r
WHERE p IS NULL OR q IS NULL OR NOT (abs(percent - (p + q) / 2) > 15 AND abs(p - q) < 5)
"""

# Each sensor's series numbered in instant order with local time and offset.
EXPORT_ORDERED = f"""WITH {SENSOR_KEYED},
loc AS (SELECT sensor, ts, percent, timezone('Europe/Berlin', ts) AS lt FROM series)
SELECT sensor, row_number() OVER (PARTITION BY sensor ORDER BY ts) AS line_no,
       strftime(lt, '%Y-%m-%dT%H:%M:%S') ||
       CASE WHEN epoch(lt) - epoch(ts) < 0 THEN '-' ELSE '+' END ||
       lpad(CAST(CAST(floor(abs(epoch(lt) - epoch(ts)) / 3600) AS INTEGER) AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST(CAST(floor((abs(epoch(lt) - epoch(ts)) % 3600) / 60) AS INTEGER) AS VARCHAR), 2, '0') AS time,
       percent
FROM loc"""

ORACLES.update({
    "canonicalize_time": CANONICALIZE_TIME,
    "filter_usable": FILTER_USABLE,
    "usable_runs": USABLE_RUNS,
    "last_usable_slot": LAST_USABLE_SLOT,
    "recent_tail": RECENT_TAIL,
    "upsert_series": UPSERT_SERIES,
    "step_percentile": STEP_PERCENTILE,
    "despike_points": DESPIKE_POINTS,
    "export_ordered": EXPORT_ORDERED,
})


def _flood_ctes(all_series: bool) -> str:
    """CTEs for clean readings, the 15-minute grid (at most four filled points
    per gap), the rolling 24 h median, elevated points and episodes; with
    ``all_series`` every readings series, else the series listed in gauges."""
    wanted = "" if all_series else "AND series IN (SELECT series FROM gauges)"
    return f"""
clean AS (
  SELECT series, ts, arg_max(value, seq) AS value FROM readings
  WHERE ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) {wanted} GROUP BY series, ts),
nxt AS (
  SELECT series, epoch(ts) AS ta, value, lead(epoch(ts)) OVER w AS tn, lead(value) OVER w AS vn
  FROM clean WINDOW w AS (PARTITION BY series ORDER BY ts)),
bounds AS (
  SELECT series, CAST(floor(min(epoch(ts)) / 3600) * 3600 AS BIGINT) AS lo,
         CAST(ceil(max(epoch(ts)) / 3600) * 3600 AS BIGINT) AS hi FROM clean GROUP BY series),
ticks AS (SELECT series, unnest(generate_series(lo, hi, 900)) AS s, hi FROM bounds),
fills AS (
  SELECT series, s, CASE WHEN tn IS NULL THEN value ELSE value + (vn - value) * ((s - ta) / (tn - ta)) END AS v
  FROM (SELECT nxt.*, (floor(ta / 900) + 1 + j) * 900 AS s, b.hi FROM nxt JOIN bounds b USING (series),
        range(0, 4) t(j))
  WHERE (tn IS NULL AND s <= hi) OR (tn IS NOT NULL AND s < tn)),
exact AS (SELECT series, epoch(ts) AS s, value AS v FROM clean WHERE epoch(ts) % 900 = 0),
grid AS (
  SELECT t.series, to_timestamp(t.s) AS ts, coalesce(e.v, f.v) AS value
  FROM ticks t LEFT JOIN exact e ON e.series = t.series AND e.s = t.s
  LEFT JOIN fills f ON f.series = t.series AND f.s = t.s),
counts AS (SELECT series, count(value) AS n_grid FROM grid GROUP BY series),
based AS (
  SELECT series, ts, value,
         CASE WHEN count(value) OVER w >= 3 THEN median(value) OVER w END AS base
  FROM grid WINDOW w AS (PARTITION BY series ORDER BY ts
                         RANGE BETWEEN INTERVAL 85500 SECONDS PRECEDING AND CURRENT ROW)),
elevated AS (
  SELECT series, ts FROM based
  WHERE value IS NOT NULL AND base IS NOT NULL AND value > greatest(1.25 * base, base + 1.0)),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 10800 THEN 1 ELSE 0 END AS new
  FROM elevated WINDOW w AS (PARTITION BY series ORDER BY ts)),
grouped AS (SELECT *, sum(new) OVER (PARTITION BY series ORDER BY ts) AS grp FROM marked),
episodes AS (
  SELECT series, row_number() OVER (PARTITION BY series ORDER BY min(ts)) AS episode, min(ts) AS start,
         max(ts) AS "end", count(*) AS n_elevated
  FROM grouped GROUP BY series, grp HAVING epoch(max(ts)) - epoch(min(ts)) >= 3600)"""


_PEAKS = """
active_eps AS (SELECT e.* FROM episodes e JOIN counts c USING (series) WHERE c.n_grid >= 10),
peaks AS (
  SELECT e.series, CAST(e.episode AS INTEGER) AS episode, e.start, e."end",
         arg_max(b.ts, {'v': b.value, 't': -epoch(b.ts)}) AS peak_ts, max(b.value) AS peak,
         arg_max(b.base, {'v': b.value, 't': -epoch(b.ts)}) AS base
  FROM active_eps e JOIN based b ON b.series = e.series AND b.ts BETWEEN e.start AND e."end"
  WHERE b.value IS NOT NULL GROUP BY e.series, e.episode, e.start, e."end")"""

# Gauge series on the 15-minute grid.
RESAMPLE_INTERPOLATE = f"WITH {_flood_ctes(False).strip()} SELECT series, ts, value FROM grid"

# Rolling 24 h median baseline on the gauge grid.
ROLLING_BASELINE = f"WITH {_flood_ctes(False).strip()} SELECT series, ts, value, base FROM based"

# Flood episodes of every gauge series.
DETECT_EPISODES = f"""WITH {_flood_ctes(False).strip()}
SELECT series, CAST(episode AS INTEGER) AS episode, start, "end", CAST(n_elevated AS INTEGER) AS n_elevated
FROM episodes"""

# Peaks of the episodes of gauge series with at least ten grid values.
EPISODE_PEAKS = f"""WITH {_flood_ctes(False).strip()}, {_PEAKS.strip()}
SELECT p.*, CAST(count(*) OVER (PARTITION BY series) AS INTEGER) AS n_episodes FROM peaks p"""

# Episode peaks of every readings series with at least ten grid values.
READINGS_FLOOD_SCAN = f"""WITH {_flood_ctes(True).strip()}, {_PEAKS.strip()}
SELECT series, episode, start, "end", peak_ts, peak FROM peaks"""

# Grid and raw value counts of every gauges series and the two flags.
ACTIVE_SERIES = f"""WITH {_flood_ctes(False).strip()},
raw AS (SELECT series, count(*) AS n_raw FROM clean GROUP BY series)
SELECT g.series, coalesce(c.n_grid, 0) AS n_grid, coalesce(r.n_raw, 0) AS n_raw,
       coalesce(c.n_grid, 0) >= 10 AS active, coalesce(r.n_raw, 0) < 10 AS missing
FROM (SELECT DISTINCT series FROM gauges) g LEFT JOIN counts c USING (series) LEFT JOIN raw r USING (series)"""

# 10th, 50th and 90th percentile of value(t + h) / value(t) for h = 24 and 72 h.
RATIO_CLIMATOLOGY = f"""WITH {_flood_ctes(False).strip()},
ratios AS (
  SELECT a.series, h, b.value / a.value AS ratio
  FROM grid a, (VALUES (24), (72)) hs(h), grid b
  WHERE b.series = a.series AND epoch(b.ts) = epoch(a.ts) + h * 3600
    AND a.value IS NOT NULL AND a.value > 0 AND b.value IS NOT NULL)
SELECT series, CAST(h AS INTEGER) AS h, count(*) AS n, quantile_cont(ratio, 0.1) AS p10,
       quantile_cont(ratio, 0.5) AS p50, quantile_cont(ratio, 0.9) AS p90
FROM ratios GROUP BY series, h"""

ORACLES.update({
    "resample_interpolate": RESAMPLE_INTERPOLATE,
    "rolling_baseline": ROLLING_BASELINE,
    "detect_episodes": DETECT_EPISODES,
    "episode_peaks": EPISODE_PEAKS,
    "readings_flood_scan": READINGS_FLOOD_SCAN,
    "active_series": ACTIVE_SERIES,
    "ratio_climatology": RATIO_CLIMATOLOGY,
})


def _curve_sql(v: str, knots: str) -> str:
    """Piecewise-linear lookup of ``v`` in the list of (x, y) structs ``knots``."""
    b = f"len(list_filter({knots}, lambda k: k.x <= {v}))"
    n = f"len({knots})"
    return (f"CASE WHEN {v} IS NULL OR isnan({v}) THEN NULL WHEN {b} = 0 THEN {knots}[1].y "
            f"WHEN {b} >= {n} THEN {knots}[{n}].y "
            f"ELSE {knots}[{b}].y + ({knots}[{b} + 1].y - {knots}[{b}].y) * ({v} - {knots}[{b}].x) "
            f"/ ({knots}[{b} + 1].x - {knots}[{b}].x) END")


_NEAR = """
up AS (
  SELECT g.river, g.series FROM (SELECT DISTINCT river, series, ord FROM gauges) g
  JOIN (SELECT river, max(ord) AS ord FROM gauges GROUP BY river) m USING (river, ord)),
upclean AS (
  SELECT up.river, r.ts, r.value FROM (
    SELECT series, ts, arg_max(value, seq) AS value FROM readings
    WHERE ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY series, ts) r
  JOIN up USING (series)),
ticks AS (
  SELECT river, unnest(generate_series(TIMESTAMPTZ '2026-01-05 12:00:00+00', TIMESTAMPTZ '2026-01-27 12:00:00+00',
                                       INTERVAL 15 MINUTE)) AS tick
  FROM (SELECT DISTINCT river FROM upclean)),
peakwin AS (
  SELECT t.river, t.tick, max(u.value) AS m FROM ticks t LEFT JOIN upclean u
  ON u.river = t.river AND epoch(u.ts) BETWEEN epoch(t.tick) - 23400 AND epoch(t.tick) - 9000
  GROUP BY t.river, t.tick),
near AS (
  SELECT river, tick, round(""" + _curve_sql("m", "(SELECT knots FROM curves WHERE curve = 'canal_default')") + """, 1)
         AS fore FROM peakwin)"""

# Near forecast per river and 15-minute tick around 2026-01-20 12:00 UTC.
LAGGED_PEAK_FORECAST = f"WITH {_NEAR.strip()} SELECT river, tick, fore FROM near"

# Per river, the last non-NULL near forecast at or before the handover 18:30 UTC.
FORECAST_ANCHOR = f"""WITH {_NEAR.strip()}
SELECT r.river, TIMESTAMPTZ '2026-01-20 18:30:00+00' AS handover, a.anchor_tick, a.anchor
FROM (SELECT DISTINCT river FROM near) r LEFT JOIN (
  SELECT river, max(tick) AS anchor_tick, arg_max(fore, tick) AS anchor FROM near
  WHERE fore IS NOT NULL AND epoch(tick) <= epoch(TIMESTAMPTZ '2026-01-20 18:30:00+00') GROUP BY river) a
USING (river)"""

# Rain arrival index per basin and hour from the latest forecast issue per point.
RAIN_ARRIVAL_INDEX = f"""
WITH f AS (
  SELECT DISTINCT point, issued_at, pos, ts, value FROM forecasts
  WHERE variable = 'precipitation' AND origin = 'forecast'
    AND epoch(issued_at) <= epoch(TIMESTAMPTZ '2026-01-20 12:00:00+00')),
l AS (SELECT point, max(issued_at) AS issued_at FROM f GROUP BY point),
rain AS (SELECT f.point, {_berlin_instant('f.ts', False)} AS hour, f.value FROM f JOIN l USING (point, issued_at)),
c AS (SELECT basin, point, any_value(lag_h) AS lag_h, any_value(weight) AS weight FROM catchment GROUP BY ALL),
k AS (SELECT * FROM (VALUES (-3, 1.0), (-2, 2.0), (-1, 3.0), (0, 4.0), (1, 3.0), (2, 2.0), (3, 1.0)) t(d, k)),
contrib AS (
  SELECT c.basin, epoch(rain.hour) + (CAST(ceil(c.lag_h) AS BIGINT) - k.d) * 3600 AS h,
         c.weight * k.k * coalesce(rain.value, 0) / 16 AS x
  FROM rain JOIN c USING (point) CROSS JOIN k),
hours AS (
  SELECT basin, unnest(generate_series(TIMESTAMPTZ '2026-01-05 12:00:00+00', TIMESTAMPTZ '2026-01-27 12:00:00+00',
                                       INTERVAL 1 HOUR)) AS hour
  FROM (SELECT DISTINCT basin FROM c))
SELECT hours.basin, hours.hour, sum(contrib.x) AS idx
FROM hours LEFT JOIN contrib ON contrib.basin = hours.basin AND contrib.h = epoch(hours.hour)
GROUP BY hours.basin, hours.hour"""

# The outlook band over every observed canal flow, rain indices 0..60 and hours ahead.
OUTLOOK_BAND = """
WITH g AS (
  SELECT base, CAST(idx AS DOUBLE) AS idx, CAST(h AS DOUBLE) AS h
  FROM (SELECT DISTINCT q_m3s AS base FROM canal WHERE q_m3s IS NOT NULL),
       (SELECT unnest(range(0, 61, 4)) AS idx), (SELECT unnest([0, 6, 24, 48, 72, 96]) AS h)),
f AS (
  SELECT *, 0.12 * idx AS add,
    CASE WHEN h <= 0 THEN 1.0 WHEN h < 24 THEN 1.0 + (0.718 - 1.0) * h / 24
         WHEN h < 72 THEN 0.718 + (0.574 - 0.718) * (h - 24) / 48 ELSE 0.574 END AS lo_f,
    CASE WHEN h <= 0 THEN 1.0 WHEN h < 24 THEN 1.0 + (1.419 - 1.0) * h / 24
         WHEN h < 72 THEN 1.419 + (1.898 - 1.419) * (h - 24) / 48 ELSE 1.898 END AS hi_f
  FROM g)
SELECT base, idx, h, least(23.2, base * pow(0.961, h / 24) + add) AS center,
       greatest(0.5, least(23.2, base * lo_f + 0.3 * add)) AS lo,
       least(23.7, base * hi_f + 1.6 * add) AS hi,
       least(1.0, greatest(0.0, (idx - 8) / 40)) AS chance
FROM f"""

# Every canal row's local time as a UTC instant (summer time for a repeated
# hour, the first valid instant for a skipped one).
LOCALIZE_SLOTS = f"""
SELECT row_id, {_berlin_instant("lt", True)} AS ts FROM (
  SELECT row_id, CASE WHEN regexp_full_match(time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                      THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS lt FROM canal)"""

ORACLES.update({
    "lagged_peak_forecast": LAGGED_PEAK_FORECAST,
    "forecast_anchor": FORECAST_ANCHOR,
    "rain_arrival_index": RAIN_ARRIVAL_INDEX,
    "outlook_band": OUTLOOK_BAND,
    "localize_slots": LOCALIZE_SLOTS,
})


_RAIN_CONTRIB = f"""
f AS (
  SELECT DISTINCT point, issued_at, pos, ts, value FROM forecasts
  WHERE variable = 'precipitation' AND origin = 'forecast'
    AND epoch(issued_at) <= epoch(TIMESTAMPTZ '2026-01-20 12:00:00+00')),
l AS (SELECT point, max(issued_at) AS issued_at FROM f GROUP BY point),
rain AS (SELECT f.point, {_berlin_instant('f.ts', False)} AS hour, f.value FROM f JOIN l USING (point, issued_at)),
c AS (SELECT basin, point, any_value(lag_h) AS lag_h, any_value(weight) AS weight FROM catchment GROUP BY ALL),
k AS (SELECT * FROM (VALUES (-3, 1.0), (-2, 2.0), (-1, 3.0), (0, 4.0), (1, 3.0), (2, 2.0), (3, 1.0)) t(d, k)),
idx AS (
  SELECT c.basin, epoch(rain.hour) + (CAST(ceil(c.lag_h) AS BIGINT) - k.d) * 3600 AS h,
         sum(c.weight * k.k * coalesce(rain.value, 0) / 16) AS idx
  FROM rain JOIN c USING (point) CROSS JOIN k GROUP BY ALL)"""

# Per canal: 15-minute near rows, then hourly outlook rows after the handover
# (18:30 UTC) up to 2026-01-27 12:00 UTC, banded around the anchor with the
# rain index of basin 'upper'.
_CANAL_ROWS = f"""{_NEAR.strip()},
{_RAIN_CONTRIB.strip()},
nearc AS (SELECT n.river AS canal, n.tick, n.fore FROM near n WHERE n.river IN (SELECT canal FROM canal)),
anchor AS (
  SELECT r.canal, a.anchor FROM (SELECT DISTINCT canal FROM nearc) r LEFT JOIN (
    SELECT canal, arg_max(fore, tick) AS anchor FROM nearc
    WHERE fore IS NOT NULL AND epoch(tick) <= epoch(TIMESTAMPTZ '2026-01-20 18:30:00+00') GROUP BY canal) a
  USING (canal)),
hours AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-01-20 19:00:00+00', TIMESTAMPTZ '2026-01-27 12:00:00+00',
                                INTERVAL 1 HOUR)) AS hour),
o AS (
  SELECT a.canal, hr.hour, a.anchor AS base, i.idx,
         (epoch(hr.hour) - epoch(TIMESTAMPTZ '2026-01-20 18:30:00+00')) / 3600.0 AS h
  FROM anchor a CROSS JOIN hours hr LEFT JOIN idx i ON i.basin = 'upper' AND i.h = epoch(hr.hour)),
band AS (
  SELECT *, 0.12 * idx AS add,
    CASE WHEN h <= 0 THEN 1.0 WHEN h < 24 THEN 1.0 + (0.718 - 1.0) * h / 24
         WHEN h < 72 THEN 0.718 + (0.574 - 0.718) * (h - 24) / 48 ELSE 0.574 END AS lo_f,
    CASE WHEN h <= 0 THEN 1.0 WHEN h < 24 THEN 1.0 + (1.419 - 1.0) * h / 24
         WHEN h < 72 THEN 1.419 + (1.898 - 1.419) * (h - 24) / 48 ELSE 1.898 END AS hi_f
  FROM o),
rows AS (
  SELECT canal, 'near' AS kind, tick AS ts, fore AS center, CAST(NULL AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS hi,
         CAST(NULL AS DOUBLE) AS chance FROM nearc
  UNION ALL
  SELECT canal, 'outlook', hour,
         CASE WHEN base IS NULL OR idx IS NULL THEN NULL ELSE least(23.2, base * pow(0.961, h / 24) + add) END,
         CASE WHEN base IS NULL OR idx IS NULL THEN NULL
              ELSE greatest(0.5, least(23.2, base * lo_f + 0.3 * add)) END,
         CASE WHEN base IS NULL OR idx IS NULL THEN NULL ELSE least(23.7, base * hi_f + 1.6 * add) END,
         CASE WHEN base IS NULL OR idx IS NULL THEN NULL ELSE least(1.0, greatest(0.0, (idx - 8) / 40)) END
  FROM band)"""

CANAL_FORECAST = f"WITH {_CANAL_ROWS} SELECT canal, kind, ts, center, lo, hi, chance FROM rows"

# Per canal: highest near forecast in (12:00, 18:30] UTC, the outlook hour with
# the highest rain chance (earliest on ties) and the signal flag.
FORECAST_HEADLINE = f"""WITH {_CANAL_ROWS}
SELECT k.canal, n.fore_max, b.best_ts, b.best_chance, b.best_chance > 0.02 AS signal
FROM (SELECT DISTINCT canal FROM rows) k
LEFT JOIN (
  SELECT canal, max(center) AS fore_max FROM rows
  WHERE kind = 'near' AND epoch(ts) > epoch(TIMESTAMPTZ '2026-01-20 12:00:00+00')
    AND epoch(ts) <= epoch(TIMESTAMPTZ '2026-01-20 18:30:00+00') GROUP BY canal) n USING (canal)
LEFT JOIN (
  SELECT canal, arg_max(ts, {{'c': chance, 't': -epoch(ts)}}) AS best_ts, max(chance) AS best_chance
  FROM rows WHERE kind = 'outlook' AND chance IS NOT NULL GROUP BY canal) b USING (canal)"""

# Per canal: earliest possible and most likely usable day of the seven local
# dates after 2026-01-20, from the daytime maximum of the rain chance.
OUTLOOK_DAYS = f"""WITH {_CANAL_ROWS},
daytime AS (
  SELECT canal, CAST(timezone('Europe/Berlin', ts) AS DATE) AS day, chance FROM rows
  WHERE kind = 'outlook' AND hour(timezone('Europe/Berlin', ts)) >= 8 AND hour(timezone('Europe/Berlin', ts)) < 20
    AND CAST(timezone('Europe/Berlin', ts) AS DATE) BETWEEN DATE '2026-01-21' AND DATE '2026-01-27'),
per_day AS (SELECT canal, day, max(chance) AS chance FROM daytime GROUP BY canal, day)
SELECT k.canal, d.earliest_day, d.likely_day, d.likely_chance
FROM (SELECT DISTINCT canal FROM rows) k LEFT JOIN (
  SELECT canal, min(CASE WHEN chance > 0.02 THEN day END) AS earliest_day,
         arg_max(day, {{'c': chance, 'd': -epoch(day)}}) FILTER (WHERE chance IS NOT NULL) AS likely_day,
         max(chance) AS likely_chance
  FROM per_day GROUP BY canal) d USING (canal)"""

ORACLES.update({
    "canal_forecast": CANAL_FORECAST,
    "forecast_headline": FORECAST_HEADLINE,
    "outlook_days": OUTLOOK_DAYS,
})


_CANAL_OBS = f"""
obs AS (
  SELECT canal, ts, arg_max(q_m3s, row_id) AS q FROM (
    SELECT canal, row_id, q_m3s, {_berlin_instant('lt', True)} AS ts FROM (
      SELECT canal, row_id, q_m3s,
             CASE WHEN regexp_full_match(time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                  THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS lt
      FROM canal WHERE q_m3s IS NOT NULL) WHERE lt IS NOT NULL)
  GROUP BY canal, ts)"""


def _pairs(lags: str) -> str:
    """Canal observations with the upstream grid value ``lag_h`` hours earlier."""
    return f"""{_flood_ctes(False).strip()},
{_CANAL_OBS.strip()},
upg AS (
  SELECT g.river, g.series FROM (SELECT DISTINCT river, series, ord FROM gauges) g
  JOIN (SELECT river, max(ord) AS ord FROM gauges GROUP BY river) m USING (river, ord)),
lags AS (SELECT {lags} AS lag_h),
pairs AS (
  SELECT o.canal, l.lag_h, o.ts, gr.value AS x, o.q
  FROM obs o JOIN upg ON upg.river = o.canal CROSS JOIN lags l
  JOIN grid gr ON gr.series = upg.series AND epoch(gr.ts) = epoch(o.ts) - l.lag_h * 3600
  WHERE gr.value IS NOT NULL)"""


def _pearson(x: str, y: str) -> str:
    return (f"CASE WHEN count(*) >= 3 AND stddev_samp({x}) * stddev_samp({y}) > 0 "
            f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END")


# Pearson correlation of canal flow with the upstream grid at lags 0..12 h.
BEST_LAG = f"""WITH {_pairs('unnest(range(0, 49)) * 0.25')},
per AS (SELECT canal, lag_h, count(*) AS n, {_pearson('x', 'q')} AS r FROM pairs GROUP BY canal, lag_h),
top AS (SELECT canal, arg_max(lag_h, {{'r': r, 'l': -lag_h}}) AS best_lag FROM per WHERE r IS NOT NULL GROUP BY canal)
SELECT per.canal, per.lag_h, per.n, per.r, coalesce(per.lag_h = top.best_lag, false) AS best
FROM per LEFT JOIN top USING (canal)"""

# Scores of the stored 'canal_default' curve against each canal at a 4.5 h lead.
FIT_QUALITY = f"""WITH {_pairs('4.5')},
pred AS (SELECT canal, q, {_curve_sql('x', "(SELECT knots FROM curves WHERE curve = 'canal_default')")} AS p
         FROM pairs)
SELECT canal, count(*) AS n, {_pearson('p', 'q')} AS r,
       CASE WHEN var_pop(q) * count(*) > 0 THEN 1 - sum((q - p) * (q - p)) / (var_pop(q) * count(*)) END AS r2,
       avg(abs(q - p)) AS mae, stddev_samp(q - p) AS resid_sd
FROM pred GROUP BY canal"""

_PRED = f"""{_NEAR.strip()},
{_CANAL_OBS.strip()},
pred AS (SELECT river AS canal, tick, fore AS pred FROM near WHERE river IN (SELECT canal FROM canal))"""

# Near forecast against observed canal flow in the week before 2026-01-20 12:00
# UTC, matched within 8 minutes (the later observation wins a tie).
FORECAST_SKILL = f"""WITH {_PRED},
p AS (
  SELECT * FROM pred WHERE pred IS NOT NULL
    AND epoch(tick) BETWEEN epoch(TIMESTAMPTZ '2026-01-20 12:00:00+00') - 168 * 3600
                        AND epoch(TIMESTAMPTZ '2026-01-20 12:00:00+00')),
m AS (
  SELECT p.canal, p.tick, any_value(p.pred) AS pred,
         arg_min(o.q, {{'d': abs(epoch(o.ts) - epoch(p.tick)), 't': -epoch(o.ts)}}) AS q
  FROM p JOIN obs o ON o.canal = p.canal AND abs(epoch(o.ts) - epoch(p.tick)) <= 480
  GROUP BY p.canal, p.tick)
SELECT canal, count(*) AS n, avg(pred - q) AS bias, avg(abs(pred - q)) AS mae,
       avg(CASE WHEN (pred >= 15) = (q >= 15) THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM m WHERE q IS NOT NULL GROUP BY canal"""

# Near forecast corrected by the mean of the trailing mean residuals over the
# last hour, six hours and three days.
SELF_CALIBRATE = f"""WITH {_PRED},
j AS (SELECT pred.canal, pred.tick, pred.pred, o.q - pred.pred AS res
      FROM pred LEFT JOIN obs o ON o.canal = pred.canal AND o.ts = pred.tick),
m AS (
  SELECT canal, tick, pred,
    avg(res) OVER (PARTITION BY canal ORDER BY tick RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING
                   AND INTERVAL 1 SECOND PRECEDING) AS m1,
    avg(res) OVER (PARTITION BY canal ORDER BY tick RANGE BETWEEN INTERVAL 21600 SECONDS PRECEDING
                   AND INTERVAL 1 SECOND PRECEDING) AS m6,
    avg(res) OVER (PARTITION BY canal ORDER BY tick RANGE BETWEEN INTERVAL 259200 SECONDS PRECEDING
                   AND INTERVAL 1 SECOND PRECEDING) AS m72
  FROM j),
c AS (
  SELECT *, CASE WHEN (m1 IS NOT NULL)::INT + (m6 IS NOT NULL)::INT + (m72 IS NOT NULL)::INT > 0
    THEN (coalesce(m1, 0) + coalesce(m6, 0) + coalesce(m72, 0))
         / ((m1 IS NOT NULL)::INT + (m6 IS NOT NULL)::INT + (m72 IS NOT NULL)::INT) END AS correction
  FROM m)
SELECT canal, tick, pred, correction, pred + correction AS corrected FROM c WHERE pred IS NOT NULL"""

ORACLES.update({
    "best_lag": BEST_LAG,
    "fit_quality": FIT_QUALITY,
    "forecast_skill": FORECAST_SKILL,
    "self_calibrate": SELF_CALIBRATE,
})


# The snapshot layout's time columns and its (series, value column, time
# column) pairs outside area rain and soil, in column order.
SNAPSHOT_TIME_COLUMNS = [
    "arnfeld_q_time", "arnfeld_w_time", "bruckau_q_time", "bruckau_w_time", "dornach_q_time", "dornach_w_time",
    "elmshaus_q_time", "elmshaus_w_time", "fennig_q_time", "fennig_w_time", "gassau_q_time", "gassau_w_time",
    "holzweil_q_time", "holzweil_w_time", "kirnbach_q_time", "kirnbach_w_time", "tarnsee_w_time",
    "stn_rain_hochalm_time", "stn_rain_lindtal_time", "stn_rain_weilerau_time", "soil_moisture_time",
    "grundw_kappel_time",
]
SNAPSHOT_SERIES = [
    ("arnfeld:q", "arnfeld_q_m3s", "arnfeld_q_time"), ("arnfeld:w", "arnfeld_w_cm", "arnfeld_w_time"),
    ("bruckau:q", "bruckau_q_m3s", "bruckau_q_time"), ("bruckau:w", "bruckau_w_cm", "bruckau_w_time"),
    ("dornach:q", "dornach_q_m3s", "dornach_q_time"), ("dornach:w", "dornach_w_cm", "dornach_w_time"),
    ("elmshaus:q", "elmshaus_q_m3s", "elmshaus_q_time"), ("elmshaus:w", "elmshaus_w_cm", "elmshaus_w_time"),
    ("fennig:q", "fennig_q_m3s", "fennig_q_time"), ("fennig:w", "fennig_w_cm", "fennig_w_time"),
    ("gassau:q", "gassau_q_m3s", "gassau_q_time"), ("gassau:w", "gassau_w_cm", "gassau_w_time"),
    ("holzweil:q", "holzweil_q_m3s", "holzweil_q_time"), ("holzweil:w", "holzweil_w_cm", "holzweil_w_time"),
    ("kirnbach:q", "kirnbach_q_m3s", "kirnbach_q_time"), ("kirnbach:w", "kirnbach_w_cm", "kirnbach_w_time"),
    ("tarnsee:w", "tarnsee_w_mnn", "tarnsee_w_time"),
    ("hochalm:rain", "stn_rain_hochalm_mm", "stn_rain_hochalm_time"),
    ("lindtal:rain", "stn_rain_lindtal_mm", "stn_rain_lindtal_time"),
    ("weilerau:rain", "stn_rain_weilerau_mm", "stn_rain_weilerau_time"),
    ("kappel:gw_level", "grundw_kappel_level_m", "grundw_kappel_time"),
    ("kappel:gw_depth", "grundw_kappel_depth_m", "grundw_kappel_time"),
]
# Weather cells of the snapshot layout with the archive point and variable feeding them.
SNAPSHOT_WEATHER = [
    ("rain_almrain_mm", "almrain", "precipitation"), ("rain_berghof_mm", "berghof", "precipitation"),
    ("rain_stetten_mm", "stetten", "precipitation"), ("rain_ulmberg_mm", "ulmberg", "precipitation"),
    ("rain_varnau_mm", "varnau", "precipitation"), ("rain_zellhof_mm", "zellhof", "precipitation"),
    ("temp_almrain_c", "almrain", "temperature_2m"), ("temp_berghof_c", "berghof", "temperature_2m"),
    ("soil_moist_berghof_0_to_7cm", "berghof", "soil_moisture_0_to_7cm"),
    ("soil_moist_berghof_7_to_28cm", "berghof", "soil_moisture_7_to_28cm"),
    ("soil_moist_berghof_28_to_100cm", "berghof", "soil_moisture_28_to_100cm"),
    ("soil_moist_berghof_100_to_255cm", "berghof", "soil_moisture_100_to_255cm"),
    ("soil_moist_stetten_0_to_7cm", "stetten", "soil_moisture_0_to_7cm"),
    ("soil_moist_stetten_7_to_28cm", "stetten", "soil_moisture_7_to_28cm"),
    ("soil_moist_stetten_28_to_100cm", "stetten", "soil_moisture_28_to_100cm"),
    ("soil_moist_stetten_100_to_255cm", "stetten", "soil_moisture_100_to_255cm"),
]

_COLLECTED = ("CASE WHEN regexp_matches(trim(collected_at), '(Z|[+-]\\d{2}:?\\d{2})$') "
              "THEN try_cast(trim(collected_at) AS TIMESTAMPTZ) "
              "ELSE timezone('UTC', try_cast(trim(collected_at) AS TIMESTAMP)) END")
_VOTES = ", ".join(f"date_trunc('minute', try_cast(trim({c}) AS TIMESTAMP))" for c in SNAPSHOT_TIME_COLUMNS)

# Each snapshot row's 15-minute slot: the most frequent time cell (earliest on
# ties), else the local collection time, rounded to 15 minutes half to even.
ASSIGN_SLOT = f"""
WITH s AS (SELECT row_number() OVER () AS rid, site, collected_at, [{_VOTES}] AS votes,
                  timezone('Europe/Berlin', {_COLLECTED}) AS local_at FROM snapshots),
v AS (SELECT rid, t, count(*) AS n FROM (SELECT rid, unnest(votes) AS t FROM s) WHERE t IS NOT NULL GROUP BY rid, t),
mode AS (SELECT rid, arg_max(t, {{'n': n, 't': -epoch(t)}}) AS t FROM v GROUP BY rid)
SELECT s.site, s.collected_at,
       make_timestamp(CAST(round_even(epoch_us(coalesce(mode.t, s.local_at)) / 900000000.0, 0) * 900000000 AS BIGINT))
         AS slot
FROM s LEFT JOIN mode USING (rid)"""

_CELLS = " UNION ALL ".join(
    f"SELECT site, local_at, '{s}' AS series, '{v}' AS column_name, '{t}' AS time_column, "
    f"CAST({v} AS DOUBLE) AS value, try_cast(trim({t}) AS TIMESTAMP) AS own "
    f"FROM base" for s, v, t in SNAPSHOT_SERIES)

# The snapshot table unpivoted into long series; per site and series the own
# time column when it ever holds a value, else the local collection time.
SNAPSHOT_TO_SERIES = f"""
WITH base AS (SELECT *, timezone('Europe/Berlin', {_COLLECTED}) AS local_at FROM snapshots),
cells AS (
  SELECT * FROM ({_CELLS}) WHERE (series, column_name, time_column) IN (
    SELECT (series, column_name, time_column) FROM column_map
    WHERE series IS NOT NULL AND time_column IS NOT NULL AND kind NOT IN ('area_rain', 'soil'))),
has AS (SELECT site, series, bool_or(own IS NOT NULL) AS has_own FROM cells GROUP BY site, series)
SELECT site, series, CASE WHEN has_own THEN own ELSE local_at END AS ts, value
FROM cells JOIN has USING (site, series)
WHERE (CASE WHEN has_own THEN own ELSE local_at END) IS NOT NULL AND value IS NOT NULL"""

_ARCHIVE = """
arch AS (
  SELECT point, variable, ts, arg_max(value, issued_at) AS value FROM forecasts
  WHERE origin = 'archive' GROUP BY point, variable, ts),
s AS (SELECT *, date_trunc('hour', timezone('Europe/Berlin', """ + _COLLECTED + """)) AS hr FROM snapshots)"""
_W_JOINS = " ".join(
    f"LEFT JOIN arch a{i} ON a{i}.point = '{p}' AND a{i}.variable = '{v}' AND a{i}.ts = s.hr"
    for i, (_, p, v) in enumerate(SNAPSHOT_WEATHER))

# Snapshot rain, temperature and soil cells filled from the archive at the
# local hour of each run; set cells never change.
WEATHER_HISTORY_REPAIR = f"""WITH {_ARCHIVE.strip()}
SELECT s.site, s.collected_at, {", ".join(f"coalesce(s.{c}, a{i}.value) AS {c}"
                                          for i, (c, _, _) in enumerate(SNAPSHOT_WEATHER))}
FROM s {_W_JOINS}"""

# The weather fill per snapshot row and cell, with the filled flag.
FILL_FROM_HOURLY = f"""WITH {_ARCHIVE.strip()},
w AS (SELECT s.site, s.collected_at, {", ".join(
    f"s.{c} AS {c}__v, a{i}.value AS {c}__a" for i, (c, _, _) in enumerate(SNAPSHOT_WEATHER))}
      FROM s {_W_JOINS})
{" UNION ALL ".join(
    f"SELECT site, collected_at, '{c}' AS column_name, coalesce({c}__v, {c}__a) AS value, "
    f"({c}__v IS NULL AND {c}__a IS NOT NULL) AS filled FROM w" for c, _, _ in SNAPSHOT_WEATHER)}"""

ORACLES.update({
    "assign_slot": ASSIGN_SLOT,
    "snapshot_to_series": SNAPSHOT_TO_SERIES,
    "weather_history_repair": WEATHER_HISTORY_REPAIR,
    "fill_from_hourly": FILL_FROM_HOURLY,
})


def _slot(local: str) -> str:
    return f"make_timestamp(CAST(floor(epoch_us({local}) / 900000000.0) * 900000000 AS BIGINT))"


# Snapshot flow, sensor level and canal flow per 15-minute local slot, with
# the notes of the slot's local date.
ALIGN_SOURCES = f"""WITH {SENSOR_KEYED},
snap AS (
  SELECT {_slot(f"timezone('Europe/Berlin', {_COLLECTED})")} AS slot, avg(arnfeld_q_m3s) AS snapshot_q
  FROM snapshots WHERE {_COLLECTED} IS NOT NULL GROUP BY 1),
sens AS (SELECT {_slot("timezone('Europe/Berlin', ts)")} AS slot, avg(percent) AS sensor_level FROM series GROUP BY 1),
can AS (
  SELECT {_slot("lt")} AS slot, avg(q_m3s) AS canal_q FROM (
    SELECT CASE WHEN regexp_full_match(time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS lt, q_m3s FROM canal)
  WHERE lt IS NOT NULL GROUP BY 1),
n0 AS (
  SELECT try_cast(substr(time, 1, 10) AS DATE) AS d,
         CASE WHEN note IS NULL THEN event ELSE event || ': ' || note END AS t FROM annotations),
notes AS (SELECT d, string_agg(t, ' / ' ORDER BY t) AS notes FROM n0 WHERE d IS NOT NULL GROUP BY d),
slots AS (SELECT slot FROM snap UNION SELECT slot FROM sens UNION SELECT slot FROM can)
SELECT slots.slot, snap.snapshot_q, sens.sensor_level, can.canal_q, notes.notes
FROM slots LEFT JOIN snap USING (slot) LEFT JOIN sens USING (slot) LEFT JOIN can USING (slot)
LEFT JOIN notes ON notes.d = CAST(slots.slot AS DATE)"""

# Every valid day.month. hour:minute label of each chart page, dated in the
# local fetch year, or the year before when that lands over a day ahead.
INFER_LABEL_YEAR = """
WITH p AS (
  SELECT payload_id, timezone('Europe/Berlin', fetched_at) AS fetched_local,
         regexp_extract(body, 'labels:\\s*(\\[.*?\\]),', 1) AS raw
  FROM payloads WHERE kind = 'chart_page' AND body IS NOT NULL),
l AS (
  SELECT payload_id, fetched_local, from_json(raw, '["VARCHAR"]') AS labels FROM p WHERE raw <> '' AND json_valid(raw)),
e AS (
  SELECT payload_id, fetched_local, CAST(generate_subscripts(labels, 1) - 1 AS INTEGER) AS pos, unnest(labels) AS label FROM l),
m AS (
  SELECT *, regexp_full_match(label, '\\d{2}\\.\\d{2}\\. \\d{2}:\\d{2}') AS ok FROM e),
d AS (
  SELECT payload_id, pos, label, fetched_local,
    try(make_timestamp(year(fetched_local), CAST(substr(label, 4, 2) AS INTEGER), CAST(substr(label, 1, 2) AS INTEGER),
                       CAST(substr(label, 8, 2) AS INTEGER), CAST(substr(label, 11, 2) AS INTEGER), 0)) AS this_year,
    try(make_timestamp(year(fetched_local) - 1, CAST(substr(label, 4, 2) AS INTEGER), CAST(substr(label, 1, 2) AS INTEGER),
                       CAST(substr(label, 8, 2) AS INTEGER), CAST(substr(label, 11, 2) AS INTEGER), 0)) AS last_year
  FROM m WHERE ok)
SELECT payload_id, pos, label, CASE WHEN this_year > fetched_local + INTERVAL 1 DAY THEN last_year ELSE this_year END AS ts
FROM d WHERE (CASE WHEN this_year > fetched_local + INTERVAL 1 DAY THEN last_year ELSE this_year END) IS NOT NULL"""

ORACLES.update({
    "align_sources": ALIGN_SOURCES,
})


_BINS = " ".join(f"WHEN x >= {e} THEN {i}" for i, e in reversed(list(enumerate(
    [0, 2, 4, 6, 8, 10, 12, 14.5, 18, 22.5, 35, 65, 130]))) if i > 0)

# Transfer-curve knots as (mean x, mean q) per flow bin at a 4.5 h lead, sorted by x.
FIT_CURVE = f"""WITH {_pairs('4.5')},
b AS (
  SELECT canal, CASE {_BINS} ELSE 0 END AS bin, avg(x) AS x, avg(q) AS y, count(*) AS n
  FROM pairs GROUP BY canal, bin)
SELECT canal, sum(n) AS n, list_sort(list({{'x': x, 'y': y}})) AS knots FROM b GROUP BY canal"""

ORACLES.update({"fit_curve": FIT_CURVE})

# Per canal and whole hour t: gauge values and rain index known at t, and the flow 6 and 24 hours later.
FORECAST_FEATURES = f"""
WITH obs AS (
  SELECT canal, ts, arg_max(q_m3s, row_id) AS q FROM (
    SELECT canal, row_id, q_m3s, {_berlin_instant('lt', True)} AS ts FROM (
      SELECT canal, row_id, q_m3s,
             CASE WHEN regexp_full_match(time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                  THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS lt
      FROM canal WHERE q_m3s IS NOT NULL AND NOT isnan(q_m3s)) WHERE lt IS NOT NULL)
  GROUP BY canal, ts),
ends AS (SELECT DISTINCT river AS canal, first_value(series) OVER (PARTITION BY river ORDER BY ord DESC, series) AS near,
                first_value(series) OVER (PARTITION BY river ORDER BY ord, series) AS far FROM gauges),
hours AS (
  SELECT h.canal, h.t, ends.near, ends.far FROM (
    SELECT canal, to_timestamp(unnest(range(CAST(ceil(epoch(min(ts)) / 3600) AS BIGINT), CAST(floor(epoch(max(ts)) / 3600) AS BIGINT) + 1)) * 3600) AS t
    FROM obs GROUP BY canal) h LEFT JOIN ends USING (canal)),
r AS (SELECT * FROM readings WHERE ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
      AND series IN (SELECT near FROM ends UNION SELECT far FROM ends)),
moments AS (SELECT DISTINCT t FROM hours),
known AS (SELECT t, series, ts, arg_max(value, seq) AS value FROM moments JOIN r ON r.fetched_at <= t GROUP BY ALL),
latest AS (
  SELECT t, series, arg_max(value, ts) AS value, max(ts) AS ts,
         max(value) FILTER (ts BETWEEN t - INTERVAL 390 MINUTE AND t - INTERVAL 150 MINUTE) AS peak
  FROM known GROUP BY ALL),
f AS (SELECT DISTINCT point, issued_at, pos, ts, value FROM rain_issues WHERE variable = 'precipitation' AND origin = 'forecast'),
l AS (SELECT t, point, max(issued_at) AS issued_at FROM moments JOIN f ON f.issued_at <= t GROUP BY ALL),
c AS (SELECT point, any_value(lag_h) AS lag_h, any_value(weight) AS weight FROM catchment WHERE basin = 'upper' GROUP BY point),
k AS (SELECT * FROM (VALUES (-3, 1.0), (-2, 2.0), (-1, 3.0), (0, 4.0), (1, 3.0), (2, 2.0), (3, 1.0)) x(d, k)),
rain AS (
  SELECT l.t, sum(c.weight * k.k * coalesce(f.value, 0) / 16) AS idx
  FROM l JOIN f USING (point, issued_at) JOIN c USING (point) JOIN k
    ON epoch({_berlin_instant('f.ts', False)}) + (CAST(ceil(c.lag_h) AS BIGINT) - k.d) * 3600 = epoch(l.t) + 86400
  GROUP BY l.t)
SELECT h.canal, h.t, n.value AS near_q, epoch(h.t - n.ts) / 3600 AS near_age_h, n.peak AS near_peak, w.value AS far_q, rain.idx AS rain_idx,
       a.q AS flow_6h, b.q AS flow_24h
FROM hours h LEFT JOIN latest n ON n.series = h.near AND n.t = h.t LEFT JOIN latest w ON w.series = h.far AND w.t = h.t
LEFT JOIN rain ON rain.t = h.t LEFT JOIN obs a ON a.canal = h.canal AND a.ts = h.t + INTERVAL 6 HOUR
LEFT JOIN obs b ON b.canal = h.canal AND b.ts = h.t + INTERVAL 24 HOUR"""

ORACLES.update({"forecast_features": FORECAST_FEATURES})
