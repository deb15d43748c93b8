"""Reference SQL (DuckDB dialect) for the jobs that examine histories and weigh outside forecasts."""

from heatcast.plans.load_sql import HOURLY_LOAD
from heatcast.plans.targets_sql import ORIGINS
from heatcast.plans.weather_sql import FEATURES

LIST_LOAD_GAPS_SQL = "WITH " + HOURLY_LOAD + r""",
hours AS (SELECT meter_id, hour_start, lead(hour_start) OVER (PARTITION BY meter_id ORDER BY hour_start) AS following FROM hourly)
SELECT meter_id, timezone('UTC', hour_start) + INTERVAL 1 HOUR AS gap_start, timezone('UTC', following) - INTERVAL 1 HOUR AS gap_end,
  date_diff('hour', hour_start, following) - 1 AS n_hours
FROM hours WHERE date_diff('hour', hour_start, following) > 1"""

TARGET_DRIFT_REPORT_SQL = "WITH " + ORIGINS + r""",
r AS (
  SELECT meter_id, h, split, y, y - CASE WHEN h = 1 THEN lag_1 WHEN h = 2 THEN lag_2 ELSE lag_24 END AS resid
  FROM long WHERE complete AND split IN ('train', 'test')
),
train AS (SELECT meter_id, h, count(*) AS n, avg(y) AS y, avg(resid) AS resid, stddev_samp(y) AS y_sd, stddev_samp(resid) AS resid_sd
          FROM r WHERE split = 'train' GROUP BY ALL),
test AS (SELECT meter_id, h, count(*) AS n, avg(y) AS y, avg(resid) AS resid FROM r WHERE split = 'test' GROUP BY ALL)
SELECT a.meter_id, CAST(a.h AS INTEGER) AS h, a.n AS n_train, b.n AS n_test, b.y - a.y AS y_shift, b.resid - a.resid AS resid_shift,
  (b.y - a.y) / nullif(a.y_sd, 0) AS y_shift_sd, (b.resid - a.resid) / nullif(a.resid_sd, 0) AS resid_shift_sd
FROM train a JOIN test b ON a.meter_id = b.meter_id AND a.h = b.h"""

WEATHER_ADJUSTED_LOAD_SQL = "WITH " + HOURLY_LOAD + ", " + FEATURES + r""",
j AS (
  SELECT h.meter_id, CAST(year(timezone('Europe/Helsinki', h.hour_start)) AS INTEGER) AS year, h.heat_load, f.hdh
  FROM hourly h JOIN meters m ON m.meter_id = h.meter_id
  JOIN features f ON f.region_code = m.region_code AND f.local_time = timezone('Europe/Helsinki', h.hour_start)
  WHERE f.hdh IS NOT NULL
),
usual AS (SELECT meter_id, avg(hdh) AS hdh FROM j GROUP BY ALL),
years AS (
  SELECT meter_id, year, count(*) AS n_hours, avg(heat_load) AS mean_load, avg(hdh) AS mean_hdh,
    CASE WHEN min(hdh) < max(hdh) THEN regr_slope(heat_load, hdh) END AS slope,
    CASE WHEN min(hdh) < max(hdh) THEN regr_intercept(heat_load, hdh) END AS intercept
  FROM j GROUP BY ALL
)
SELECT y.*, y.intercept + y.slope * u.hdh AS adjusted_load FROM years y JOIN usual u USING (meter_id)"""

SKILL_OVER_PERSISTENCE_SQL = "WITH " + ORIGINS + r""",
fc AS (SELECT DISTINCT * FROM model_forecasts WHERE y IS NOT NULL AND q50 IS NOT NULL),
j AS (
  SELECT f.model, f.h, f.y, f.q50, CASE WHEN f.h = 1 THEN lag_1 WHEN f.h = 2 THEN lag_2 ELSE lag_24 END AS base
  FROM fc f JOIN origins o ON o.meter_id = f.meter_id AND o.origin = f.origin
)
SELECT model, CAST(h AS INTEGER) AS h, count(*) AS n_rows, avg(abs(q50 - y)) AS mae, avg(abs(base - y)) AS mae_persistence,
  100 * (1 - avg(abs(q50 - y)) / nullif(avg(abs(base - y)), 0)) AS skill_pct
FROM j WHERE base IS NOT NULL GROUP BY GROUPING SETS ((model, h), (model))"""

RECALIBRATE_INTERVALS_SQL = r"""
WITH fc AS (SELECT DISTINCT * FROM model_forecasts),
past AS (
  SELECT model, meter_id, list_sort(list(greatest(q10 - y, y - q90))) AS misses
  FROM fc WHERE y IS NOT NULL AND origin < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY ALL
),
margins AS (SELECT model, meter_id, misses[CAST(ceil(4 * (len(misses) + 1) / 5) AS BIGINT)] AS margin FROM past)
SELECT fc.model, fc.meter_id, timezone('UTC', fc.origin) AS origin, fc.h, fc.y, fc.q10 - margin AS q10, fc.q50, fc.q90 + margin AS q90, margin
FROM fc LEFT JOIN margins m ON m.model = fc.model AND m.meter_id = fc.meter_id
WHERE fc.origin >= TIMESTAMPTZ '2024-07-01 00:00:00+00'"""
