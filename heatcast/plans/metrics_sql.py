"""Reference SQL (DuckDB dialect) for the jobs that score outside forecasts."""

from heatcast.plans.targets_sql import ORIGINS

SCORED = r"""
fc AS (SELECT DISTINCT * FROM model_forecasts),
scored AS (SELECT *, q50 AS m FROM fc WHERE y IS NOT NULL AND q50 IS NOT NULL)"""

FORECAST_ACCURACY_SQL = "WITH " + SCORED + r"""
SELECT model, count(*) AS n_rows, avg(abs(m - y)) AS mae, sqrt(avg((m - y) ^ 2)) AS rmse,
  100 * avg(CASE WHEN y > 1 THEN abs((m - y) / y) END) AS mape,
  100 * avg(2 * abs(m - y) / (abs(m) + abs(y) + 1e-8)) AS smape,
  100 * avg(CASE WHEN y BETWEEN q10 AND q90 THEN 1.0 ELSE 0.0 END) AS coverage_pct,
  avg(q90 - q10) AS width
FROM scored GROUP BY model"""

ERRORS_BY_HORIZON_SQL = "WITH " + SCORED + r"""
SELECT model, meter_id, h, count(*) AS n_origins, avg(abs(m - y)) AS mae, sqrt(avg((m - y) ^ 2)) AS rmse
FROM scored GROUP BY ALL"""

HORIZON_SUMMARY_SQL = "WITH " + SCORED + r""",
per_h AS (SELECT model, meter_id, h, avg(abs(m - y)) AS mae FROM scored GROUP BY ALL),
s AS (SELECT model, meter_id, avg(mae) AS mae_mean, max(CASE WHEN h = 1 THEN mae END) AS mae_h1,
             max(CASE WHEN h = 2 THEN mae END) AS mae_h2 FROM per_h GROUP BY ALL),
o AS (SELECT model, meter_id, count(DISTINCT origin) AS n_origins FROM scored GROUP BY ALL)
SELECT o.model, o.meter_id, o.n_origins, s.mae_mean, s.mae_h1, s.mae_h2 FROM o JOIN s USING (model, meter_id)"""

CALIBRATION_REPORT_SQL = "WITH " + SCORED + r""",
c AS (SELECT model, 100 * avg(CASE WHEN y BETWEEN q10 AND q90 THEN 1.0 ELSE 0.0 END) AS coverage_pct
      FROM scored GROUP BY model)
SELECT model, coverage_pct, 80.0 AS nominal, coverage_pct - 80.0 AS gap FROM c"""

# One column per model present (pivot values come from the data, in name order), then a row of
# per-model means over the horizons.
COMPARE_MODELS_BY_HORIZON_SQL = r"""
WITH per_h AS (
  PIVOT (
    SELECT CAST(h AS INTEGER) AS h, 'mae_' || model AS name, abs(q50 - y) AS e
    FROM (SELECT DISTINCT * FROM model_forecasts) WHERE y IS NOT NULL AND q50 IS NOT NULL
  ) ON name IN ('mae_gbm_abs', 'mae_gbm_resid', 'mae_tft_abs', 'mae_tft_resid') USING avg(e) GROUP BY h
)
SELECT * FROM per_h
UNION ALL BY NAME
SELECT CAST(NULL AS INTEGER) AS h, avg(COLUMNS('^mae_')) FROM per_h"""

MODEL_SCOREBOARD_SQL = "WITH " + ORIGINS + ", " + SCORED + r""",
naive AS (
  SELECT 'persistence' AS model, y, CASE WHEN h = 1 THEN lag_1 WHEN h = 2 THEN lag_2 ELSE lag_24 END AS m
  FROM long WHERE complete AND split = 'test'
  UNION ALL
  SELECT 'seasonal_naive', y, lag_24 FROM long WHERE complete AND split = 'test'
)
SELECT model, avg(abs(m - y)) AS mae, 100 * avg(2 * abs(m - y) / (abs(m) + abs(y) + 1e-8)) AS smape,
  100 * avg(CASE WHEN y BETWEEN q10 AND q90 THEN 1.0 ELSE 0.0 END) AS coverage_pct
FROM scored GROUP BY model
UNION ALL
SELECT model, avg(abs(m - y)), 100 * avg(2 * abs(m - y) / (abs(m) + abs(y) + 1e-8)), NULL
FROM naive WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY model"""

WRITE_FORECASTS_SQL = r"""
SELECT DISTINCT model, meter_id, timezone('UTC', origin) AS origin, h, y, q10, q50, q90 FROM model_forecasts"""

RESTORE_LEVEL_SQL = "WITH " + ORIGINS + r""",
fc AS (SELECT DISTINCT * FROM model_forecasts WHERE model LIKE '%\_resid' ESCAPE '\'),
j AS (
  SELECT f.model, f.meter_id, f.origin, f.h, f.q10, f.q50, f.q90,
    CASE WHEN f.h = 1 THEN o.lag_1 WHEN f.h = 2 THEN o.lag_2 ELSE o.lag_24 END AS base
  FROM fc f JOIN origins o ON o.meter_id = f.meter_id AND o.origin = f.origin
)
SELECT model, meter_id, timezone('UTC', origin) AS origin, h, base, q10 + base AS level_q10, q50 + base AS level_q50,
  q90 + base AS level_q90
FROM j WHERE base IS NOT NULL"""
