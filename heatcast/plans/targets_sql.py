"""Reference SQL (DuckDB dialect) for the supervised framing and naive backtest jobs."""

from heatcast.plans.load_sql import HOURLY_LOAD

_LEADS = ", ".join(f"lead(heat_load, {h}) OVER w" for h in range(1, 25))

# Every hourly row as an origin with base lags, the next 24 loads, completeness and split.
ORIGINS = HOURLY_LOAD + rf""",
origins0 AS (
  SELECT meter_id, hour_start AS origin, heat_load,
    lag(heat_load, 1) OVER w AS lag_1, lag(heat_load, 2) OVER w AS lag_2, lag(heat_load, 24) OVER w AS lag_24,
    [{_LEADS}] AS targets,
    CASE WHEN year(timezone('Europe/Helsinki', hour_start)) BETWEEN 2016 AND 2022 THEN 'train'
         WHEN year(timezone('Europe/Helsinki', hour_start)) = 2023 THEN 'val'
         WHEN year(timezone('Europe/Helsinki', hour_start)) = 2024 THEN 'test' END AS split
  FROM hourly WINDOW w AS (PARTITION BY meter_id ORDER BY hour_start)
),
origins AS (
  SELECT *, (lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_24 IS NOT NULL
             AND len(list_filter(targets, lambda x: x IS NOT NULL)) = 24) AS complete
  FROM origins0
),
long AS (
  SELECT meter_id, origin, split, complete, lag_1, lag_2, lag_24,
    unnest(generate_series(1, 24)) AS h, unnest(targets) AS y
  FROM origins
)"""

HORIZON_TARGETS_SQL = "WITH " + ORIGINS + r"""
SELECT meter_id, timezone('UTC', origin) AS origin, CAST(h AS INTEGER) AS h, y FROM long"""

COMPLETE_ORIGINS_SQL = "WITH " + ORIGINS + r"""
SELECT meter_id, timezone('UTC', origin) AS origin, split, 24 AS n_targets FROM origins WHERE complete"""

SPLIT_BY_PERIOD_SQL = "WITH " + ORIGINS + r"""
SELECT meter_id, timezone('UTC', origin) AS hour_start, split FROM origins"""

SPLIT_COUNTS_SQL = "WITH " + ORIGINS + r"""
SELECT meter_id, split, count(*) AS n_origins FROM origins WHERE complete GROUP BY ALL"""

RESIDUAL_TARGETS_SQL = "WITH " + ORIGINS + r""",
b AS (
  SELECT *, CASE WHEN h = 1 THEN lag_1 WHEN h = 2 THEN lag_2 ELSE lag_24 END AS base FROM long WHERE complete
)
SELECT meter_id, timezone('UTC', origin) AS origin, CAST(h AS INTEGER) AS h, split, y, base, y - base AS resid FROM b"""

PERSISTENCE_FORECAST_SQL = "WITH " + ORIGINS + r"""
SELECT meter_id, timezone('UTC', origin) AS origin, CAST(h AS INTEGER) AS h, y,
  CASE WHEN h = 1 THEN lag_1 WHEN h = 2 THEN lag_2 ELSE lag_24 END AS forecast
FROM long WHERE complete AND split = 'test'"""

SEASONAL_NAIVE_FORECAST_SQL = "WITH " + ORIGINS + r"""
SELECT meter_id, timezone('UTC', origin) AS origin, CAST(h AS INTEGER) AS h, y, lag_24 AS forecast
FROM long WHERE complete AND split = 'test'"""

NAIVE = ORIGINS + r""",
naive AS (
  SELECT meter_id, CAST(h AS INTEGER) AS h, count(*) AS n_origins,
    avg(abs(y - CASE WHEN h = 1 THEN lag_1 WHEN h = 2 THEN lag_2 ELSE lag_24 END)) AS mae_persistence,
    avg(abs(y - lag_24)) AS mae_seasonal
  FROM long WHERE complete AND split = 'test' GROUP BY ALL
)"""

NAIVE_BACKTEST_SQL = "WITH " + NAIVE + r"""
SELECT meter_id, h, n_origins, mae_persistence, mae_seasonal FROM naive"""

NAIVE_BACKTEST_REPORT_SQL = "WITH " + NAIVE + r""",
arr AS (
  SELECT meter_id, max(n_origins) AS n_test_windows,
    list(mae_persistence ORDER BY h) AS p, list(mae_seasonal ORDER BY h) AS s
  FROM naive GROUP BY meter_id
)
SELECT meter_id, n_test_windows,
  {'description': 'graded lag base', 'base_h1': 'lag_1', 'base_h2': 'lag_2', 'base_h3plus': 'lag_24',
   'mae_per_horizon': p, 'mae_mean': list_avg(p), 'mae_h1': p[1], 'mae_h2': p[2]} AS persistence_from_base,
  {'description': 'lag 24 for all horizons', 'mae_per_horizon': s, 'mae_mean': list_avg(s), 'mae_h1': s[1]}
    AS seasonal_naive_24h
FROM arr"""
