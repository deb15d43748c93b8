"""Reference SQL (DuckDB dialect) for the training table and its missing-value profile."""

from heatcast.plans.load_sql import HOURLY_LOAD
from heatcast.plans.training import TRAINING_COLUMNS, WEATHER_IN_TABLE
from heatcast.plans.weather_sql import FEATURES

# Integer and text columns of the training table; every other column is a double.
NON_DOUBLE = {
    "meter_id", "hour_start", "year", "month", "hour", "dayofweek", "morning_ramp", "evening_peak", "daylight_hours",
    "is_holiday", "is_holiday_eve", "is_school_term", "is_weekend", "building_year", "floor_area_m2", "population",
    "group_label", "time_idx", "year_month",
}

_RECOMPUTED = {"morning_ramp", "evening_peak", "daylight_hours"}
_VALUE_COLUMNS = [c for c in TRAINING_COLUMNS if c not in ("meter_id", "hour_start")]

TRAINING_ROWS = HOURLY_LOAD + ", " + FEATURES + rf""",
load AS (
  SELECT meter_id, hour_start, heat_load,
    CAST(year(timezone('Europe/Helsinki', hour_start)) AS INTEGER) AS year,
    CAST(month(timezone('Europe/Helsinki', hour_start)) AS INTEGER) AS month,
    CAST(hour(timezone('Europe/Helsinki', hour_start)) AS INTEGER) AS hour,
    CAST(isodow(timezone('Europe/Helsinki', hour_start)) - 1 AS INTEGER) AS dayofweek,
    lag(heat_load, 1) OVER w AS heat_lag_1h, lag(heat_load, 2) OVER w AS heat_lag_2h,
    lag(heat_load, 24) OVER w AS heat_lag_24h, lag(heat_load, 48) OVER w AS heat_lag_48h,
    lag(heat_load, 168) OVER w AS heat_lag_168h,
    round_even(avg(heat_load) OVER r * 100, 0) / 100 AS heat_roll24h_mean,
    round_even(stddev_samp(heat_load) OVER r * 100, 0) / 100 AS heat_roll24h_std
  FROM hourly
  WINDOW w AS (PARTITION BY meter_id ORDER BY hour_start),
         r AS (PARTITION BY meter_id ORDER BY hour_start ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
),
joined AS (
  SELECT l.*, {", ".join(f"f.{c}" for c in WEATHER_IN_TABLE if c not in _RECOMPUTED)},
    timezone('Europe/Helsinki', l.hour_start) AS lt, timezone('UTC', l.hour_start) AS ut
  FROM load l
  JOIN meters m ON m.meter_id = l.meter_id AND m.region_code IS NOT NULL
  JOIN features f ON f.region_code = m.region_code AND f.local_time = timezone('Europe/Helsinki', l.hour_start)
),
enriched AS (
  SELECT *,
    CAST(isodow(lt) <= 5 AND hour(lt) BETWEEN 6 AND 9 AS INTEGER) AS morning_ramp,
    CAST(isodow(lt) <= 5 AND hour(lt) BETWEEN 16 AND 20 AS INTEGER) AS evening_peak,
    CAST([6, 7, 9, 12, 15, 17, 18, 17, 14, 11, 8, 6][month(lt)] AS INTEGER) AS daylight_hours,
    CAST(strftime(lt, '%m-%d') IN (SELECT month_day FROM holidays WHERE month_day IS NOT NULL)
         OR CAST(lt AS DATE) IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL) AS INTEGER) AS is_holiday,
    CAST(EXISTS (SELECT 1 FROM school_terms s WHERE CAST(lt AS DATE) BETWEEN s.start_date AND s.end_date) AS INTEGER)
      AS is_school_term,
    CAST(isodow(lt) >= 6 AS INTEGER) AS is_weekend,
    round_even(greatest(50 + 15 * sin(2 * pi() * (month(ut) - 1) / 12) + 20 * sin(2 * pi() * hour(ut) / 24), 0)
      * CASE WHEN strftime(ut, '%Y-%m') BETWEEN '2021-09' AND '2022-12' THEN 2.8 ELSE 1 END * 100, 0) / 100
      AS electricity_price,
    strftime(lt, '%Y-%m') AS year_month
  FROM joined
),
indexed AS (
  SELECT *, CAST(lead(is_holiday, 24, 0) OVER w AS INTEGER) AS is_holiday_eve,
    CAST(row_number() OVER w - 1 AS BIGINT) AS time_idx
  FROM enriched WINDOW w AS (PARTITION BY meter_id ORDER BY hour_start)
),
train_rows AS (
  SELECT i.*, m.building_year, m.floor_area_m2, CASE WHEN isnan(m.dh_share) THEN NULL ELSE m.dh_share END AS dh_share,
    m.population, m.group_label
  FROM indexed i LEFT JOIN meters m USING (meter_id)
)"""


def _fill(c: str) -> str:
    return f"coalesce(last_value({c} IGNORE NULLS) OVER run, first_value({c} IGNORE NULLS) OVER whole) AS {c}"


def _out(c: str) -> str:
    if c == "hour_start":
        return "timezone('UTC', hour_start) AS hour_start"
    if c in NON_DOUBLE:
        return c
    return f"round_even({c} * 10000, 0) / 10000 AS {c}"


BUILD_TRAINING_TABLE_SQL = "WITH " + TRAINING_ROWS + rf""",
filled AS (
  SELECT meter_id, hour_start, {", ".join(_fill(c) for c in _VALUE_COLUMNS)}
  FROM train_rows
  WINDOW run AS (PARTITION BY meter_id ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         whole AS (PARTITION BY meter_id ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT {", ".join(_out(c) for c in TRAINING_COLUMNS)} FROM filled"""

NULL_PROFILE_SQL = "WITH " + TRAINING_ROWS + rf""",
counts AS (
  SELECT meter_id, count(*) AS n_rows_, {", ".join(f"count_if({c} IS NULL) AS {c}" for c in _VALUE_COLUMNS if c != "hour_start")}
  FROM train_rows GROUP BY meter_id
),
long AS (
  UNPIVOT counts ON {", ".join(c for c in _VALUE_COLUMNS if c != "hour_start")} INTO NAME column_name VALUE n_null
)
SELECT meter_id, column_name, n_null, n_rows_ AS n_rows FROM long WHERE n_null > 0"""
