"""Reference SQL (DuckDB dialect) for the weather and calendar-flag jobs."""

from heatcast.plans.load_sql import HOURLY_LOAD

VARIABLES = ["temperature_2m", "wind_speed_10m", "relative_humidity_2m", "precipitation", "snowfall",
             "surface_pressure", "shortwave_radiation", "apparent_temperature"]
_VARS = ", ".join(VARIABLES)

# Station rows: the latest fetch wins per station and local hour; a repeated hour keeps its first element.
STATIONS = rf"""
wp AS (
  SELECT payload_id, station, region_code, fetched_at, hourly, unnest(range(len(hourly.time))) AS i
  FROM weather_payloads
),
we AS (
  SELECT payload_id, station, region_code, fetched_at, i,
    try_strptime(hourly.time[i + 1], '%Y-%m-%dT%H:%M') AS local_time,
    {", ".join(f"hourly.{v}[i + 1] AS {v}" for v in VARIABLES)}
  FROM wp
),
stations AS (
  SELECT station, region_code, local_time, {_VARS} FROM we WHERE local_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station, local_time ORDER BY fetched_at DESC, payload_id DESC, i ASC) = 1
)"""

REGIONAL = STATIONS + rf""",
regional AS (
  SELECT region_code, local_time, {", ".join(f"avg({v}) AS {v}" for v in VARIABLES)}, count(*) AS n_stations
  FROM stations GROUP BY region_code, local_time
)"""


def _r(expr: str, d: int) -> str:
    return f"round_even(({expr}) * {10 ** d}, 0) / {10 ** d}"


_LAGS = [1, 2, 3, 6, 12, 24, 48, 168]

FEATURES = REGIONAL + rf""",
f0 AS (
  SELECT region_code, local_time, {_VARS},
    CASE WHEN temperature_2m IS NOT NULL THEN {_r("greatest(17 - temperature_2m, 0)", 2)} END AS hdh,
    CAST(hour(local_time) AS INTEGER) AS hour, CAST(month(local_time) AS INTEGER) AS month,
    CAST(year(local_time) AS INTEGER) AS year, CAST(isodow(local_time) - 1 AS INTEGER) AS dayofweek,
    CAST(isodow(local_time) >= 6 AS INTEGER) AS is_weekend,
    sin(2 * pi() * hour(local_time) / 24) AS hour_sin, cos(2 * pi() * hour(local_time) / 24) AS hour_cos,
    sin(2 * pi() * month(local_time) / 12) AS month_sin, cos(2 * pi() * month(local_time) / 12) AS month_cos,
    sin(2 * pi() * (isodow(local_time) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(local_time) - 1) / 7) AS dow_cos,
    {_r("avg(temperature_2m) OVER (PARTITION BY region_code ORDER BY local_time ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)", 2)} AS temp_roll24h,
    {_r("avg(temperature_2m) OVER (PARTITION BY region_code ORDER BY local_time ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)", 2)} AS temp_roll168h,
    {_r("temperature_2m - lag(temperature_2m, 1) OVER w", 2)} AS temp_change_1h,
    {_r("temperature_2m - lag(temperature_2m, 24) OVER w", 2)} AS temp_change_24h,
    CAST(isodow(local_time) <= 5 AND hour(local_time) BETWEEN 6 AND 9 AS INTEGER) AS morning_ramp,
    CAST(isodow(local_time) <= 5 AND hour(local_time) BETWEEN 16 AND 20 AS INTEGER) AS evening_peak,
    CAST([6, 7, 9, 12, 15, 17, 18, 17, 14, 11, 8, 6][month(local_time)] AS INTEGER) AS daylight_hours,
    {", ".join(f"lag(temperature_2m, {k}) OVER w AS temp_lag_{k}h" for k in _LAGS)}
  FROM regional WINDOW w AS (PARTITION BY region_code ORDER BY local_time)
),
features AS (
  SELECT region_code, local_time,
    {", ".join(f"{_r(c, 4)} AS {c}" for c in VARIABLES + ["hdh"])},
    hour, month, year, dayofweek, is_weekend,
    {", ".join(f"{_r(c, 4)} AS {c}" for c in ["hour_sin", "hour_cos", "month_sin", "month_cos", "dow_sin", "dow_cos",
                                              "temp_roll24h", "temp_roll168h", "temp_change_1h", "temp_change_24h"])},
    morning_ramp, evening_peak, daylight_hours,
    {", ".join(_r(f"temp_lag_{k}h", 4) + f" AS temp_lag_{k}h" for k in _LAGS)}
  FROM f0
)"""

INGEST_WEATHER_PAYLOADS_SQL = "WITH " + STATIONS + f"""
SELECT station, region_code, local_time, {_VARS} FROM stations"""

STATION_MEAN_WEATHER_SQL = "WITH " + REGIONAL + f"""
SELECT region_code, local_time, {_VARS}, n_stations FROM regional"""

HEATING_DEGREE_HOURS_SQL = "WITH " + REGIONAL + rf"""
SELECT region_code, local_time, temperature_2m,
  CASE WHEN temperature_2m IS NOT NULL THEN {_r("greatest(17 - temperature_2m, 0)", 2)} END AS hdh
FROM regional"""

TEMPERATURE_CHANGES_SQL = "WITH " + REGIONAL + rf"""
SELECT region_code, local_time,
  {_r("temperature_2m - lag(temperature_2m, 1) OVER w", 2)} AS temp_change_1h,
  {_r("temperature_2m - lag(temperature_2m, 24) OVER w", 2)} AS temp_change_24h
FROM regional WINDOW w AS (PARTITION BY region_code ORDER BY local_time)"""

CYCLICAL_ENCODING_SQL = "WITH " + REGIONAL + r"""
SELECT region_code, local_time,
  sin(2 * pi() * hour(local_time) / 24) AS hour_sin, cos(2 * pi() * hour(local_time) / 24) AS hour_cos,
  sin(2 * pi() * month(local_time) / 12) AS month_sin, cos(2 * pi() * month(local_time) / 12) AS month_cos,
  sin(2 * pi() * (isodow(local_time) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(local_time) - 1) / 7) AS dow_cos
FROM regional"""

WEATHER_COVERAGE_SQL = "WITH " + STATIONS + rf"""
SELECT station, strftime(local_time, '%Y-%m') AS year_month, region_code, count(*) AS n_hours,
  {", ".join(f"count_if({v} IS NULL) AS missing_{v}" for v in VARIABLES)}
FROM stations GROUP BY ALL"""

BUILD_WEATHER_FEATURES_SQL = "WITH " + FEATURES + r"""
SELECT * FROM features"""

JOIN_LOAD_WEATHER_SQL = "WITH " + HOURLY_LOAD + ", " + FEATURES + r"""
SELECT h.meter_id, timezone('UTC', h.hour_start) AS hour_start, h.heat_load, m.region_code,
  f.temperature_2m, f.hdh, f.temp_roll24h, f.temp_lag_24h
FROM hourly h JOIN meters m ON m.meter_id = h.meter_id AND m.region_code IS NOT NULL
JOIN features f ON f.region_code = m.region_code AND f.local_time = timezone('Europe/Helsinki', h.hour_start)"""

_HOLIDAY = r"""
  (strftime(timezone('Europe/Helsinki', hour_start), '%m-%d') IN (SELECT month_day FROM holidays WHERE month_day IS NOT NULL)
   OR CAST(timezone('Europe/Helsinki', hour_start) AS DATE) IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL))"""

FLAG_HOLIDAYS_SQL = "WITH " + HOURLY_LOAD + rf"""
SELECT meter_id, timezone('UTC', hour_start) AS hour_start, CAST({_HOLIDAY} AS INTEGER) AS is_holiday FROM hourly"""

FLAG_SCHOOL_TERMS_SQL = "WITH " + HOURLY_LOAD + r"""
SELECT meter_id, timezone('UTC', hour_start) AS hour_start,
  CAST(EXISTS (SELECT 1 FROM school_terms s
               WHERE CAST(timezone('Europe/Helsinki', hour_start) AS DATE) BETWEEN s.start_date AND s.end_date) AS INTEGER)
    AS is_school_term
FROM hourly"""

FLAG_HOLIDAY_EVE_SQL = "WITH " + HOURLY_LOAD + rf""",
flags AS (SELECT meter_id, hour_start, CAST({_HOLIDAY} AS INTEGER) AS is_holiday FROM hourly)
SELECT meter_id, timezone('UTC', hour_start) AS hour_start, is_holiday,
  CAST(lead(is_holiday, 24, 0) OVER (PARTITION BY meter_id ORDER BY hour_start) AS INTEGER) AS is_holiday_eve
FROM flags"""
