"""Reference SQL (DuckDB dialect) for the reading and hourly-load jobs.

Each constant states in plain SQL what the matching job in
:mod:`heatcast.plans.jobs` returns, over the landed tables registered as
views under their table names.  The tests run both and compare.  Instants
come out as UTC wall clocks (``TIMESTAMP``), which is how Spark returns
``TIMESTAMP`` values to Python under a UTC session.
"""

# Raw readings with the parsed instant and number; NULL where invalid.
PARSED_READINGS = r"""
parsed AS (
  SELECT reading_id, meter_id, start_time, value, received_at,
    CASE WHEN regexp_full_match(start_time,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
      THEN try_cast(start_time AS TIMESTAMPTZ) END AS reading_time,
    CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
      THEN CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS load
  FROM meter_readings
)"""

# One row stands for each reading of a meter, however often it was sent.
STANDING_READINGS = PARSED_READINGS + r""",
standing AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY meter_id, reading_id
      ORDER BY reading_time IS NOT NULL AND load IS NOT NULL DESC, reading_time IS NOT NULL DESC, received_at DESC,
               reading_time DESC, load DESC) = 1
)"""

CLEAN_READINGS = STANDING_READINGS + r""",
clean AS (
  SELECT meter_id, reading_time, load, reading_id, received_at FROM standing
  WHERE reading_time IS NOT NULL AND load IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY meter_id, reading_time
                             ORDER BY received_at DESC, reading_id DESC, load DESC) = 1
)"""

HOURLY_LOAD = CLEAN_READINGS + r""",
hourly AS (
  SELECT meter_id, to_timestamp(floor(epoch(reading_time) / 3600) * 3600) AS hour_start,
         CAST(sum(CAST(load AS DECIMAL(38, 10))) AS DOUBLE) / count(*) AS heat_load, count(*) AS n_readings
  FROM clean GROUP BY ALL
)"""

CLEAN_METER_READINGS_SQL = "WITH " + CLEAN_READINGS + r"""
SELECT meter_id, timezone('UTC', reading_time) AS reading_time, load, reading_id,
       timezone('UTC', received_at) AS received_at
FROM clean"""

HOURLY_MEAN_LOAD_SQL = "WITH " + HOURLY_LOAD + r"""
SELECT meter_id, timezone('UTC', hour_start) AS hour_start, heat_load, n_readings FROM hourly"""

BUILD_HOURLY_LOAD_SQL = "WITH " + HOURLY_LOAD + r""",
feat AS (
  SELECT *, timezone('Europe/Helsinki', hour_start) AS lt FROM hourly
)
SELECT meter_id, timezone('UTC', hour_start) AS hour_start, heat_load,
  CAST(year(lt) AS INTEGER) AS year, CAST(month(lt) AS INTEGER) AS month, CAST(hour(lt) AS INTEGER) AS hour,
  CAST(isodow(lt) - 1 AS INTEGER) AS dayofweek, strftime(lt, '%Y-%m') AS year_month,
  lag(heat_load, 1) OVER w AS heat_lag_1h, lag(heat_load, 2) OVER w AS heat_lag_2h,
  lag(heat_load, 24) OVER w AS heat_lag_24h, lag(heat_load, 48) OVER w AS heat_lag_48h,
  lag(heat_load, 168) OVER w AS heat_lag_168h,
  round_even(avg(heat_load) OVER r * 100, 0) / 100 AS heat_roll24h_mean,
  round_even(stddev_samp(heat_load) OVER r * 100, 0) / 100 AS heat_roll24h_std
FROM feat
WINDOW w AS (PARTITION BY meter_id ORDER BY hour_start),
       r AS (PARTITION BY meter_id ORDER BY hour_start ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"""

LOAD_LAGS_SQL = "WITH " + HOURLY_LOAD + r"""
SELECT meter_id, timezone('UTC', hour_start) AS hour_start, heat_load,
  lag(heat_load, 1) OVER w AS heat_lag_1h, lag(heat_load, 2) OVER w AS heat_lag_2h,
  lag(heat_load, 24) OVER w AS heat_lag_24h, lag(heat_load, 48) OVER w AS heat_lag_48h,
  lag(heat_load, 168) OVER w AS heat_lag_168h
FROM hourly WINDOW w AS (PARTITION BY meter_id ORDER BY hour_start)"""

LOAD_ROLLING_STATS_SQL = "WITH " + HOURLY_LOAD + r"""
SELECT meter_id, timezone('UTC', hour_start) AS hour_start, heat_load,
  round_even(avg(heat_load) OVER r * 100, 0) / 100 AS roll_mean,
  round_even(stddev_samp(heat_load) OVER r * 100, 0) / 100 AS roll_std
FROM hourly
WINDOW r AS (PARTITION BY meter_id ORDER BY hour_start ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"""

CALENDAR_PARTS_SQL = "WITH " + HOURLY_LOAD + r""",
feat AS (SELECT *, timezone('Europe/Helsinki', hour_start) AS lt FROM hourly)
SELECT meter_id, timezone('UTC', hour_start) AS hour_start,
  CAST(year(lt) AS INTEGER) AS year, CAST(month(lt) AS INTEGER) AS month, CAST(hour(lt) AS INTEGER) AS hour,
  CAST(isodow(lt) - 1 AS INTEGER) AS dayofweek, strftime(lt, '%Y-%m') AS year_month,
  strftime(lt, '%m-%d') AS month_day, strftime(lt, '%Y-%m-%d') AS local_date
FROM feat"""

DEMAND_PERIOD_FLAGS_SQL = "WITH " + HOURLY_LOAD + r""",
feat AS (SELECT *, timezone('Europe/Helsinki', hour_start) AS lt FROM hourly)
SELECT meter_id, timezone('UTC', hour_start) AS hour_start,
  CAST(isodow(lt) >= 6 AS INTEGER) AS is_weekend,
  CAST(isodow(lt) <= 5 AND hour(lt) BETWEEN 6 AND 9 AS INTEGER) AS morning_ramp,
  CAST(isodow(lt) <= 5 AND hour(lt) BETWEEN 16 AND 20 AS INTEGER) AS evening_peak
FROM feat"""

DAYLIGHT_HOURS_SQL = "WITH " + HOURLY_LOAD + r"""
SELECT meter_id, timezone('UTC', hour_start) AS hour_start,
  CAST([6, 7, 9, 12, 15, 17, 18, 17, 14, 11, 8, 6][month(timezone('Europe/Helsinki', hour_start))] AS INTEGER)
    AS daylight_hours
FROM hourly"""

PLACEHOLDER_PRICE_SQL = "WITH " + HOURLY_LOAD + r""",
feat AS (SELECT *, timezone('UTC', hour_start) AS ut FROM hourly),
p AS (
  SELECT meter_id, ut, greatest(50 + 15 * sin(2 * pi() * (month(ut) - 1) / 12) + 20 * sin(2 * pi() * hour(ut) / 24), 0)
    * CASE WHEN strftime(ut, '%Y-%m') BETWEEN '2021-09' AND '2022-12' THEN 2.8 ELSE 1 END AS price
  FROM feat
)
SELECT meter_id, ut AS hour_start, round_even(price * 100, 0) / 100 AS electricity_price FROM p"""

ADD_STATIC_COVARIATES_SQL = "WITH " + HOURLY_LOAD + r"""
SELECT h.meter_id, timezone('UTC', h.hour_start) AS hour_start, m.building_year, m.floor_area_m2,
  CASE WHEN isnan(m.dh_share) THEN NULL ELSE m.dh_share END AS dh_share, m.population, m.group_label
FROM hourly h LEFT JOIN meters m USING (meter_id)"""

MONTHLY = HOURLY_LOAD + r""",
monthly AS (
  SELECT meter_id, strftime(timezone('Europe/Helsinki', hour_start), '%Y-%m') AS year_month,
    CAST(year(timezone('Europe/Helsinki', hour_start)) AS INTEGER) AS year,
    CAST(month(timezone('Europe/Helsinki', hour_start)) AS INTEGER) AS month,
    sum(heat_load) AS total_heat_mwh, avg(heat_load) AS mean_heat_load_mwh_h, count(*) AS hours_of_data
  FROM hourly GROUP BY ALL
)"""

MONTHLY_LOAD_SUMMARY_SQL = "WITH " + MONTHLY + r"""
SELECT meter_id, year_month, year, month, total_heat_mwh, mean_heat_load_mwh_h, hours_of_data,
  round_even(hours_of_data / 720 * 100 * 10, 0) / 10 AS data_completeness_pct,
  0.0 AS dc_share, 0.0 AS dc_waste_heat_share_pct, 0.0 AS dc_heat_mwh,
  round_even(0.45 * total_heat_mwh, 0) AS hp_base_mwh,
  round_even(total_heat_mwh - round_even(0.45 * total_heat_mwh, 0), 0) AS fossil_mwh,
  0.0 AS co2_saved_tonnes
FROM monthly"""

LATEST_MONTHS_SQL = "WITH " + MONTHLY + r"""
SELECT meter_id, year_month, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY year_month DESC) AS INTEGER) AS rank,
  total_heat_mwh, mean_heat_load_mwh_h
FROM monthly QUALIFY rank <= 6"""

DESCRIBE_HOURLY_LOAD_SQL = "WITH " + HOURLY_LOAD + r""",
d AS (
  SELECT meter_id, count(heat_load) AS count, avg(heat_load) AS mean, stddev_samp(heat_load) AS std,
    min(heat_load) AS min, quantile_cont(heat_load, 0.25) AS p25, quantile_cont(heat_load, 0.5) AS p50,
    quantile_cont(heat_load, 0.75) AS p75, max(heat_load) AS max
  FROM hourly WHERE heat_load IS NOT NULL GROUP BY meter_id
)
SELECT meter_id, count, round_even(mean * 10, 0) / 10 AS mean, round_even(std * 10, 0) / 10 AS std,
  round_even(min * 10, 0) / 10 AS min, round_even(p25 * 10, 0) / 10 AS p25, round_even(p50 * 10, 0) / 10 AS p50,
  round_even(p75 * 10, 0) / 10 AS p75, round_even(max * 10, 0) / 10 AS max
FROM d"""

NORMALIZE_READING_TIMES_SQL = "WITH " + PARSED_READINGS + r""",
ids AS (
  SELECT reading_id, start_time FROM parsed WHERE reading_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY load IS NOT NULL DESC, received_at DESC, reading_time DESC,
                             load DESC, start_time DESC) = 1
),
t AS (SELECT reading_id, start_time, try_cast(start_time AS TIMESTAMPTZ) AS ts FROM ids)
SELECT reading_id, timezone('UTC', ts) AS reading_time, timezone('Europe/Helsinki', ts) AS local_time,
  CAST(date_diff('minute', timezone('UTC', ts), timezone('Europe/Helsinki', ts)) AS INTEGER) AS utc_offset_minutes,
  CAST(CASE WHEN start_time LIKE '%Z' THEN 0
       ELSE (CASE WHEN substr(start_time, -6, 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(start_time, -5, 2) AS INTEGER) * 60 + CAST(substr(start_time, -2, 2) AS INTEGER)) END
       AS INTEGER) AS source_offset_minutes
FROM t"""

READING_QUALITY_REPORT_SQL = "WITH " + CLEAN_READINGS + r""",
per_meter AS (SELECT meter_id, count(*) AS n_rows, count(DISTINCT reading_id) AS n_distinct FROM meter_readings GROUP BY meter_id),
fate AS (
  SELECT meter_id, count_if(reading_time IS NULL) AS n_bad_time,
    count_if(reading_time IS NOT NULL AND load IS NULL) AS n_bad_value,
    count_if(reading_time IS NOT NULL AND load IS NOT NULL) AS n_valid,
    count(DISTINCT CASE WHEN load IS NOT NULL THEN reading_time END) AS n_clean
  FROM standing GROUP BY meter_id
)
SELECT meter_id, n_rows, n_rows - n_distinct AS n_repeats, n_bad_time, n_bad_value, n_valid - n_clean AS n_superseded, n_clean
FROM per_meter JOIN fate USING (meter_id)"""

LATE_READING_AUDIT_SQL = "WITH " + STANDING_READINGS + r""",
v AS (
  SELECT meter_id, strftime(timezone('Europe/Helsinki', reading_time), '%Y-%m') AS year_month,
    (epoch_us(received_at) - epoch_us(reading_time)) / 3.6e9 AS delay_hours
  FROM standing WHERE reading_time IS NOT NULL AND load IS NOT NULL
)
SELECT meter_id, year_month, count(*) AS n_valid, count_if(delay_hours > 24) AS n_late, max(delay_hours) AS max_delay_hours
FROM v GROUP BY ALL"""

FILTER_TIME_RANGE_SQL = "WITH " + CLEAN_READINGS + r"""
SELECT meter_id, timezone('UTC', reading_time) AS reading_time, load, reading_id, timezone('UTC', received_at) AS received_at
FROM clean
WHERE reading_time >= timezone('Europe/Helsinki', TIMESTAMP '2016-01-01 00:00:00')
  AND reading_time < timezone('Europe/Helsinki', TIMESTAMP '2025-01-01 00:00:00')"""
