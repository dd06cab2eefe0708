"""Reference SQL (DuckDB dialect) stating what the weather jobs return."""

DAILY_CTE = """
d AS (
  SELECT DISTINCT station_id, TRY_STRPTIME(obs_date, '%Y-%m-%d')::DATE AS obs_date, temp_c, humidity_pct, precip_mm, wind_ms
  FROM weather_daily
),
dv AS (SELECT * FROM d WHERE obs_date IS NOT NULL AND station_id IS NOT NULL),
span AS (SELECT station_id, min(obs_date) AS lo, max(obs_date) AS hi FROM dv GROUP BY station_id),
spine AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS obs_date FROM span)
"""

_WITH = "WITH " + DAILY_CTE


def _interp(col: str) -> str:
    return f"""
    CASE WHEN {col} IS NOT NULL THEN {col}
         WHEN prev_{col} IS NOT NULL AND date_diff('day', prev_d_{col}, obs_date) <= 5 THEN
           CASE WHEN next_{col} IS NOT NULL
                THEN prev_{col} + (next_{col} - prev_{col}) * date_diff('day', prev_d_{col}, obs_date)
                     / date_diff('day', prev_d_{col}, next_d_{col})
                ELSE prev_{col} END
    END AS {col}"""


def _anchors(col: str) -> str:
    before = "PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    after = "PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    return f"""
    last_value({col} IGNORE NULLS) OVER ({before}) AS prev_{col},
    last_value(CASE WHEN {col} IS NOT NULL THEN obs_date END IGNORE NULLS) OVER ({before}) AS prev_d_{col},
    first_value({col} IGNORE NULLS) OVER ({after}) AS next_{col},
    first_value(CASE WHEN {col} IS NOT NULL THEN obs_date END IGNORE NULLS) OVER ({after}) AS next_d_{col}"""


_CLEAN = _WITH + f""",
full_cal AS (
  SELECT s.station_id, s.obs_date, CASE WHEN dv.temp_c BETWEEN 0 AND 50 THEN dv.temp_c END AS temp_c,
         dv.humidity_pct, dv.precip_mm, dv.wind_ms
  FROM spine s LEFT JOIN dv USING (station_id, obs_date)
),
anchored AS (SELECT *, {_anchors("temp_c")}, {_anchors("humidity_pct")} FROM full_cal),
clean AS (
  SELECT station_id, obs_date, {_interp("temp_c")}, {_interp("humidity_pct")}, precip_mm, wind_ms,
         anchored.temp_c IS NULL AS temp_missing
  FROM anchored
)
"""

CLEAN_WEATHER_SQL = _CLEAN + "SELECT * FROM clean"

WEATHER_ANOMALIES_SQL = _CLEAN + """,
profile AS (SELECT station_id, month(obs_date) AS m, avg(temp_c) AS profile_temp FROM clean WHERE NOT temp_missing GROUP BY ALL),
away AS (SELECT c.station_id, obs_date, temp_c, temp_missing, profile_temp, temp_c - profile_temp AS departure
         FROM clean c JOIN profile p ON c.station_id = p.station_id AND month(obs_date) = m),
middle AS (SELECT station_id, median(departure) AS med FROM away GROUP BY ALL),
spread AS (SELECT station_id, 1.4826 * median(abs(departure - med)) AS robust_sd FROM away JOIN middle USING (station_id) GROUP BY ALL)
SELECT away.*, robust_sd FROM away JOIN spread USING (station_id)
WHERE abs(departure) > 3 * robust_sd AND departure <> 0
"""

STATION_SENSOR_AUDIT_SQL = """
WITH valid AS (
  SELECT station_id, CASE WHEN temp_c BETWEEN 0 AND 50 THEN temp_c END AS thermometre, humidity_pct AS hygrometre,
         precip_mm AS pluviometre, wind_ms AS anemometre
  FROM (SELECT DISTINCT * FROM weather_daily)
),
sent AS (
  SELECT station_id, unnest(['thermometre', 'hygrometre', 'pluviometre', 'anemometre']) AS instrument,
         unnest([count(thermometre), count(hygrometre), count(pluviometre), count(anemometre)]) AS n_readings
  FROM valid GROUP BY station_id
),
listed AS (SELECT station_id, unnest(sensors) AS instrument FROM weather_stations),
grid AS (
  SELECT station_id, unnest(['thermometre', 'hygrometre', 'pluviometre', 'anemometre']) AS instrument
  FROM (SELECT station_id FROM weather_stations UNION SELECT station_id FROM weather_daily)
),
counted AS (
  SELECT grid.*, (SELECT count(*) FROM listed l WHERE l.station_id = grid.station_id AND l.instrument = grid.instrument) AS times_listed,
         coalesce(n_readings, 0) AS n_readings
  FROM grid LEFT JOIN sent USING (station_id, instrument)
)
SELECT *, times_listed > 1 AS repeated, (times_listed > 0) = (n_readings > 0) AS consistent FROM counted
"""

WEATHER_CALENDAR_GAPS_SQL = _WITH + """
SELECT s.station_id, s.obs_date AS missing_date FROM spine s
WHERE NOT EXISTS (SELECT 1 FROM dv WHERE dv.station_id = s.station_id AND dv.obs_date = s.obs_date)
"""

WEATHER_FORWARD_FILL_SQL = _WITH + """
SELECT station_id, obs_date,
       last_value(wind_ms IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
         AS wind_ms_filled
FROM dv
"""

WEATHER_ROLLING_MEANS_SQL = (
    "WITH clean AS (" + CLEAN_WEATHER_SQL + """)
SELECT station_id, obs_date,
  CASE WHEN count(temp_c) OVER w7 = 7 THEN avg(temp_c) OVER w7 END AS temp_trailing_7,
  CASE WHEN count(temp_c) OVER w30 = 30 THEN avg(temp_c) OVER w30 END AS temp_centred_30
FROM clean
WINDOW w7 AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)
"""
)

WEATHER_SEASONAL_PROFILE_SQL = _WITH + """,
y AS (SELECT station_id, count(DISTINCT year(obs_date)) AS n_years FROM dv GROUP BY station_id)
SELECT station_id, month(obs_date)::INTEGER AS month,
       avg(CASE WHEN temp_c BETWEEN 0 AND 50 THEN temp_c END) AS mean_temp,
       sum(precip_mm) / any_value(n_years) AS rain_per_year
FROM dv JOIN y USING (station_id) GROUP BY station_id, month(obs_date)
"""

WEATHER_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min,
       quantile_cont({c}, 0.25) AS q1, median({c}) AS median, quantile_cont({c}, 0.75) AS q3, max({c}) AS max
FROM weather_daily"""
    for c in ("temp_c", "humidity_pct", "precip_mm", "wind_ms")
)

STATION_FLATTEN_SQL = """
SELECT station_id, station.name AS station_name, station.region AS station_region,
       station.coord.lat AS station_coord_lat, station.coord.lon AS station_coord_lon, elevation_m, sensors
FROM weather_stations
"""

WEATHER_STATION_QUALITY_SQL = _CLEAN + """,
raw_days AS (
  SELECT s.station_id, s.obs_date, dv.station_id IS NULL AS absent, dv.temp_c, dv.humidity_pct, dv.wind_ms, c.temp_c AS cleaned, c.temp_missing
  FROM spine s LEFT JOIN dv USING (station_id, obs_date) JOIN clean c ON c.station_id = s.station_id AND c.obs_date = s.obs_date
),
outages AS (
  SELECT a.station_id, a.obs_date AS first_day,
         (SELECT coalesce(min(b.obs_date), max(e.hi) + 1) FROM span e LEFT JOIN raw_days b
            ON b.station_id = e.station_id AND b.obs_date > a.obs_date AND NOT b.temp_missing WHERE e.station_id = a.station_id) - a.obs_date AS length
  FROM raw_days a WHERE temp_missing
),
worst AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY length DESC, first_day) AS i FROM outages)
SELECT station_id, count(*) AS n_days, count_if(absent) AS n_absent, count_if(temp_c NOT BETWEEN 0 AND 50) AS n_impossible,
       count_if(temp_missing) AS n_no_temp, count_if(humidity_pct IS NULL) AS n_no_humidity, count_if(wind_ms IS NULL) AS n_no_wind,
       count_if(cleaned IS NULL) AS n_unrepaired,
       coalesce(any_value(w.length), 0)::BIGINT AS longest_outage, any_value(w.first_day) AS outage_start
FROM raw_days LEFT JOIN (SELECT * FROM worst WHERE i = 1) w USING (station_id)
GROUP BY station_id
"""
