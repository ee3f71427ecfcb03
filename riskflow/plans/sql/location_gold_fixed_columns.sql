-- Wide location gold table without its two run-time columns: grid distances, 100-event typical position.
WITH parsed AS (
  SELECT event_id, user_id,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS timestamp,
    try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude,
    try_cast(accuracy_meters AS DOUBLE) AS accuracy_meters, try_cast(altitude_meters AS DOUBLE) AS altitude_meters,
    try_cast(speed_mps AS DOUBLE) AS speed_mps, try_cast(bearing_degrees AS DOUBLE) AS bearing_degrees,
    device_id, app_version, source_file, timezone('UTC', arrival_ts) AS arrival_ts
  FROM location_raw),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, user_id ORDER BY arrival_ts, source_file,
      timestamp NULLS LAST, latitude NULLS LAST, longitude NULLS LAST, accuracy_meters NULLS LAST,
      altitude_meters NULLS LAST, speed_mps NULLS LAST, bearing_degrees NULLS LAST, device_id NULLS LAST,
      app_version NULLS LAST) AS rn
    FROM parsed
    WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND user_id <> ''
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
  WHERE rn = 1),
seq AS (
  SELECT *,
    lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude,
    lag(timestamp) OVER w AS prev_timestamp,
    avg(latitude) OVER (w ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS avg_lat,
    avg(longitude) OVER (w ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS avg_lon,
    count(*) OVER (PARTITION BY user_id, CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DOUBLE), CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DOUBLE)) AS location_visit_count
  FROM clean
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, event_id)),
f AS (
  SELECT *, CAST(hour(timestamp) AS INTEGER) AS hour_of_day, CAST(dayofweek(timestamp) + 1 AS INTEGER) AS day_of_week,
    abs(latitude - prev_latitude) AS lat_diff, abs(longitude - prev_longitude) AS lon_diff,
    abs(latitude - avg_lat) AS lat_from_typical, abs(longitude - avg_lon) AS lon_from_typical,
    (floor(epoch(timestamp)) - floor(epoch(prev_timestamp))) / 3600.0 AS h
  FROM seq),
g AS (
  SELECT *, 111 * (lat_diff + lon_diff) AS d, 111 * (lat_from_typical + lon_from_typical) AS dt FROM f),
k AS (
  SELECT *, CASE WHEN h > 0 THEN d / h ELSE 0.0 END AS v,
    CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN hour_of_day >= 22 OR hour_of_day <= 6 THEN 1 ELSE 0 END AS is_night
  FROM g)
SELECT event_id, user_id, timestamp, latitude, longitude, coalesce(accuracy_meters, 0) AS accuracy_meters,
  coalesce(altitude_meters, 0) AS altitude_meters, coalesce(speed_mps, 0) AS speed_mps,
  coalesce(bearing_degrees, 0) AS bearing_degrees, device_id, app_version, source_file,
  hour_of_day, day_of_week, is_weekend, is_night,
  CASE WHEN hour_of_day BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_business_hours,
  coalesce(d, 0) AS distance_from_prev_km, coalesce(h, 0) AS time_since_prev_hours, v AS velocity_kmh,
  coalesce(dt, 0) AS distance_from_typical_km, location_visit_count,
  CASE WHEN v > 800 THEN 1 ELSE 0 END AS impossible_velocity,
  CASE WHEN dt > 100 THEN 1 ELSE 0 END AS far_from_typical,
  CASE WHEN location_visit_count = 1 THEN 1 ELSE 0 END AS is_new_location,
  CASE WHEN is_night = 1 AND is_weekend = 0 THEN 1 ELSE 0 END AS unusual_time,
  prev_timestamp, coalesce(prev_latitude, 0) AS prev_latitude, coalesce(prev_longitude, 0) AS prev_longitude,
  coalesce(lat_diff, 0) AS lat_diff, coalesce(lon_diff, 0) AS lon_diff,
  coalesce(avg_lat, 0) AS user_avg_latitude, coalesce(avg_lon, 0) AS user_avg_longitude,
  coalesce(lat_from_typical, 0) AS lat_from_typical, coalesce(lon_from_typical, 0) AS lon_from_typical
FROM k
