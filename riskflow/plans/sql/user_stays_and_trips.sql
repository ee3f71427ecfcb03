-- Sessions of each user, cut by more than six hours of silence.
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
steps AS (
  SELECT *, lag(timestamp) OVER w AS before, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, event_id)),
marked AS (
  SELECT *, coalesce(timestamp > before + INTERVAL 6 HOUR, true) AS starts FROM steps),
numbered AS (
  SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY timestamp, event_id) AS session
  FROM marked)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events,
  coalesce(sum(CASE WHEN NOT starts
    THEN 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(latitude - plat) / 2), 2) + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2)))) END), 0.0) AS distance_km,
  count(DISTINCT (CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DOUBLE),
    CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DOUBLE))) AS cells,
  CASE WHEN cells = 1 THEN 'stay' ELSE 'trip' END AS kind
FROM numbered GROUP BY user_id, session
