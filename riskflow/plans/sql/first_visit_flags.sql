-- First visit of a user to a rounded place cell, using only earlier events.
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
s AS (
  SELECT event_id, user_id,
    row_number() OVER (PARTITION BY user_id, CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DOUBLE), CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DOUBLE) ORDER BY timestamp, event_id) AS visit_number
  FROM clean)
SELECT event_id, user_id, CASE WHEN visit_number = 1 THEN 1 ELSE 0 END AS is_first_visit, visit_number FROM s
