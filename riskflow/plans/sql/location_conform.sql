-- Typed raw location records: one row per raw row, nothing dropped.
WITH parsed AS (
  SELECT event_id, user_id,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS timestamp,
    try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude,
    try_cast(accuracy_meters AS DOUBLE) AS accuracy_meters, try_cast(altitude_meters AS DOUBLE) AS altitude_meters,
    try_cast(speed_mps AS DOUBLE) AS speed_mps, try_cast(bearing_degrees AS DOUBLE) AS bearing_degrees,
    device_id, app_version, source_file, timezone('UTC', arrival_ts) AS arrival_ts
  FROM location_raw)
SELECT * FROM parsed
