-- Pass and fail counts of the four drop rules and the accuracy warning over all raw rows.
WITH parsed AS (
  SELECT event_id, user_id,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS timestamp,
    try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude,
    try_cast(accuracy_meters AS DOUBLE) AS accuracy_meters, try_cast(altitude_meters AS DOUBLE) AS altitude_meters,
    try_cast(speed_mps AS DOUBLE) AS speed_mps, try_cast(bearing_degrees AS DOUBLE) AS bearing_degrees,
    device_id, app_version, source_file, timezone('UTC', arrival_ts) AS arrival_ts
  FROM location_raw),
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE timestamp IS NOT NULL) AS p_ts,
    count(*) FILTER (WHERE user_id IS NOT NULL AND user_id <> '') AS p_user,
    count(*) FILTER (WHERE latitude BETWEEN -90 AND 90) AS p_lat,
    count(*) FILTER (WHERE longitude BETWEEN -180 AND 180) AS p_lon,
    count(*) FILTER (WHERE accuracy_meters < 1000) AS p_acc
  FROM parsed)
SELECT 'valid_timestamp' AS rule, 'drop' AS action, p_ts AS passed, n - p_ts AS failed FROM c
UNION ALL SELECT 'valid_user_id', 'drop', p_user, n - p_user FROM c
UNION ALL SELECT 'valid_latitude', 'drop', p_lat, n - p_lat FROM c
UNION ALL SELECT 'valid_longitude', 'drop', p_lon, n - p_lon FROM c
UNION ALL SELECT 'reasonable_accuracy', 'warn', p_acc, n - p_acc FROM c
