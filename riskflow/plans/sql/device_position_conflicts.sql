-- Connections and events of one device, at most an hour apart, that it cannot both have made.
WITH location_parsed AS (
  SELECT event_id, user_id,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS timestamp,
    try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude,
    try_cast(accuracy_meters AS DOUBLE) AS accuracy_meters, try_cast(altitude_meters AS DOUBLE) AS altitude_meters,
    try_cast(speed_mps AS DOUBLE) AS speed_mps, try_cast(bearing_degrees AS DOUBLE) AS bearing_degrees,
    device_id, app_version, source_file, timezone('UTC', arrival_ts) AS arrival_ts
  FROM location_raw),
events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, user_id ORDER BY arrival_ts, source_file,
      timestamp NULLS LAST, latitude NULLS LAST, longitude NULLS LAST, accuracy_meters NULLS LAST,
      altitude_meters NULLS LAST, speed_mps NULLS LAST, bearing_degrees NULLS LAST, device_id NULLS LAST,
      app_version NULLS LAST) AS rn
    FROM location_parsed
    WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND user_id <> ''
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
  WHERE rn = 1),
wifi_parsed AS (
  SELECT connection_id,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS timestamp,
    ssid, bssid,
    CASE WHEN regexp_full_match(signal_strength, '\s*[+-]?\d+\s*') THEN try_cast(trim(signal_strength) AS INTEGER) END AS signal_strength,
    security_type,
    CASE WHEN regexp_full_match(frequency, '\s*[+-]?\d+\s*') THEN try_cast(trim(frequency) AS INTEGER) END AS frequency,
    try_cast(location_lat AS DOUBLE) AS location_lat, try_cast(location_lon AS DOUBLE) AS location_lon,
    device_id, source_file, arrival_ts
  FROM wifi_raw),
connections AS (
  SELECT * EXCLUDE (rn, source_file, arrival_ts) FROM (
    SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY arrival_ts, source_file,
      timestamp NULLS LAST, ssid NULLS LAST, bssid NULLS LAST, signal_strength NULLS LAST,
      security_type NULLS LAST, frequency NULLS LAST, location_lat NULLS LAST, location_lon NULLS LAST,
      device_id NULLS LAST) AS rn
    FROM wifi_parsed
    WHERE timestamp IS NOT NULL AND ssid IS NOT NULL AND ssid <> '' AND signal_strength BETWEEN -100 AND 0)
  WHERE rn = 1),
pairs AS (
  SELECT c.connection_id, e.event_id, e.user_id, e.device_id, c.timestamp AS connected_at, e.timestamp AS located_at,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(location_lat - latitude) / 2), 2) + cos(radians(latitude)) * cos(radians(location_lat)) * pow(sin(radians(location_lon - longitude) / 2), 2)))) AS distance_km,
    CAST(abs(floor(epoch(c.timestamp)) - floor(epoch(e.timestamp))) AS BIGINT) AS gap_seconds
  FROM connections c JOIN events e ON c.device_id = e.device_id AND c.device_id <> ''
    AND e.timestamp BETWEEN c.timestamp - INTERVAL 1 HOUR AND c.timestamp + INTERVAL 1 HOUR
  WHERE location_lat BETWEEN -90 AND 90 AND location_lon BETWEEN -180 AND 180)
SELECT * FROM pairs
WHERE CASE WHEN gap_seconds = 0 THEN distance_km > 0 ELSE distance_km / (gap_seconds / 3600.0) > 800 END
