-- Risky WiFi connections of the account's devices in the 168 hours before each suspicious detection.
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
risky AS (
  SELECT * FROM connections
  WHERE CASE WHEN security_type = 'OPEN' THEN 0.5 WHEN security_type = 'WEP' THEN 0.3 ELSE 0.0 END
    + CASE WHEN signal_strength <= -60 THEN 0.2 ELSE 0.0 END > 0.5),
latest AS (
  SELECT * FROM location_score_log
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY inference_timestamp DESC, run_id DESC) = 1),
detections AS (
  SELECT event_id, user_id, e.timestamp, anomaly_score FROM latest JOIN events e USING (event_id, user_id)
  WHERE is_suspicious = 1),
devices AS (SELECT DISTINCT user_id, device_id FROM events WHERE device_id <> ''),
found AS (
  SELECT d.event_id, r.connection_id, r.ssid, r.timestamp,
    row_number() OVER (PARTITION BY d.event_id ORDER BY r.timestamp DESC, r.connection_id DESC) AS place
  FROM detections d JOIN devices USING (user_id) JOIN risky r USING (device_id)
  WHERE r.timestamp BETWEEN d.timestamp - INTERVAL 168 HOUR AND d.timestamp)
SELECT d.event_id, any_value(d.user_id) AS user_id, any_value(d.timestamp) AS timestamp,
  any_value(d.anomaly_score) AS anomaly_score, count(f.connection_id) AS risky_connections,
  count(DISTINCT f.ssid) AS risky_networks, max(f.connection_id) FILTER (place = 1) AS last_connection_id,
  max(f.ssid) FILTER (place = 1) AS last_ssid, max(f.timestamp) FILTER (place = 1) AS last_connected_at
FROM detections d LEFT JOIN found f USING (event_id)
GROUP BY d.event_id
