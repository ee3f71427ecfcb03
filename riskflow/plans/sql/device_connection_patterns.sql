-- Historical connection pattern of each device over its clean connections.
WITH parsed AS (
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
clean AS (
  SELECT * EXCLUDE (rn, source_file, arrival_ts) FROM (
    SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY arrival_ts, source_file,
      timestamp NULLS LAST, ssid NULLS LAST, bssid NULLS LAST, signal_strength NULLS LAST,
      security_type NULLS LAST, frequency NULLS LAST, location_lat NULLS LAST, location_lon NULLS LAST,
      device_id NULLS LAST) AS rn
    FROM parsed
    WHERE timestamp IS NOT NULL AND ssid IS NOT NULL AND ssid <> '' AND signal_strength BETWEEN -100 AND 0)
  WHERE rn = 1)
SELECT device_id, count(*) AS connections, count(DISTINCT ssid) AS distinct_ssids,
  count(DISTINCT bssid) AS distinct_bssids,
  count(*) FILTER (WHERE hour(timestamp) >= 22 OR hour(timestamp) <= 6) / count(*) AS night_share,
  count(*) FILTER (WHERE dayofweek(timestamp) IN (0, 6)) / count(*) AS weekend_share,
  count(*) FILTER (WHERE security_type = 'OPEN') / count(*) AS open_share,
  avg(signal_strength) AS avg_signal_strength, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM clean WHERE device_id IS NOT NULL GROUP BY device_id
