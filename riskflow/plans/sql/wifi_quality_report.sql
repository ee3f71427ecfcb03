-- Pass and fail counts of the three WiFi drop rules over all raw rows.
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
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE timestamp IS NOT NULL) AS p_ts,
    count(*) FILTER (WHERE ssid IS NOT NULL AND ssid <> '') AS p_ssid,
    count(*) FILTER (WHERE signal_strength BETWEEN -100 AND 0) AS p_sig
  FROM parsed)
SELECT 'valid_timestamp' AS rule, 'drop' AS action, p_ts AS passed, n - p_ts AS failed FROM c
UNION ALL SELECT 'valid_ssid', 'drop', p_ssid, n - p_ssid FROM c
UNION ALL SELECT 'valid_signal_strength', 'drop', p_sig, n - p_sig FROM c
