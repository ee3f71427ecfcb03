-- Typed raw WiFi records in the ten silver columns, nothing dropped.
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
  FROM wifi_raw)
SELECT * EXCLUDE (source_file, arrival_ts) FROM parsed
