-- Fixed security-and-signal rule score of each clean connection, with flag and tier.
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
  WHERE rn = 1),
r AS (SELECT connection_id, security_type, signal_strength, least(1.0, CASE WHEN security_type = 'OPEN' THEN 0.5 ELSE 0.0 END + CASE WHEN security_type = 'WEP' THEN 0.3 ELSE 0.0 END
    + CASE WHEN signal_strength <= -60 THEN 0.2 ELSE 0.0 END) AS risk_score FROM clean)
SELECT *, risk_score > 0.5 AS is_high_risk,
  CASE WHEN risk_score > 0.8 THEN 'critical' WHEN risk_score > 0.6 THEN 'high' WHEN risk_score > 0.4 THEN 'medium' ELSE 'low' END AS risk_level
FROM r
