-- Enriched location table without its two run-time columns: restricted zones, nearest place, office distance.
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
z AS (
  SELECT DISTINCT c.event_id, c.user_id FROM clean c, geofences g
  WHERE g.restricted AND g.radius_km IS NOT NULL
    AND (2 * 6371 * asin(sqrt(CASE WHEN pow(sin(radians((c.latitude) - (g.center_lat)) / 2), 2) + cos(radians(g.center_lat)) * cos(radians(c.latitude)) * pow(sin(radians((c.longitude) - (g.center_lon)) / 2), 2) > 1 THEN 1 ELSE pow(sin(radians((c.latitude) - (g.center_lat)) / 2), 2) + cos(radians(g.center_lat)) * cos(radians(c.latitude)) * pow(sin(radians((c.longitude) - (g.center_lon)) / 2), 2) END))) <= g.radius_km),
p AS (
  SELECT * FROM (
    SELECT c.event_id, c.user_id, pl.country_code, pl.city,
      row_number() OVER (PARTITION BY c.event_id, c.user_id
                         ORDER BY (2 * 6371 * asin(sqrt(CASE WHEN pow(sin(radians((pl.lat) - (c.latitude)) / 2), 2) + cos(radians(c.latitude)) * cos(radians(pl.lat)) * pow(sin(radians((pl.lon) - (c.longitude)) / 2), 2) > 1 THEN 1 ELSE pow(sin(radians((pl.lat) - (c.latitude)) / 2), 2) + cos(radians(c.latitude)) * cos(radians(pl.lat)) * pow(sin(radians((pl.lon) - (c.longitude)) / 2), 2) END))), pl.place_id) AS rn
    FROM clean c, places pl
    WHERE (2 * 6371 * asin(sqrt(CASE WHEN pow(sin(radians((pl.lat) - (c.latitude)) / 2), 2) + cos(radians(c.latitude)) * cos(radians(pl.lat)) * pow(sin(radians((pl.lon) - (c.longitude)) / 2), 2) > 1 THEN 1 ELSE pow(sin(radians((pl.lat) - (c.latitude)) / 2), 2) + cos(radians(c.latitude)) * cos(radians(pl.lat)) * pow(sin(radians((pl.lon) - (c.longitude)) / 2), 2) END))) <= 50)
  WHERE rn = 1),
o AS (
  SELECT c.event_id, c.user_id, min((2 * 6371 * asin(sqrt(CASE WHEN pow(sin(radians((x.lat) - (c.latitude)) / 2), 2) + cos(radians(c.latitude)) * cos(radians(x.lat)) * pow(sin(radians((x.lon) - (c.longitude)) / 2), 2) > 1 THEN 1 ELSE pow(sin(radians((x.lat) - (c.latitude)) / 2), 2) + cos(radians(c.latitude)) * cos(radians(x.lat)) * pow(sin(radians((x.lon) - (c.longitude)) / 2), 2) END)))) AS d
  FROM clean c, pois x WHERE x.kind = 'office' GROUP BY c.event_id, c.user_id)
SELECT c.event_id, c.user_id, c.timestamp, c.latitude, c.longitude, c.accuracy_meters, c.altitude_meters,
  c.speed_mps, c.bearing_degrees, c.device_id, c.app_version, c.source_file,
  z.event_id IS NOT NULL AS in_restricted_zone, coalesce(p.country_code, 'UNKNOWN') AS country_code,
  coalesce(p.city, 'UNKNOWN') AS city, o.d AS distance_to_nearest_office_km,
  CASE WHEN z.event_id IS NOT NULL THEN 1.0 ELSE 0.0 END AS geographic_risk_score
FROM clean c
LEFT JOIN z ON z.event_id = c.event_id AND z.user_id = c.user_id
LEFT JOIN p ON p.event_id = c.event_id AND p.user_id = c.user_id
LEFT JOIN o ON o.event_id = c.event_id AND o.user_id = c.user_id
