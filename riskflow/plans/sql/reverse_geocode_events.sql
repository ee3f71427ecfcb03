-- Nearest place within 50 km of each clean event (ties by smaller place_id), else UNKNOWN.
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
p AS (
  SELECT c.event_id, c.user_id, pl.place_id, pl.country_code, pl.city,
    (2 * 6371 * asin(sqrt(CASE WHEN pow(sin(radians((pl.lat) - (c.latitude)) / 2), 2) + cos(radians(c.latitude)) * cos(radians(pl.lat)) * pow(sin(radians((pl.lon) - (c.longitude)) / 2), 2) > 1 THEN 1 ELSE pow(sin(radians((pl.lat) - (c.latitude)) / 2), 2) + cos(radians(c.latitude)) * cos(radians(pl.lat)) * pow(sin(radians((pl.lon) - (c.longitude)) / 2), 2) END))) AS distance_km
  FROM clean c, places pl),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, user_id ORDER BY distance_km, place_id) AS rn
    FROM p WHERE distance_km <= 50)
  WHERE rn = 1)
SELECT c.event_id, c.user_id, b.place_id, coalesce(b.country_code, 'UNKNOWN') AS country_code,
  coalesce(b.city, 'UNKNOWN') AS city, b.distance_km
FROM clean c LEFT JOIN best b ON b.event_id = c.event_id AND b.user_id = c.user_id
