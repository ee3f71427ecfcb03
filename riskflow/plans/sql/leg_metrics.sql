-- Legs between consecutive clean events of a user: distance, hours, speed, heading, impossible travel.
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
s AS (
  SELECT event_id, user_id, latitude, longitude, timestamp,
    lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(timestamp) OVER w AS pts
  FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, event_id)),
l AS (
  SELECT *, (2 * 6371 * asin(sqrt(CASE WHEN pow(sin(radians((latitude) - (plat)) / 2), 2) + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians((longitude) - (plon)) / 2), 2) > 1 THEN 1 ELSE pow(sin(radians((latitude) - (plat)) / 2), 2) + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians((longitude) - (plon)) / 2), 2) END))) AS distance_km,
    (floor(epoch(timestamp)) - floor(epoch(pts))) / 3600.0 AS hours,
    degrees(atan2(sin(radians(longitude - plon)) * cos(radians(latitude)),
      cos(radians(plat)) * sin(radians(latitude)) - sin(radians(plat)) * cos(radians(latitude)) * cos(radians(longitude - plon)))) AS raw_bearing
  FROM s WHERE pts IS NOT NULL)
SELECT event_id, user_id, distance_km, hours,
  CASE WHEN hours > 0 THEN distance_km / hours ELSE 0.0 END AS velocity_kmh,
  CASE WHEN (raw_bearing + 360) - 360 * floor((raw_bearing + 360) / 360) >= 360 THEN 0.0
       ELSE (raw_bearing + 360) - 360 * floor((raw_bearing + 360) / 360) END AS bearing_degrees,
  CASE WHEN hours > 0 THEN distance_km / hours > 800 ELSE distance_km > 0 END AS impossible_travel
FROM l
