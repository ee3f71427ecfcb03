-- Mean and sample deviation of each user's previous 720 positions, and the distance to the mean.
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
  SELECT event_id, user_id, latitude, longitude,
    avg(latitude) OVER f AS user_avg_latitude, avg(longitude) OVER f AS user_avg_longitude,
    stddev_samp(latitude) OVER f AS user_std_latitude, stddev_samp(longitude) OVER f AS user_std_longitude
  FROM clean
  WINDOW f AS (PARTITION BY user_id ORDER BY timestamp, event_id ROWS BETWEEN 720 PRECEDING AND 1 PRECEDING))
SELECT event_id, user_id, user_avg_latitude, user_avg_longitude, user_std_latitude, user_std_longitude,
  (2 * 6371 * asin(sqrt(CASE WHEN pow(sin(radians((user_avg_latitude) - (latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(user_avg_latitude)) * pow(sin(radians((user_avg_longitude) - (longitude)) / 2), 2) > 1 THEN 1 ELSE pow(sin(radians((user_avg_latitude) - (latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(user_avg_latitude)) * pow(sin(radians((user_avg_longitude) - (longitude)) / 2), 2) END))) AS distance_from_typical_km
FROM s
