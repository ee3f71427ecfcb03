-- Latest scores that need attention and why: high score, impossible speed, far from the usual place.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY inference_timestamp DESC, run_id DESC) AS rn
    FROM location_score_log)
  WHERE rn = 1),
parsed AS (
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
seq AS (
  SELECT *,
    lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude,
    lag(timestamp) OVER w AS prev_timestamp,
    avg(latitude) OVER (w ROWS BETWEEN 720 PRECEDING AND 1 PRECEDING) AS avg_lat,
    avg(longitude) OVER (w ROWS BETWEEN 720 PRECEDING AND 1 PRECEDING) AS avg_lon,
    count(*) OVER (PARTITION BY user_id, CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DOUBLE), CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DOUBLE)) AS location_visit_count
  FROM clean
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, event_id)),
f AS (
  SELECT *, CAST(hour(timestamp) AS INTEGER) AS hour_of_day, CAST(dayofweek(timestamp) + 1 AS INTEGER) AS day_of_week,
    (2 * 6371 * asin(sqrt(CASE WHEN pow(sin(radians((latitude) - (prev_latitude)) / 2), 2) + cos(radians(prev_latitude)) * cos(radians(latitude)) * pow(sin(radians((longitude) - (prev_longitude)) / 2), 2) > 1 THEN 1 ELSE pow(sin(radians((latitude) - (prev_latitude)) / 2), 2) + cos(radians(prev_latitude)) * cos(radians(latitude)) * pow(sin(radians((longitude) - (prev_longitude)) / 2), 2) END))) AS d,
    (floor(epoch(timestamp)) - floor(epoch(prev_timestamp))) / 3600.0 AS h,
    (2 * 6371 * asin(sqrt(CASE WHEN pow(sin(radians((avg_lat) - (latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(avg_lat)) * pow(sin(radians((avg_lon) - (longitude)) / 2), 2) > 1 THEN 1 ELSE pow(sin(radians((avg_lat) - (latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(avg_lat)) * pow(sin(radians((avg_lon) - (longitude)) / 2), 2) END))) AS dt
  FROM seq),
g AS (
  SELECT event_id, user_id, timestamp, latitude, longitude, hour_of_day, day_of_week,
    CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN hour_of_day >= 22 OR hour_of_day <= 6 THEN 1 ELSE 0 END AS is_night,
    CASE WHEN hour_of_day BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_business_hours,
    coalesce(d, 0.0) AS distance_from_prev_km, coalesce(h, 0.0) AS time_since_prev_hours,
    CASE WHEN h > 0 THEN d / h ELSE 0.0 END AS velocity_kmh,
    coalesce(dt, 0.0) AS distance_from_typical_km, location_visit_count
  FROM f),
features AS (
  SELECT *,
    CASE WHEN velocity_kmh > 800 THEN 1 ELSE 0 END AS impossible_velocity,
    CASE WHEN distance_from_typical_km > 100 THEN 1 ELSE 0 END AS far_from_typical,
    CASE WHEN location_visit_count = 1 THEN 1 ELSE 0 END AS is_new_location,
    CASE WHEN is_night = 1 AND is_weekend = 0 THEN 1 ELSE 0 END AS unusual_time
  FROM g),
j AS (
  SELECT l.event_id, l.user_id, f.timestamp, l.anomaly_score, f.velocity_kmh, f.distance_from_typical_km,
    list_filter([CASE WHEN -l.anomaly_score > 0.9 THEN 'high_score' END,
                 CASE WHEN f.velocity_kmh > 800 THEN 'impossible_velocity' END,
                 CASE WHEN f.distance_from_typical_km > 100 THEN 'far_from_typical' END], lambda x: x IS NOT NULL) AS reasons
  FROM latest l JOIN features f ON f.event_id = l.event_id AND f.user_id = l.user_id)
SELECT * FROM j WHERE len(reasons) > 0
