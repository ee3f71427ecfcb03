-- The twenty lowest latest scores, ties by event_id.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY inference_timestamp DESC, run_id DESC) AS rn
    FROM location_score_log)
  WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY anomaly_score, event_id) AS INTEGER) AS rank, event_id, user_id,
  anomaly_score, is_suspicious, timezone('UTC', inference_timestamp) AS inference_timestamp
FROM latest ORDER BY anomaly_score, event_id LIMIT 20
