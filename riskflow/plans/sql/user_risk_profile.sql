-- Per user of the latest scores: scored and suspicious events, lowest score, last suspicious time, confirmations.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY inference_timestamp DESC, run_id DESC) AS rn
    FROM location_score_log)
  WHERE rn = 1)
SELECT l.user_id, count(*) AS scored_events, count(*) FILTER (WHERE l.is_suspicious = 1) AS suspicious_events,
  min(l.anomaly_score) AS min_anomaly_score,
  max(timezone('UTC', l.inference_timestamp)) FILTER (WHERE l.is_suspicious = 1) AS last_suspicious_at,
  count(*) FILTER (WHERE lab.is_suspicious = 1) AS confirmed_events
FROM latest l LEFT JOIN location_labels lab USING (event_id)
GROUP BY l.user_id
