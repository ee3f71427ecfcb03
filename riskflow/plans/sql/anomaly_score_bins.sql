-- Right-closed tier bins over -anomaly_score of each latest score.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY inference_timestamp DESC, run_id DESC) AS rn
    FROM location_score_log)
  WHERE rn = 1)
SELECT event_id, anomaly_score,
  CASE WHEN -anomaly_score <= 0.3 THEN 'low' WHEN -anomaly_score <= 0.5 THEN 'medium' ELSE 'high' END AS risk_tier
FROM latest
