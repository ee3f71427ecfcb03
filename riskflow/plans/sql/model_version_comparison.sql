-- Per model version: runs, rows, events, mean score, suspicious rate, rows without tier, time span.
WITH d AS (SELECT DISTINCT * FROM location_score_log)
SELECT model_version, count(DISTINCT run_id) AS runs, count(*) AS rows, count(DISTINCT event_id) AS events,
  avg(anomaly_score) AS avg_anomaly_score,
  count(*) FILTER (WHERE is_suspicious = 1) / count(*) AS suspicious_rate,
  count(*) FILTER (WHERE risk_level IS NULL) AS null_tier_rows,
  min(timezone('UTC', inference_timestamp)) AS first_inference, max(timezone('UTC', inference_timestamp)) AS last_inference
FROM d GROUP BY model_version
