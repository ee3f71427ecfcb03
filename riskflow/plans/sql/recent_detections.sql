-- Suspicious log rows scored within one hour before 2024-03-28 00:00 UTC (no upper bound).
WITH recent AS (
  SELECT * FROM location_score_log
  WHERE is_suspicious = 1 AND inference_timestamp >= TIMESTAMPTZ '2024-03-28 00:00:00+00' - INTERVAL 1 HOUR)
SELECT run_id, event_id, user_id, anomaly_score, is_suspicious, risk_level, model_version,
  timezone('UTC', inference_timestamp) AS inference_timestamp
FROM recent
