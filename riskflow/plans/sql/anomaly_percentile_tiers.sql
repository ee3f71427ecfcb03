-- Tier of each latest score by the batch's interpolated p75, p90 and p95 of -anomaly_score.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY inference_timestamp DESC, run_id DESC) AS rn
    FROM location_score_log)
  WHERE rn = 1),
cuts AS (SELECT quantile_cont(-anomaly_score, 0.75) AS c75, quantile_cont(-anomaly_score, 0.90) AS c90,
  quantile_cont(-anomaly_score, 0.95) AS c95 FROM latest)
SELECT event_id, anomaly_score,
  CASE WHEN -anomaly_score >= c95 THEN 'critical' WHEN -anomaly_score >= c90 THEN 'high'
       WHEN -anomaly_score >= c75 THEN 'medium' ELSE 'low' END AS tier
FROM latest, cuts
