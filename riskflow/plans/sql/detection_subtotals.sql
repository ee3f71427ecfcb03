-- Suspicious detections by day, model version and tier, with all subtotals.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY inference_timestamp DESC, run_id DESC) AS rn
    FROM location_score_log)
  WHERE rn = 1),
detections AS (
  SELECT l.*, CAST(timezone('UTC', l.inference_timestamp) AS DATE) AS day, b.is_suspicious = 1 AS confirmed
  FROM latest l LEFT JOIN location_labels b USING (event_id) WHERE l.is_suspicious = 1)
SELECT day, model_version, risk_level, grouping(day) = 1 AS all_days, grouping(model_version) = 1 AS all_versions,
  grouping(risk_level) = 1 AS all_levels, count(*) AS detections, count(DISTINCT user_id) AS users,
  avg(anomaly_score) AS avg_anomaly_score, count(*) FILTER (WHERE confirmed) AS confirmed
FROM detections GROUP BY CUBE (day, model_version, risk_level) HAVING count(*) > 0
