-- Per scoring run: model version, rows, anomalies, anomaly rate and mean score (replays once).
WITH d AS (SELECT DISTINCT * FROM location_score_log)
SELECT run_id, max(model_version) AS model_version, count(*) AS rows,
  count(*) FILTER (WHERE is_suspicious = 1) AS anomalies,
  count(*) FILTER (WHERE is_suspicious = 1) / count(*) AS anomaly_rate,
  avg(anomaly_score) AS avg_anomaly_score
FROM d GROUP BY run_id
