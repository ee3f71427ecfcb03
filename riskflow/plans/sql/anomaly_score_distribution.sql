-- Count, mean, sample deviation, extremes and interpolated quartiles of the latest scores.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY inference_timestamp DESC, run_id DESC) AS rn
    FROM location_score_log)
  WHERE rn = 1)
SELECT count(anomaly_score) AS count, avg(anomaly_score) AS mean, stddev_samp(anomaly_score) AS stddev,
  min(anomaly_score) AS min, quantile_cont(anomaly_score, 0.25) AS p25, quantile_cont(anomaly_score, 0.5) AS p50,
  quantile_cont(anomaly_score, 0.75) AS p75, max(anomaly_score) AS max
FROM latest
