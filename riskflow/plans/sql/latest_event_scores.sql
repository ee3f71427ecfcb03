-- Latest score of each event in the score log, with the number of distinct runs that scored it.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY inference_timestamp DESC, run_id DESC) AS rn
    FROM location_score_log)
  WHERE rn = 1),
runs AS (SELECT event_id, count(DISTINCT run_id) AS times_scored FROM location_score_log GROUP BY event_id)
SELECT run_id, event_id, user_id, anomaly_score, is_suspicious, risk_level, model_version,
  timezone('UTC', inference_timestamp) AS inference_timestamp, times_scored
FROM latest JOIN runs USING (event_id)
