-- Alerts that each threshold would raise on the latest scores, and how many of them analysts confirmed.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY inference_timestamp DESC, run_id DESC) AS rn
    FROM location_score_log)
  WHERE rn = 1),
judged AS (
  SELECT l.*, b.event_id IS NOT NULL AS reviewed, coalesce(b.is_suspicious = 1, false) AS confirmed
  FROM latest l LEFT JOIN location_labels b ON b.event_id = l.event_id),
steps AS (SELECT unnest(range(60, 100, 5)) AS percent),
counted AS (
  SELECT percent, count(j.event_id) AS alerts, count(DISTINCT j.user_id) AS users,
    count(*) FILTER (j.reviewed) AS reviewed, count(*) FILTER (j.confirmed) AS confirmed
  FROM steps LEFT JOIN judged j ON j.is_suspicious = 1 AND -j.anomaly_score > percent / 100.0::DOUBLE
  GROUP BY percent)
SELECT (percent / 100.0)::DECIMAL(3, 2) AS threshold, alerts, users, reviewed, confirmed,
  CASE WHEN reviewed > 0 THEN confirmed / reviewed ELSE 0 END AS precision,
  coalesce(confirmed / nullif((SELECT count(*) FROM judged WHERE confirmed), 0), 0) AS recall
FROM counted
